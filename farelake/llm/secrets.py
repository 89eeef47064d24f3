"""Find credentials in text: known formats, and strings that look random."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import staged

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}+"
KINDS = ["assign", "access", "hex", "random"]

# Strings worth testing for randomness: at least 20 characters of these.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Encodings by name: the characters that may occur, and the alphabet's order.
ENCODINGS = {
    "hex": ("^([0-9a-f]+|[0-9A-F]+)$", DIGITS + "abcdef"),
    "base32": ("^[A-Z2-7]+=*$", UPPER + "234567"),
    "alnum_lower": ("^[a-z0-9]+$", DIGITS + LOWER),
    "base64": ("", UPPER + LOWER + DIGITS + "+/"),
}
FALSE_SHARE = 0.05
BINS = 50
# The fixed limit of a class weighs as much as an estimate from this many strings in the upper half of the bins.
PRIOR_STRINGS = 50
# Fixed limits. Of random strings 94 in 100 or more fit better than the first one.
# Names in program code of 20 to 31 characters often do so too, hence the second, which 92 in 100 pass.
FIXED_LIMIT, SHORT_BASE64_LIMIT = 0.05, 0.1


def spans_of(text: Column, pattern: str, keep=None) -> Column:
    """Array of (start, stop, found) of the non-overlapping matches of ``pattern``.

    The text between matches gives the positions, in code points. ``keep``
    may turn a found string down; the search goes on behind it all the same.
    """
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start:int,stop:int,found:string>>")
    zero = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        stop = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), stop.alias("stop"), pair["found"].alias("found"))
        return F.struct(stop.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, m: F.struct(g.alias("gap"), m.alias("found")))
    spans = F.when(F.size(found) > 0, F.aggregate(pairs, zero, add)["spans"]).otherwise(empty)
    return F.filter(spans, keep) if keep else spans


def two_sided(z: Column) -> Column:
    """Chance that a standard normal value lies further out than ``z`` (within 0.005)."""
    z = F.abs(z)
    return F.exp(-0.717 * z - 0.416 * z * z)


def randomness(word: Column) -> dict[str, Column]:
    """Encoding of a string and how well it fits random draws from its alphabet.

    Three tests: chi-squared uniformity over the alphabet, the number of runs
    in the upper or lower half of the alphabet, and the correlation of
    neighbouring symbols. ``fit`` is the smallest p-value times three, at
    most 1: near 0 for words, spread evenly over 0..1 for random strings.
    """
    names = list(ENCODINGS)
    encoding = F.lit(names[-1])
    for name in reversed(names[:-1]):
        encoding = F.when(word.rlike(ENCODINGS[name][0]), F.lit(name)).otherwise(encoding)
    body = F.when(encoding == "hex", F.lower(word)).otherwise(F.translate(F.rtrim(word, F.lit("=")), "-_", "+/"))
    size = F.length(body).cast("double")

    def by_encoding(value) -> Column:
        return reduce(lambda rest, n: F.when(encoding == n, value(ENCODINGS[n][1])).otherwise(rest), names[:-1], value(ENCODINGS[names[-1]][1]))

    letters = F.split(body, "")
    squares = F.aggregate(F.array_distinct(letters), F.lit(0.0),
                          lambda s, c: s + F.pow(size - F.length(F.replace(body, c, F.lit(""))), F.lit(2.0)))
    width = by_encoding(lambda a: F.lit(float(len(a))))
    chi = squares * width / size - size
    free = width - 1
    # Wilson and Hilferty's normal form of a chi-squared value.
    z_chi = (F.pow(F.greatest(chi, F.lit(0.01)) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    halves = by_encoding(lambda a: F.translate(body, a, "0" * (len(a) // 2) + "1" * (len(a) - len(a) // 2)))
    changes = (2 * size - F.length(F.replace(halves, F.lit("01"), F.lit(""))) - F.length(F.replace(halves, F.lit("10"), F.lit("")))) / 2
    z_runs = (changes - (size - 1) / 2) / F.sqrt((size - 1) / 4)
    value = lambda c: by_encoding(lambda a: F.instr(F.lit(a), c)) / width - 0.5
    codes = F.transform(letters, value)
    lagged = F.zip_with(F.slice(codes, F.lit(1), F.greatest(F.size(codes) - 1, F.lit(0))), F.slice(codes, 2, 1 << 30), lambda x, y: x * y)
    z_serial = F.aggregate(lagged, F.lit(0.0), lambda s, x: s + x) * 12 / F.sqrt(size)
    fit = F.least(F.lit(1.0), 3 * F.least(*(two_sided(z) for z in (z_chi, z_runs, z_serial))))
    return {"encoding": encoding, "fit": F.when(size >= 16, fit).otherwise(0.0)}


def fit_limits(words: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Smallest fit at which strings of an encoding and length class count as random.

    Random strings fill 0..1 evenly, so the upper half of the bins tells how
    many there are; what lies above a limit beyond their number is false.
    This gives each class the smallest limit with at most ``false_share`` false.
    Few strings say little, so the estimate is averaged with a fixed limit and
    weighs more with every string: a secret alone in its class is found, and
    no single string moves a limit far. Classes are powers of two of the length. ``words`` has
    ``encoding``, ``class`` and ``fit``; the result has a few dozen rows at any
    input size.
    """
    bins = words.groupBy("encoding", "class", F.least(F.floor(F.col("fit") * BINS), F.lit(BINS - 1)).alias("bin")).agg(F.count("*").alias("n"))
    classes = bins.groupBy("encoding", "class").agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("by_bin"))
    count = lambda low: F.aggregate(F.sequence(low, F.lit(BINS - 1)), F.lit(0).cast("long"),
                                    lambda s, b: s + F.coalesce(F.try_element_at("by_bin", b.cast("long")), F.lit(0)))
    upper = count(F.lit(BINS // 2))
    random = 2.0 * upper
    fixed = F.when((F.col("encoding") == "base64") & (F.col("class") == 4), SHORT_BASE64_LIMIT).otherwise(FIXED_LIMIT)
    fits = F.filter(F.sequence(F.lit(1), F.lit(BINS // 2)),
                    lambda b: count(b) - random * (1 - b / BINS) <= false_share * count(b))
    estimate = F.coalesce(F.array_min(fits) / BINS, F.lit(0.5))
    return classes.select("encoding", "class", ((PRIOR_STRINGS * fixed + upper * estimate) / (PRIOR_STRINGS + upper)).alias("limit"))


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", carried: tuple = ()) -> DataFrame:
    """Spans of credentials in every text.

    Returns the id and ``spans``, an array of (start, stop, kind) in code
    points ordered by start, then kind. Kinds are ``assign`` (a value given to
    a name such as password), ``access`` (cloud key ids), ``hex`` (long
    hexadecimal strings) and ``random`` (other strings that pass a battery of
    randomness tests). Random strings are reported only where they overlap no
    other kind. Null and empty texts have no spans. The columns ``carried`` of
    each row come along, and others are ignored. With these, texts are searched
    a second time instead of joining spans and documents.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    assigned = lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 12
    tagged = lambda spans, kind: F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), F.lit(kind).alias("kind")))
    is_candidate = lambda s: s["found"].rlike("[0-9]") & s["found"].rlike("[A-Za-z]")
    found = docs.select(
        F.col(id_column), *carried,
        F.concat(tagged(spans_of(text, ASSIGN, assigned), 0), tagged(spans_of(text, ACCESS, lambda s: F.length(s["found"]) >= 18), 1),
                 tagged(spans_of(text, HEX), 2)).alias("known"),
        spans_of(text, CANDIDATE, is_candidate).alias("words"))

    def tested(spans: str) -> Column:
        def test(s: Column) -> Column:
            result = randomness(s["found"])
            return F.struct(s["start"].alias("start"), s["stop"].alias("stop"), result["encoding"].alias("encoding"),
                            F.floor(F.log2(F.length(s["found"]))).cast("int").alias("class"), result["fit"].alias("fit"))
        return F.transform(spans, test)

    found = found.select(id_column, *carried, "known", tested("words").alias("words"))
    if not carried:
        found = staged(found, "secrets")
    limits = staged(fit_limits(found.select(F.explode("words").alias("w")).select("w.*")), "secret-limits")
    # One row with a map of a few dozen classes, joined to every document.
    limit = limits.agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "encoding", "class"), "limit"))).alias("limits"))
    clear = lambda s: ~F.exists("known", lambda k: (k["start"] < s["stop"]) & (s["start"] < k["stop"]))
    passes = lambda s: F.coalesce(s["fit"] >= F.try_element_at("limits", F.concat_ws(":", s["encoding"], s["class"].cast("string"))), F.lit(False))
    spans = F.array_sort(F.transform(
        F.concat("known", tagged(F.filter("words", lambda s: passes(s) & clear(s)), 3)),
        lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("order"), s["stop"].alias("stop"))))
    kind = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["order"] + 1)
    return found.crossJoin(F.broadcast(limit)).select(
        id_column, F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop"), kind(s).alias("kind"))).alias("spans"), *carried)


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by ``[secret]``; overlapping spans count as one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state: Column, s: Column) -> Column:
        fresh = s["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], s["stop"]).alias("at"),
                        F.concat(state["out"], F.when(fresh, F.concat(gap, F.lit("[secret]"))).otherwise("")).alias("out"))

    done = F.aggregate(spans, start, cut)
    return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
