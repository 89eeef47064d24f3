"""Spans and their digests against plain Python. All credentials, addresses and numbers are made up."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
import tracemalloc

from pyspark.sql import functions as F

from farelake.llm import personal, queries, secrets

PIECES = ["password", "Api_Key", "TOKEN", "secret", "=", ":", " ", " ", "'", '"', "\n", "é", "𝒳", "AKIA", "AKIAAKIA" + "Z9" * 8, "abcdef0123", "0123456789abcdef", "Q7+/x.-_",
          "a.b%c", "@", "mail.example", "x@y-z.example.org", "10.2.3.4", "999.1.1.1", ".", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+", "(12)", "-", "7", "word"]


def made_up_texts():
    draw = random.Random(4)
    return [None, "", *("".join(draw.choices(PIECES, k=draw.randint(1, 40))) for _ in range(400))]


def spans_by_pattern(text, patterns):
    return [(kind, *m.span()) for kind, (pattern, keep) in patterns.items() for m in re.finditer(pattern, text) if keep(m)]


def digits(found):
    return re.sub("[^0-9]", "", found)


def passes_luhn(number):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


SECRETS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18), "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 16)}
PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m[0])) <= 19 and passes_luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15)}


def check_digests(spark, scratch, query, patterns, order):
    texts = made_up_texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = {r["doc_id"]: r for r in query(spark, scratch).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        spans = sorted(spans_by_pattern(text or "", patterns), key=order(list(patterns)))
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
        assert [rows[i][f"n_{k}"] for k in patterns] == [sum(s[0] == k for s in spans) for k in patterns], text
        assert rows[i]["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest(), text
        assert {s for s in joined.split(",") if s} <= set(rows[i]["spans"].split(","))


def test_secret_digests(spark, scratch):
    check_digests(spark, scratch, queries.secret_spans, SECRETS, lambda kinds: lambda s: (s[1], kinds.index(s[0])))


def test_personal_data_digests(spark, scratch):
    check_digests(spark, scratch, queries.personal_data_spans, PERSONAL, lambda kinds: lambda s: (kinds.index(s[0]), s[1]))


def test_limit_of_random_strings_moves_smoothly(spark):
    """One class for each number of random strings, all with the same 100 words."""
    words = spark.range(100).select(F.explode(F.sequence(F.lit(0), F.lit(200))).alias("class"), (F.col("id") / 1000).alias("fit"))
    strings = spark.range(200).select("id", F.explode(F.sequence(F.col("id").cast("int") + 1, F.lit(200))).alias("class")).select("class", F.pmod(F.col("id") * 0.618, F.lit(1.0)).alias("fit"))
    limits = secrets.fit_limits(words.unionByName(strings).withColumn("encoding", F.lit("hex"))).orderBy("class").collect()
    values = [r["limit"] for r in limits]
    assert len(values) == 201 and values[0] == secrets.FIXED_LIMIT
    assert max(abs(b - a) for a, b in itertools.pairwise(values)) < 0.02


def test_best_entities_match_all_cuts():
    draw = random.Random(5)
    texts = ["".join(draw.choice(["12", "a@b.example", "+1 555", "(0)", "4111", "10.0.0.1"]) + " " for _ in range(5)).strip() for _ in range(40)]
    found = 0
    for text in texts:
        run, = personal.runs(text)
        names = {f for i in range(len(run)) for j in range(i, len(run)) for f in personal.features(text[run[i][0]:run[j][1]], j - i + 1)}
        model = personal.SpanField({(k, f): draw.uniform(-1.5, 1.5) for k in range(4) for f in sorted(names)})
        score, n, cuts = model.scorer(), len(run), []

        def extend(at, total, entities):
            if at == n:
                cuts.append((total, entities))
                return
            extend(at + 1, total, entities)
            for stop in range(at + 1, min(n, at + personal.MOST_WORDS) + 1):
                for kind, value in enumerate(score(text[run[at][0]:run[stop - 1][1]], stop - at)):
                    extend(stop, total + value, [*entities, (kind, run[at][0], run[stop - 1][1])])

        extend(0, 0.0, [])
        whole = sum(math.exp(total) for total, _ in cuts)
        sure = lambda entity: sum(math.exp(total) for total, own in cuts if entity in own) / whole >= 0.5
        expected = [e for e in max(cuts, key=lambda c: c[0])[1] if sure(e)]
        assert personal.best_entities(score, text, run, 0.5) == expected
        found += len(expected)
    assert found > 20


def test_long_list_of_numbers_needs_little_memory():
    text = " ".join(str(i % 500) for i in range(50_000))
    run, = personal.runs(text)
    score = personal.SpanField({(2, "any"): 0.1}).scorer()
    tracemalloc.start()
    personal.best_entities(score, text, run, 0.9)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 * len(run)
