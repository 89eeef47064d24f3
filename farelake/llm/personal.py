"""Find personal data: by fixed formats, and by a semi-Markov random field over spans."""

from __future__ import annotations

import re
import zlib
from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import accumulate
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
ACTIVE = re.compile(r"[0-9@]")
WORD = re.compile(r"\S+")
MOST_WORDS = 5
TRAINING_RUNS = 1000
Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches from each at sign outwards, so long runs of letters cost no second look."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            end = domain.end()
        at = text.find("@", max(end, at + 1))


def known_spans(text: str) -> list[Span]:
    """(kind, start, stop) of addresses and numbers in fixed formats, by kind, then start."""
    spans = [(0, *m) for m in emails(text)]
    if any(d in text for d in "0123456789"):
        spans += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                spans.append((2, *m.span()))
        spans += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def runs(text: str) -> Iterator[list[tuple[int, int]]]:
    """Neighbouring words that hold a digit or an at sign, without outer punctuation."""
    run: list[tuple[int, int]] = []
    last = 0
    for m in WORD.finditer(text) if ACTIVE.search(text) else ():
        if not ACTIVE.search(m[0]):
            continue
        if run and text[last:m.start()].strip():
            yield run
            run = []
        word = m[0]
        start = m.start() + len(word) - len(word.lstrip("\"'<[,;:="))
        run.append((start, max(start, m.end() - len(word) + len(word.rstrip("\"'>],;:.!?")))))
        last = m.end()
    if run:
        yield run


@lru_cache(maxsize=50_000)
def features(span: str, words: int) -> tuple[str, ...]:
    """What a whole candidate span looks like."""
    digits = re.sub("[^0-9]", "", span) if len(span) <= 80 else ""
    parts = span.split(".")
    found = ["any", f"words {min(words, 3)}", "digits " + ("none" if not digits else "few" if len(digits) < 7 else "7-12" if len(digits) < 13 else "13-19" if len(digits) < 20 else "many")]
    tests = {
        "at sign": "@" in span, "domain": bool(re.search(r"@[^@\s]+\.[^@\s.]+$", span)), "letters": bool(re.search("[A-Za-z]", span)), "plus": span.startswith("+"),
        "brackets": "(" in span and ")" in span, "hyphen": "-" in span, "four parts": len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts),
        "check digit": 13 <= len(digits) <= 19 and luhn(digits), "other signs": bool(re.search(r"[^A-Za-z0-9@.+()\s-]", span)) or len(span) > 80}
    return (*found, *(name for name, true in tests.items() if true))


def total(values: list[float]) -> float:
    """Logarithm of the sum of exponentials."""
    top = max(values)
    return top + log(sum(exp(v - top) for v in values))


@dataclass
class SpanField:
    """Semi-Markov conditional random field over a run of words.

    A run is cut into single words outside any entity, with score 0, and
    entities of up to ``MOST_WORDS`` words, whose score is the sum of the
    weights of their kind and whole-span features.
    """

    weights: dict[tuple[int, str], float] = field(default_factory=dict)

    def scores(self, text: str, run: list[tuple[int, int]]) -> dict[tuple[int, int, int], tuple[float, tuple[str, ...]]]:
        found = {}
        for i in range(len(run)):
            for j in range(i + 1, min(len(run), i + MOST_WORDS) + 1):
                own = features(text[run[i][0]:run[j - 1][1]], j - i)
                for kind in range(len(KINDS)):
                    found[i, j, kind] = (sum(self.weights.get((kind, f), 0.0) for f in own), own)
        return found

    def chances(self, scores: dict, n: int) -> dict[tuple[int, int, int], float]:
        """Probability of every segment, summed over all ways to cut the run."""
        by_end: list[list] = [[] for _ in range(n + 1)]
        by_start: list[list] = [[] for _ in range(n + 1)]
        for (i, j, _), (score, _) in scores.items():
            by_end[j].append((i, score))
            by_start[i].append((j, score))
        ahead, behind = [0.0] * (n + 1), [0.0] * (n + 1)
        for j in range(1, n + 1):
            ahead[j] = total([ahead[j - 1], *(ahead[i] + s for i, s in by_end[j])])
        for i in range(n - 1, -1, -1):
            behind[i] = total([behind[i + 1], *(behind[j] + s for j, s in by_start[i])])
        return {(i, j, kind): exp(min(0.0, ahead[i] + score + behind[j] - ahead[n])) for (i, j, kind), (score, _) in scores.items()}

    def scorer(self) -> Callable[[str, int], tuple[float, ...]]:
        """Score of a span of so many words as each kind; spans in use stay cached."""
        kinds = range(len(KINDS))
        return lru_cache(maxsize=50_000)(lambda span, words: tuple(sum(self.weights.get((kind, f), 0.0) for f in features(span, words)) for kind in kinds))

    def fit(self, examples: list[tuple[str, list[tuple[int, int]], set[Span]]], steps: int = 60, rate: float = 1.0, decay: float = 0.0005) -> None:
        """Raise the likelihood of the known entities by observed minus expected features,
        with smaller steps for weights that have moved much."""
        moved: dict[tuple[int, str], float] = {}
        for _ in range(steps):
            change: dict[tuple[int, str], float] = {}
            for text, run, known in examples:
                scores = self.scores(text, run)
                for segment, chance in self.chances(scores, len(run)).items():
                    i, j, kind = segment
                    wrong = ((kind, run[i][0], run[j - 1][1]) in known) - chance
                    if abs(wrong) > 1e-4:
                        for f in scores[segment][1]:
                            change[kind, f] = change.get((kind, f), 0.0) + wrong
            for key, value in change.items():
                moved[key] = moved.get(key, 0.0) + value * value
                self.weights[key] = (1 - decay) * self.weights.get(key, 0.0) + rate * value / (moved[key] ** 0.5 + 1e-9)


def best_entities(score: Callable[[str, int], tuple[float, ...]], text: str, run: list[tuple[int, int]], sure: float) -> list[Span]:
    """Entities of the best cut of a run whose probability is at least ``sure``.

    Scores are worked out again for each pass, so a long run costs a few
    numbers a word.
    """
    n = len(run)
    segment = lambda i, j: score(text[run[i][0]:run[j - 1][1]], j - i)
    best, size, kinds = array("d", [0.0]) * (n + 1), bytearray(n + 1), bytearray(n + 1)
    for j in range(1, n + 1):
        best[j] = best[j - 1]
        for i in range(max(0, j - MOST_WORDS), j):
            for kind, value in enumerate(segment(i, j)):
                if best[i] + value > best[j]:
                    best[j], size[j], kinds[j] = best[i] + value, j - i, kind
    if not any(size):
        return []
    ahead, behind = array("d", [0.0]) * (n + 1), array("d", [0.0]) * (n + 1)
    for j in range(1, n + 1):
        ahead[j] = total([ahead[j - 1], *(ahead[i] + value for i in range(max(0, j - MOST_WORDS), j) for value in segment(i, j))])
    for i in range(n - 1, -1, -1):
        behind[i] = total([behind[i + 1], *(behind[j] + value for j in range(i + 1, min(n, i + MOST_WORDS) + 1) for value in segment(i, j))])
    found, j = [], n
    while j:
        i = j - (size[j] or 1)
        if size[j] and exp(min(0.0, ahead[i] + segment(i, j)[kinds[j]] + behind[j] - ahead[n])) >= sure:
            found.append((kinds[j], run[i][0], run[j - 1][1]))
        j = i
    return found[::-1]


def overlapping(spans: list[tuple[int, int]]) -> Callable[[int, int], list[tuple[int, int]]]:
    """Look-up of the spans, given in order, that overlap a stretch of text."""
    starts, reach = [a for a, _ in spans], list(accumulate((b for _, b in spans), max))
    return lambda start, stop: [s for s in spans[bisect_right(reach, start):bisect_left(starts, stop)] if start < s[1]]


def hides_entity(text: str, known: list[Span]) -> bool:
    """Whether words outside the known spans have a fixed format once they stand alone.

    Two card numbers side by side, for example, are too long for one. Such a
    run must not teach the field that they are no entities.
    """
    if sum(c.isdigit() for c in text) < 9:
        return False
    for run in runs(text):
        for i in range(len(run)):
            for _, stop in run[i:i + MOST_WORDS]:
                start = run[i][0]
                if not any(a < stop and start < b for _, a, b in known) and any(b - a == stop - start for _, a, b in known_spans(text[start:stop])):
                    return True
    return False


def training_runs(docs: DataFrame, most: int = TRAINING_RUNS) -> SpanField:
    """Fit the field on at most ``most`` short runs, with the fixed formats as labels.

    The runs are drawn by hash from all documents, in equal shares for each
    kind and for runs without an entity: of the runs that fall into a slot, the one
    with the smallest hash stays. Neither the order of files nor repeated
    texts change the result.
    """
    share = most // (len(KINDS) + 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[tuple[int, int], tuple[int, str]] = {}
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py() or ""
                for run in runs(text):
                    if len(run) > 8 or run[-1][1] - run[0][0] > 200:
                        continue
                    own = text[run[0][0]:run[-1][1]]
                    drawn = zlib.crc32(own.encode())
                    known = known_spans(own)
                    slots = [(kind, drawn % share) for kind in {s[0] for s in known} or {len(KINDS)}]
                    better = [s for s in slots if s not in least or (drawn, own) < least[s]]
                    if better and not hides_entity(own, known):
                        least.update(dict.fromkeys(better, (drawn, own)))
        rows = [(*slot, *run) for slot, run in least.items()]
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        types = (pa.int32(), pa.int32(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["kind", "slot", "drawn", "run"])

    found = docs.select("text").mapInArrow(read, "kind int, slot int, drawn long, run string")
    texts = [r["least"]["run"] for r in found.groupBy("kind", "slot").agg(F.min(F.struct("drawn", "run")).alias("least")).collect()]
    model = SpanField()
    model.fit([(t, r, set(known_spans(t))) for t in sorted(set(texts)) for r in runs(t)])
    return model


def personal_data(docs: DataFrame, sure: float = 0.9, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in every text.

    Returns ``doc_id``, ``known`` (spans in fixed formats) and ``added`` (further
    spans that the random field is ``sure`` of and that overlap no known
    one), each an array of (kind, start, stop) in code points, by kind, then
    start. Kinds are ``email``, ``ip``, ``card`` and ``phone``. Null and empty texts
    have none; repeated and null ids are rows like others. Other columns are ignored.
    """
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    model = training_runs(source)
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        named = lambda found: [{"kind": KINDS[k], "start": a, "stop": b} for k, a, b in found]
        for batch in batches:
            known, added = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                own = known_spans(text)
                new = []
                if ACTIVE.search(text):
                    taken = overlapping(sorted((a, b) for _, a, b in own))
                    for run in runs(text):
                        inside = taken(run[0][0], run[-1][1])
                        if len(inside) == len(run) or len(inside) == 1 and inside[0][0] <= run[0][0] and inside[0][1] >= run[-1][1]:
                            continue
                        new += [s for s in best_entities(score, text, run, sure) if not taken(s[1], s[2])]
                known.append(named(own))
                added.append(named(sorted(new)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(known, spans), pa.array(added, spans)], names=["doc_id", "known", "added"])

    kind = "array<struct<kind:string,start:int,stop:int>>"
    return source.mapInArrow(find, f"doc_id long, known {kind}, added {kind}")
