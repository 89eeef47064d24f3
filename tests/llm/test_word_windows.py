"""Removal of repeated word runs against brute force. All texts are made up."""

from __future__ import annotations

import hashlib
import random

from farelake.llm import word_windows

SCHEMA = "doc_id long, text string, id int, salt string, spots int, place int"


def brute_force(texts: list[tuple[int | None, str | None]], words: int) -> list[tuple]:
    key = lambda i: -1 if i is None else i
    first: dict[tuple, int] = {}
    split = [(i, (t or "").encode().split()) for i, t in texts]
    for i, own in split:
        for at in range(len(own) - words + 1):
            run = tuple(own[at:at + words])
            first[run] = min(first.get(run, 1 << 60), key(i))
    out = []
    for i, own in split:
        gone = set()
        for at in range(len(own) - words + 1):
            if first[tuple(own[at:at + words])] < key(i):
                gone.update(range(at, at + words))
        kept = b" ".join(w for k, w in enumerate(own) if k not in gone)
        out.append((i, len(own), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode()))
    return sorted(out, key=str)


def found(spark, texts, words, parts=1):
    rows = spark.createDataFrame([(i, t, 1, "x", 1, 1) for i, t in texts], SCHEMA).repartition(parts)
    return sorted((tuple(r) for r in word_windows.without_repeated_windows(rows, words).collect()), key=str)


def test_matches_brute_force(spark):
    draw = random.Random(4)
    common = [draw.choices(["a", "b", "é", "dd"], k=40) for _ in range(3)]
    texts: list[tuple[int | None, str | None]] = []
    for i in range(60):
        own = draw.choices(["x", "y", "z", "ww", "ñ"], k=draw.randint(0, 60))
        at, (a, b) = draw.randint(0, len(own)), sorted(draw.sample(range(41), 2))
        own[at:at] = draw.choice(common)[a:b] * draw.randint(1, 2)
        texts.append((i // 2 if i < 8 else i, draw.choice([" ", "\n", " \t"]).join(own)))
    texts += [(None, texts[20][1]), (70, None), (71, ""), (72, " \n "), (73, texts[30][1]), (73, texts[30][1]), (74, "one" + " two " * 30)]
    for words, parts in ((13, 1), (13, 5), (7, 3), (20, 2)):
        assert found(spark, texts, words, parts) == brute_force(texts, words)


def test_every_pair_of_positions_shares_an_anchor():
    for i in range(word_windows.PERIOD):
        for j in range(word_windows.PERIOD):
            assert any((i + d) % word_windows.PERIOD in word_windows.COVER and (j + d) % word_windows.PERIOD in word_windows.COVER for d in range(word_windows.PERIOD))


def test_long_text_and_no_rows(spark):
    long = " ".join(f"w{i}" for i in range(200_000))
    rows = found(spark, [(1, long), (2, "start " + long + " end")], 13)
    assert [r[1:3] for r in rows] == [(200_000, 0), (200_002, 200_000)] and rows[1][4] == "start end"
    assert found(spark, [], 13) == []
