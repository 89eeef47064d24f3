"""Fill-in-the-middle examples: cut places, exact round trips and the boundary set. All texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.llm import infill

PLAIN = "plain ascii text " * 5000
MIXED = "años 中文 é 🙂 " * 9000
DENSE = "é" * 50_000 + "a中" * 30_000
BINARY = "".join(random.Random(2).choices("aéb中", k=120_000))


@pytest.mark.parametrize("text", ["", "a", "é", PLAIN, MIXED, DENSE, BINARY, PLAIN + BINARY + "z" * 70_000])
def test_boundary_set_selects_and_ranks_every_character(text):
    data = np.frombuffer(text.encode(), np.uint8)
    expected = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    found = infill.BoundarySet(data)
    assert (found.select(np.arange(len(expected))) == expected).all()
    at = np.arange(len(data) + 1)
    assert (found.rank(at) == np.searchsorted(expected, at)).all()


def test_all_three_containers_are_used():
    kinds = {type(b) for t in (PLAIN, DENSE, BINARY, "中" * 3 + "x") for b in infill.BoundarySet(np.frombuffer(t.encode(), np.uint8)).blocks}
    assert kinds >= {infill.Run, infill.Bitmap}
    sparse = np.zeros(infill.BLOCK, bool)
    sparse[::50] = True
    few = infill.container(sparse)
    assert isinstance(few, infill.Array) and few.select(np.array([3])).tolist() == [150] and few.rank(np.array([0, 1, 151])).tolist() == [0, 1, 4]


def expected_row(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    a, b = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    if not text or any(m in text for m in infill.MARKS) or h3 % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text
    if h4 % 100 < 20:
        return doc_id, len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return doc_id, len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_examples_match_plain_python_and_can_be_undone(spark):
    texts = ["", None, "a <P> b", "x<", "<", ">S>", "é🙂", MIXED, PLAIN] + [BINARY[i:i * 7] for i in range(200)]
    rows = [(i, t, 1, "f") for i, t in enumerate(texts)] + [(None, "no id", 1, "f"), (5, "same id", 1, "f")]
    table = spark.createDataFrame(rows, "doc_id long, text string, n int, form string")
    examples = infill.infill_examples(table)
    found = sorted((tuple(r) for r in examples.collect()), key=str)
    assert found == sorted((expected_row(r[0], r[1]) for r in rows), key=str)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}
    back = examples.select("doc_id", infill.restored(F.col("output"), F.col("form"))).collect()
    assert sorted(map(tuple, back), key=str) == sorted(((r[0], r[1] or "") for r in rows), key=str)
    assert infill.infill_examples(table.limit(0)).count() == 0
