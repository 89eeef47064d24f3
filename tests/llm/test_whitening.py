"""Whitened vectors against numpy's own decomposition. All vectors are made up."""

from __future__ import annotations

import math

import numpy as np

from farelake.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, n int, x int, component string"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], 1, 1, "c") for i, v in rows], SCHEMA)


def check(spark, vectors: list, extra: list, width: int) -> None:
    x = np.floor(np.array(vectors) * 256).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True).reshape(width, width))
    values, axes = values[::-1], axes[:, ::-1]
    k = min(4, width)
    expected = (x - sums / n) @ axes[:, :k] / np.sqrt(values[:k])
    found = whitening.whitened_vectors(table(spark, list(enumerate(vectors)) + extra)).toPandas()
    assert len(found) == len(vectors) * k and set(found["n"]) == {n}
    for c, own in found.groupby("component"):
        own = own.sort_values("vec_id")
        sign = np.sign(own["whitened"].to_numpy() @ expected[:, c - 1])
        assert np.allclose(own["whitened"] * sign, expected[:, c - 1], atol=1e-8)
        assert np.allclose(own["explained"], values[c - 1] / values.sum(), rtol=1e-9)
        assert [int(d) for d in own["deviation"]] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums, strict=True)) for row in x]
    assert found["identity_error"].max() < 1e-9


def test_matches_numpy(spark):
    draw = np.random.default_rng(8)
    base = draw.normal(size=(400, 24)) * np.linspace(1, 0.1, 24)
    vectors = [*base, *base[:50], *base[:50]]
    odd = [(900, None), (901, []), (902, [None] * 24), (903, [math.nan] * 24), (904, [math.inf] + [0.0] * 23), (905, [1.0, 2.0])]
    check(spark, vectors, odd, 24)
    check(spark, list(draw.normal(size=(30, 2))), [], 2)
    check(spark, list(draw.normal(size=(9, 12))), [], 12)


def test_few_or_no_directions(spark):
    assert whitening.whitened_vectors(table(spark, [])).count() == 0
    assert whitening.whitened_vectors(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    line = whitening.whitened_vectors(table(spark, [(i, [i, 2 * i, 0]) for i in range(5)])).collect()
    assert {r["component"] for r in line} == {1} and abs(sum(r["whitened"] for r in line)) < 1e-9


def test_large_entries_keep_exact_deviations(spark):
    rows = [(i, [1e9 * i, -2e9 * i]) for i in range(4)]
    found = {r["vec_id"]: int(r["deviation"]) for r in whitening.whitened_vectors(table(spark, rows)).collect()}
    x = [[int(c * 256) for c in v] for _, v in rows]
    sums = [sum(c) for c in zip(*x, strict=True)]
    assert found == {i: sum((4 * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for i, v in enumerate(x)}
