"""Whiten embeddings along their leading components, found by filtered subspace iteration."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import staged

COMPONENTS = 4
STEPS = 256
# Columns iterated beyond the wanted ones; they speed the wanted ones up.
SPARE = 6
MAX_DEGREE = 10
# A filter may favour the first component over the others by this factor, so that those keep their digits.
MAX_GAIN = 1e8
CERTIFIED = 1e-10


def matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def totals(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> np.ndarray:
    """Sum over all rows what ``part`` makes of a block of vectors.

    Each task sends one row per cell of the result, and Spark adds them up.
    """
    value = pa.int64() if kind == "long" else pa.float64()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(matrix(batch.column(0), width)).reshape(-1)
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total, value)], names=["cell", "value"])

    cells = rows.select("x").mapInArrow(add, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(cells, key=lambda r: r["cell"])])


def chebyshev(apply: Callable[[np.ndarray], np.ndarray], basis: np.ndarray, image: np.ndarray, cut: float, top: float) -> np.ndarray:
    """Apply a Chebyshev polynomial that stays small on [0, ``cut``] and grows fast above it."""
    centre = cut / 2
    growth = np.arccosh(max(top / centre - 1, 1 + 1e-12))
    degree = int(np.clip(np.log(2 * MAX_GAIN) / growth, 1, MAX_DEGREE))
    before, now = basis, (image - centre * basis) / centre
    for _ in range(degree - 1):
        before, now = now, 2 * (apply(now) - centre * now) / centre - before
    return now


def leading_components(apply: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance and their unit vectors, as columns.

    ``apply`` multiplies the covariance with a block of columns. Each round
    damps the unwanted part of the spectrum by a polynomial, makes the block
    orthogonal and solves the small problem inside it. It ends when the
    residuals prove the result and don't shrink any more. Components without
    variance are left out.
    """
    block = min(width, wanted + SPARE)
    basis, _ = np.linalg.qr(np.random.default_rng(41).normal(size=(width, block)))
    last = np.inf
    while True:
        image = apply(basis)
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        if values[0] <= 0:
            return values[:0], basis[:, :0]
        residual = np.linalg.norm(image - basis * values, axis=0)[:wanted].max() / values[0]
        if residual <= CERTIFIED and residual > last / 2:
            kept = values[:wanted] > CERTIFIED * values[0]
            return values[:wanted][kept], basis[:, :wanted][:, kept]
        last = residual
        cut = values[-1]
        filtered = chebyshev(apply, basis, image, cut, values[0]) if cut > CERTIFIED * values[0] else image
        basis, _ = np.linalg.qr(filtered)


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS, steps: int = STEPS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Coordinates of all vectors along their leading components, scaled to unit variance.

    Entries are first rounded down to whole ``steps``-ths. Mean, covariance and
    components come from the distinct rounded vectors, so copies don't count
    twice; every vector then gets its coordinates.

    Returns a row per vector and component: ``vec_id``, ``component`` (from 1, by
    falling variance), ``n`` (distinct vectors), ``deviation`` (exact squared
    distance from the mean, times ``n`` squared), ``whitened``, ``explained`` (share of
    the total variance) and ``identity_error`` (how far the covariance of the
    whitened vectors is from the identity). Vectors that are null or empty, or
    hold null or non-finite entries, are left out, and so are those of
    another width than most (the wider one, at a tie). Fewer components come
    where the vectors vary along fewer; if none vary, there are no rows.
    Rows that share an id get their own rows each. Other columns are ignored.
    """
    entry_ok = lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False))
    rows = (vectors.where(F.col(vector_column).isNotNull() & (F.size(vector_column) > 0) & F.forall(vector_column, entry_ok))
            .select(F.col(id_column).cast("long").alias("vec_id"), F.transform(vector_column, lambda c: F.floor(c.cast("double") * steps)).alias("x")))
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    widths = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width = widths["width"]
    rows = rows.where(F.size("x") == width)
    fit = staged(rows.select("x").distinct(), "whitening-fit")

    moments = totals(fit, lambda x: np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)]), width, "long").tolist()
    n, sums, squares = moments[0], moments[1:width + 1], moments[width + 1:]
    mean = np.array([s / n for s in sums])
    trace = sum(n * q - s * s for q, s in zip(squares, sums, strict=True)) / (n * n)

    def covariance_times(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)
        return totals(fit, part, width, "double").reshape(width, -1) / n

    values, axes = leading_components(covariance_times, width, min(components, width))
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = axes / np.sqrt(values)

    def spread(x: np.ndarray) -> np.ndarray:
        coordinates = (x - mean) @ scaled
        return coordinates.T @ coordinates

    identity_error = float(np.abs(totals(fit, spread, width, "double").reshape(len(values), -1) / n - np.eye(len(values))).max())
    explained, sums_array = values / trace, np.array(sums, object)
    squared_sums = int((sums_array * sums_array).sum())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            x = matrix(batch.column(1), width)
            # Whole numbers of any size; products that fit 64 bits are made by numpy.
            small = not len(x) or int(np.abs(x).max()) * max(map(abs, sums)) * width < 1 << 62
            own = x if small else x.astype(object)
            with_sums = own @ (sums_array.astype(np.int64) if small else sums_array)
            deviation = n * n * (own * own).sum(axis=1).astype(object) - 2 * n * with_sums.astype(object) + squared_sums
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(x) * k, n)),
                 pa.array(np.repeat(deviation, k).tolist(), pa.decimal128(38, 0)), pa.array(((x - mean) @ scaled).reshape(-1)),
                 pa.array(np.tile(explained, len(x))), pa.array(np.full(len(x) * k, identity_error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
