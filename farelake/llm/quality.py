"""Score text quality by regularised quadratic discriminant analysis."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import staged, text_bytes
from farelake.llm.near_text import shingle_sets

# Kinds of bytes that are counted; all bytes beyond ASCII are one kind.
KINDS = ["lower", "upper", "digit", "space", "line", "stop", "mark", "bar", "symbol", "other"]
MEMBERS = {"upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": "0123456789", "space": " \t", "line": "\n\r", "stop": ".,;:'\"-()", "mark": "!?", "bar": "|<>{}[]=/\\",
           "symbol": "#$%&*@^~+_`"}
STATISTICS = ["length", "word_length", "fresh_words", *(k for k in KINDS if k != "lower")]
# Shares are taken as if this many more bytes with no odd characters had been read, so that short texts stay near the middle.
PRIOR_BYTES = 50.0


def kind_table() -> np.ndarray:
    kinds = np.full(256, KINDS.index("lower"), np.uint8)
    kinds[128:] = KINDS.index("other")
    for name, letters in MEMBERS.items():
        kinds[list(letters.encode())] = KINDS.index(name)
    return kinds


def statistics(column: pa.Array) -> Iterator[np.ndarray]:
    """Transformed statistics of each text, one row each, in chunks."""
    kinds, n = kind_table(), len(KINDS)
    for (row, end, data, offsets), (_, words) in zip(text_bytes(column), shingle_sets(column, 1), strict=True):
        own = np.repeat(np.arange(end - row, dtype=np.int32) * n, np.diff(offsets))
        counts = np.bincount(own + kinds[data], minlength=(end - row) * n).reshape(-1, n).astype(float)
        size = counts.sum(axis=1)
        spaces = counts[:, KINDS.index("space")] + counts[:, KINDS.index("line")] + 1
        share = np.sqrt(counts[:, 1:] / (size + PRIOR_BYTES)[:, None])
        fresh = np.minimum(1.0, (np.array([len(w) for w in words]) + 10) / (spaces + 10))
        yield np.column_stack([np.log(size + PRIOR_BYTES), np.log((size + PRIOR_BYTES) / (spaces + PRIOR_BYTES / 6)), fresh, share])


def document_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``stats`` of every document; a null text counts as empty."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = np.concatenate(list(statistics(batch.column(1))))
                stats = pa.ListArray.from_arrays(np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32), pa.array(rows.reshape(-1)))
                yield pa.RecordBatch.from_arrays([batch.column(0), stats], names=["doc_id", "stats"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), text_column).mapInArrow(read, "doc_id long, stats array<double>")


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors and constants, for labels 0 and 1."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    constants: list[float]

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1. The log-densities' difference is divided by the root of the
        number of statistics, since these depend on each other and would count several times."""
        if not self.means:
            return np.full(len(rows), 0.5)
        low, high = (c - 0.5 * (((rows - m) @ f.T) ** 2).sum(axis=1) for m, f, c in zip(self.means, self.factors, self.constants, strict=True))
        return 1 / (1 + np.exp(-np.clip((high - low) / np.sqrt(rows.shape[1]), -500, 500)))


def fit_discriminant(labelled: DataFrame, shrink: float = 0.2, ridge: float = 1e-4) -> Discriminant:
    """Fit on ``stats`` and ``label`` (0 or 1).

    Spark sums up counts, means and products over all rows. Each class
    covariance is drawn towards the common one by ``shrink``, and ``ridge`` is
    added to its diagonal. With a class missing, every score is one half.
    """
    n = len(STATISTICS)
    at = lambda k: F.col("stats")[k]
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    rows = labelled.where("label in (0, 1)").groupBy("label").agg(
        F.count("*").alias("n"), *(F.avg(at(i)).alias(f"m{i}") for i in range(n)), *(F.covar_pop(at(i), at(j)).alias(f"c{i}_{j}") for i, j in pairs)).collect()
    if len(rows) < 2:
        return Discriminant([], [], [])
    rows.sort(key=lambda r: r["label"])
    covariances = []
    for r in rows:
        c = np.zeros((n, n))
        for i, j in pairs:
            c[i, j] = c[j, i] = r[f"c{i}_{j}"]
        covariances.append(c)
    total = sum(r["n"] for r in rows)
    common = sum(r["n"] * c for r, c in zip(rows, covariances, strict=True)) / total
    means, factors, constants = [], [], []
    for r, c in zip(rows, covariances, strict=True):
        root = np.linalg.cholesky((1 - shrink) * c + shrink * common + ridge * np.eye(n))
        means.append(np.array([r[f"m{i}"] for i in range(n)]))
        factors.append(np.linalg.inv(root))
        constants.append(float(np.log(r["n"] / total) - np.log(np.diag(root)).sum()))
    return Discriminant(means, factors, constants)


def quality_scores(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", carried: tuple = ()) -> DataFrame:
    """Probability that each document is of good quality.

    ``labels`` has ``doc_id`` and ``label``: 1 good, 0 bad; others are ignored. Only
    the text's statistics enter a score. Returns ``doc_id`` and ``score`` for
    every row of ``docs``, repeated ids and null ids included, and the columns
    ``carried`` of that row. With these, texts are read a second time to score
    them where they are, which spares a join of scores and documents.
    """
    stats = staged(document_statistics(docs, id_column, text_column), "quality")
    model = fit_discriminant(stats.join(labels.groupBy("doc_id").agg(F.max("label").alias("label")), "doc_id"))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = np.stack(frame["stats"].to_numpy()) if len(frame) else np.zeros((0, len(STATISTICS)))
            yield pd.DataFrame({"doc_id": frame["doc_id"].astype("Int64"), "score": model.score(rows)})

    @F.arrow_udf("double")
    def text_score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *map(model.score, statistics(texts))]))

    if carried:
        return docs.select(F.col(id_column).cast("long").alias("doc_id"), text_score(text_column).alias("score"), *carried)
    return stats.mapInPandas(score, "doc_id long, score double")
