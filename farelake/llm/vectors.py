"""Near-duplicate vectors by quantised tile products, and nearest neighbours by a k-means tree."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.common import forest, staged
from farelake.llm.components import connected_components

TILE_ROWS = 4096


def usable(vector: Column) -> Column:
    """Whether a vector is non-null, non-zero and without null or non-finite parts."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array, dtype=np.float64) -> np.ndarray:
    """Rows of a list column of equal lengths as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors, the scale of each, and the length of its rounding error."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def linked(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``left`` and ``right`` (unit vectors) have a cosine of ``threshold`` or more.

    With errors e and f of two quantised unit vectors, their product is off by
    at most e + f + e*f. Only pairs within that bound of the threshold are
    computed again in double precision. Codes are multiplied as floats, which
    hold the integer sums exactly up to 1,040 dimensions; wider ones use doubles.
    """
    kind = np.float32 if left.shape[1] <= 1040 else np.float64
    (a, sa, ea), (b, sb, eb) = quantised(left), quantised(right)
    b, mask = b.astype(kind).T, np.empty((len(left), len(right)), bool)
    for at in range(0, len(left), 512):
        rows = slice(at, at + 512)
        near = (a[rows].astype(kind) @ b) * sa[rows, None].astype(np.float32) * sb[None].astype(np.float32)
        bound = (ea[rows, None] * (1 + eb[None]) + eb[None] + 1e-5).astype(np.float32)
        part = near - bound >= threshold
        i, j = np.nonzero((near + bound >= threshold) & ~part)
        for k in range(0, len(i), 1 << 16):
            x, y = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
            part[x, y] = np.einsum("ij,ij->i", left[rows][x], right[y]) >= threshold
        mask[rows] = part
    return mask


def tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Links between the two sides of a tile: their number per vector, and spanning edges."""
    own = tile.column("side").to_numpy()
    order = np.argsort(own, kind="stable")
    ids, copies = tile.column("id").to_numpy()[order], tile.column("copies").to_numpy()[order]
    vectors = matrix(tile.column("vector"))[order]
    # Scaling by the largest part first keeps lengths of very large and very small vectors finite.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    within, n = tile.column("i")[0].as_py() == tile.column("j")[0].as_py(), int((own == 0).sum())
    left, right = (slice(None), slice(None)) if within else (slice(0, n), slice(n, None))
    mask = linked(vectors[left], vectors[right], threshold) if within or 0 < n < len(ids) else np.zeros((n, len(ids) - n), bool)
    if within:
        np.fill_diagonal(mask, False)
        links = mask @ copies.astype(np.float64)
    else:
        links = np.concatenate([mask @ copies[right].astype(np.float64), copies[left].astype(np.float64) @ mask])
    some = np.flatnonzero(links > 0)
    if within:
        near = lambda x, others: mask[some[x], some[others]]
    else:
        def near(x: int, others: np.ndarray) -> np.ndarray:
            x, others = some[x], some[others]
            hit, across = np.zeros(len(others), bool), (others >= n) if x < n else (others < n)
            hit[across] = mask[x, others[across] - n] if x < n else mask[others[across], x - n]
            return hit
    edges = np.array(forest(len(some), near), np.int64).reshape(-1, 2)
    return pa.table({"id": np.concatenate([ids[some], ids[some][edges[:, 0]]]),
                     "links": np.concatenate([links[some], np.zeros(len(edges))]).astype(np.int64),
                     "other": pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(ids[some][edges[:, 1]], pa.int64())])})


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link vectors with a cosine of at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept`` (whether that is its
    own). Equal vectors are compared once and counted with their number.
    The others are dealt by hash to groups of about ``TILE_ROWS``, and each
    pair of groups is one task, which returns counts and spanning edges only.
    Vectors that are null, zero or hold null or non-finite parts, and those
    without an id, link with nothing; nor do vectors of different widths. A
    repeated id counts as one more vector under that id. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.when(usable(F.col(vector_column)), F.col(vector_column)).alias("vector"))
    good = rows.where("vector is not null and id is not null")
    distinct = staged(good.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    groups = max(1, -(-distinct.count() // TILE_ROWS))
    group = F.pmod(F.xxhash64("vector"), F.lit(groups)).cast("int")
    tiles = (distinct.select("id", "vector", "copies", F.size("vector").alias("width"), group.alias("own"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
             .select("id", "vector", "copies", "width", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j"),
                     (F.col("own") > F.col("with")).cast("int").alias("side")))
    found = staged(tiles.groupBy("width", "i", "j").applyInArrow(lambda t: tile_links(t, threshold), "id long, links long, other long"), "vector-links")
    components = connected_components(found.where("other is not null").selectExpr("id as a", "other as b"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = (distinct.join(links, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("component")))
    return (rows.join(known, "vector", "left")
            .select(F.col("id").alias("vec_id"), F.when(F.col("id").isNotNull(), F.coalesce("n", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


class KMeansTree:
    """Hierarchical k-means over a sample; every node is a centroid, leaves hold rows."""

    def __init__(self, sample: np.ndarray, leaf_rows: int, branches: int = 8, seed: int = 0):
        self.centres, self.children, self.leaf = [sample.mean(axis=0)], [[]], [-1]
        self.leaves, draw, todo = 0, np.random.default_rng(seed), [(0, sample)]
        while todo:
            node, rows = todo.pop()
            parts = self._split(rows, branches, draw) if len(rows) > leaf_rows else []
            if len(parts) < 2:
                self.leaf[node], self.leaves = self.leaves, self.leaves + 1
                continue
            for part in parts:
                self.children[node].append(len(self.centres))
                todo.append((len(self.centres), part))
                self.centres.append(part.mean(axis=0))
                self.children.append([])
                self.leaf.append(-1)
        self.centres = np.array(self.centres)

    @staticmethod
    def _split(rows: np.ndarray, branches: int, draw: np.random.Generator) -> list[np.ndarray]:
        branches = min(branches, len(rows))
        centres = rows[draw.choice(len(rows), branches, replace=False)]
        for _ in range(10):
            own = ((centres ** 2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)
            centres = np.array([rows[own == k].mean(axis=0) if (own == k).any() else centres[k] for k in range(branches)])
        own = ((centres ** 2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)
        return [rows[own == k] for k in range(branches) if (own == k).any()]

    def assign(self, rows: np.ndarray) -> np.ndarray:
        """Leaf of each row: from the root, always the nearest child."""
        out, todo = np.zeros(len(rows), np.int32), [(0, np.arange(len(rows)))]
        while todo:
            node, at = todo.pop()
            below = self.children[node]
            if not below:
                out[at] = self.leaf[node]
            elif len(at):
                centres = self.centres[below]
                own = ((centres ** 2).sum(axis=1) - 2 * rows[at] @ centres.T).argmin(axis=1)
                todo += [(child, at[own == k]) for k, child in enumerate(below)]
        return out

    def visits(self, query: np.ndarray, most: int, held: np.ndarray | None = None, need: int = 0) -> list[int]:
        """The first ``most`` leaves, best bin first: the open node with the largest product comes next.

        With ``held``, the rows in each leaf, more leaves follow until ``need`` rows are reached.
        """
        products, found, queue, rows = self.centres @ query, [], [(0.0, 0)], 0
        while queue and (len(found) < most or rows < need):
            node = heapq.heappop(queue)[1]
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-products[child], child))
            else:
                found.append(self.leaf[node])
                rows += need if held is None else held[self.leaf[node]]
        return found


def calibrated_visits(tree: KMeansTree, sample: np.ndarray, k: int, recall: float, queries: int = 400) -> int:
    """Leaves to visit so that this share of the sample's true neighbours is found."""
    own, ranks = tree.assign(sample), []
    for at in np.linspace(0, len(sample) - 1, min(queries, len(sample))).astype(int):
        scores = sample @ sample[at]
        scores[at] = -np.inf
        true = np.argsort(-scores)[:min(k, len(sample) - 1)]
        place = np.empty(tree.leaves, int)
        place[tree.visits(sample[at], tree.leaves)] = np.arange(tree.leaves)
        ranks.append(place[own[true]] + 1)
    ranks = np.sort(np.concatenate(ranks)) if ranks else np.array([1])
    return int(ranks[min(len(ranks) - 1, int(np.ceil(recall * len(ranks))))]) if len(ranks) else 1


def best_in_block(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` rows with the largest product for each query; ties go to smaller ids."""
    out: tuple[list, list, list] = ([], [], [])
    if queries.num_rows and rows.num_rows:
        ids, q_ids = rows.column("id").to_numpy(), queries.column("id").to_numpy()
        vectors, q = matrix(rows.column("vector")), matrix(queries.column("vector"))
        for at in range(0, len(q), 256):
            for n, scores in enumerate(q[at:at + 256] @ vectors.T, at):
                scores[ids == q_ids[n]] = -np.inf
                cut = np.partition(scores, len(scores) - k)[-k] if len(scores) > k else -np.inf
                # The matrix product's last bits depend on a row's place: near the cut, products are summed alike.
                near = np.flatnonzero((scores >= cut - 1e-9 * max(1.0, abs(cut))) & (scores > -np.inf)) if cut > -np.inf else np.flatnonzero(scores > -np.inf)
                exact = (vectors[near] * q[n]).sum(axis=1)
                best = np.lexsort((ids[near], -exact))[:k]
                out[0].append(np.full(len(best), q_ids[n]))
                out[1].append(ids[near][best])
                out[2].append(exact[best])
    join = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
    return pa.table({"query_id": join(out[0], np.int64), "vec_id": join(out[1], np.int64), "score": join(out[2], np.float64)})


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.97, sample_rows: int = 16384, leaf_rows: int = 512,
                       block_rows: int = 8192, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Approximately the ``k`` rows with the largest inner product for each query.

    A k-means tree is fitted on at most about ``sample_rows`` rows; every row
    is then filed under a leaf. A query visits leaves best bin first, as many
    as gave ``recall`` on the sample, and more while they hold too few rows.
    Large leaves are searched in blocks.
    ``is_query`` marks the queries among the rows; a row is no neighbour of
    its own id. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id. Vectors that are null, zero or hold
    null or non-finite parts, or have no id, take no part, nor do those of
    another width than most of the sample. Other columns are ignored.
    """
    rows = (vectors.where(usable(F.col(vector_column)) & F.col(id_column).isNotNull())
            .select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")))
    share = min(1.0, sample_rows / max(1, rows.count()))
    picked = rows.where(F.pmod(F.xxhash64("id", F.lit(7)), F.lit(1 << 30)) < int(share * (1 << 30)) + 1).select("vector").limit(2 * sample_rows).toPandas()
    widths = picked["vector"].map(len)
    width = int(widths.mode()[0]) if len(picked) else 1
    sample = np.array(picked["vector"][widths == width].tolist(), np.float64).reshape(-1, width)
    result = "query_id long, vec_id long, score double"
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    tree = KMeansTree(sample, leaf_rows)
    most = calibrated_visits(tree, sample, k, recall)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("leaf", pa.array(tree.assign(matrix(batch.column("vector"))), pa.int32()))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [tree.visits(q, most, held, k + 1) for q in matrix(batch.column("vector"))]
            yield batch.append_column("leaves", pa.array(leaves, pa.list_(pa.int32())))

    kind = dict(vectors.dtypes)[vector_column]
    rows = rows.where(F.size("vector") == width)
    filed = staged(rows.select("id", "vector").mapInArrow(file, f"id long, vector {kind}, leaf int"), "vector-leaves")
    sizes = filed.groupBy("leaf").agg(F.count("*").alias("n"), F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    held = np.zeros(tree.leaves, np.int64)
    for r in sizes.collect():
        held[r["leaf"]] = r["n"]
    blocks = sizes.select("leaf", "blocks")
    stored = filed.join(F.broadcast(blocks), "leaf").select("id", "vector", "leaf", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"))
    routed = rows.where("asks").select("id", "vector").mapInArrow(route, f"id long, vector {kind}, leaves array<int>")
    asked = (routed.select("id", "vector", F.explode("leaves").alias("leaf")).join(F.broadcast(blocks), "leaf")
             .select("id", "vector", "leaf", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")))
    found = asked.groupBy("leaf", "block").cogroup(stored.groupBy("leaf", "block")).applyInArrow(lambda q, r: best_in_block(q, r, k), result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
