"""Helpers shared by the training-data operators."""

from __future__ import annotations

import gc
import time
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.session import work_location

CHUNK_BYTES = 1 << 21


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage: a lost executor costs only the rows it was working on.
    """
    spark = df.sparkSession
    path = work_location(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def staged_alone(df: DataFrame, name: str) -> DataFrame:
    """Like ``staged``, and Spark deletes the work's shuffle files as soon as the table is written."""
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        return staged(df, name)
    finally:
        conf.set(setting, before)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.

    Its cleaner does so once the driver has collected the plans that used
    them, which otherwise may take half an hour. The first collection frees
    what Python held, the second what that had kept alive.
    """
    for _ in range(2):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)


def number_rows(df: DataFrame, group: str, order: list[str], parts: int = 256) -> DataFrame:
    """Add ``number``: 0, 1, 2, ... without gaps inside each value of ``group``.

    Each group is numbered in ``parts`` slices, so no task sorts a whole group;
    the slice sizes are counted first and give every slice its first number.
    ``group`` must have a bounded number of values. It and ``order`` must be
    plain functions of the row, as they are evaluated twice.
    """
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    sizes = sliced.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_part")).agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("_group", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    inside = Window.partitionBy(group, "_slice").orderBy(*order)
    return (sliced.withColumn("_row", F.row_number().over(inside) - 1)
            .join(first, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_part")), "left")
            .withColumn("number", F.col("_first") + F.col("_row"))
            .drop("_group", "_part", "_first", "_row", "_slice"))


def text_bytes(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """UTF-8 bytes of a text column in chunks of about ``limit`` bytes.

    Yields first row, end row, the rows' bytes joined, and each row's offset
    in them with the total at the end. Null counts as empty text. A row is
    never cut, so a longer one makes a longer chunk.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of the pairs (a, b); the order within a pair counts."""
    x = (a ^ (b >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def grouped(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[pa.Table]:
    """Whole groups of rows with equal ``key`` from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, bool)
        for name in key:
            values = batch.column(name).to_numpy(zero_copy_only=False)
            change[1:] |= values[1:] != values[:-1]
        cuts = np.flatnonzero(change).tolist()
        first = tuple(batch.column(name)[0].as_py() for name in key)
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        start = 0
        for cut in cuts:
            yield pa.Table.from_batches([*held, batch.slice(start, cut - start)])
            held, start = [], cut
        held.append(batch.slice(start))
        last = tuple(batch.column(name)[batch.num_rows - 1].as_py() for name in key)
    if held:
        yield pa.Table.from_batches(held)


def forest(size: int, near) -> list[tuple[int, int]]:
    """Spanning edges of the graph on 0..size-1 that ``near`` describes.

    ``near(item, others)`` tells which of the items ``others`` are linked to
    ``item``. Items already reached are never compared again, so a group of
    like items costs one pass and only outliers cost more.
    """
    edges, open_ = [], np.arange(size)
    while len(open_) > 1:
        queue, open_ = [int(open_[0])], open_[1:]
        while queue and len(open_):
            item = queue.pop()
            hit = near(item, open_)
            found = open_[hit]
            if len(found):
                edges += [(item, int(x)) for x in found]
                queue += found.tolist()
                open_ = open_[~hit]
    return edges
