"""Assign rows to shards by jump consistent hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.common import number_rows


def jump_shard(key: Column, shards: int) -> Column:
    """Shard 0..shards-1 of a key.

    A key's shard changes only at its own jumps: from bucket ``b`` the next
    jump goes to bucket ``floor((b + 1) / r)``, where ``r`` is a number in
    (0, 1] drawn from the key and ``b``. The last jump below ``shards`` is
    the shard. One more shard thus takes 1/(shards+1) of the keys and moves
    no other. There is no ring table. A null key is a key like any other.
    """
    def jump(state: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, state["next"]), 11) + 1) / F.lit(float(1 << 53))
        moved = F.struct(state["next"].alias("shard"), F.floor((state["next"] + 1) / draw).alias("next"))
        return F.when(state["next"] < shards, moved).otherwise(state)

    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump)["shard"].cast("int")


def shard_documents(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Place every document in a shard and give it a slot there.

    Returns the id, ``size`` (UTF-8 bytes plus 8; a null text has none),
    ``text_crc32`` (null text: that of no bytes), ``shard``, ``slot`` (0, 1,
    ... inside the shard) and ``grown_shard``, the shard after one more is
    appended. Only the id and the shard count decide the shard, so repeated
    ids, and rows with a null id, share one. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_shard(F.col(id_column), shards).alias("shard"), jump_shard(F.col(id_column), shards + 1).alias("grown_shard"))
    return number_rows(rows, "shard", [id_column]).withColumnRenamed("number", "slot")
