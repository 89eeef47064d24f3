"""Statements of single cards, answered from a copy of the event log that is laid out for them.

Cards are dealt to groups by hash, one folder each, and sorted within its
files. A search opens the folders of its cards only. There it skips row groups
by their least and greatest card, and by Bloom filters where a card lies
between the two but has no taps.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.plans.movement import whole_log
from farelake.schemas import EVENT_SCHEMA
from farelake.session import work_location
from farelake.sources import tables as S

CARD, GROUP = "serialtarjeta", "card_group"
CARD_GROUPS = 128
ROW_GROUP_BYTES = 16 << 20
# Spark hands a list of values to the Parquet reader up to this length; of a longer one, only its range.
VALUES_PER_FILTER = 10
STORE_SCHEMA = T.StructType([*EVENT_SCHEMA.fields, T.StructField(GROUP, T.LongType())])


def card_group(card: Column) -> Column:
    return F.pmod(F.xxhash64(card), F.lit(CARD_GROUPS))


def store_taps_by_card(events: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Add taps to the store at ``path``; rows without a card, which nobody can ask for, stay out.

    The rebalance splits the group of a very busy card over several tasks and
    files. Parquet writes no Bloom filter for a column with a dictionary, so the card has none.
    """
    rows = S.conform_to(events.where(F.col(CARD).isNotNull()), EVENT_SCHEMA).withColumn(GROUP, card_group(F.col(CARD)))
    (rows.hint("rebalance", GROUP).sortWithinPartitions(GROUP, CARD, "fechahoraevento")
     .write.mode("append").partitionBy(GROUP)
     .option("parquet.block.size", row_group_bytes)
     .option(f"parquet.enable.dictionary#{CARD}", "false")
     .option(f"parquet.bloom.filter.enabled#{CARD}", "true")
     .option("parquet.bloom.filter.adaptive.enabled", "true")
     .parquet(path))


def card_statement(spark: SparkSession, path: str, cards: list[str]) -> DataFrame:
    """Every stored tap of the given cards, all columns unchanged.

    Cards are compared exactly, case and spaces included. One asked for twice
    is listed once; None and unknown cards add nothing.
    """
    cards = sorted({card for card in cards if card is not None})
    taps = S.read_partitioned(spark, path, STORE_SCHEMA)
    if not cards:
        return taps.where("false").drop(GROUP)
    groups = F.col(GROUP).isin([card_group(F.lit(card)) for card in cards])
    parts = [F.col(CARD).isin(cards[i:i + VALUES_PER_FILTER]) for i in range(0, len(cards), VALUES_PER_FILTER)]
    return taps.where(groups & reduce(or_, parts)).drop(GROUP)


def skipped_share(spark: SparkSession, path: str, cards: list[str]) -> DataFrame:
    """How much of the store a search for the cards can leave unread.

    One row: ``files`` and ``bytes`` of the store, those of files with taps of the
    cards (``files_needed``, ``bytes_needed``), and ``skipped``, the share of bytes in
    other files. Counting the store's files reads no column.
    """
    files = lambda taps: taps.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")).distinct()
    total = files(spark.read.schema(STORE_SCHEMA).parquet(path)).agg(F.count("*").alias("files"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"))
    needed = files(card_statement(spark, path, cards)).agg(F.count("*").alias("files_needed"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes_needed"))
    return total.crossJoin(needed).withColumn("skipped", 1 - F.try_divide("bytes_needed", "bytes"))


def first_and_last_card_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Statement of the least and the greatest card number in the log."""
    path = work_location(spark, "taps-by-card")
    S.ensure_table(spark, path, STORE_SCHEMA, GROUP)
    store_taps_by_card(whole_log(spark, folder), path)
    ends = S.read_partitioned(spark, path, STORE_SCHEMA).agg(F.min(CARD), F.max(CARD)).first()
    return card_statement(spark, path, list(ends))


FIRST_AND_LAST_CARD_STATEMENT_SQL = """
WITH log AS (SELECT * FROM tap_archive UNION ALL BY NAME SELECT * FROM tap_events)
SELECT * FROM log WHERE serialtarjeta IN ((SELECT MIN(serialtarjeta) FROM log), (SELECT MAX(serialtarjeta) FROM log))
"""
