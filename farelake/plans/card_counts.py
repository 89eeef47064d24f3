"""Exact distinct cards of any period and route, from one hourly summary.

Counts of distinct cards can't be added up, but sets of cards can be united.
The summary holds the cards of each bus, route and hour as small numbers:

* ``cards/batch=<load>``: the number of each card that a load saw first;
* ``hours/batch=<load>``: trips and card numbers per bus, route and hour,
  partitioned by date.

A load adds folders and changes none. Reports turn the numbers into bitmaps
per route and day; coarser periods unite those bitmaps and never see a tap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions.time import floor_to_hour
from farelake.operators.marts import trips
from farelake.plans import common as c
from farelake.session import work_location, written
from farelake.sources import tables as S

CARDS = "serialtarjeta string, number bigint"
HOURS = "idsam string, idrutaestacion string, hour timestamp_ntz, trips bigint, cards array<bigint>, fecha_evento date"
SLICES = 64


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    batches = S.finished_batches(spark, path)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/{b}" for b in batches]).drop("batch")


def number_cards(cards: DataFrame, first: int) -> DataFrame:
    """Number cards from ``first`` on without gaps, those of one route side by side.

    Cards that travel together so share bitmaps. Routes are numbered in slices,
    so that no task holds all cards of a busy one.
    """
    sliced = cards.withColumn("_slice", F.pmod(F.xxhash64("serialtarjeta"), F.lit(SLICES)))
    sizes = sliced.groupBy("route", "_slice").agg(F.count("*").alias("_size"))
    # One row per route and slice, so a single ordering is small.
    before = Window.orderBy("route", "_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    inside = F.row_number().over(Window.partitionBy("route", "_slice").orderBy("serialtarjeta"))
    return (sliced.withColumn("_place", inside).join(starts, ["route", "_slice"])
            .select("serialtarjeta", (F.lit(first - 1) + F.col("_start") + F.col("_place")).alias("number")))


def add_taps(spark: SparkSession, taps: DataFrame, path: str, load: str) -> None:
    """Add a load of new taps to the summary at ``path``; a load that is already there adds nothing."""
    batch = f"batch={load}"
    if batch in S.finished_batches(spark, f"{path}/hours"):
        return
    # A few rows per card, bus and hour, however often a busy card was tapped.
    rows = (trips(taps).where(F.col("fecha_evento").isNotNull())
            .groupBy("serialtarjeta", "idsam", "idrutaestacion", floor_to_hour("fechahoraevento").alias("hour"), "fecha_evento").agg(F.count("*").alias("trips")))
    if batch not in S.finished_batches(spark, f"{path}/cards"):
        known = _read(spark, f"{path}/cards", CARDS)
        new = (rows.where(F.col("serialtarjeta").isNotNull()).groupBy("serialtarjeta").agg(F.coalesce(F.min("idrutaestacion"), F.lit("")).alias("route"))
               .join(known, "serialtarjeta", "left_anti"))
        last = known.agg(F.max("number")).first()[0] or 0
        number_cards(new, last + 1).write.mode("overwrite").parquet(f"{path}/cards/{batch}")
    numbered = rows.join(_read(spark, f"{path}/cards", CARDS), "serialtarjeta", "left")
    hours = (numbered.groupBy("idsam", "idrutaestacion", "hour", "fecha_evento")
             .agg(F.sum("trips").alias("trips"), F.sort_array(F.collect_set("number")).alias("cards")))
    (S.layout_for_write(hours, "fecha_evento", "hour").write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("fecha_evento").parquet(f"{path}/hours/{batch}"))


def card_count_rollups(spark: SparkSession, path: str) -> DataFrame:
    """Trips and exact distinct cards per route and for the network, by day and by month."""
    hours = _read(spark, f"{path}/hours", HOURS)
    number = F.col("number")
    bitmaps = (hours.select("fecha_evento", "idrutaestacion", F.explode("cards").alias("number"))
               .groupBy("fecha_evento", "idrutaestacion", F.bitmap_bucket_number(number).alias("block"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")))
    bitmaps = written(bitmaps, "card-bitmaps")
    counts = hours.groupBy("fecha_evento", "idrutaestacion").agg(F.sum("trips").alias("trips"))

    def grain(name: str, period: Column, route: Column) -> DataFrame:
        keys = [F.lit(name).alias("grain"), period.cast("date").alias("period_start"), route.cast("string").alias("idrutaestacion")]
        names = ["grain", "period_start", "idrutaestacion"]
        cards = (bitmaps.select(*keys, "block", "bits").groupBy(*names, "block").agg(F.bitmap_or_agg("bits").alias("bits"))
                 .select(*names, F.lit(0).cast("long").alias("trips"), F.bitmap_count("bits").alias("cards")))
        return (counts.select(*keys, "trips", F.lit(0).cast("long").alias("cards")).unionByName(cards)
                .groupBy(*names).agg(F.sum("trips").alias("trips"), F.sum("cards").alias("cards")))

    day, month, route = F.col("fecha_evento"), F.trunc("fecha_evento", "month"), F.col("idrutaestacion")
    return (grain("route_day", day, route).unionByName(grain("route_month", month, route))
            .unionByName(grain("network_day", day, F.lit(None))).unionByName(grain("network_month", month, F.lit(None))))


def card_count_rollups_query(spark: SparkSession, folder: str) -> DataFrame:
    """Card counts after the December archive and then the January log were added to the summary."""
    path = work_location(spark, "card-counts")
    add_taps(spark, S.read_table(spark, folder, "tap_archive"), path, "archive")
    add_taps(spark, c.events(spark, folder), path, "log")
    return card_count_rollups(spark, path)


CARD_COUNT_ROLLUPS_SQL = """
WITH t AS (
  SELECT fecha_evento AS d, CAST(date_trunc('month', fecha_evento) AS DATE) AS m, idrutaestacion AS r, serialtarjeta AS card
  FROM (SELECT * FROM tap_archive UNION ALL BY NAME SELECT * FROM tap_events) WHERE tipoevento = 4 AND fecha_evento IS NOT NULL)
SELECT 'route_day' AS grain, d AS period_start, r AS idrutaestacion, COUNT(*) AS trips, COUNT(DISTINCT card) AS cards FROM t GROUP BY d, r
UNION ALL SELECT 'route_month', m, r, COUNT(*), COUNT(DISTINCT card) FROM t GROUP BY m, r
UNION ALL SELECT 'network_day', d, NULL, COUNT(*), COUNT(DISTINCT card) FROM t GROUP BY d
UNION ALL SELECT 'network_month', m, NULL, COUNT(*), COUNT(DISTINCT card) FROM t GROUP BY m
"""
