"""Runs of taps without a longer pause: card journeys and bus visits at a stop.

Taps are first summed up per short time bucket. A bucket is no longer than
the allowed pause, so its taps always belong together, and the window that
finds the pauses sees a few rows per key and hour, however busy the key is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.time import floor_to_hour, floor_to_minutes
from farelake.operators.marts import trips

JOURNEY_PAUSE = 60   # minutes
VISIT_PAUSE = 5
JOURNEY_PARTS = ("serialtarjeta string, journey_start timestamp_ntz, journey_end timestamp_ntz, trips bigint, "
                 "bus_ids array<string>, route_ids array<string>, amount bigint, delivered date")


def number_runs(parts: DataFrame, keys: list, start: str, end: str, pause: int) -> DataFrame:
    """Add ``run``: parts of a key share a number while each starts at most ``pause`` minutes after all earlier ones ended."""
    order = Window.partitionBy(*keys).orderBy(start, end)
    reached = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.when(F.col(start) > reached + F.make_dt_interval(mins=F.lit(pause)), 1).otherwise(0)
    return (parts.withColumn("_new", new)
            .withColumn("run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))).drop("_new"))


def journey_parts(taps: DataFrame) -> DataFrame:
    """Trips per card and hour, each row a piece of one journey. ``taps`` has a ``delivered`` date."""
    rows = trips(taps).where(F.col("serialtarjeta").isNotNull() & F.col("fechahoraevento").isNotNull())
    return (rows.groupBy("serialtarjeta", floor_to_hour("fechahoraevento").alias("_hour"))
            .agg(F.min("fechahoraevento").alias("journey_start"), F.max("fechahoraevento").alias("journey_end"), F.count("*").alias("trips"),
                 F.collect_set("idsam").alias("bus_ids"), F.collect_set("idrutaestacion").alias("route_ids"),
                 F.sum(F.col("montoevento").cast("long")).alias("amount"), F.max("delivered").alias("delivered"))
            .drop("_hour"))


def merge_journeys(parts: DataFrame) -> DataFrame:
    """Join pieces of journeys, from any number of loads, into whole ones."""
    together = lambda c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
    return (number_runs(parts, ["serialtarjeta"], "journey_start", "journey_end", JOURNEY_PAUSE)
            .groupBy("serialtarjeta", "run")
            .agg(F.min("journey_start").alias("journey_start"), F.max("journey_end").alias("journey_end"), F.sum("trips").alias("trips"),
                 together("bus_ids"), together("route_ids"), F.sum("amount").alias("amount"), F.max("delivered").alias("delivered"))
            .drop("run"))


def journey_report(journeys: DataFrame) -> DataFrame:
    return journeys.select("serialtarjeta", "journey_start", "journey_end", "trips", F.size("bus_ids").cast("long").alias("buses"),
                           F.size("route_ids").cast("long").alias("routes"), "amount")


def bus_bunching(events: DataFrame) -> DataFrame:
    """Pairs of buses of one route that serve a stop at most five minutes apart.

    A visit lasts while passengers board with pauses of up to five minutes.
    Visits meet through hours: each is listed under every hour it can reach,
    and joined with the visits that start in that hour. Each pair has one such
    hour, so it is found once, and no stop's whole day comes together.
    """
    stop = ["idrutaestacion", "latitude", "longitude"]
    pause = F.make_dt_interval(mins=F.lit(VISIT_PAUSE))
    rows = trips(events).select("idsam", *stop, "fechahoraevento").dropna()
    parts = (rows.groupBy("idsam", *stop, floor_to_minutes("fechahoraevento", VISIT_PAUSE).alias("_bucket"))
             .agg(F.min("fechahoraevento").alias("start"), F.max("fechahoraevento").alias("end"), F.count("*").alias("trips")))
    visits = (number_runs(parts, ["idsam", *stop], "start", "end", VISIT_PAUSE).groupBy("idsam", *stop, "run")
              .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("trips").alias("trips")))
    hours = F.explode(F.sequence(floor_to_hour("start"), floor_to_hour(F.col("end") + pause), F.expr("INTERVAL 1 HOUR")))
    first = visits.select(*stop, hours.alias("_hour"), F.col("idsam").alias("first_bus"), F.col("start").alias("first_start"),
                          F.col("end").alias("first_end"), F.col("trips").alias("first_trips"))
    second = visits.select(*stop, floor_to_hour("start").alias("_hour"), F.col("idsam").alias("second_bus"),
                           F.col("start").alias("second_start"), F.col("trips").alias("second_trips"))
    return (first.join(second, [*stop, "_hour"])
            .where((F.col("first_bus") != F.col("second_bus")) & (F.col("second_start") <= F.col("first_end") + pause)
                   & (F.struct("first_start", "first_bus") < F.struct("second_start", "second_bus")))
            .select(*stop, "first_bus", "first_start", "second_bus", "second_start", "first_trips", "second_trips"))
