"""Compare stored layers with each other: late trips, missing dates, drifted card histories, transfer waits."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions import parsing as P
from farelake.functions.time import as_date
from farelake.operators.analytics import delivery_date
from farelake.operators.history import snapshot_rows
from farelake.operators.marts import daily_user_activity, trips
from farelake.schemas import HISTORY_ARRAYS, HISTORY_DAYS, TRIP_EVENT

QUANTILES = {"p25_minutes": 25, "median_minutes": 50, "p75_minutes": 75, "p90_minutes": 90}
WAIT_LIMITS = [30, 60, 90, 120]


def late_tap_mart_drift(mart: DataFrame, events: DataFrame) -> DataFrame:
    """Per mart date, the trips delivered on or after the day its partition was written.

    Trips are first summed per event and delivery date, so the join is
    between two short lists of dates.
    """
    written = mart.groupBy("fecha_viaje").agg(F.max("loaded_timestamp").alias("written_at"))
    delivered = (trips(events).groupBy(F.col("fecha_evento").alias("fecha_viaje"), delivery_date("_source_file").alias("delivered"))
                 .agg(F.count("*").alias("n"), F.sum(F.col("montoevento").cast("long")).alias("amount")))
    late = F.col("delivered") >= F.col("written_at").cast("date")
    return (written.join(delivered, "fecha_viaje", "left").groupBy("fecha_viaje", "written_at")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("log_trips"),
                 F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("late_trips"),
                 F.sum(F.when(late, F.col("amount"))).alias("late_amount"),
                 F.max(F.when(late, F.col("delivered"))).alias("last_delivery")))


def trips_across_layers(landing: DataFrame, events: DataFrame, mart: DataFrame, history: DataFrame) -> DataFrame:
    """Trips per event date in the raw, typed and mart layers, and active cards in the card history.

    Each layer is reduced to one row per date before the layers meet.
    """
    active = (history.where(F.col("user_id").isNotNull())
              .select("user_id", "snapshot_date", F.posexplode("activity_array").alias("slot", "value")).where("value > 0")
              .select("user_id", F.date_sub("snapshot_date", F.col("slot")).alias("event_date")))
    raw = landing.where(F.col("tipoevento") == str(TRIP_EVENT)).select(P.event_date_from_text("fechahoraevento").alias("event_date"))
    layers = {
        "raw_trips": raw.groupBy("event_date").agg(F.count("*").alias("n")),
        "log_trips": trips(events).groupBy(F.col("fecha_evento").alias("event_date")).agg(F.count("*").alias("n")),
        "mart_trips": mart.groupBy(F.col("fecha_viaje").alias("event_date")).agg(F.sum("cantidad_viajes").alias("n")),
        "history_cards": active.groupBy("event_date").agg(F.count_distinct("user_id").alias("n")),
    }
    parts = [rows.select("event_date", F.lit(name).alias("layer"), "n") for name, rows in layers.items()]
    count = lambda name: F.coalesce(F.sum(F.when(F.col("layer") == name, F.col("n"))), F.lit(0)).cast("long").alias(name)
    return reduce(DataFrame.unionByName, parts).where("event_date is not null").groupBy("event_date").agg(*map(count, layers))


def card_history_rebuild_check(history: DataFrame, events: DataFrame, snapshot) -> DataFrame:
    """Cards whose stored history of ``snapshot`` differs from one rebuilt from the event log.

    Both sides come to one row per card with at most 30 days, and are
    compared there. NULL, missing slots and days without trips count as 0.
    """
    last = dt.date.fromisoformat(str(snapshot))
    first = last - dt.timedelta(days=HISTORY_DAYS - 1)
    names = [d for _, d, _ in HISTORY_ARRAYS]
    slot = F.datediff(as_date(last), "snapshot_date") + 1
    days = (daily_user_activity(events, first, last).where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct(slot.alias("slot"), F.struct(*names).alias("day")))).alias("days")))
    stored = snapshot_rows(history, last).withColumn("stored", F.lit(True))
    zero = lambda x: F.coalesce(x.cast("long"), F.lit(0))
    kept = lambda array, i: zero(F.try_element_at(F.col(array), i))
    rebuilt = lambda name, i: zero(F.try_element_at(F.col("days"), i)[name])
    slots = F.sequence(F.lit(1), F.lit(HISTORY_DAYS))
    total = lambda value: F.aggregate(slots, F.lit(0).cast("long"), lambda s, i: s + value(i))
    differs = lambda i: reduce(lambda a, b: a | b, (kept(a, i) != rebuilt(d, i) for a, d, _ in HISTORY_ARRAYS))
    return (stored.join(days, "user_id", "full_outer").withColumn("differing", F.filter(slots, differs)).where(F.size("differing") > 0)
            .select("user_id", F.coalesce("stored", F.lit(False)).alias("stored"), F.size("differing").cast("long").alias("differing_days"),
                    F.date_sub(as_date(last), F.array_max("differing") - 1).alias("first_differing_date"),
                    total(lambda i: kept("amount_spent_array", i)).alias("stored_spend"), total(lambda i: rebuilt("amount_spent", i)).alias("log_spend")))


def transfer_waits(events: DataFrame) -> DataFrame:
    """Time between each trip and the same card's next one, where that is on another bus.

    Trips are ordered per card and day, so a very busy card spreads over many
    tasks. The last trip of a day meets the first of the card's next day with
    trips in a second, short pass over one row per card and day.
    """
    trip = F.struct(F.col("fechahoraevento").alias("ts"), F.col("idsam").alias("bus"), F.col("idrutaestacion").alias("route"))
    rows = (trips(events).where("serialtarjeta is not null and fechahoraevento is not null and idsam is not null")
            .select(F.col("serialtarjeta").alias("card"), F.col("fechahoraevento").cast("date").alias("day"), trip.alias("trip")))
    inside = rows.select("trip", F.lead("trip").over(Window.partitionBy("card", "day").orderBy("trip")).alias("next"))
    ends = rows.groupBy("card", "day").agg(F.min("trip").alias("first"), F.max("trip").alias("last"))
    across = ends.select(F.col("last").alias("trip"), F.lead("first").over(Window.partitionBy("card").orderBy("day")).alias("next"))
    micros = lambda t: F.unix_micros(F.col(t)["ts"].cast("timestamp"))
    return (inside.unionByName(across).where(F.col("next").isNotNull() & (F.col("trip.bus") != F.col("next.bus")))
            .select(F.col("trip.route").alias("from_route"), F.col("next.route").alias("to_route"), (micros("next") - micros("trip")).alias("wait")))


def transfer_wait_distribution(events: DataFrame) -> DataFrame:
    """Exact quantiles of transfer waits per route pair, and how many stay within usual limits.

    Equal waits are counted first. Running counts are taken inside each hour
    of waiting and start from the total of the shorter hours, so no task
    sorts all waits of a busy pair.
    """
    pair, minute = ["from_route", "to_route"], 60_000_000
    counts = (transfer_waits(events).groupBy(*pair, "wait").agg(F.count("*").alias("n"))
              .withColumn("hour", F.floor(F.col("wait") / F.lit(60 * minute))))
    hours = counts.groupBy(*pair, "hour").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(*pair)
    hours = hours.select(F.struct(*pair, "hour").alias("key"), F.sum("n").over(whole).alias("all"),
                         (F.sum("n").over(whole.orderBy("hour")) - F.col("n")).alias("before"))
    running = F.sum("n").over(Window.partitionBy(*pair, "hour").orderBy("wait"))
    ranked = (counts.withColumn("so_far", running)
              .join(hours, F.struct(*pair, "hour").eqNullSafe(F.col("key"))).withColumn("so_far", F.col("so_far") + F.col("before")))
    minutes = F.col("wait") / F.lit(float(minute))
    return ranked.groupBy(*pair).agg(
        F.sum("n").alias("waits"),
        *(F.min(F.when(100 * F.col("so_far") >= q * F.col("all"), minutes)).alias(name) for name, q in QUANTILES.items()),
        *(F.coalesce(F.sum(F.when(F.col("wait") <= m * minute, F.col("n"))), F.lit(0)).alias(f"within_{m}") for m in WAIT_LIMITS))
