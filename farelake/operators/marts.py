"""Gold marts built from the typed event log.

All are single grouped aggregations: Spark combines partial aggregates on
the map side before the shuffle, so a hot reader or card only ever ships one
partial row per group and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.time import as_date, as_timestamp_ntz, floor_to_hour, hour_of_day
from farelake.schemas import AC_BUS, INTERNAL_BUS, NORMAL_BUS, TRIP_EVENT, TRIP_MART_SCHEMA


def trips(events: DataFrame) -> DataFrame:
    """Boarding taps only (event type 4)."""
    return events.where(F.col("tipoevento") == TRIP_EVENT)


def trips_in_range(events: DataFrame, start, end) -> DataFrame:
    """Trips whose event date lies in [start, end]; the date filter prunes partitions."""
    return trips(events).where(F.col("fecha_evento").between(as_date(start), as_date(end)))


def trip_dates(events: DataFrame, start, end) -> list:
    """Dates of [start, end] holding at least one trip (one small aggregate)."""
    rows = (trips_in_range(events, start, end).select("fecha_evento").distinct().collect())
    return sorted(r[0] for r in rows if r[0] is not None)


def hourly_bus_groups(trip_rows: DataFrame) -> DataFrame:
    """Trip rows keyed by bus, route, bus type, raw position, hour and date."""
    return trip_rows.select(
        F.col("idsam").alias("id_transporte"),
        F.col("idrutaestacion").alias("id_ruta"),
        F.col("tipotransporte").alias("tipo_transporte"),
        "latitude", "longitude",
        floor_to_hour("fechahoraevento").alias("hora_viaje"),
        F.col("fecha_evento").alias("fecha_viaje"),
        "montoevento", "serialtarjeta",
    )


def trips_per_bus_hour(events: DataFrame, start, end, loaded_at) -> DataFrame:
    """Revenue, distinct cards and trips per bus, route, type, raw position and hour.

    NULL keys form their own groups.  Revenue is the integer sum stored as a
    double; the card count is exact and cannot be added across rows.
    """
    keys = ["id_transporte", "id_ruta", "tipo_transporte", "latitude", "longitude",
            "hora_viaje", "fecha_viaje"]
    out = (hourly_bus_groups(trips_in_range(events, start, end))
           .groupBy(*keys)
           .agg(F.sum("montoevento").cast("double").alias("total_recaudado"),
                F.count_distinct("serialtarjeta").alias("cantidad_tarjetas"),
                F.count(F.lit(1)).alias("cantidad_viajes"))
           .withColumn("loaded_timestamp", as_timestamp_ntz(loaded_at)))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in TRIP_MART_SCHEMA.fields])


def daily_user_activity(events: DataFrame, start, end) -> DataFrame:
    """One row per card and day with trips: counts, spend, bus types and hours.

    Each date stands alone.  The NULL card keeps its own row with
    ``is_active_today = 0``; bus types other than 0, 1 and 3 count only in
    ``num_travels``.
    """
    t = trips_in_range(events, start, end)
    hour = hour_of_day("fechahoraevento").cast("long")
    bus = F.col("tipotransporte")
    return (t.groupBy(F.col("serialtarjeta").alias("user_id"),
                      F.col("fecha_evento").alias("snapshot_date"))
            .agg(F.when(F.count("serialtarjeta") > 0, F.lit(1)).otherwise(F.lit(0))
                  .cast("int").alias("is_active_today"),
                 F.count(F.lit(1)).alias("num_travels"),
                 F.sum(F.col("montoevento").cast("long")).alias("amount_spent"),
                 F.count_if(bus == INTERNAL_BUS).alias("num_internal_bus"),
                 F.count_if(bus == NORMAL_BUS).alias("num_normal_bus"),
                 F.count_if(bus == AC_BUS).alias("num_ac_bus"),
                 F.min(hour).alias("first_travel_hour"),
                 F.max(hour).alias("last_travel_hour"))
            .select("user_id", "is_active_today", "num_travels", "amount_spent",
                    "num_internal_bus", "num_normal_bus", "num_ac_bus",
                    "first_travel_hour", "last_travel_hour", "snapshot_date"))


def word_count(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Occurrences of each token of a text column split at every single space.

    Case-sensitive with no other cleaning: doubled, leading or trailing
    spaces give empty tokens, which count.  NULL text gives no tokens.
    """
    tokens = F.explode(F.split(F.col(text_col), " ", -1)).alias("word")
    return (df.where(F.col(text_col).isNotNull()).select(tokens)
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def derived_id_table(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Each id plus one; NULL stays NULL, every input row kept."""
    return df.select((F.col(id_col) + F.lit(1)).cast("long").alias("id"))
