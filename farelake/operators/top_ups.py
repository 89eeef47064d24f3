"""The top-up that paid for each trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.time import floor_to_hour
from farelake.schemas import TOP_UP_EVENT, TRIP_EVENT


def trip_last_top_up(events: DataFrame) -> DataFrame:
    """Every trip with the same card's latest top-up up to then.

    Trips and top-ups meet per card and hour, so a very busy card is spread
    over many tasks. What an hour inherits comes from one row per card and
    hour: the latest top-up of all hours before.
    """
    rows = (events.where(F.col("serialtarjeta").isNotNull() & F.col("fechahoraevento").isNotNull() & F.col("tipoevento").isin(TRIP_EVENT, TOP_UP_EVENT))
            .select("serialtarjeta", "fechahoraevento", "idsam", "montoevento", (F.col("tipoevento") == TRIP_EVENT).alias("_trip"),
                    floor_to_hour("fechahoraevento").alias("_hour")))
    # Of top-ups at one instant the greatest amount counts; NULL is the least.
    top_up = F.when(~F.col("_trip"), F.struct("fechahoraevento", "montoevento"))
    earlier = Window.partitionBy("serialtarjeta").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    inherited = (rows.groupBy("serialtarjeta", "_hour").agg(F.max(top_up).alias("_latest"), F.max("_trip").alias("_trips"))
                 .withColumn("_before", F.max("_latest").over(earlier)).where("_trips")
                 .select("serialtarjeta", "_hour", "_before"))
    so_far = (Window.partitionBy("serialtarjeta", "_hour").orderBy("fechahoraevento", "_trip")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = F.coalesce(F.col("_own"), F.col("_before"))
    return (rows.withColumn("_own", F.max(top_up).over(so_far)).where("_trip")
            .join(inherited, ["serialtarjeta", "_hour"])
            .select("serialtarjeta", "fechahoraevento", "idsam", "montoevento",
                    found["fechahoraevento"].alias("top_up_at"), found["montoevento"].alias("top_up_amount")))
