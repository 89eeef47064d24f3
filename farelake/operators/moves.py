"""Moves of cards from tap to tap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.geo import distance_km
from farelake.functions.time import floor_to_hour, hours_between

# No passenger gets farther than this between two taps: the first for inexact positions, the second for travel.
SLACK_KM = 1
FASTEST_KM_PER_HOUR = 100


def card_moves(events: DataFrame) -> DataFrame:
    """Each card's way from one tap to its next: card, ``from`` and ``to``, both with time and position.

    Taps of all event types count, repeated ones once; those without card,
    time or a valid position are left out. Taps at one instant follow each
    other by position.

    A card's taps are put in order hour by hour, so a very busy card is spread
    over many tasks. Where an hour ends, the next one is found from one row per
    card and hour.
    """
    taps = (events.where(F.col("serialtarjeta").isNotNull() & F.col("fechahoraevento").isNotNull()
                         & F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
            .select("serialtarjeta", "fechahoraevento", "latitude", "longitude").distinct()
            .select("serialtarjeta", floor_to_hour("fechahoraevento").alias("_hour"), F.struct("fechahoraevento", "latitude", "longitude").alias("from")))
    by_hour = Window.partitionBy("serialtarjeta").orderBy("_hour")
    hours = (taps.groupBy("serialtarjeta", "_hour").agg(F.min("from").alias("_first"))
             .select("serialtarjeta", "_hour", F.lead("_first").over(by_hour).alias("_later")))
    in_hour = Window.partitionBy("serialtarjeta", "_hour").orderBy("from")
    return (taps.withColumn("_next", F.lead("from").over(in_hour)).join(hours, ["serialtarjeta", "_hour"])
            .select("serialtarjeta", "from", F.coalesce("_next", "_later").alias("to")).where(F.col("to").isNotNull()))


def cloned_card_suspects(events: DataFrame) -> DataFrame:
    """Cards that were tapped at two places too far apart for the time between.

    Such a card was copied, or its readers report wrong positions or times.
    One row per card with at least one impossible move.
    """
    km = distance_km(F.col("from.latitude"), F.col("from.longitude"), F.col("to.latitude"), F.col("to.longitude"))
    reach = SLACK_KM + FASTEST_KM_PER_HOUR * hours_between(F.col("from.fechahoraevento"), F.col("to.fechahoraevento"))
    moves = card_moves(events).select("serialtarjeta", F.col("to.fechahoraevento").alias("at"), km.alias("km"), (km > reach).alias("impossible"))
    return (moves.groupBy("serialtarjeta")
            .agg(F.count("*").alias("moves"), F.count_if("impossible").alias("impossible_moves"),
                 F.min(F.when(F.col("impossible"), F.col("at"))).alias("first_at"), F.max(F.when(F.col("impossible"), F.col("km"))).alias("longest_km"))
            .where("impossible_moves > 0"))
