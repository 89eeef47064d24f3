"""Where passengers get off: nearest stops and origin-destination counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.geo import cell, chord, distance_km
from farelake.operators.marts import trips
from farelake.session import written

# Edge of the first search cells on a sphere of radius 1, about 800 m, and how much wider each next search is.
FIRST_CELL = 2.0 ** -13
WIDER = 8
PLACE = ["latitude", "longitude"]


def nearest_stops(points: DataFrame, stops: DataFrame, group: str) -> DataFrame:
    """The stop nearest to each point among the stops of its own group.

    Both tables hold ``group``, ``latitude`` and ``longitude``, without NULLs. Returns
    the distinct points with ``stop_latitude`` and ``stop_longitude``. Of stops equally
    near (to a micrometre), the one with the lower latitude wins, then the one
    with the lower longitude. Points whose group has no stop are left out.

    Points meet only stops in their own and the adjoining cells. A stop found
    nearer than a cell is wide is surely the nearest. The other points search
    on among cells eight times as wide; the widest hold the whole sphere. A
    busy group is thus spread over as many tasks as it has cells.
    """
    stops, left = stops.select(group, *PLACE).distinct(), points.select(group, *PLACE).distinct()
    place = [F.col(c) for c in PLACE]
    found, size = [], FIRST_CELL
    while True:
        everywhere = size >= 2
        around = F.array(*(F.struct(*(F.lit(d).alias(a) for a, d in zip("xyz", (x, y, z), strict=True)))
                           for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)))
        own = left.withColumn("_by", F.explode(around)).select(
            group, *PLACE, *((c + F.col(f"_by.{a}")).alias(f"_{a}") for a, c in zip("xyz", cell(*place, size), strict=True)))
        theirs = stops.select(group, *(F.col(c).alias(f"stop_{c}") for c in PLACE),
                              *(c.alias(f"_{a}") for a, c in zip("xyz", cell(*place, size), strict=True)))
        pair = [*place, F.col("stop_latitude"), F.col("stop_longitude")]
        best = F.min(F.struct(F.round(distance_km(*pair), 9).alias("km"), F.col("stop_latitude"), F.col("stop_longitude"), chord(*pair).alias("chord")))
        near = (own.join(theirs, [group, "_x", "_y", "_z"]).groupBy(group, *PLACE).agg(best.alias("best"))
                .where(F.lit(everywhere) | (F.col("best.chord") < size * (1 - 1e-9)))
                .select(group, *PLACE, "best.stop_latitude", "best.stop_longitude"))
        found.append(written(near, "nearest-stops"))
        left = left.join(found[-1], [group, *PLACE], "left_anti")
        if everywhere or left.isEmpty():
            return reduce(DataFrame.unionByName, found)
        size *= WIDER


def _named(latitude: Column, longitude: Column) -> Column:
    return F.struct(latitude.alias("latitude"), longitude.alias("longitude"))


def route_od_matrix(events: DataFrame) -> DataFrame:
    """Trips per route between the stops where passengers board and where they likely get off.

    Passengers are taken to leave a bus at the stop of its route nearest to
    their next boarding of the day; the last trip leads back to the first
    boarding. Repeated taps count once. Trips that would end where they began
    are left out.
    """
    key = ["serialtarjeta", "fecha_evento", "fechahoraevento", "idrutaestacion", *PLACE]
    taken = trips(events).select(*key).dropna().distinct()
    day = Window.partitionBy("serialtarjeta", "fecha_evento").orderBy("fechahoraevento", "idrutaestacion", *PLACE)
    here = _named(F.col("latitude"), F.col("longitude"))
    next_ = F.coalesce(F.lead(here).over(day), F.first(here).over(day))
    flows = (taken.select("idrutaestacion", F.col("latitude").alias("from_latitude"), F.col("longitude").alias("from_longitude"), next_.alias("next"))
             .groupBy("idrutaestacion", "from_latitude", "from_longitude", "next.latitude", "next.longitude").agg(F.count("*").alias("trips")))
    flows = written(flows, "passenger-flows")
    stops = flows.select("idrutaestacion", F.col("from_latitude").alias("latitude"), F.col("from_longitude").alias("longitude"))
    to = nearest_stops(flows, stops, "idrutaestacion")
    return (flows.join(to, ["idrutaestacion", *PLACE])
            .where("from_latitude <> stop_latitude or from_longitude <> stop_longitude")
            .groupBy("idrutaestacion", "from_latitude", "from_longitude", F.col("stop_latitude").alias("to_latitude"), F.col("stop_longitude").alias("to_longitude"))
            .agg(F.sum("trips").alias("trips")))
