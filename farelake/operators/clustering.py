"""Stop locations per route by iterative, grid-bounded clustering of tap positions.

Raw tap coordinates scatter around the real stops.  Positions are first
reduced to distinct (route, latitude, longitude) points with tap counts, so
a busy stop costs one row per distinct point, not per tap.  Clustering is a
mean-shift iteration with a flat kernel of ``radius`` (degrees):

1. start with one centre per grid cell (cell side = ``radius``) at the
   weighted mean of the cell's points;
2. move every centre to the tap-weighted mean of all points within
   ``radius`` of it; those points lie in the centre's own or the eight
   neighbouring cells, found with an equi-join on cell keys, so a centre
   never looks beyond nine cells however many points a route has;
3. centres that land in the same cell merge.

After the rounds every point joins its nearest centre among the nine
cells (points with none nearby keep a centre of their own, so no point is
dropped).  Each round is checkpointed to cut the lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.marts import trips

NEIGHBOURS = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]


def stop_points(events: DataFrame) -> DataFrame:
    """Distinct trip positions per route with their tap counts."""
    t = trips(events).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return (t.groupBy(F.col("idrutaestacion").alias("route"), F.col("latitude").alias("lat"),
                      F.col("longitude").alias("lon"))
            .agg(F.count(F.lit(1)).alias("taps")))


def _cells(lat, lon, radius: float):
    return F.floor(lat / F.lit(radius)).cast("long"), F.floor(lon / F.lit(radius)).cast("long")


def _initial_centres(points: DataFrame) -> DataFrame:
    """One centre per occupied cell, at the tap-weighted mean of its points."""
    return (points.groupBy("route", F.col("px").alias("cx"), F.col("py").alias("cy"))
            .agg((F.sum(F.col("lat") * F.col("taps")) / F.sum("taps")).alias("clat"),
                 (F.sum(F.col("lon") * F.col("taps")) / F.sum("taps")).alias("clon"))
            .withColumn("cid", F.xxhash64("route", "cx", "cy")))


def _shift(points: DataFrame, centres: DataFrame, radius: float) -> DataFrame:
    """Move each centre to the weighted mean of the points within ``radius``; merge by cell."""
    reach = reduce(DataFrame.unionByName, [
        centres.select("route", "cid", "clat", "clon",
                       (F.col("cx") + dx).alias("px"), (F.col("cy") + dy).alias("py"))
        for dx, dy in NEIGHBOURS])
    near = (reach.join(points, ["route", "px", "py"])
            .where((F.col("lat") - F.col("clat")) ** 2 + (F.col("lon") - F.col("clon")) ** 2
                   <= F.lit(radius * radius)))
    moved = (near.groupBy("route", "cid")
             .agg((F.sum(F.col("lat") * F.col("taps")) / F.sum("taps")).alias("clat"),
                  (F.sum(F.col("lon") * F.col("taps")) / F.sum("taps")).alias("clon"),
                  F.sum("taps").alias("w")))
    cx, cy = _cells(F.col("clat"), F.col("clon"), radius)
    return (moved.withColumn("cx", cx).withColumn("cy", cy)
            .groupBy("route", "cx", "cy")
            .agg((F.sum(F.col("clat") * F.col("w")) / F.sum("w")).alias("clat"),
                 (F.sum(F.col("clon") * F.col("w")) / F.sum("w")).alias("clon"))
            .withColumn("cid", F.xxhash64("route", "cx", "cy")))


def _assign(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Nearest centre among the nine neighbouring cells; the point's own cell centre if none."""
    candidates = reduce(DataFrame.unionByName, [
        centres.select("route", (F.col("cx") + dx).alias("px"), (F.col("cy") + dy).alias("py"),
                       "cid", "clat", "clon")
        for dx, dy in NEIGHBOURS])
    joined = points.join(candidates, ["route", "px", "py"], "left")
    dist = (F.col("lat") - F.col("clat")) ** 2 + (F.col("lon") - F.col("clon")) ** 2
    w = Window.partitionBy("route", "lat", "lon").orderBy(F.col("d").asc_nulls_last(), "cid")
    best = (joined.withColumn("d", dist).withColumn("rn", F.row_number().over(w))
            .where(F.col("rn") == 1))
    own = F.xxhash64("route", "px", "py")
    return best.select("route", "lat", "lon", "taps", "px", "py",
                       F.coalesce(F.col("cid"), own).alias("cid"))


def cluster_points(events: DataFrame, radius: float = 0.002, rounds: int = 5) -> DataFrame:
    """Each distinct trip position (route, lat, lon, taps) with its cluster id ``cid``."""
    # Joins drop NULL keys, so the route without a code gets a name meanwhile.
    points = stop_points(events).withColumn("route", F.coalesce(F.concat(F.lit("="), "route"), F.lit("")))
    px, py = _cells(F.col("lat"), F.col("lon"), radius)
    points = points.withColumn("px", px).withColumn("py", py).checkpoint(eager=True)
    centres = _initial_centres(points).checkpoint(eager=True)
    for _ in range(rounds):
        centres = _shift(points, centres, radius).checkpoint(eager=True)
    named = F.when(F.col("route") != "", F.expr("substring(route, 2)"))
    return _assign(points, centres).withColumn("route", named)


def stop_location_clusters(events: DataFrame, radius: float = 0.002, rounds: int = 5) -> DataFrame:
    """Stop locations per route: centre, distinct positions and taps of each cluster.

    The centre is the tap-weighted mean of the cluster's positions.
    """
    assigned = cluster_points(events, radius, rounds)
    members = (assigned.groupBy("route", "cid")
               .agg((F.sum(F.col("lat") * F.col("taps")) / F.sum("taps")).alias("center_latitude"),
                    (F.sum(F.col("lon") * F.col("taps")) / F.sum("taps")).alias("center_longitude"),
                    F.count(F.lit(1)).alias("positions"),
                    F.sum("taps").cast("long").alias("taps")))
    return members.select(F.col("route").alias("idrutaestacion"), F.col("cid").alias("cluster_id"),
                          "center_latitude", "center_longitude", "positions", "taps")
