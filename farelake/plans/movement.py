"""Reports on how passengers and buses move, bound to a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import moves, runs, stops, top_ups
from farelake.plans import common as c
from farelake.sources.tables import read_table


def whole_log(spark: SparkSession, folder: str) -> DataFrame:
    """The December archive and the log that follows it."""
    return read_table(spark, folder, "tap_archive").unionByName(c.events(spark, folder))


def route_od_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per route between boarding stops and estimated alighting stops."""
    return stops.route_od_matrix(c.events(spark, folder))


def bus_bunching(spark: SparkSession, folder: str) -> DataFrame:
    """Buses of one route that serve the same stop within five minutes."""
    return runs.bus_bunching(c.events(spark, folder))


def trip_last_top_up(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip with the top-up that paid for it."""
    return top_ups.trip_last_top_up(whole_log(spark, folder))


def cloned_card_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Cards tapped at two places too far apart for the time between."""
    return moves.cloned_card_suspects(whole_log(spark, folder))


ROUTE_OD_MATRIX_SQL = """
WITH t AS (
  SELECT DISTINCT serialtarjeta, fecha_evento, fechahoraevento, idrutaestacion, latitude, longitude FROM tap_events
  WHERE tipoevento = 4 AND serialtarjeta IS NOT NULL AND fecha_evento IS NOT NULL AND fechahoraevento IS NOT NULL
    AND idrutaestacion IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
legs AS (
  SELECT idrutaestacion, latitude, longitude,
         COALESCE(LEAD(latitude) OVER w, FIRST_VALUE(latitude) OVER w) AS lat,
         COALESCE(LEAD(longitude) OVER w, FIRST_VALUE(longitude) OVER w) AS lon
  FROM t WINDOW w AS (PARTITION BY serialtarjeta, fecha_evento ORDER BY fechahoraevento, idrutaestacion, latitude, longitude)),
stops AS (SELECT DISTINCT idrutaestacion, latitude, longitude FROM t),
nearest AS (
  SELECT l.idrutaestacion, l.lat, l.lon, s.latitude, s.longitude,
         ROW_NUMBER() OVER (PARTITION BY l.idrutaestacion, l.lat, l.lon ORDER BY
           ROUND(2 * 6371.0088 * ASIN(SQRT(LEAST(1, POW(SIN(RADIANS(l.lat - s.latitude) / 2), 2)
             + COS(RADIANS(l.lat)) * COS(RADIANS(s.latitude)) * POW(SIN(RADIANS(l.lon - s.longitude) / 2), 2)))), 9),
           s.latitude, s.longitude) AS place
  FROM (SELECT DISTINCT idrutaestacion, lat, lon FROM legs) l JOIN stops s USING (idrutaestacion))
SELECT l.idrutaestacion, l.latitude AS from_latitude, l.longitude AS from_longitude,
       n.latitude AS to_latitude, n.longitude AS to_longitude, COUNT(*) AS trips
FROM legs l JOIN nearest n ON n.place = 1 AND n.idrutaestacion = l.idrutaestacion AND n.lat = l.lat AND n.lon = l.lon
WHERE n.latitude <> l.latitude OR n.longitude <> l.longitude
GROUP BY 1, 2, 3, 4, 5
"""

BUS_BUNCHING_SQL = """
WITH t AS (
  SELECT *, CASE WHEN fechahoraevento > LAG(fechahoraevento) OVER w + INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS new
  FROM tap_events
  WHERE tipoevento = 4 AND idsam IS NOT NULL AND idrutaestacion IS NOT NULL AND latitude IS NOT NULL
    AND longitude IS NOT NULL AND fechahoraevento IS NOT NULL
  WINDOW w AS (PARTITION BY idsam, idrutaestacion, latitude, longitude ORDER BY fechahoraevento)),
numbered AS (
  SELECT *, SUM(new) OVER (PARTITION BY idsam, idrutaestacion, latitude, longitude ORDER BY fechahoraevento) AS run FROM t),
v AS (
  SELECT idsam, idrutaestacion, latitude, longitude, run, MIN(fechahoraevento) AS s, MAX(fechahoraevento) AS e, COUNT(*) AS n
  FROM numbered GROUP BY 1, 2, 3, 4, 5)
SELECT a.idrutaestacion, a.latitude, a.longitude, a.idsam AS first_bus, a.s AS first_start, b.idsam AS second_bus,
       b.s AS second_start, a.n AS first_trips, b.n AS second_trips
FROM v a JOIN v b USING (idrutaestacion, latitude, longitude)
WHERE a.idsam <> b.idsam AND b.s <= a.e + INTERVAL 5 MINUTE AND (a.s < b.s OR (a.s = b.s AND a.idsam < b.idsam))
"""

TRIP_LAST_TOP_UP_SQL = """
WITH log AS (SELECT * FROM tap_archive UNION ALL BY NAME SELECT * FROM tap_events),
ups AS (
  SELECT serialtarjeta, fechahoraevento, MAX(montoevento) AS montoevento FROM log
  WHERE tipoevento = 10 AND serialtarjeta IS NOT NULL AND fechahoraevento IS NOT NULL GROUP BY 1, 2)
SELECT t.serialtarjeta, t.fechahoraevento, t.idsam, t.montoevento, u.fechahoraevento AS top_up_at, u.montoevento AS top_up_amount
FROM (SELECT * FROM log WHERE tipoevento = 4 AND serialtarjeta IS NOT NULL AND fechahoraevento IS NOT NULL) t
ASOF LEFT JOIN ups u ON t.serialtarjeta = u.serialtarjeta AND t.fechahoraevento >= u.fechahoraevento
"""

CLONED_CARD_SUSPECTS_SQL = """
WITH t AS (
  SELECT DISTINCT serialtarjeta, fechahoraevento, latitude, longitude FROM (SELECT * FROM tap_archive UNION ALL BY NAME SELECT * FROM tap_events)
  WHERE serialtarjeta IS NOT NULL AND fechahoraevento IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
next AS (
  SELECT *, LEAD(fechahoraevento) OVER w AS ended, LEAD(latitude) OVER w AS lat, LEAD(longitude) OVER w AS lon
  FROM t WINDOW w AS (PARTITION BY serialtarjeta ORDER BY fechahoraevento, latitude, longitude)),
moves AS (
  SELECT serialtarjeta, ended, (epoch_us(ended) - epoch_us(fechahoraevento)) / 3600000000 AS hours,
         2 * 6371.0088 * ASIN(SQRT(LEAST(1, POW(SIN(RADIANS(lat - latitude) / 2), 2)
           + COS(RADIANS(lat)) * COS(RADIANS(latitude)) * POW(SIN(RADIANS(lon - longitude) / 2), 2)))) AS km
  FROM next WHERE ended IS NOT NULL)
SELECT serialtarjeta, COUNT(*) AS moves, COUNT(*) FILTER (km > 1 + 100 * hours) AS impossible_moves,
       MIN(ended) FILTER (km > 1 + 100 * hours) AS first_at, MAX(km) FILTER (km > 1 + 100 * hours) AS longest_km
FROM moves GROUP BY 1 HAVING impossible_moves > 0
"""
