"""Streaming queries bound to a table folder: the stored tables are read as streams.

Each run uses a fresh checkpoint and output folder in the shared work area
and processes everything available, then returns the maintained result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.plans import common as c
from farelake.plans import ingest as G
from farelake.schemas import EVENT_SCHEMA, LANDING_SCHEMA
from farelake.session import work_location
from farelake.streaming import jobs as J


def stream_ingest_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the streaming ingest adds to the stored event log."""
    base = work_location(spark, "stream-ingest")
    landing = J.table_stream(spark, folder, "tap_landing", LANDING_SCHEMA)
    J.stream_ingest_landing(spark, landing, f"{base}/log", f"{base}/checkpoint", c.events(spark, folder))
    return G.read_log(spark, f"{base}/log")


def stream_validate_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed raw values flagged as landing files stream in."""
    base = work_location(spark, "stream-validate")
    landing = J.table_stream(spark, folder, "tap_landing", LANDING_SCHEMA)
    J.stream_validate_landing(spark, landing, f"{base}/out", f"{base}/checkpoint")
    return J.read_validation(spark, f"{base}/out")


def stream_trips_per_bus_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly bus aggregates over every trip of the streamed event log."""
    base = work_location(spark, "stream-bus-hour")
    events = J.table_stream(spark, folder, "tap_events", EVENT_SCHEMA)
    J.stream_trips_per_bus_hour(spark, events, f"{base}/totals", f"{base}/checkpoint")
    return J.bus_hour_report(spark, f"{base}/totals")


def stream_daily_active_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct travelling cards and trips per day over the streamed event log."""
    base = work_location(spark, "stream-daily-cards")
    events = J.table_stream(spark, folder, "tap_events", EVENT_SCHEMA)
    J.stream_daily_active_cards(spark, events, f"{base}/totals", f"{base}/checkpoint")
    return J.daily_active_report(spark, f"{base}/totals")


STREAM_TRIPS_PER_BUS_HOUR_SQL = """
SELECT idsam AS id_transporte, idrutaestacion AS id_ruta, tipotransporte AS tipo_transporte,
       latitude, longitude, date_trunc('hour', fechahoraevento) AS hora_viaje, fecha_evento AS fecha_viaje,
       CAST(SUM(montoevento) AS DOUBLE) AS total_recaudado, COUNT(DISTINCT serialtarjeta) AS cantidad_tarjetas,
       COUNT(*) AS cantidad_viajes
FROM tap_events WHERE tipoevento = 4 GROUP BY 1, 2, 3, 4, 5, 6, 7
"""

STREAM_DAILY_ACTIVE_CARDS_SQL = """
SELECT fecha_evento, COUNT(DISTINCT serialtarjeta) AS cards, COUNT(*) AS trips
FROM tap_events WHERE tipoevento = 4 AND fecha_evento IS NOT NULL GROUP BY fecha_evento
"""
