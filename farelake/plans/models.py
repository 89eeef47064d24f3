"""Predictive reports bound to a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators import clustering as K
from farelake.operators import models as Mo
from farelake.plans import common as c
from farelake.plans import user_marts as U
from farelake.session import work_location

# Snapshots up to this date have a known 7-day outcome inside January 2022.
CHURN_TRAIN_UNTIL = "2022-01-24"


def january_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every January 2022 cumulative snapshot, built from the stored seed and the log."""
    daily = work_location(spark, "model-daily")
    cum = work_location(spark, "model-cumulative")
    U.write_daily(spark, c.events(spark, folder), daily, c.MONTH_START, c.MONTH_END)
    U.seed_cumulative(spark, c.card_history(spark, folder), cum)
    U.advance_cumulative(spark, daily, cum, c.MONTH_START, c.MONTH_END)
    return U.snapshot(spark, cum, c.SEED_SNAPSHOT, c.MONTH_END)


def card_churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Risk that each card takes no trip in the 7 days after 2022-01-31."""
    history = january_history(spark, folder)
    model = Mo.fit_churn_model(history, CHURN_TRAIN_UNTIL)
    return Mo.score_churn(model, history, c.MONTH_END)


def route_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly trips per route for the week after the log's last January day."""
    return Mo.forecast_route_demand(c.events(spark, folder), c.MONTH_END)


def stop_location_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Stop locations per route from clustered tap positions."""
    return K.stop_location_clusters(c.events(spark, folder))


BACKTEST_HISTORY_END = "2022-01-24"


def route_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast 2022-01-25 to 2022-01-31 from the three weeks before and score it per route."""
    return Mo.forecast_backtest(c.events(spark, folder), BACKTEST_HISTORY_END)


ROUTE_FORECAST_BACKTEST_SQL = """
WITH h AS (
  SELECT idrutaestacion, fecha_evento AS day, hour(fechahoraevento) AS hour, COUNT(*) AS trips
  FROM tap_events WHERE tipoevento = 4 AND fechahoraevento IS NOT NULL GROUP BY 1, 2, 3),
past AS (SELECT * FROM h WHERE day BETWEEN DATE '2022-01-04' AND DATE '2022-01-24'),
profile AS (SELECT idrutaestacion, dayofweek(day) AS dow, hour, SUM(trips) / 3.0 AS fc
            FROM past GROUP BY 1, 2, 3),
routes AS (SELECT DISTINCT idrutaestacion FROM past),
grid AS (SELECT r.idrutaestacion, CAST(DATE '2022-01-25' + CAST(k // 24 AS INTEGER) AS DATE) AS day,
                CAST(k % 24 AS INTEGER) AS hour
         FROM routes r, range(0, 168) t(k)),
scored AS (
  SELECT g.idrutaestacion, COALESCE(p.fc, 0.0) AS fc, CAST(COALESCE(a.trips, 0) AS DOUBLE) AS ac
  FROM grid g
  LEFT JOIN profile p ON g.idrutaestacion IS NOT DISTINCT FROM p.idrutaestacion
       AND dayofweek(g.day) = p.dow AND g.hour = p.hour
  LEFT JOIN h a ON g.idrutaestacion IS NOT DISTINCT FROM a.idrutaestacion AND g.day = a.day AND g.hour = a.hour)
SELECT idrutaestacion, SUM(fc) AS forecast_trips, SUM(ac) AS actual_trips,
       AVG(abs(fc - ac)) AS mean_abs_error_per_hour
FROM scored GROUP BY idrutaestacion
"""
