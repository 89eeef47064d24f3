"""Audits of the stored layers against each other, over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import audit as O
from farelake.plans import common as c
from farelake.sources.tables import read_table


def whole_log(spark: SparkSession, folder: str) -> DataFrame:
    """The archived and the current event log together."""
    return read_table(spark, folder, "tap_archive").unionByName(c.events(spark, folder))


def late_tap_mart_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that reached the log after their date's mart partition was written."""
    return O.late_tap_mart_drift(c.bus_mart(spark, folder), whole_log(spark, folder))


def trips_across_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per event date in every stored layer."""
    return O.trips_across_layers(c.landing(spark, folder), whole_log(spark, folder), c.bus_mart(spark, folder), c.card_history(spark, folder))


def card_history_rebuild_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stored card histories that the event log does not confirm."""
    return O.card_history_rebuild_check(c.card_history(spark, folder), whole_log(spark, folder), c.SEED_SNAPSHOT)


def transfer_wait_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """How long cards wait between two buses, per route pair."""
    return O.transfer_wait_distribution(c.events(spark, folder))


_LOG = "(SELECT * FROM tap_archive UNION ALL BY NAME SELECT * FROM tap_events)"

LATE_TAP_MART_DRIFT_SQL = f"""
WITH w AS (SELECT fecha_viaje, max(loaded_timestamp) AS written_at FROM bus_hour_trips GROUP BY 1),
t AS (SELECT fecha_evento, montoevento,
        CAST(try_strptime(regexp_extract(_source_file, 'landing/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/', 1), '%Y/%m/%d') AS DATE) AS d
      FROM {_LOG} WHERE tipoevento = 4)
SELECT fecha_viaje, written_at, count(fecha_evento) AS log_trips,
  count(*) FILTER (WHERE d >= CAST(written_at AS DATE)) AS late_trips,
  CAST(sum(montoevento) FILTER (WHERE d >= CAST(written_at AS DATE)) AS BIGINT) AS late_amount,
  max(d) FILTER (WHERE d >= CAST(written_at AS DATE)) AS last_delivery
FROM w LEFT JOIN t ON fecha_viaje = fecha_evento GROUP BY 1, 2
"""

TRIPS_ACROSS_LAYERS_SQL = f"""
WITH r AS (
  SELECT CAST(try_strptime(substr(fechahoraevento, 1, 10), '%Y/%m/%d') AS DATE) AS d, 1 AS raw, 0 AS log, 0 AS mart, NULL AS card
    FROM tap_landing WHERE tipoevento = '4'
  UNION ALL SELECT fecha_evento, 0, 1, 0, NULL FROM {_LOG} WHERE tipoevento = 4
  UNION ALL SELECT fecha_viaje, 0, 0, cantidad_viajes, NULL FROM bus_hour_trips
  UNION ALL SELECT CAST(snapshot_date - CAST(i - 1 AS INTEGER) AS DATE), 0, 0, 0, user_id
    FROM card_history, range(1, len(activity_array) + 1) s(i) WHERE activity_array[i] > 0 AND user_id IS NOT NULL)
SELECT d AS event_date, CAST(sum(raw) AS BIGINT) AS raw_trips, CAST(sum(log) AS BIGINT) AS log_trips,
  CAST(sum(mart) AS BIGINT) AS mart_trips, count(DISTINCT card) AS history_cards
FROM r WHERE d IS NOT NULL GROUP BY 1
"""

CARD_HISTORY_REBUILD_CHECK_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM card_history
             WHERE snapshot_date = DATE '2021-12-31' AND user_id IS NOT NULL)),
a AS (SELECT serialtarjeta AS u, fecha_evento AS d, 1 AS act, coalesce(sum(montoevento), 0) AS amount,
        count(*) FILTER (WHERE tipotransporte = 0) AS b0, count(*) FILTER (WHERE tipotransporte = 1) AS b1,
        count(*) FILTER (WHERE tipotransporte = 3) AS b3, coalesce(min(hour(fechahoraevento)), 0) AS h0,
        coalesce(max(hour(fechahoraevento)), 0) AS h1
      FROM {_LOG} WHERE tipoevento = 4 AND serialtarjeta IS NOT NULL
        AND fecha_evento BETWEEN DATE '2021-12-02' AND DATE '2021-12-31' GROUP BY 1, 2),
x AS (SELECT id, user_id AS u, CAST(DATE '2021-12-31' - CAST(i - 1 AS INTEGER) AS DATE) AS d,
        coalesce(activity_array[i], 0) AS act, coalesce(amount_spent_array[i], 0) AS amount,
        coalesce(internal_bus_array[i], 0) AS b0, coalesce(normal_bus_array[i], 0) AS b1, coalesce(ac_bus_array[i], 0) AS b3,
        coalesce(first_travel_array[i], 0) AS h0, coalesce(last_travel_array[i], 0) AS h1
      FROM s, range(1, 31) r(i)),
j AS (SELECT x.id, x.u, x.d, x.amount AS kept, coalesce(a.amount, 0) AS logged,
        (x.act, x.amount, x.b0, x.b1, x.b3, x.h0, x.h1) <> (coalesce(a.act, 0), coalesce(a.amount, 0), coalesce(a.b0, 0),
          coalesce(a.b1, 0), coalesce(a.b3, 0), coalesce(a.h0, 0), coalesce(a.h1, 0)) AS bad
      FROM x LEFT JOIN a ON x.u = a.u AND x.d = a.d
      UNION ALL SELECT NULL, u, d, 0, amount, true FROM a WHERE u NOT IN (SELECT user_id FROM s))
SELECT u AS user_id, id IS NOT NULL AS stored, count(*) FILTER (WHERE bad) AS differing_days,
  min(d) FILTER (WHERE bad) AS first_differing_date, CAST(sum(kept) AS BIGINT) AS stored_spend, CAST(sum(logged) AS BIGINT) AS log_spend
FROM j GROUP BY id, u HAVING count(*) FILTER (WHERE bad) > 0
"""

TRANSFER_WAIT_DISTRIBUTION_SQL = """
WITH t AS (
  SELECT idrutaestacion AS from_route, lead(idrutaestacion) OVER w AS to_route, idsam, lead(idsam) OVER w AS bus,
    (epoch_us(lead(fechahoraevento) OVER w) - epoch_us(fechahoraevento)) / 60000000.0 AS m
  FROM tap_events WHERE tipoevento = 4 AND serialtarjeta IS NOT NULL AND fechahoraevento IS NOT NULL AND idsam IS NOT NULL
  WINDOW w AS (PARTITION BY serialtarjeta ORDER BY fechahoraevento, idsam, idrutaestacion NULLS FIRST)),
r AS (SELECT *, row_number() OVER (PARTITION BY from_route, to_route ORDER BY m) AS k,
        count(*) OVER (PARTITION BY from_route, to_route) AS n FROM t WHERE bus <> idsam)
SELECT from_route, to_route, count(*) AS waits,
  min(m) FILTER (WHERE 100 * k >= 25 * n) AS p25_minutes, min(m) FILTER (WHERE 100 * k >= 50 * n) AS median_minutes,
  min(m) FILTER (WHERE 100 * k >= 75 * n) AS p75_minutes, min(m) FILTER (WHERE 100 * k >= 90 * n) AS p90_minutes,
  count(*) FILTER (WHERE m <= 30) AS within_30, count(*) FILTER (WHERE m <= 60) AS within_60,
  count(*) FILTER (WHERE m <= 90) AS within_90, count(*) FILTER (WHERE m <= 120) AS within_120
FROM r GROUP BY 1, 2
"""
