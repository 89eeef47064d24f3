"""Reports over the event log, landing files and bus mart, bound to a table folder.

Each ``*_SQL`` constant states the same result in plain SQL over the tables
as named views; the test suite runs it in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import analytics as A
from farelake.operators import conform as C
from farelake.operators import marts as M
from farelake.plans import common as c
from farelake.sources import tables as S

TRIP = "tipoevento = 4"
JANUARY = "fecha_evento BETWEEN DATE '2022-01-01' AND DATE '2022-01-31'"


def trips_per_bus_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly bus mart rows for January 2022, stamped with the fixed load time."""
    return M.trips_per_bus_hour(c.events(spark, folder), c.MONTH_START, c.MONTH_END, c.LOADED_AT)


TRIPS_PER_BUS_HOUR_SQL = f"""
SELECT idsam AS id_transporte, idrutaestacion AS id_ruta, tipotransporte AS tipo_transporte,
       latitude, longitude, date_trunc('hour', fechahoraevento) AS hora_viaje,
       fecha_evento AS fecha_viaje, CAST(SUM(montoevento) AS DOUBLE) AS total_recaudado,
       COUNT(DISTINCT serialtarjeta) AS cantidad_tarjetas, COUNT(*) AS cantidad_viajes,
       TIMESTAMP '2022-03-01 00:00:00' AS loaded_timestamp
FROM tap_events WHERE {TRIP} AND {JANUARY}
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""


def daily_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Daily card activity for every date of January 2022."""
    return M.daily_user_activity(c.events(spark, folder), c.MONTH_START, c.MONTH_END)


DAILY_USER_ACTIVITY_SQL = f"""
SELECT serialtarjeta AS user_id,
       CAST(CASE WHEN COUNT(serialtarjeta) > 0 THEN 1 ELSE 0 END AS INTEGER) AS is_active_today,
       COUNT(*) AS num_travels, CAST(SUM(montoevento) AS BIGINT) AS amount_spent,
       COUNT(*) FILTER (WHERE tipotransporte = 0) AS num_internal_bus,
       COUNT(*) FILTER (WHERE tipotransporte = 1) AS num_normal_bus,
       COUNT(*) FILTER (WHERE tipotransporte = 3) AS num_ac_bus,
       CAST(MIN(hour(fechahoraevento)) AS BIGINT) AS first_travel_hour,
       CAST(MAX(hour(fechahoraevento)) AS BIGINT) AS last_travel_hour,
       fecha_evento AS snapshot_date
FROM tap_events WHERE {TRIP} AND {JANUARY}
GROUP BY serialtarjeta, fecha_evento
"""


def conform_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing row typed into the event log schema, minus rejected files."""
    return C.conform_events(c.landing(spark, folder))


def validate_landing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed raw values by file, column and value."""
    return C.validate_landing_rows(c.landing(spark, folder))


def list_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files holding rows, with their row counts."""
    return S.list_source_files(c.landing(spark, folder))


LIST_SOURCE_FILES_SQL = "SELECT file_path, COUNT(*) AS rows FROM tap_landing GROUP BY file_path"


def scan_one_file(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of one landing file: the first path in sort order, chosen as the example."""
    raw = c.landing(spark, folder)
    first = raw.agg({"file_path": "min"}).first()[0]
    return S.scan_one_file(raw, first)


SCAN_ONE_FILE_SQL = """
SELECT * FROM tap_landing WHERE file_path = (SELECT MIN(file_path) FROM tap_landing)
"""


def scan_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Event log rows dated 2022-01-10 to 2022-01-12."""
    return S.scan_partitions(c.events(spark, folder), "fecha_evento", "2022-01-10", "2022-01-12")


SCAN_PARTITIONS_SQL = """
SELECT * FROM tap_events WHERE fecha_evento BETWEEN DATE '2022-01-10' AND DATE '2022-01-12'
"""


def card_monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, spend and travel days per card and calendar month."""
    return A.card_monthly_spend(c.events(spark, folder))


CARD_MONTHLY_SPEND_SQL = f"""
SELECT serialtarjeta, CAST(date_trunc('month', fecha_evento) AS DATE) AS month,
       COUNT(*) AS trips, CAST(SUM(montoevento) AS BIGINT) AS spend,
       COUNT(DISTINCT fecha_evento) AS travel_days
FROM tap_events WHERE {TRIP} AND serialtarjeta IS NOT NULL AND fecha_evento IS NOT NULL
GROUP BY 1, 2
"""


def new_cards_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Cards with their first trip on each day, and the running count."""
    return A.new_cards_per_day(c.events(spark, folder))


NEW_CARDS_PER_DAY_SQL = f"""
WITH firsts AS (
  SELECT serialtarjeta, MIN(fecha_evento) AS d FROM tap_events
  WHERE {TRIP} AND serialtarjeta IS NOT NULL AND fecha_evento IS NOT NULL GROUP BY 1),
per_day AS (SELECT d AS fecha_evento, COUNT(*) AS new_cards FROM firsts GROUP BY 1)
SELECT a.fecha_evento, a.new_cards,
       CAST((SELECT SUM(b.new_cards) FROM per_day b WHERE b.fecha_evento <= a.fecha_evento) AS BIGINT)
         AS cumulative_cards
FROM per_day a
"""


def null_card_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, trips without a card serial, their amount and share."""
    return A.null_card_trips(c.events(spark, folder))


NULL_CARD_TRIPS_SQL = f"""
SELECT fecha_evento, COUNT(*) FILTER (WHERE serialtarjeta IS NULL) AS trips,
       CAST(SUM(montoevento) FILTER (WHERE serialtarjeta IS NULL) AS BIGINT) AS amount,
       (COUNT(*) FILTER (WHERE serialtarjeta IS NULL)) / COUNT(*) AS share
FROM tap_events WHERE {TRIP}
GROUP BY fecha_evento HAVING COUNT(*) FILTER (WHERE serialtarjeta IS NULL) > 0
"""


def bus_type_share_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each route's trips by bus type."""
    return A.bus_type_share_by_route(c.events(spark, folder))


BUS_TYPE_SHARE_BY_ROUTE_SQL = f"""
SELECT idrutaestacion, COUNT(*) AS trips,
  COUNT(*) FILTER (WHERE tipotransporte = 0) / COUNT(*) AS internal_share,
  COUNT(*) FILTER (WHERE tipotransporte = 1) / COUNT(*) AS normal_share,
  COUNT(*) FILTER (WHERE tipotransporte = 3) / COUNT(*) AS ac_share,
  (COUNT(*) - COUNT(*) FILTER (WHERE tipotransporte = 0) - COUNT(*) FILTER (WHERE tipotransporte = 1)
     - COUNT(*) FILTER (WHERE tipotransporte = 3)) / COUNT(*) AS other_share
FROM tap_events WHERE {TRIP} GROUP BY idrutaestacion
"""


def daily_route_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and distinct cards per route and day."""
    return A.daily_route_revenue(c.events(spark, folder))


DAILY_ROUTE_REVENUE_SQL = f"""
SELECT fecha_evento, idrutaestacion, COUNT(*) AS trips, CAST(SUM(montoevento) AS BIGINT) AS revenue,
       COUNT(DISTINCT serialtarjeta) AS cards
FROM tap_events WHERE {TRIP} GROUP BY 1, 2
"""


def hourly_ridership_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per route and hour of day with the days that hour saw trips."""
    return A.hourly_ridership_profile(c.events(spark, folder))


HOURLY_RIDERSHIP_PROFILE_SQL = f"""
SELECT idrutaestacion, CAST(hour(fechahoraevento) AS INTEGER) AS hour_of_day, COUNT(*) AS trips,
       COUNT(DISTINCT fecha_evento) AS active_days,
       COUNT(*) / COUNT(DISTINCT fecha_evento) AS avg_trips_per_active_day
FROM tap_events WHERE {TRIP} AND fechahoraevento IS NOT NULL GROUP BY 1, 2
"""


def top_buses_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten buses with the most trip revenue each day."""
    return A.top_buses_by_revenue(c.events(spark, folder))


TOP_BUSES_BY_REVENUE_SQL = f"""
WITH b AS (
  SELECT fecha_evento, idsam, CAST(COALESCE(SUM(montoevento), 0) AS BIGINT) AS revenue,
         COUNT(*) AS trips
  FROM tap_events WHERE {TRIP} AND fecha_evento IS NOT NULL AND idsam IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY fecha_evento ORDER BY revenue DESC, idsam ASC)
              AS INTEGER) AS rank FROM b)
SELECT fecha_evento, rank, idsam, revenue, trips FROM r WHERE rank <= 10
"""


def active_card_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily, weekly and monthly active cards for each day of January 2022."""
    return A.active_card_counts(c.events(spark, folder), c.MONTH_START, c.MONTH_END)


ACTIVE_CARD_COUNTS_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS snapshot_date
              FROM range(DATE '2022-01-01', DATE '2022-02-01', INTERVAL 1 DAY) t(d)),
ct AS (SELECT DISTINCT serialtarjeta, fecha_evento FROM tap_events
       WHERE {TRIP} AND serialtarjeta IS NOT NULL)
SELECT snapshot_date,
  (SELECT COUNT(DISTINCT serialtarjeta) FROM ct WHERE fecha_evento = snapshot_date) AS daily_active,
  (SELECT COUNT(DISTINCT serialtarjeta) FROM ct
     WHERE fecha_evento BETWEEN snapshot_date - 6 AND snapshot_date) AS weekly_active,
  (SELECT COUNT(DISTINCT serialtarjeta) FROM ct
     WHERE fecha_evento BETWEEN snapshot_date - 29 AND snapshot_date) AS monthly_active
FROM days
"""


def card_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Active cards per first-trip week and weeks since."""
    return A.card_retention_cohorts(c.events(spark, folder))


CARD_RETENTION_COHORTS_SQL = f"""
WITH w AS (SELECT DISTINCT serialtarjeta, CAST(date_trunc('week', fecha_evento) AS DATE) AS week
           FROM tap_events WHERE {TRIP} AND serialtarjeta IS NOT NULL AND fecha_evento IS NOT NULL),
f AS (SELECT serialtarjeta, MIN(week) AS cohort_week FROM w GROUP BY 1)
SELECT f.cohort_week, CAST((w.week - f.cohort_week) / 7 AS INTEGER) AS weeks_since,
       COUNT(*) AS cards
FROM w JOIN f USING (serialtarjeta) GROUP BY 1, 2
"""


def product_revenue_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, revenue and trip share per fare product and bus type."""
    return A.product_revenue_mix(c.events(spark, folder))


PRODUCT_REVENUE_MIX_SQL = f"""
SELECT producto, tipotransporte, COUNT(*) AS trips, CAST(SUM(montoevento) AS BIGINT) AS revenue,
       COUNT(*) / (SELECT COUNT(*) FROM tap_events WHERE {TRIP}) AS trip_share
FROM tap_events WHERE {TRIP} GROUP BY 1, 2
"""


def stop_boardings(spark: SparkSession, folder: str) -> DataFrame:
    """Boardings, cards and buses per route and stop position."""
    return A.stop_boardings(c.events(spark, folder))


STOP_BOARDINGS_SQL = f"""
SELECT idrutaestacion, latitude, longitude, COUNT(*) AS boardings,
       COUNT(DISTINCT serialtarjeta) AS cards, COUNT(DISTINCT idsam) AS buses
FROM tap_events WHERE {TRIP} AND latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2, 3
"""


def peak_hour_per_route(spark: SparkSession, folder: str) -> DataFrame:
    """Each route's busiest hour of day."""
    return A.peak_hour_per_route(c.events(spark, folder))


PEAK_HOUR_PER_ROUTE_SQL = f"""
WITH h AS (SELECT idrutaestacion, CAST(hour(fechahoraevento) AS INTEGER) AS peak_hour, COUNT(*) AS trips
           FROM tap_events WHERE {TRIP} AND fechahoraevento IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY idrutaestacion ORDER BY trips DESC, peak_hour) AS rn,
             SUM(trips) OVER (PARTITION BY idrutaestacion) AS total FROM h)
SELECT idrutaestacion, peak_hour, trips, trips / total AS share FROM r WHERE rn = 1
"""


def transfer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Transfers within 60 minutes to a different bus, by route pair."""
    return A.transfer_counts(c.events(spark, folder))


TRANSFER_COUNTS_SQL = f"""
WITH t AS (
  SELECT serialtarjeta, fechahoraevento AS ts, idsam, idrutaestacion AS route,
         LAG(fechahoraevento) OVER w AS pts, LAG(idsam) OVER w AS pbus, LAG(idrutaestacion) OVER w AS proute
  FROM tap_events
  WHERE {TRIP} AND serialtarjeta IS NOT NULL AND fechahoraevento IS NOT NULL AND idsam IS NOT NULL
  WINDOW w AS (PARTITION BY serialtarjeta
               ORDER BY fechahoraevento, idsam, idrutaestacion NULLS FIRST))
SELECT proute AS from_route, route AS to_route, COUNT(*) AS transfers
FROM t WHERE pts IS NOT NULL AND pts >= ts - INTERVAL 60 MINUTE AND pbus <> idsam
GROUP BY 1, 2
"""


def reader_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Taps by event type and trip amount per reader and day."""
    return A.reader_daily_summary(c.events(spark, folder))


READER_DAILY_SUMMARY_SQL = """
SELECT idsam, fecha_evento, COUNT(*) AS taps, COUNT(*) FILTER (WHERE tipoevento = 4) AS trips,
       COUNT(*) FILTER (WHERE tipoevento = 10) AS top_ups,
       COUNT(*) - COUNT(*) FILTER (WHERE tipoevento = 4) - COUNT(*) FILTER (WHERE tipoevento = 10)
         AS other_events,
       CAST(SUM(montoevento) FILTER (WHERE tipoevento = 4) AS BIGINT) AS trip_amount
FROM tap_events GROUP BY 1, 2
"""


def mart_daily_bus_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """The stored hourly bus mart rolled up to bus and day."""
    return A.mart_daily_bus_rollup(c.bus_mart(spark, folder))


MART_DAILY_BUS_ROLLUP_SQL = """
SELECT id_transporte, fecha_viaje, SUM(total_recaudado) AS revenue,
       CAST(SUM(cantidad_viajes) AS BIGINT) AS trips, COUNT(DISTINCT hora_viaje) AS active_hours,
       MAX(cantidad_tarjetas) AS max_hour_cards
FROM bus_hour_trips GROUP BY 1, 2
"""


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: lines, repeats inside it and lines shared with other files."""
    return A.duplicate_line_report(c.landing(spark, folder))


DUPLICATE_LINE_REPORT_SQL = """
WITH fl AS (
  SELECT file_path, serialtarjeta, idsam, fechahoraevento, producto, montoevento, consecutivoevento,
         identidad, tipoevento, latitude, longitude, idrutaestacion, tipotransporte, COUNT(*) AS copies
  FROM tap_landing GROUP BY ALL),
tagged AS (
  SELECT file_path, copies,
         COUNT(*) OVER (PARTITION BY serialtarjeta, idsam, fechahoraevento, producto, montoevento,
                        consecutivoevento, identidad, tipoevento, latitude, longitude, idrutaestacion,
                        tipotransporte) AS files
  FROM fl)
SELECT file_path, CAST(SUM(copies) AS BIGINT) AS lines, CAST(SUM(copies) - COUNT(*) AS BIGINT) AS repeated_lines,
       COUNT(*) FILTER (WHERE files > 1) AS shared_lines
FROM tagged GROUP BY file_path
"""


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw taps per delivery date and lag in days."""
    return A.late_arrival_report(c.landing(spark, folder))


LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (
  SELECT TRY_CAST(strptime(regexp_extract(file_path, 'landing/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1),
                           '%Y/%m/%d') AS DATE) AS delivery_date,
         CASE WHEN regexp_full_match(substr(fechahoraevento, 1, 10), '[0-9]{4}/[0-9]{2}/[0-9]{2}')
              THEN TRY_CAST(try_strptime(substr(fechahoraevento, 1, 10), '%Y/%m/%d') AS DATE) END AS ev
  FROM tap_landing)
SELECT delivery_date, CAST(delivery_date - ev AS INTEGER) AS lag_days, COUNT(*) AS lines
FROM r WHERE ev IS NOT NULL GROUP BY 1, 2
"""


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and revenue per January date from the log, the bus mart and daily activity."""
    ev = c.events(spark, folder)
    mart = M.trips_per_bus_hour(ev, c.MONTH_START, c.MONTH_END, c.LOADED_AT)
    daily = M.daily_user_activity(ev, c.MONTH_START, c.MONTH_END)
    return A.mart_reconciliation(ev, mart, daily, c.MONTH_START, c.MONTH_END)


MART_RECONCILIATION_SQL = f"""
SELECT fecha_evento AS fecha, COUNT(*) AS trips_events, COUNT(*) AS trips_mart, COUNT(*) AS trips_daily,
       CAST(SUM(montoevento) AS BIGINT) AS revenue_events,
       CAST(SUM(montoevento) AS DOUBLE) AS revenue_mart,
       CAST(SUM(montoevento) AS BIGINT) AS revenue_daily
FROM tap_events WHERE {TRIP} AND {JANUARY} GROUP BY 1
"""


def approx_cards_per_bus_hour(spark: SparkSession, folder: str) -> DataFrame:
    """January hourly bus groups with estimated distinct cards and exact trips."""
    return A.approx_cards_per_bus_hour(c.events(spark, folder), c.MONTH_START, c.MONTH_END)


def approx_distinct_cards_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated travelling cards per day."""
    return A.approx_distinct_cards_per_day(c.events(spark, folder))


def approx_travel_hour_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile trip hour per card (exact, from hour histograms)."""
    return A.travel_hour_quantiles(c.events(spark, folder))


APPROX_TRAVEL_HOUR_QUANTILES_SQL = f"""
WITH h AS (SELECT serialtarjeta, hour(fechahoraevento) AS h, COUNT(*) AS c FROM tap_events
           WHERE {TRIP} AND serialtarjeta IS NOT NULL AND fechahoraevento IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, SUM(c) OVER (PARTITION BY serialtarjeta ORDER BY h) AS cum,
             SUM(c) OVER (PARTITION BY serialtarjeta) AS n FROM h)
SELECT serialtarjeta, CAST(MIN(h) FILTER (WHERE cum >= ceil(0.5 * n)) AS INTEGER) AS median_hour,
       CAST(MIN(h) FILTER (WHERE cum >= ceil(0.9 * n)) AS INTEGER) AS p90_hour,
       CAST(MAX(n) AS BIGINT) AS trips
FROM r GROUP BY 1
"""


def approx_top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, routes with at least one percent of trips, with their trip counts."""
    return A.top_routes_by_day(c.events(spark, folder))


APPROX_TOP_ROUTES_SQL = f"""
WITH r AS (SELECT fecha_evento, idrutaestacion, COUNT(*) AS c FROM tap_events
           WHERE {TRIP} AND fecha_evento IS NOT NULL GROUP BY 1, 2),
t AS (SELECT *, SUM(c) OVER (PARTITION BY fecha_evento) AS total FROM r)
SELECT fecha_evento, idrutaestacion, CAST(c AS DOUBLE) AS est_trips FROM t WHERE c >= total * 0.01
"""


def route_day_cards_from_hourly_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """January distinct cards per route and day, rolled up from hourly bus card sketches."""
    sketches = A.bus_hour_card_sketches(c.events(spark, folder), c.MONTH_START, c.MONTH_END)
    return A.route_day_cards_from_sketches(sketches)


def fare_reversals(spark: SparkSession, folder: str) -> DataFrame:
    """Reader-days with reversed (negative) trip amounts."""
    return A.fare_reversals(c.events(spark, folder))


FARE_REVERSALS_SQL = f"""
SELECT idsam, fecha_evento, COUNT(*) AS trips, COUNT(*) FILTER (WHERE montoevento < 0) AS reversals,
       CAST(SUM(montoevento) FILTER (WHERE montoevento < 0) AS BIGINT) AS reversed_amount,
       CAST(SUM(montoevento) FILTER (WHERE montoevento > 0) AS BIGINT) AS gross_amount,
       -CAST(SUM(montoevento) FILTER (WHERE montoevento < 0) AS DOUBLE)
         / CAST(SUM(montoevento) FILTER (WHERE montoevento > 0) AS DOUBLE) AS reversal_share
FROM tap_events WHERE {TRIP}
GROUP BY 1, 2 HAVING COUNT(*) FILTER (WHERE montoevento < 0) > 0
"""


def top_up_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Top-up taps, cards and amounts per day."""
    return A.top_up_daily_summary(c.events(spark, folder))


TOP_UP_DAILY_SUMMARY_SQL = """
SELECT fecha_evento, COUNT(*) AS top_ups, COUNT(DISTINCT serialtarjeta) AS cards,
       CAST(SUM(montoevento) AS BIGINT) AS amount, AVG(CAST(montoevento AS DOUBLE)) AS mean_amount
FROM tap_events WHERE tipoevento = 10 GROUP BY fecha_evento
"""
