"""Declared checks on the bus mart and the starter ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.operators import quality as Q
from farelake.plans import common as c

# Columns the bus mart declares as never NULL.
MART_NOT_NULL = ["id_transporte", "id_ruta", "fecha_viaje", "total_recaudado"]
RECENCY_AS_OF = "2022-01-15"


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of the declared not-null columns."""
    return (Q.check_not_null(c.bus_mart(spark, folder), "bus_hour_trips", MART_NOT_NULL)
            .unionByName(Q.check_not_null(c.starter_ids(spark, folder), "starter_ids", ["id"])))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Starter id values occurring more than once."""
    return Q.check_unique(c.starter_ids(spark, folder), "id")


def check_not_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Bus mart rows with negative revenue."""
    return Q.check_not_negative(c.bus_mart(spark, folder), "total_recaudado")


def check_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the bus mart's latest date is within 30 days of 2022-01-15."""
    return Q.check_recency(c.bus_mart(spark, folder), "fecha_viaje", RECENCY_AS_OF, 30)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared check of the bus mart and the starter ids in one report."""
    mart, ids = c.bus_mart(spark, folder), c.starter_ids(spark, folder)
    checks = [("bus_hour_trips", mart, "not_null", col, {}) for col in MART_NOT_NULL]
    checks += [
        ("bus_hour_trips", mart, "not_negative", "total_recaudado", {}),
        ("bus_hour_trips", mart, "recency", "fecha_viaje", {"as_of": RECENCY_AS_OF}),
        ("starter_ids", ids, "unique", "id", {}),
        ("starter_ids", ids, "not_null", "id", {}),
    ]
    return Q.quality_report(checks)


CHECK_NOT_NULL_SQL = """
SELECT 'bus_hour_trips' AS table_name, c AS column_name, f AS failures, f = 0 AS passed FROM (
  SELECT 'id_transporte' AS c, COUNT(*) FILTER (WHERE id_transporte IS NULL) AS f FROM bus_hour_trips
  UNION ALL SELECT 'id_ruta', COUNT(*) FILTER (WHERE id_ruta IS NULL) FROM bus_hour_trips
  UNION ALL SELECT 'fecha_viaje', COUNT(*) FILTER (WHERE fecha_viaje IS NULL) FROM bus_hour_trips
  UNION ALL SELECT 'total_recaudado', COUNT(*) FILTER (WHERE total_recaudado IS NULL) FROM bus_hour_trips)
UNION ALL
SELECT 'starter_ids', 'id', COUNT(*) FILTER (WHERE id IS NULL), COUNT(*) FILTER (WHERE id IS NULL) = 0
FROM starter_ids
"""

CHECK_UNIQUE_SQL = """
SELECT id, COUNT(*) AS occurrences FROM starter_ids WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1
"""

CHECK_NOT_NEGATIVE_SQL = "SELECT * FROM bus_hour_trips WHERE total_recaudado < 0"

CHECK_RECENCY_SQL = """
SELECT MAX(fecha_viaje) AS latest_date, DATE '2022-01-15' AS as_of,
       COALESCE(MAX(fecha_viaje) >= DATE '2022-01-15' - INTERVAL 30 DAY, false) AS passed
FROM bus_hour_trips
"""

QUALITY_REPORT_SQL = """
WITH r AS (
  SELECT 'bus_hour_trips' AS table_name, 'not_null' AS check_name, 'id_transporte' AS column_name,
         COUNT(*) FILTER (WHERE id_transporte IS NULL) AS failures FROM bus_hour_trips
  UNION ALL SELECT 'bus_hour_trips', 'not_null', 'id_ruta', COUNT(*) FILTER (WHERE id_ruta IS NULL) FROM bus_hour_trips
  UNION ALL SELECT 'bus_hour_trips', 'not_null', 'fecha_viaje', COUNT(*) FILTER (WHERE fecha_viaje IS NULL)
    FROM bus_hour_trips
  UNION ALL SELECT 'bus_hour_trips', 'not_null', 'total_recaudado', COUNT(*) FILTER (WHERE total_recaudado IS NULL)
    FROM bus_hour_trips
  UNION ALL SELECT 'bus_hour_trips', 'not_negative', 'total_recaudado', COUNT(*) FILTER (WHERE total_recaudado < 0)
    FROM bus_hour_trips
  UNION ALL SELECT 'bus_hour_trips', 'recency', 'fecha_viaje',
    CASE WHEN COALESCE(MAX(fecha_viaje) >= DATE '2022-01-15' - INTERVAL 30 DAY, false) THEN 0 ELSE 1 END
    FROM bus_hour_trips
  UNION ALL SELECT 'starter_ids', 'unique', 'id',
    (SELECT COUNT(*) FROM (SELECT id FROM starter_ids WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1))
  UNION ALL SELECT 'starter_ids', 'not_null', 'id', COUNT(*) FILTER (WHERE id IS NULL) FROM starter_ids)
SELECT table_name, check_name, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
"""
