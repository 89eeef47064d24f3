"""Build the hourly bus mart from new landing files and publish only rows that pass their checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.functions.time import as_date
from farelake.operators.marts import trips_per_bus_hour
from farelake.plans import ingest as G
from farelake.plans import trip_mart as TM
from farelake.schemas import TRIP_MART_SCHEMA
from farelake.session import work_location
from farelake.sources import tables as S

NOT_NULL = ["id_transporte", "id_ruta", "fecha_viaje", "total_recaudado"]
MOST_DAYS = 30
CHECKED_SCHEMA = T.StructType([*TRIP_MART_SCHEMA.fields, T.StructField("failed_checks", T.ArrayType(T.StringType()))])


def with_failed_checks(mart: DataFrame, as_of) -> DataFrame:
    """Add the names of the checks that each row fails; a mart without recent trips fails as a whole."""
    latest = mart.agg(F.max("fecha_viaje")).first()[0]
    stale = F.lit(False) if latest is None else F.datediff(as_date(as_of), as_date(latest)) > MOST_DAYS
    failed = {f"not_null_{name}": F.col(name).isNull() for name in NOT_NULL}
    failed |= {"not_negative_total_recaudado": F.col("total_recaudado") < 0, "recency_fecha_viaje": stale}
    names = F.array(*(F.when(bad, F.lit(name)) for name, bad in failed.items()))
    return mart.withColumn("failed_checks", F.array_compact(names))


@dataclass
class Published:
    mart: DataFrame         # rows that passed
    quarantine: DataFrame   # the others, with their failed checks

    def failures(self) -> DataFrame:
        """Failing rows per check."""
        return self.quarantine.select(F.explode("failed_checks").alias("check")).groupBy("check").agg(F.count("*").alias("rows"))


def publish_window(spark: SparkSession, events: DataFrame, mart_path: str, quarantine_path: str, start, end, loaded_at) -> Published:
    """Replace the dates [start, end] of the mart and of the quarantine table.

    Both tables get whole dates, so a rerun after a stop ends in the same state.
    """
    built = work_location(spark, "built-mart")
    trips_per_bus_hour(events, start, end, loaded_at).write.parquet(built)
    checked = with_failed_checks(spark.read.schema(TRIP_MART_SCHEMA).parquet(built), str(loaded_at)[:10])
    passed = F.size("failed_checks") == 0
    for rows, path, schema in ((checked.where(passed), mart_path, TRIP_MART_SCHEMA), (checked.where(~passed), quarantine_path, CHECKED_SCHEMA)):
        dates = [r[0] for r in rows.select(TM.DATE_COL).distinct().collect()]
        S.replace_date_partitions(spark, S.conform_to(rows, schema), path, schema, TM.DATE_COL, TM.SORT_COL, start, end, expected_dates=dates)
    return Published(TM.read_mart(spark, mart_path), S.read_partitioned(spark, quarantine_path, CHECKED_SCHEMA))


def publish_checked_trip_mart(spark: SparkSession, folder: str) -> DataFrame:
    """February and March 2022 after loading new files: every mart row, its failed checks, and whether it was published."""
    log = G.log_with_new_files(spark, folder, "publish-log")
    done = publish_window(spark, log, work_location(spark, "published-mart"), work_location(spark, "quarantine"),
                          "2022-02-01", "2022-03-31", "2022-04-01 00:00:00")
    passed = done.mart.withColumn("failed_checks", F.array().cast("array<string>"))
    return passed.withColumn("published", F.lit(True)).unionByName(done.quarantine.withColumn("published", F.lit(False)))


PUBLISH_CHECKED_TRIP_MART_SQL = f"""
WITH m AS ({G.LANDING_TO_TRIP_MART_SQL}),
f AS (SELECT *, list_filter([
    CASE WHEN id_transporte IS NULL THEN 'not_null_id_transporte' END,
    CASE WHEN id_ruta IS NULL THEN 'not_null_id_ruta' END,
    CASE WHEN fecha_viaje IS NULL THEN 'not_null_fecha_viaje' END,
    CASE WHEN total_recaudado IS NULL THEN 'not_null_total_recaudado' END,
    CASE WHEN total_recaudado < 0 THEN 'not_negative_total_recaudado' END,
    CASE WHEN (SELECT max(fecha_viaje) FROM m) < DATE '2022-04-01' - 30 THEN 'recency_fecha_viaje' END],
    lambda x: x IS NOT NULL) AS failed_checks FROM m)
SELECT *, len(failed_checks) = 0 AS published FROM f
"""
