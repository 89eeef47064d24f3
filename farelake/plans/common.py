"""Table access and run parameters shared by the plans.

A plan binds operators to a folder of tables (``<folder>/<table>.parquet``)
and to the parameters of a run.  The folder is always an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelake.sources.tables import read_table

# Reporting month of the January 2022 event log, and the fixed load stamp
# used so that reruns produce identical rows.
MONTH_START = "2022-01-01"
MONTH_END = "2022-01-31"
LOADED_AT = "2022-03-01 00:00:00"
# First date any incremental target loads when it is empty.
INITIAL_LOAD_DATE = "2022-01-01"
# Date of the history snapshot that seeds the rolling card history.
SEED_SNAPSHOT = "2021-12-31"


def landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tap_landing")


def events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tap_events")


def bus_mart(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bus_hour_trips")


def card_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "card_history")


def starter_ids(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "starter_ids")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")
