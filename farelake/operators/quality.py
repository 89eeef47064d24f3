"""Declared column checks: each returns its violations and passes when there are none.

Counting checks over one table are evaluated in a single aggregation pass
(one ``count_if`` per check), then turned into report rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.time import as_date


def check_not_null(df: DataFrame, table_name: str, columns: list) -> DataFrame:
    """One row per column: rows where it is NULL, and whether there are none."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col(c).cast("long").alias("failures")) for c in columns])).alias("r"))
    return stacked.select("r.*", (F.col("r.failures") == 0).alias("passed"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values occurring more than once, with their row counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_not_negative(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is below zero; zero and NULL pass."""
    return df.where(F.col(column) < 0)


def check_recency(df: DataFrame, column: str, as_of, max_age_days: int = 30) -> DataFrame:
    """The latest date, and whether it is at most ``max_age_days`` before ``as_of``."""
    as_of_c = as_date(as_of)
    return (df.agg(F.max(column).alias("latest_date"))
            .select("latest_date", as_of_c.alias("as_of"),
                    F.coalesce(F.col("latest_date") >= F.date_sub(as_of_c, max_age_days),
                               F.lit(False)).alias("passed")))


def quality_report(checks: list) -> DataFrame:
    """One report over many tables.

    ``checks`` is a list of ``(table_name, df, check_name, column, options)``;
    check names are ``not_null``, ``unique``, ``not_negative`` and
    ``recency`` (options: ``as_of``, ``max_age_days``).  All NULL and
    negative counts of one table come from a single aggregation pass; each
    uniqueness check is one grouped aggregate and each recency check one
    global maximum.
    """
    counted = {}
    for table_name, df, check_name, column, _ in checks:
        if check_name in ("not_null", "not_negative"):
            counted.setdefault(table_name, (df, []))[1].append((check_name, column))
    count_rows = []
    for table_name, (df, items) in counted.items():
        exprs = [(F.count_if(F.col(col).isNull()) if name == "not_null" else F.count_if(F.col(col) < 0))
                 .alias(f"c{i}") for i, (name, col) in enumerate(items)]
        one_pass = df.agg(*exprs)
        count_rows.append(one_pass.select(F.explode(F.array(*[
            F.struct(F.lit(table_name).alias("table_name"), F.lit(name).alias("check_name"),
                     F.lit(col).alias("column_name"), F.col(f"c{i}").cast("long").alias("failures"))
            for i, (name, col) in enumerate(items)])).alias("r")).select("r.*"))
    parts = list(count_rows)
    for table_name, df, check_name, column, opts in checks:
        if check_name in ("not_null", "not_negative"):
            continue
        if check_name == "unique":
            failures = check_unique(df, column).agg(F.count(F.lit(1)).alias("failures"))
        elif check_name == "recency":
            failures = check_recency(df, column, opts["as_of"], opts.get("max_age_days", 30)) \
                .select(F.when(F.col("passed"), 0).otherwise(1).alias("failures"))
        else:
            raise ValueError(f"unknown check {check_name}")
        parts.append(failures.select(
            F.lit(table_name).alias("table_name"), F.lit(check_name).alias("check_name"),
            F.lit(column).alias("column_name"), F.col("failures").cast("long").alias("failures")))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0)
