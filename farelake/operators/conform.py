"""Typing raw landing rows into the event log, with whole-file rejection.

A landing file is delivered as a unit, so one malformed value rejects the
whole file: loading half a file would leave gaps that later runs could not
tell apart from real quiet periods.  The per-file result is a map-side
combined aggregate (one row per file), so a file holding a third of all rows
costs no more than any other.  The list of rejected files is written first:
Spark then knows its size, broadcasts it when it is short, and leaves the
landing rows where they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions import parsing as P
from farelake.schemas import COORD_COLUMNS, EVENT_SCHEMA, INT_COLUMNS
from farelake.session import written

FILE_COL = "file_path"


def malformed_checks() -> dict:
    """Column name -> expression that is true when the raw value is malformed."""
    checks = {"fechahoraevento": P.timestamp_malformed("fechahoraevento")}
    for c in INT_COLUMNS:
        checks[c] = P.integer_malformed(c)
    for c in COORD_COLUMNS:
        checks[c] = P.coordinate_malformed(c)
    return checks


def row_is_malformed() -> F.Column:
    return reduce(lambda a, b: a | b, malformed_checks().values())


def typed_columns(file_col: str = FILE_COL) -> list:
    """Select list that types one raw row into the event log schema."""
    ts = P.timestamp_value("fechahoraevento")
    out = {
        "serialtarjeta": F.col("serialtarjeta"),
        "idsam": F.col("idsam"),
        "fechahoraevento": ts,
        "producto": F.col("producto"),
        "idrutaestacion": F.col("idrutaestacion"),
        "fecha_evento": ts.cast("date"),
        "_source_file": F.col(file_col),
    }
    for c in INT_COLUMNS:
        out[c] = P.integer_value(c)
    for c in COORD_COLUMNS:
        out[c] = P.coordinate_value(c)
    return [out[f.name].cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA.fields]


def file_checks(landing: DataFrame, file_col: str = FILE_COL) -> DataFrame:
    """One row per file: its line count and whether any line is malformed."""
    return (landing
            .select(F.col(file_col).alias(FILE_COL), row_is_malformed().alias("_bad"))
            .groupBy(FILE_COL)
            .agg(F.count(F.lit(1)).alias("lines"), F.max(F.col("_bad").cast("int")).alias("bad")))


def rejected_files(landing: DataFrame, file_col: str = FILE_COL) -> DataFrame:
    """Paths of files holding at least one malformed value."""
    return file_checks(landing, file_col).where(F.col("bad") == 1).select(FILE_COL)


def conform_events(landing: DataFrame, file_col: str = FILE_COL) -> DataFrame:
    """Type landing rows into the event log schema; files with any malformed value yield nothing.

    Every row of an accepted file yields one row, repeats included.  Card,
    reader, product and route text pass through untouched.
    """
    bad = written(rejected_files(landing, file_col).withColumnRenamed(FILE_COL, file_col), "rejected-files")
    kept = landing.join(bad, on=file_col, how="left_anti")
    return kept.select(*typed_columns(file_col))


def validate_landing_rows(landing: DataFrame, file_col: str = FILE_COL) -> DataFrame:
    """Malformed raw values by file, column and value, with their row counts.

    Rows with any malformed value are kept, their checked columns exploded
    into (column, value) pairs of the malformed ones only, then counted with
    a map-side combined aggregate.
    """
    checks = malformed_checks()
    pairs = F.explode(F.array(*[
        F.when(expr, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
        for c, expr in checks.items()
    ])).alias("p")
    return (landing
            .where(row_is_malformed())
            .select(F.col(file_col).alias("file_path"), pairs)
            .where(F.col("p").isNotNull())
            .groupBy("file_path", F.col("p.column_name").alias("column_name"),
                     F.col("p.raw_value").alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("rows")))

