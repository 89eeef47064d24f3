"""Repairs of the event log that replace whole files and rewrite only the dates these touch."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators import conform as C
from farelake.operators import log_repair as R
from farelake.plans import common as c
from farelake.plans import ingest as G
from farelake.schemas import EVENT_SCHEMA
from farelake.session import work_location
from farelake.sources import tables as S


# Dates for which one task keeps a file open; it sorts the rows of any further ones.
MOST_OPEN_DATES = 200


@dataclass
class LogRepair:
    log: DataFrame      # the whole log after the repair
    files: DataFrame    # the files concerned, one per row
    dates: list         # event dates rewritten; their marts need reprocessing


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_files(log: DataFrame, files: DataFrame, target: str, new_rows: DataFrame | None = None) -> tuple[DataFrame, list]:
    """The log without the rows of ``files`` and with ``new_rows``, and the event dates rewritten.

    Only dates that old or new rows touch are written, to ``target``; all
    others are read from where they are. Rows that stay keep the order they
    have in the log, so they are neither shuffled nor sorted again. The log
    itself is not changed, so a run that was stopped is simply run again.
    """
    gone = files.select(F.col("file_path").alias(R.SOURCE))
    touched = log.join(gone, R.SOURCE, "left_semi").select(G.LOG_DATE)
    if new_rows is not None:
        touched = touched.unionByName(new_rows.select(G.LOG_DATE))
    dates = [r[0] for r in touched.distinct().collect()]
    if not dates:
        return log, []
    day = F.col(G.LOG_DATE)
    inside = F.when(day.isNull(), None in dates).otherwise(day.isin([d for d in dates if d is not None]))
    rows = log.where(inside).join(gone, R.SOURCE, "left_anti")
    S.write_dates_in_place(S.conform_to(rows, EVENT_SCHEMA), target, G.LOG_DATE, min(len(dates), MOST_OPEN_DATES))
    if new_rows is not None:
        S.append_rows(new_rows, target, EVENT_SCHEMA, G.LOG_DATE, G.LOG_SORT)
    rewritten = S.read_partitioned(log.sparkSession, target, EVENT_SCHEMA)
    return log.where(~inside).unionByName(rewritten), sorted(d for d in dates if d is not None)


def drop_resent(log: DataFrame, work: str) -> LogRepair:
    """Keep one of each set of files with the same content."""
    files = _written(R.resent_files(log), f"{work}/files")
    repaired, dates = replace_files(log, files, f"{work}/rows")
    return LogRepair(repaired, files, dates)


def reload_redelivered(log: DataFrame, landing: DataFrame, work: str) -> LogRepair:
    """Replace the rows of files that were delivered again; rejected deliveries replace nothing."""
    files = _written(R.redelivered_files(log, landing), f"{work}/files")
    good = files.where(~F.col("rejected"))
    rows = landing.join(good, "file_path", "left_semi").select(*C.typed_columns())
    repaired, dates = replace_files(log, good, f"{work}/rows", rows)
    return LogRepair(repaired, files, dates)


def drop_resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """The event log, new landing files included, with every file's content once."""
    log = S.conform_to(G.log_with_new_files(spark, folder, "resent-log"), EVENT_SCHEMA)
    return drop_resent(log, work_location(spark, "resent")).log


def reload_redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """The stored event log with redelivered files in their latest form."""
    log = S.conform_to(c.events(spark, folder), EVENT_SCHEMA)
    return reload_redelivered(log, c.landing(spark, folder), work_location(spark, "redelivered")).log


_COLUMNS = ", ".join(f.name for f in EVENT_SCHEMA.fields if f.name != R.SOURCE)

DROP_RESENT_FILES_SQL = f"""WITH {G.TYPED_LANDING_SQL},
log AS (SELECT * FROM tap_events UNION ALL BY NAME SELECT * FROM appended),
sets AS (SELECT _source_file, list_sort(list(DISTINCT CAST(({_COLUMNS}) AS VARCHAR))) AS content FROM log GROUP BY 1),
kept AS (SELECT min(_source_file) AS f FROM sets GROUP BY content)
SELECT * FROM log WHERE _source_file IN (SELECT f FROM kept)
"""

RELOAD_REDELIVERED_FILES_SQL = f"""WITH {G.TYPED_LANDING_SQL},
again AS (SELECT * FROM typed WHERE _source_file IN (SELECT _source_file FROM loaded))
SELECT * FROM tap_events WHERE _source_file NOT IN (SELECT _source_file FROM again)
UNION ALL BY NAME SELECT * FROM again
"""
