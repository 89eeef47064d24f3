"""Merge the small files that frequent loads leave in the event log.

Merged rows form a new batch of the log. Beside it, ``merged/batch=<id>`` lists
the date folders that it stands for. Both take effect together, when Spark
marks the batch as written to the end: before, readers see the old folders
and afterwards only the new one. A merge that was stopped never counts, and
batches still being written are left for a later run. Replaced folders are
no longer read; they stay on disk for jobs that began earlier.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.plans.ingest import LOG_DATE, LOG_SORT, MERGED, log_rows
from farelake.schemas import EVENT_SCHEMA
from farelake.session import written

TARGET_BYTES = 256 << 20


def log_files(spark: SparkSession, log_path: str) -> DataFrame:
    """The files that readers of the log see: ``batch`` and ``folder`` they lie in, date, path and bytes."""
    path = F.col("_metadata.file_path")
    part = lambda name: F.regexp_extract(path, f"/({name}=[^/]*)/", 1)
    return (log_rows(spark, log_path)
            .select(part("batch").alias("batch"), part(LOG_DATE).alias("folder"), LOG_DATE, path.alias("path"), F.col("_metadata.file_size").alias("bytes"))
            .distinct())


def files_per_date(files: DataFrame) -> DataFrame:
    return files.groupBy(LOG_DATE).agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"))


def compact_event_log(spark: SparkSession, log_path: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files of each date into files of about ``target_bytes``.

    A date takes part if at least two of its files are small, below a quarter
    of the target, and lie in folders that hold small files only. Other dates
    and folders are left as they are, so a second run finds nothing to do.
    Returns files and bytes per date before and after.
    """
    before = written(log_files(spark, log_path), "log-files")
    small = (before.groupBy("batch", "folder", LOG_DATE).agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"), F.max("bytes").alias("largest"))
             .where(F.col("largest") < target_bytes / 4))
    dates = (small.groupBy("folder").agg(F.sum("files").alias("files"), F.ceil(F.sum("bytes") / target_bytes).alias("new_files")).where("files > 1"))
    chosen = small.join(dates.select("folder", "new_files"), "folder").select("batch", "folder", "new_files")
    batch = f"batch=m{uuid.uuid4().hex}"
    chosen.write.parquet(f"{log_path}/{MERGED}/{batch}")
    chosen = spark.read.schema(chosen.schema).parquet(f"{log_path}/{MERGED}/{batch}")
    if not chosen.isEmpty():
        folders = {(r["batch"], r["folder"]) for r in chosen.select("batch", "folder").collect()}
        per_date = chosen.select("folder", "new_files").distinct()
        folder = F.concat(F.lit(f"{LOG_DATE}="), F.coalesce(F.col(LOG_DATE).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))
        slot = F.pmod(F.xxhash64(LOG_SORT, "serialtarjeta", "consecutivoevento"), F.col("new_files"))
        (log_rows(spark, log_path, only=folders).withColumn("folder", folder).join(F.broadcast(per_date), "folder")
         .withColumn("_slot", slot).repartition("folder", "_slot").sortWithinPartitions(LOG_DATE, LOG_SORT)
         .select(*EVENT_SCHEMA.names).write.partitionBy(LOG_DATE).parquet(f"{log_path}/rows/{batch}"))
    after = files_per_date(log_files(spark, log_path)).withColumnsRenamed({"files": "files_after", "bytes": "bytes_after"})
    return files_per_date(before).alias("b").join(after.alias("a"), F.col(f"b.{LOG_DATE}").eqNullSafe(F.col(f"a.{LOG_DATE}"))).select(f"b.{LOG_DATE}", "files", "bytes", "files_after", "bytes_after")
