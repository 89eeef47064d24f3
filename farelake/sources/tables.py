"""Reading, writing and registering the layer tables.

Tables are plain Parquet directories, partitioned by a date column and
sorted by time inside each file so that Parquet min/max statistics skip
row groups.  Writes replace whole date partitions (dynamic partition
overwrite), so rerunning a job changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.functions.time import as_date


# Snapshots of card arrays take a quarter less room than with Spark's default.
COMPRESSION = "zstd"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


# Raw CSV files: no header, text unchanged. Quoted fields may hold commas, doubled quotes,
# backslashes and line breaks, so a file is read by one task and never split.
RAW_CSV = {"header": "false", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxCharsPerColumn": "-1"}


def empty_as_null(raw: DataFrame) -> DataFrame:
    """CSV cannot tell an empty text from a missing one; both are NULL."""
    return raw.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in raw.columns])


def scan_raw_files(spark: SparkSession, path: str, fmt: str = "csv",
                   schema: T.StructType | None = None, **options) -> DataFrame:
    """Raw landing files as one all-text table, with each row's source path.

    The schema is given, never inferred; ``file_path`` comes from the
    reader's hidden ``_metadata`` column.  Any Hadoop URI works.
    """
    from farelake.schemas import RAW_SCHEMA
    csv = RAW_CSV if fmt == "csv" else {}
    df = spark.read.schema(schema or RAW_SCHEMA).format(fmt).options(**csv | options).load(path)
    df = df.select("*", F.col("_metadata.file_path").alias("file_path"))
    return empty_as_null(df) if csv else df


def list_source_files(raw: DataFrame, file_col: str = "file_path") -> DataFrame:
    """Files holding at least one row, with their row counts (map-side combined)."""
    return raw.groupBy(F.col(file_col).alias("file_path")).agg(F.count(F.lit(1)).alias("rows"))


def scan_one_file(raw: DataFrame, path: str, file_col: str = "file_path") -> DataFrame:
    """Rows of one raw file, compared exactly; the filter is pushed to the scan."""
    return raw.where(F.col(file_col) == F.lit(path))


def scan_partitions(df: DataFrame, date_col: str, start, end) -> DataFrame:
    """Rows whose partition date lies in [start, end]; pruned to those partitions."""
    return df.where(F.col(date_col).between(as_date(start), as_date(end)))


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A partitioned Parquet table read with its declared schema and column order.

    A missing or empty directory reads as an empty table, so a first run
    needs no special case.
    """
    try:
        df = spark.read.schema(schema).parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err) \
                or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _hadoop(spark: SparkSession, path: str) -> tuple:
    """A path and its file system, as the cluster's Hadoop settings see them."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _hadoop(spark, path)
    return bool(fs.exists(jpath))


def finished_batches(spark: SparkSession, path: str) -> list:
    """Names of the ``batch=...`` folders under ``path`` that were written to the end.

    Spark puts a ``_SUCCESS`` file into a folder once all its files are in
    place, so a write that was stopped, at any point, is left out.
    """
    jpath, fs = _hadoop(spark, f"{path}/batch=*/_SUCCESS")
    return sorted(found.getPath().getParent().getName() for found in fs.globStatus(jpath) or [])


def partition_folders(spark: SparkSession, path: str) -> list:
    """Names of the partition folders directly under ``path``."""
    jpath, fs = _hadoop(spark, f"{path}/*=*")
    return sorted(found.getPath().getName() for found in fs.globStatus(jpath) or [])


def leave_note(spark: SparkSession, path: str) -> None:
    """Create an empty file, whose name says that something is done."""
    jpath, fs = _hadoop(spark, path)
    fs.create(jpath).close()


def start_window(spark: SparkSession, path: str, start, end) -> str:
    """Note, before writing, that the dates [start, end] of a table are being loaded.

    Returns the note's name for ``finish_window``. The notes are empty files
    in the table's ``_windows`` folder, which table reads skip.
    """
    name = f"{start}_{end}_{uuid.uuid4().hex}"
    leave_note(spark, f"{path}/_windows/{name}.started")
    return name


def finish_window(spark: SparkSession, path: str, name: str) -> None:
    """Note that a window's dates are all written."""
    leave_note(spark, f"{path}/_windows/{name}.finished")


def unfinished_windows(spark: SparkSession, path: str) -> dict:
    """Name -> (start, end) of the loads that were stopped before all their dates were written."""
    jpath, fs = _hadoop(spark, f"{path}/_windows/*")
    names = {found.getPath().getName() for found in fs.globStatus(jpath) or []}
    started = sorted(n.removesuffix(".started") for n in names if n.endswith(".started"))
    return {n: tuple(dt.date.fromisoformat(d) for d in n.split("_")[:2])
            for n in started if f"{n}.finished" not in names}


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast and order columns to a table's schema, by name."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def layout_for_write(df: DataFrame, partition_col: str, sort_col: str | None) -> DataFrame:
    """Rebalance by date and sort inside each task, ready for a partitioned write.

    The rebalance exchange lets adaptive execution split a busy date over
    several tasks and merge small ones into files of the advisory size, from
    the measured shuffle sizes, so there is no sampling pass over the input
    (as range partitioning would need) and no single task writes a whole
    day.  Sorting by (date, time) inside each task keeps every file's time
    span narrow, which makes Parquet min/max statistics selective.
    """
    keys = [partition_col] + ([sort_col] if sort_col else [])
    return df.hint("rebalance", partition_col).sortWithinPartitions(*keys)


def write_partitioned_sorted(df: DataFrame, path: str, partition_col: str,
                             sort_col: str | None = None, mode: str = "overwrite") -> None:
    """Write Parquet partitioned by a date, sorted by time within each file.

    ``overwrite`` replaces only the dates present in ``df`` (dynamic
    partition overwrite); ``append`` adds files.
    """
    (layout_for_write(df, partition_col, sort_col)
     .write.mode(mode)
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col)
     .parquet(path, compression=COMPRESSION))


def write_dates_in_place(df: DataFrame, path: str, partition_col: str, dates: int) -> None:
    """Replace the date partitions in ``df``, at most ``dates`` of them, without moving its rows.

    Each task keeps one file open per date and writes its rows in the order
    in which they come. For rows that one source row yields for every date:
    they are much larger than their source, so a shuffle or a sort by date
    would cost more than all else.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    # A task that reaches the limit sorts its other rows.
    conf.set(setting, str(dates + 1))
    try:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path, compression=COMPRESSION)
    finally:
        conf.set(setting, before)


def clear_partitions(spark: SparkSession, path: str, schema: T.StructType,
                     partition_col: str, dates) -> None:
    """Make the given date partitions hold no rows.

    Each partition is overwritten with an empty result through Spark's
    writer (a schema-only file), which removes its old rows; used for dates
    of a reload window that no longer have any source rows.
    """
    data_schema = T.StructType([f for f in schema.fields if f.name != partition_col])
    empty = spark.createDataFrame([], data_schema)
    for d in dates:
        empty.coalesce(1).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition_col}={d}")


def existing_partition_dates(spark: SparkSession, path: str, schema: T.StructType,
                             partition_col: str, start, end) -> list:
    """Dates in [start, end] that have a partition directory in the table.

    Read from one directory listing, not a Spark job.  A directory emptied
    earlier counts too, which only means it is emptied again.
    """
    if not path_exists(spark, path):
        return []
    root, fs = _hadoop(spark, path)
    lo, hi = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    prefix = f"{partition_col}="
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            try:
                day = dt.date.fromisoformat(name[len(prefix):])
            except ValueError:
                continue
            if lo <= day <= hi:
                found.append(str(day))
    return sorted(found)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType,
                 partition_col: str | None = None) -> None:
    """Create an empty table directory with the schema if the path is absent."""
    if path_exists(spark, path):
        return
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.parquet(path)


NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def replace_date_partitions(spark: SparkSession, df: DataFrame, path: str,
                            schema: T.StructType, partition_col: str, sort_col: str | None,
                            start, end, dates: list | None = None,
                            include_null: bool = False,
                            expected_dates: list | None = None) -> list:
    """Replace every partition of [start, end] with ``df``'s rows; returns the dates written.

    With ``dates`` given, only those dates of the window are replaced; with
    ``include_null`` the partition of rows without a date is replaced too.

    When the caller cannot say which dates the new rows cover, they are
    first checkpointed to the shared checkpoint folder: this computes them
    once, fixes their dates, and cuts their lineage so a job may rewrite the
    partitions it read.  Callers that know the dates from a cheap source
    aggregate pass ``expected_dates`` and the rows are written directly.  Dates that get rows are
    rewritten in one dynamic-overwrite job; dates that had rows but get none
    are emptied.  Dates outside the window are untouched, so a rerun with
    the same inputs changes nothing.
    """
    from farelake.session import checkpoint_root
    checkpoint_root(spark)
    ensure_table(spark, path, schema, partition_col)
    before = set(existing_partition_dates(spark, path, schema, partition_col, start, end))
    in_window = F.col(partition_col).between(as_date(start), as_date(end))
    if dates is not None:
        wanted = sorted(str(d) for d in dates)
        before &= set(wanted)
        in_window = F.col(partition_col).isin([as_date(d) for d in wanted])
    if include_null:
        in_window = in_window | F.col(partition_col).isNull()
        current = read_partitioned(spark, path, schema)
        if current.where(F.col(partition_col).isNull()).limit(1).count() > 0:
            before.add(NULL_PARTITION)
    staged = conform_to(df.where(in_window), schema)
    if expected_dates is None:
        staged = staged.checkpoint(eager=True)
        new_dates = sorted((str(r[0]) if r[0] is not None else NULL_PARTITION)
                           for r in staged.select(partition_col).distinct().collect())
    else:
        new_dates = sorted(str(d) for d in expected_dates)
    if new_dates:
        write_partitioned_sorted(staged, path, partition_col, sort_col, mode="overwrite")
    stale = sorted(before - set(new_dates))
    if stale:
        clear_partitions(spark, path, schema, partition_col, stale)
    return [d for d in new_dates if d != NULL_PARTITION]


def append_rows(df: DataFrame, path: str, schema: T.StructType, partition_col: str,
                sort_col: str | None = None) -> None:
    """Append rows coerced to the table's types and column order."""
    write_partitioned_sorted(conform_to(df, schema), path, partition_col, sort_col, mode="append")


def replace_table(df: DataFrame, path: str) -> None:
    """Rebuild a whole unpartitioned table from a query."""
    df.write.mode("overwrite").parquet(path)


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create a catalog database (a layer) if it does not exist."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{loc}")


def create_table_from_schema(spark: SparkSession, name: str, schema: T.StructType,
                             location: str, partition_col: str | None = None) -> None:
    """Register a Parquet table with declared columns at a location, if absent."""
    from farelake.schemas import schema_ddl
    part = f" PARTITIONED BY (`{partition_col}`)" if partition_col else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl(schema)}) USING parquet"
              f"{part} LOCATION '{location}'")


def create_table_from_query(spark: SparkSession, name: str, df: DataFrame, location: str,
                            partition_col: str | list | None = None) -> None:
    """Create an empty table with a query's schema, if absent (no rows are computed)."""
    writer = df.limit(0).write.mode("ignore").option("path", location).format("parquet")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.saveAsTable(name)


def drop_external_entry(spark: SparkSession, name: str) -> None:
    """Remove a leftover catalog entry of an external table (its files stay).

    A managed table of that name is refused rather than dropped, since
    dropping it would delete its data.
    """
    if not spark.catalog.tableExists(name):
        return
    if spark.catalog.getTable(name).tableType.upper() != "EXTERNAL":
        raise ValueError(f"{name} is a managed table; refusing to replace it")
    spark.sql(f"DROP TABLE {name}")


def register_existing_table(spark: SparkSession, name: str, location: str,
                            partition_col: str | None = None,
                            schema: T.StructType | None = None) -> DataFrame:
    """Attach existing Parquet files to the catalog, e.g. after the catalog was lost.

    Partitioned tables need their partitions recovered, or they read empty.
    """
    drop_external_entry(spark, name)
    if schema is not None:
        create_table_from_schema(spark, name, schema, location, partition_col)
    else:
        spark.catalog.createTable(name, path=location, source="parquet")
    if partition_col:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def external_table_write_drop(spark: SparkSession, df: DataFrame, name: str, location: str,
                              partition_col: str | None = None) -> DataFrame:
    """Write a table at a caller-owned location, then drop it from the catalog.

    The table is external, so dropping it removes only the catalog entry;
    the files stay and are returned read back from the location.  An
    existing location is never replaced: the write fails instead.
    """
    drop_external_entry(spark, name)
    writer = df.write.mode("errorifexists").option("path", location).format("parquet")
    if partition_col:
        writer = writer.partitionBy(partition_col)
    writer.saveAsTable(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return spark.read.schema(df.schema).parquet(location).select(*df.columns)


def sql_over_layers(spark: SparkSession, views: dict, sql: str, args: dict | None = None) -> DataFrame:
    """Run parameterised SQL over tables registered as temporary views.

    Parameters are bound by Spark (``:name`` markers), never pasted into the
    text, so values cannot change the statement.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args or {})


def from_local_rows(spark: SparkSession, rows: list, schema) -> DataFrame:
    """Distribute an in-memory list of rows as a table."""
    return spark.createDataFrame(rows, schema)
