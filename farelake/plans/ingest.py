"""Load-once ingest of landing files into the event log, and the end-to-end jobs.

The log is a folder of batches, on top of any rows loaded before it began:

* ``manifests/batch=<id>``: each landing file the batch saw, with its lines
  and status (already loaded, rejected for a malformed value, or loaded);
* ``rows/batch=<id>``: the typed rows of the batch's "loaded" files,
  partitioned by event date and sorted by tap time.

The manifest is written first and fixes which files the rows come from.
Rows and loaded files count only once their batch is written to the end: a
file cut short by a stop is loaded again, whole, by the next run.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.operators import conform as C
from farelake.operators import incremental as I
from farelake.plans import common as c
from farelake.plans import trip_mart as TM
from farelake.plans import user_marts as U
from farelake.schemas import EVENT_SCHEMA
from farelake.session import work_location
from farelake.sources import tables as S

LOG_DATE = "fecha_evento"
LOG_SORT = "fechahoraevento"


@dataclass
class IngestResult:
    manifest: DataFrame   # file_path, lines, status
    appended: DataFrame   # rows this run added to the log

    def rejected_files(self) -> DataFrame:
        return self.manifest.where(F.col("status") == "rejected").select("file_path")


def file_manifest(landing: DataFrame, log: DataFrame | None, file_col: str = "file_path",
                  loaded_files: DataFrame | None = None) -> DataFrame:
    """Status of every landing file: already_loaded, rejected or loaded.

    Loaded paths come from ``loaded_files`` (one ``file_path`` per row) when
    given, else from the log's ``_source_file``.  Both inputs are reduced to
    one row per file before the join, so the join sees file lists, not rows.
    """
    if loaded_files is None:
        loaded_files = log.select(F.col("_source_file").alias("file_path"))
    loaded = loaded_files.select("file_path").distinct().withColumn("in_log", F.lit(True))
    checked = C.file_checks(landing, file_col)
    return (checked.join(loaded, "file_path", "left")
            .select("file_path", "lines",
                    F.when(F.col("in_log"), F.lit("already_loaded"))
                     .when(F.col("bad") == 1, F.lit("rejected"))
                     .otherwise(F.lit("loaded")).alias("status")))


MANIFEST_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()),
                                T.StructField("lines", T.LongType()),
                                T.StructField("status", T.StringType())])


# Folder of the lists of date folders that merged batches stand for.
MERGED = "merged"


def replaced_folders(spark: SparkSession, log_path: str, batches: list) -> set:
    """The (batch, date folder) pairs that merged batches among ``batches`` stand for."""
    merges = [b for b in batches if b.startswith("batch=m")]
    if not merges:
        return set()
    lists = spark.read.parquet(*[f"{log_path}/{MERGED}/{b}" for b in merges]).select("batch", "folder").distinct()
    return {(r["batch"], r["folder"]) for r in lists.collect()}


def log_rows(spark: SparkSession, log_path: str, only: set | None = None) -> DataFrame:
    """Rows of the log's finished batches, each from the newest folder that holds it.

    A merged batch takes the place of the date folders it lists. ``only`` names
    the (batch, date folder) pairs to read.
    """
    rows_path = f"{log_path}/rows"
    batches = S.finished_batches(spark, rows_path)
    replaced = replaced_folders(spark, log_path, batches)
    touched = {b for b, _ in replaced | (only or set())}
    folders = []
    for batch in batches:
        if only is None and batch not in touched:
            folders.append(batch)
        elif batch in touched:
            folders += [f"{batch}/{name}" for name in S.partition_folders(spark, f"{rows_path}/{batch}")
                        if (batch, name) not in replaced and (only is None or (batch, name) in only)]
    return read_batches(spark, rows_path, folders)


def read_log(spark: SparkSession, log_path: str, earlier: DataFrame | None = None) -> DataFrame:
    """Rows of the log's finished batches, after the ``earlier`` rows it continues."""
    rows = log_rows(spark, log_path)
    return rows if earlier is None else S.conform_to(earlier, EVENT_SCHEMA).unionByName(rows)


def read_batches(spark: SparkSession, rows_path: str, batches: list) -> DataFrame:
    if not batches:
        return spark.createDataFrame([], EVENT_SCHEMA)
    rows = (spark.read.schema(EVENT_SCHEMA).option("basePath", rows_path)
            .parquet(*[f"{rows_path}/{b}" for b in batches]))
    return S.conform_to(rows, EVENT_SCHEMA)


def read_manifests(spark: SparkSession, log_path: str, batches: list) -> DataFrame:
    """Files seen by the given batches."""
    if not batches:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(*[f"{log_path}/manifests/{b}" for b in batches])


def loaded_files(spark: SparkSession, log_path: str, earlier: DataFrame | None = None) -> DataFrame:
    """Paths of the files in the log; its own batches answer from their manifests."""
    batches = [b for b in S.finished_batches(spark, f"{log_path}/rows") if not b.startswith("batch=m")]
    files = read_manifests(spark, log_path, batches).where(F.col("status") == "loaded").select("file_path")
    return files if earlier is None else files.unionByName(earlier.select(F.col("_source_file").alias("file_path")))


def rejected_files(spark: SparkSession, log_path: str) -> DataFrame:
    """Paths of the files that any run refused for a malformed value."""
    batches = S.finished_batches(spark, f"{log_path}/manifests")
    return read_manifests(spark, log_path, batches).where(F.col("status") == "rejected").select("file_path").distinct()


def ingest_landing_files(spark: SparkSession, landing: DataFrame, log_path: str,
                         file_col: str = "file_path", earlier: DataFrame | None = None) -> IngestResult:
    """Add every landing file not yet in the log, exactly once, typed; report rejects.

    ``earlier`` holds the rows of a log that this one continues; they are
    only read.
    """
    batch = f"batch=b{uuid.uuid4().hex}"
    (file_manifest(landing, None, file_col, loaded_files(spark, log_path, earlier))
     .write.parquet(f"{log_path}/manifests/{batch}"))
    # Read back from its files, the manifest has a known size. Spark can then
    # broadcast it when it is small, and leave the landing rows where they are.
    manifest = read_manifests(spark, log_path, [batch])
    to_load = manifest.where(F.col("status") == "loaded").select(F.col("file_path").alias(file_col))
    rows = landing.join(to_load, file_col, "left_semi").select(*C.typed_columns(file_col))
    S.append_rows(rows, f"{log_path}/rows/{batch}", EVENT_SCHEMA, LOG_DATE, LOG_SORT)
    return IngestResult(manifest=manifest, appended=read_batches(spark, f"{log_path}/rows", [batch]))


def ingest_raw_folder(spark: SparkSession, raw_path: str, log_path: str, fmt: str = "csv") -> IngestResult:
    """Load a folder (or glob) of raw landing files into the event log, each file once.

    Each row's source path comes from the file reader, so reruns over a
    growing landing folder add only the files that are new.
    """
    landing = S.scan_raw_files(spark, raw_path, fmt)
    return ingest_landing_files(spark, landing, log_path)


def ingest_landing_files_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rows one ingest run adds to the stored event log."""
    log_path = work_location(spark, "ingest-log")
    return ingest_landing_files(spark, c.landing(spark, folder), log_path, earlier=c.events(spark, folder)).appended


def ingest_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every landing file against the stored event log."""
    return file_manifest(c.landing(spark, folder), c.events(spark, folder))


def log_with_new_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The stored event log and the rows of the landing files it lacks."""
    log_path, stored = work_location(spark, name), c.events(spark, folder)
    ingest_landing_files(spark, c.landing(spark, folder), log_path, earlier=stored)
    return read_log(spark, log_path, stored)


def landing_to_trip_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest new landing files, then rebuild the bus mart for February and March 2022.

    Returns those months; rejected files stand in the log's manifests.
    """
    log = log_with_new_files(spark, folder, "l2t-log")
    target = work_location(spark, "l2t-mart")
    mode = I.RunMode(start_date="2022-02-01", end_date="2022-03-31")
    TM.refresh_trip_mart(spark, log, target, mode, loaded_at="2022-04-01 00:00:00")
    return TM.read_mart(spark, target)


def landing_to_user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest new landing files, extend daily activity and card history to 2022-03-31.

    Returns the 2022-03-31 snapshot.
    """
    log = log_with_new_files(spark, folder, "l2u-log")
    daily_path = work_location(spark, "l2u-daily")
    cum_path = work_location(spark, "l2u-cumulative")
    U.seed_cumulative(spark, c.card_history(spark, folder), cum_path)
    U.catch_up(spark, log, daily_path, cum_path, c.INITIAL_LOAD_DATE, "2022-03-31")
    return U.snapshot(spark, cum_path, "2022-03-31")


REPAIR_DATE = "2022-01-20"


def _reload_january_history(spark: SparkSession, folder: str, name: str, start: str, end: str) -> DataFrame:
    """Reload daily activity of [start, end] with late taps, and the snapshots it changes.

    The old state is the January history built from the stored log alone.
    Daily activity of the range is recomputed from the log plus the new
    files, and all snapshots from ``start`` on are rebuilt from the old one
    of the day before.
    """
    daily_path = work_location(spark, f"{name}-daily")
    cum_path = work_location(spark, f"{name}-cumulative")
    U.seed_cumulative(spark, c.card_history(spark, folder), cum_path)
    U.catch_up(spark, c.events(spark, folder), daily_path, cum_path, c.MONTH_START, c.MONTH_END)
    log = log_with_new_files(spark, folder, f"{name}-log")
    U.refresh_user_marts(spark, log, daily_path, cum_path, I.RunMode(start_date=start, end_date=end))
    return U.snapshot(spark, cum_path, start, c.MONTH_END)


def repair_user_history_from_date(spark: SparkSession, folder: str) -> DataFrame:
    """January snapshots from 2022-01-20 on, rebuilt after late taps are ingested."""
    return _reload_january_history(spark, folder, "repair", REPAIR_DATE, c.MONTH_END)


def load_custom_range_user_marts(spark: SparkSession, folder: str) -> DataFrame:
    """January snapshots from 2022-01-25 on, after daily activity up to 2022-01-29 is reloaded."""
    return _reload_january_history(spark, folder, "custom-range", "2022-01-25", "2022-01-29")


def _typed_landing_sql() -> str:
    ws = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
    ints = ["montoevento", "consecutivoevento", "identidad", "tipoevento", "tipotransporte"]

    def int_ok(x):
        return (f"(regexp_full_match({x}, '-?[0-9]+') AND "
                f"TRY_CAST({x} AS HUGEINT) BETWEEN -2147483648 AND 2147483647)")

    bad = [f"({x} IS NOT NULL AND NOT COALESCE({int_ok(x)}, false))" for x in ints]
    bad.append("(fechahoraevento IS NOT NULL AND NOT COALESCE(regexp_full_match(fechahoraevento, "
               "'[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{1,9}') AND "
               "try_strptime(substr(fechahoraevento, 1, 19), '%Y/%m/%d %H:%M:%S') IS NOT NULL, false))")
    for x in ("lat_t", "lon_t"):
        bad.append(f"({x} IS NOT NULL AND NOT regexp_full_match({x}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))")
    ts = ("try_strptime(substr(fechahoraevento, 1, 19), '%Y/%m/%d %H:%M:%S') + "
          "to_milliseconds(CAST(rpad(substr(split_part(fechahoraevento, '.', 2), 1, 3), 3, '0') AS INTEGER))")
    return f"""
raw AS (SELECT *, nullif(trim(latitude, {ws}), '') AS lat_t, nullif(trim(longitude, {ws}), '') AS lon_t
        FROM tap_landing),
flagged AS (SELECT *, ({' OR '.join(bad)}) AS bad_row FROM raw),
bad_files AS (SELECT DISTINCT file_path FROM flagged WHERE bad_row),
typed AS (
  SELECT serialtarjeta, idsam, CAST({ts} AS TIMESTAMP) AS fechahoraevento, producto,
         CAST(montoevento AS INTEGER) AS montoevento, CAST(consecutivoevento AS INTEGER) AS consecutivoevento,
         CAST(identidad AS INTEGER) AS identidad, CAST(tipoevento AS INTEGER) AS tipoevento,
         CAST(lat_t AS DOUBLE) AS latitude, CAST(lon_t AS DOUBLE) AS longitude, idrutaestacion,
         CAST(tipotransporte AS INTEGER) AS tipotransporte, CAST({ts} AS DATE) AS fecha_evento,
         file_path AS _source_file
  FROM flagged WHERE file_path NOT IN (SELECT file_path FROM bad_files)),
loaded AS (SELECT DISTINCT _source_file FROM tap_events),
appended AS (SELECT * FROM typed WHERE _source_file NOT IN (SELECT _source_file FROM loaded))"""


TYPED_LANDING_SQL = _typed_landing_sql()

CONFORM_EVENTS_SQL = f"WITH {TYPED_LANDING_SQL} SELECT * FROM typed"

INGEST_LANDING_FILES_SQL = f"WITH {TYPED_LANDING_SQL} SELECT * FROM appended"

INGEST_FILE_MANIFEST_SQL = f"""WITH {TYPED_LANDING_SQL}
SELECT file_path, COUNT(*) AS lines,
  CASE WHEN file_path IN (SELECT _source_file FROM loaded) THEN 'already_loaded'
       WHEN file_path IN (SELECT file_path FROM bad_files) THEN 'rejected' ELSE 'loaded' END AS status
FROM tap_landing GROUP BY file_path
"""

VALIDATE_LANDING_ROWS_SQL = f"""WITH {TYPED_LANDING_SQL},
cells AS (
  SELECT file_path, 'montoevento' AS column_name, montoevento AS raw_value FROM flagged
    WHERE montoevento IS NOT NULL AND NOT COALESCE(regexp_full_match(montoevento, '-?[0-9]+')
      AND TRY_CAST(montoevento AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)
  UNION ALL SELECT file_path, 'consecutivoevento', consecutivoevento FROM flagged
    WHERE consecutivoevento IS NOT NULL AND NOT COALESCE(regexp_full_match(consecutivoevento, '-?[0-9]+')
      AND TRY_CAST(consecutivoevento AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)
  UNION ALL SELECT file_path, 'identidad', identidad FROM flagged
    WHERE identidad IS NOT NULL AND NOT COALESCE(regexp_full_match(identidad, '-?[0-9]+')
      AND TRY_CAST(identidad AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)
  UNION ALL SELECT file_path, 'tipoevento', tipoevento FROM flagged
    WHERE tipoevento IS NOT NULL AND NOT COALESCE(regexp_full_match(tipoevento, '-?[0-9]+')
      AND TRY_CAST(tipoevento AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)
  UNION ALL SELECT file_path, 'tipotransporte', tipotransporte FROM flagged
    WHERE tipotransporte IS NOT NULL AND NOT COALESCE(regexp_full_match(tipotransporte, '-?[0-9]+')
      AND TRY_CAST(tipotransporte AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false)
  UNION ALL SELECT file_path, 'fechahoraevento', fechahoraevento FROM flagged
    WHERE fechahoraevento IS NOT NULL AND NOT COALESCE(regexp_full_match(fechahoraevento,
      '[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\\.[0-9]{{1,9}}')
      AND try_strptime(substr(fechahoraevento, 1, 19), '%Y/%m/%d %H:%M:%S') IS NOT NULL, false)
  UNION ALL SELECT file_path, 'latitude', latitude FROM flagged
    WHERE lat_t IS NOT NULL AND NOT regexp_full_match(lat_t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
  UNION ALL SELECT file_path, 'longitude', longitude FROM flagged
    WHERE lon_t IS NOT NULL AND NOT regexp_full_match(lon_t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
SELECT file_path, column_name, raw_value, COUNT(*) AS rows FROM cells GROUP BY 1, 2, 3
"""

LANDING_TO_TRIP_MART_SQL = f"""WITH {TYPED_LANDING_SQL},
log AS (SELECT * FROM tap_events UNION ALL SELECT * FROM appended)
SELECT idsam AS id_transporte, idrutaestacion AS id_ruta, tipotransporte AS tipo_transporte,
       latitude, longitude, date_trunc('hour', fechahoraevento) AS hora_viaje, fecha_evento AS fecha_viaje,
       CAST(SUM(montoevento) AS DOUBLE) AS total_recaudado, COUNT(DISTINCT serialtarjeta) AS cantidad_tarjetas,
       COUNT(*) AS cantidad_viajes, TIMESTAMP '2022-04-01 00:00:00' AS loaded_timestamp
FROM log WHERE tipoevento = 4 AND fecha_evento BETWEEN DATE '2022-02-01' AND DATE '2022-03-31'
GROUP BY 1, 2, 3, 4, 5, 6, 7
"""
