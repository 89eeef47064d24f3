"""Structured Streaming versions of the ingest, validation and marts.

Design:

* Landing files arrive as a file stream.  A file source never splits a
  file across micro-batches, so whole-file rejection and per-file counts
  are decided inside one batch with the batch operators; progress lives in
  the stream checkpoint and every batch write is idempotent (a replayed
  batch overwrites its own output or finds its files already loaded).
* Event aggregates store each micro-batch's totals per group and card under
  the batch's number, and reports add them up. No batch rewrites another's
  files, distinct cards stay exact, and a late tap counts in its own hour
  and date however old it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.functions.time import floor_to_hour
from farelake.operators import conform as C
from farelake.operators.marts import trips
from farelake.plans import ingest as G
from farelake.sources import tables as S

def table_stream(spark: SparkSession, folder: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over one table stored as ``<folder>/<name>.parquet``, a file or a directory of part files.

    Where rows of one landing file may lie in several part files, leave
    ``max_files_per_trigger`` unset, so that they come in one batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern the path may name a file; a plain one must be a directory.
    return reader.parquet(f"{folder}/{name}.parque[t]")


def raw_file_stream(spark: SparkSession, path: str, fmt: str = "csv",
                    schema: T.StructType | None = None, source_path: Column | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw landing files (all text) with each row's source path.

    ``source_path`` derives the name under which a file is known from the path it
    was read from (``_metadata.file_path``), for files that were copied.
    """
    from farelake.schemas import RAW_SCHEMA
    reader = spark.readStream.schema(schema or RAW_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.options(**S.RAW_CSV)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    known_as = F.col("_metadata.file_path") if source_path is None else source_path
    df = reader.load(path).select("*", known_as.alias("file_path"))
    return S.empty_as_null(df) if fmt == "csv" else df


def run_stream(stream_writer, processing_time: str | None = None):
    """Start a stream.

    By default it processes everything available now and stops (a
    scheduled, restartable run); with ``processing_time`` (e.g. ``"1 minute"``)
    it keeps running on that trigger and the StreamingQuery is returned.
    Either way progress lives in the checkpoint, so a restart resumes.
    """
    if processing_time:
        return stream_writer.trigger(processingTime=processing_time).start()
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return None


def write_batch(rows: DataFrame, batch_id: int, path: str) -> None:
    """Store one micro-batch's result under its number; a repeated batch replaces only itself."""
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


# ---------------------------------------------------------------- landing files

def stream_ingest_landing(spark: SparkSession, landing_stream: DataFrame, log_path: str,
                          checkpoint: str, earlier: DataFrame | None = None,
                          processing_time: str | None = None):
    """Continuously load landing files into the event log, each file once.

    Each micro-batch runs the load-once ingest, which keeps its file
    manifest (rejected files included) in the log. A batch repeated after a
    stop finds its files loaded, or loads them whole.
    """
    def load_batch(batch: DataFrame, _batch_id: int) -> None:
        G.ingest_landing_files(spark, batch, log_path, earlier=earlier)

    return run_stream(landing_stream.writeStream.foreachBatch(load_batch)
                      .option("checkpointLocation", checkpoint),
                      processing_time)


VALIDATION_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("raw_value", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def stream_validate_landing(spark: SparkSession, landing_stream: DataFrame, out_path: str,
                            checkpoint: str, processing_time: str | None = None):
    """Continuously record malformed raw values per file, column and value."""
    def check_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(C.validate_landing_rows(batch), batch_id, out_path)

    return run_stream(landing_stream.writeStream.foreachBatch(check_batch)
                      .option("checkpointLocation", checkpoint),
                      processing_time)


def read_validation(spark: SparkSession, out_path: str) -> DataFrame:
    rows = S.read_partitioned(spark, out_path, VALIDATION_SCHEMA)
    return (rows.groupBy("file_path", "column_name", "raw_value")
            .agg(F.sum("rows").cast("long").alias("rows")))


# ---------------------------------------------------------------- event aggregates

BUS_CARD_SCHEMA = T.StructType([
    T.StructField("id_transporte", T.StringType()),
    T.StructField("id_ruta", T.StringType()),
    T.StructField("tipo_transporte", T.IntegerType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("hora_viaje", T.TimestampNTZType()),
    T.StructField("card", T.StringType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("trips", T.LongType()),
    T.StructField("fecha_viaje", T.DateType()),
])
BUS_CARD_KEYS = ["id_transporte", "id_ruta", "tipo_transporte", "latitude", "longitude",
                 "hora_viaje", "fecha_viaje", "card"]


def stream_trips_per_bus_hour(spark: SparkSession, events_stream: DataFrame, totals_path: str,
                              checkpoint: str, processing_time: str | None = None):
    """Store revenue and trips per bus hour group and card of each micro-batch of taps."""
    def totals(batch: DataFrame, batch_id: int) -> None:
        t = trips(batch).select(
            F.col("idsam").alias("id_transporte"), F.col("idrutaestacion").alias("id_ruta"),
            F.col("tipotransporte").alias("tipo_transporte"), "latitude", "longitude",
            floor_to_hour("fechahoraevento").alias("hora_viaje"),
            F.col("fecha_evento").alias("fecha_viaje"), F.col("serialtarjeta").alias("card"),
            "montoevento")
        write_batch(t.groupBy(*BUS_CARD_KEYS)
                    .agg(F.sum(F.col("montoevento").cast("long")).alias("revenue"),
                         F.count(F.lit(1)).alias("trips")), batch_id, totals_path)

    return run_stream(events_stream.writeStream.foreachBatch(totals)
                      .option("checkpointLocation", checkpoint),
                      processing_time)


def bus_hour_report(spark: SparkSession, totals_path: str) -> DataFrame:
    """The hourly bus aggregates; a card seen in several micro-batches counts once."""
    rows = S.read_partitioned(spark, totals_path, BUS_CARD_SCHEMA)
    keys = [k for k in BUS_CARD_KEYS if k != "card"]
    return (rows.groupBy(*keys)
            .agg(F.sum("revenue").cast("double").alias("total_recaudado"),
                 F.count_distinct("card").alias("cantidad_tarjetas"),
                 F.sum("trips").cast("long").alias("cantidad_viajes")))


DAY_CARD_SCHEMA = T.StructType([
    T.StructField("card", T.StringType()),
    T.StructField("trips", T.LongType()),
    T.StructField("fecha_evento", T.DateType()),
])


def stream_daily_active_cards(spark: SparkSession, events_stream: DataFrame, totals_path: str,
                              checkpoint: str, processing_time: str | None = None):
    """Store trips per date and card of each micro-batch of taps."""
    def totals(batch: DataFrame, batch_id: int) -> None:
        write_batch(trips(batch).where(F.col("fecha_evento").isNotNull())
                    .groupBy("fecha_evento", F.col("serialtarjeta").alias("card"))
                    .agg(F.count(F.lit(1)).alias("trips")), batch_id, totals_path)

    return run_stream(events_stream.writeStream.foreachBatch(totals)
                      .option("checkpointLocation", checkpoint),
                      processing_time)


def daily_active_report(spark: SparkSession, totals_path: str) -> DataFrame:
    rows = S.read_partitioned(spark, totals_path, DAY_CARD_SCHEMA)
    return (rows.groupBy("fecha_evento")
            .agg(F.count_distinct("card").alias("cards"), F.sum("trips").cast("long").alias("trips")))
