"""Erase passengers' cards from the stored tables, while trips and revenue stay in the books.

* Event log: taps stay and lose their card number. As when small files are
  merged, a new batch takes the place of the date folders that held the
  cards, all at once. The old folders are then emptied, as are those that
  earlier merges left behind.
* Tables with a row per card, such as the card history: the rows go.
* Hourly bus mart: dates on which the cards travelled are computed again.

Each step can be stopped at any point. The next run with the same request
completes it; until then, no other job may write to these tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.operators.marts import trip_dates, trips_per_bus_hour
from farelake.plans import common as c
from farelake.plans import ingest as G
from farelake.plans import trip_mart as TM
from farelake.plans.movement import whole_log
from farelake.schemas import EVENT_SCHEMA, HISTORY_SCHEMA, TRIP_EVENT, TRIP_MART_SCHEMA
from farelake.session import work_location
from farelake.sources import tables as S

CARD, LOG_DATE = "serialtarjeta", G.LOG_DATE
OWNER, SNAPSHOT = "user_id", "snapshot_date"
# Rows on their way into a table with a row per card; readers of the table skip the folder.
REWRITES = "_rewrites"


def _folders_with(rows: DataFrame, cards: DataFrame) -> list:
    """Date folders of log batches that hold taps of the cards, with the number of taps and whether there are trips."""
    part = lambda key, name: F.regexp_extract(F.col("_metadata.file_path"), f"/({key}=[^/]*)/", 1).alias(name)
    return (rows.select(CARD, LOG_DATE, "tipoevento", part("batch", "batch"), part(LOG_DATE, "folder")).join(cards, CARD, "left_semi")
            .groupBy("batch", "folder", LOG_DATE).agg(F.count("*").alias("taps"), F.max(F.col("tipoevento") == TRIP_EVENT).alias("trips")).collect())


def _empty(spark: SparkSession, path: str, schema: T.StructType) -> None:
    spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(path)


def erase_from_log(spark: SparkSession, cards: DataFrame, log_path: str, found: list) -> None:
    """Take the cards' numbers off their taps in the folders ``found``, then empty all replaced folders that hold the cards."""
    rows_path = f"{log_path}/rows"
    if found:
        batch = f"batch=m{uuid.uuid4().hex}"
        folders = {(r["batch"], r["folder"]) for r in found}
        spark.createDataFrame(sorted(folders), "batch string, folder string").write.parquet(f"{log_path}/{G.MERGED}/{batch}")
        rows = (G.log_rows(spark, log_path, only=folders).join(cards.withColumn("_erased", F.lit(True)), CARD, "left")
                .withColumn(CARD, F.when(F.col("_erased").isNull(), F.col(CARD))))
        S.append_rows(rows, f"{rows_path}/{batch}", EVENT_SCHEMA, LOG_DATE, G.LOG_SORT)
    replaced = G.replaced_folders(spark, log_path, S.finished_batches(spark, rows_path))
    stored = [f"{b}/{f}" for b, f in sorted(replaced) if S.path_exists(spark, f"{rows_path}/{b}/{f}")]
    data = T.StructType([f for f in EVENT_SCHEMA.fields if f.name != LOG_DATE])
    if stored:
        for r in _folders_with(G.read_batches(spark, rows_path, stored), cards):
            _empty(spark, f"{rows_path}/{r['batch']}/{r['folder']}", data)


def erase_rows(spark: SparkSession, cards: DataFrame, path: str, schema: T.StructType) -> int:
    """Delete the cards' rows from a table partitioned by snapshot date; returns their number.

    The other rows of a date are first written beside the table. If the run is
    stopped while it replaces dates, the next one takes them from there.
    """
    def replace(batch: str) -> None:
        rows = spark.read.schema(schema).parquet(f"{path}/{REWRITES}/{batch}")
        if not rows.isEmpty():
            S.write_partitioned_sorted(rows, path, SNAPSHOT, OWNER)
            _empty(spark, f"{path}/{REWRITES}/{batch}", schema)

    for batch in S.finished_batches(spark, f"{path}/{REWRITES}"):
        replace(batch)
    table, gone = S.read_partitioned(spark, path, schema), cards.withColumnRenamed(CARD, OWNER)
    held = {r[SNAPSHOT]: r["count"] for r in table.join(gone, OWNER, "left_semi").groupBy(SNAPSHOT).count().collect()}
    if held:
        batch = f"batch={uuid.uuid4().hex}"
        kept = table.where(F.col(SNAPSHOT).isin(list(held))).join(gone, OWNER, "left_anti")
        kept.write.parquet(f"{path}/{REWRITES}/{batch}")
        left = {r[0] for r in spark.read.schema(schema).parquet(f"{path}/{REWRITES}/{batch}").select(SNAPSHOT).distinct().collect()}
        replace(batch)
        S.clear_partitions(spark, path, schema, SNAPSHOT, sorted(held.keys() - left))
    return sum(held.values())


def forget_cards(spark: SparkSession, cards: DataFrame, log_path: str, mart_path: str,
                 card_tables: dict[str, T.StructType], loaded_at=None) -> dict[str, int]:
    """Erase the cards in ``serialtarjeta`` of ``cards`` from the log, the mart and ``card_tables`` (path to schema).

    Only dates that hold the cards are written. Returns the number of rows
    changed per table path; for the mart, those of the dates computed again. A
    second run finds nothing to change. Cards are compared exactly, and NULL
    is no card. ``cards`` must not be computed from the tables that change.
    Files that a stopped load never completed are not searched.
    """
    cards = cards.select(CARD).where(F.col(CARD).isNotNull()).distinct()
    found = _folders_with(G.log_rows(spark, log_path), cards)
    # Noted before the log changes: afterwards, nothing there tells which dates the cards travelled on.
    travelled = sorted({r[LOG_DATE] for r in found if r["trips"] and r[LOG_DATE]})
    in_mart = set(S.existing_partition_dates(spark, mart_path, TRIP_MART_SCHEMA, TM.DATE_COL, dt.date.min, dt.date.max))
    for day in travelled:
        if str(day) in in_mart:
            S.start_window(spark, mart_path, day, day)
    erase_from_log(spark, cards, log_path, found)
    changed = {log_path: sum(r["taps"] for r in found)}
    for path, schema in card_tables.items():
        changed[path] = erase_rows(spark, cards, path, schema)
    return changed | {mart_path: reload_noted_dates(spark, log_path, mart_path, loaded_at)}


def reload_noted_dates(spark: SparkSession, log_path: str, mart_path: str, loaded_at=None) -> int:
    """Compute all single dates again that are noted as unfinished in the mart; returns the mart's rows of these dates."""
    noted = {name: start for name, (start, end) in S.unfinished_windows(spark, mart_path).items() if start == end}
    if not noted:
        return 0
    log, dates = G.log_rows(spark, log_path), sorted(set(noted.values()))
    stamp = loaded_at or dt.datetime.now().replace(microsecond=0).isoformat(sep=" ")
    S.replace_date_partitions(spark, trips_per_bus_hour(log, dates[0], dates[-1], stamp), mart_path, TRIP_MART_SCHEMA, TM.DATE_COL, TM.SORT_COL,
                              dates[0], dates[-1], dates=dates, expected_dates=[d for d in trip_dates(log, dates[0], dates[-1]) if d in dates])
    for name in noted:
        S.finish_window(spark, mart_path, name)
    return TM.read_mart(spark, mart_path).where(F.col(TM.DATE_COL).isin(dates)).count()


def stored_tables(spark: SparkSession, folder: str) -> tuple[str, str, str]:
    """Writable log, hourly mart and card history of December and January, made from the given tables."""
    log_path, mart_path, history_path = (work_location(spark, f"forget-{name}") for name in ("log", "mart", "history"))
    S.append_rows(whole_log(spark, folder), f"{log_path}/rows/batch=b{uuid.uuid4().hex}", EVENT_SCHEMA, LOG_DATE, G.LOG_SORT)
    TM.load_window(spark, G.log_rows(spark, log_path), mart_path, "2021-12-01", c.MONTH_END, c.LOADED_AT)
    S.write_partitioned_sorted(S.conform_to(c.card_history(spark, folder), HISTORY_SCHEMA), history_path, SNAPSHOT, OWNER)
    return log_path, mart_path, history_path


def forget_last_cards(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly mart after the three greatest card numbers of the log were erased."""
    log_path, mart_path, history_path = stored_tables(spark, folder)
    last = whole_log(spark, folder).select(CARD).where(F.col(CARD).isNotNull()).distinct().orderBy(F.desc(CARD)).limit(3)
    forget_cards(spark, last, log_path, mart_path, {history_path: HISTORY_SCHEMA}, "2022-04-01 00:00:00")
    return TM.read_mart(spark, mart_path)


FORGET_LAST_CARDS_SQL = """
WITH log AS (SELECT * FROM tap_archive UNION ALL BY NAME SELECT * FROM tap_events),
gone AS (SELECT DISTINCT serialtarjeta AS card FROM log WHERE serialtarjeta IS NOT NULL ORDER BY 1 DESC LIMIT 3),
t AS (SELECT log.*, card FROM log LEFT JOIN gone ON card = serialtarjeta
      WHERE tipoevento = 4 AND fecha_evento BETWEEN DATE '2021-12-01' AND DATE '2022-01-31'),
days AS (SELECT DISTINCT fecha_evento AS day FROM t WHERE card IS NOT NULL)
SELECT idsam AS id_transporte, idrutaestacion AS id_ruta, tipotransporte AS tipo_transporte, latitude, longitude,
       date_trunc('hour', fechahoraevento) AS hora_viaje, fecha_evento AS fecha_viaje, CAST(SUM(montoevento) AS DOUBLE) AS total_recaudado,
       COUNT(DISTINCT serialtarjeta) FILTER (card IS NULL) AS cantidad_tarjetas, COUNT(*) AS cantidad_viajes,
       CASE WHEN fecha_evento IN (SELECT day FROM days) THEN TIMESTAMP '2022-04-01 00:00:00' ELSE TIMESTAMP '2022-03-01 00:00:00' END AS loaded_timestamp
FROM t GROUP BY 1, 2, 3, 4, 5, 6, 7
"""
