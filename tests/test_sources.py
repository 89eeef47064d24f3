"""Raw CSV files, table creation and round trips through the writers.

The CSV lines and card serials are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from farelake.operators import conform as C
from farelake.schemas import DAILY_ACTIVITY_SCHEMA, EVENT_SCHEMA, TRIP_MART_SCHEMA
from farelake.sources import tables as S

GOOD = [
    "AA01,R1,2022/01/03 07:00:00.250,ST,2300,1,1,4,-27.1, -58.2 ,10001,1",
    "AA01,R1,2022/01/03 07:00:00.250,ST,2300,1,1,4,-27.1, -58.2 ,10001,1",
    "AA02,R2,2022/01/04 23:59:59.9999,ES,-500,2,1,4,,,10002,3",
]
BAD = ["AA03,R3,2022/01/05 08:00:00.1,ST,12.5,3,1,4,-27.0,-58.0,10003,0"]


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + ("\n" if lines else ""))


def test_raw_csv_scan_lists_conforms_and_rejects(spark, scratch):
    raw = os.path.join(scratch, "landing")
    os.makedirs(raw)
    _write(raw, "taps_000.csv", GOOD)
    _write(raw, "taps_001.csv", BAD)
    _write(raw, "taps_002.csv", [])
    df = S.scan_raw_files(spark, raw, "csv")
    assert df.count() == 4
    files = {os.path.basename(r.file_path): r.rows for r in S.list_source_files(df).collect()}
    assert files == {"taps_000.csv": 3, "taps_001.csv": 1}
    one = [r.file_path for r in S.list_source_files(df).collect() if r.file_path.endswith("000.csv")][0]
    assert S.scan_one_file(df, one).count() == 3
    assert S.scan_one_file(df, one.upper()).count() == 0
    typed = C.conform_events(df).collect()
    assert len(typed) == 3
    assert {r.serialtarjeta for r in typed} == {"AA01", "AA02"}
    late = [r for r in typed if r.serialtarjeta == "AA02"][0]
    assert late.latitude is None and late.longitude is None
    assert late.fechahoraevento == dt.datetime(2022, 1, 4, 23, 59, 59, 999000)
    assert late.montoevento == -500
    padded = [r for r in typed if r.serialtarjeta == "AA01"][0]
    assert padded.longitude == -58.2
    bad = C.validate_landing_rows(df).collect()
    assert [(os.path.basename(r.file_path), r.column_name, r.raw_value, r.rows) for r in bad] == \
        [("taps_001.csv", "montoevento", "12.5", 1)]


def test_partitioned_round_trip_keeps_types_order_and_replaces_windows(spark, scratch):
    path = os.path.join(scratch, "daily")
    rows = [("U1", 1, 2, 100, 0, 2, 0, 7, 9, dt.date(2022, 1, 1)),
            (None, 0, 1, None, 0, 0, 0, 8, 8, dt.date(2022, 1, 1)),
            ("U1", 1, 1, 50, 1, 0, 0, 6, 6, dt.date(2022, 1, 2))]
    df = spark.createDataFrame(rows, DAILY_ACTIVITY_SCHEMA)
    S.write_partitioned_sorted(df, path, "snapshot_date", "user_id")
    back = S.read_partitioned(spark, path, DAILY_ACTIVITY_SCHEMA)
    assert back.columns == DAILY_ACTIVITY_SCHEMA.fieldNames()
    assert back.schema == DAILY_ACTIVITY_SCHEMA or \
        [f.dataType for f in back.schema] == [f.dataType for f in DAILY_ACTIVITY_SCHEMA]
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    replacement = spark.createDataFrame([("U2", 1, 3, 10, 0, 3, 0, 5, 6, dt.date(2022, 1, 2))],
                                        DAILY_ACTIVITY_SCHEMA)
    written = S.replace_date_partitions(spark, replacement, path, DAILY_ACTIVITY_SCHEMA,
                                        "snapshot_date", "user_id", "2022-01-02", "2022-01-03")
    assert written == ["2022-01-02"]
    again = S.read_partitioned(spark, path, DAILY_ACTIVITY_SCHEMA)
    assert again.where(F.col("snapshot_date") == "2022-01-01").count() == 2
    assert [r.user_id for r in again.where(F.col("snapshot_date") == "2022-01-02").collect()] == ["U2"]
    empty = spark.createDataFrame([], DAILY_ACTIVITY_SCHEMA)
    S.replace_date_partitions(spark, empty, path, DAILY_ACTIVITY_SCHEMA, "snapshot_date",
                              "user_id", "2022-01-01", "2022-01-01")
    assert S.read_partitioned(spark, path, DAILY_ACTIVITY_SCHEMA).where(
        F.col("snapshot_date") == "2022-01-01").count() == 0


def test_missing_table_reads_empty_and_catalog_operations(spark, scratch):
    assert S.read_partitioned(spark, os.path.join(scratch, "nothing"), EVENT_SCHEMA).count() == 0
    S.create_namespace(spark, "farelake_test_gold", os.path.join(scratch, "gold"))
    mart_path = os.path.join(scratch, "gold", "mart")
    S.create_table_from_schema(spark, "farelake_test_gold.mart", TRIP_MART_SCHEMA, mart_path,
                               "fecha_viaje")
    assert spark.table("farelake_test_gold.mart").count() == 0
    row = ("B1", "R1", 1, -27.0, -58.0, dt.datetime(2022, 1, 1, 6), dt.date(2022, 1, 1),
           100.0, 1, 1, dt.datetime(2022, 3, 1))
    S.append_rows(spark.createDataFrame([row], TRIP_MART_SCHEMA), mart_path, TRIP_MART_SCHEMA,
                  "fecha_viaje", "hora_viaje")
    registered = S.register_existing_table(spark, "farelake_test_gold.mart_again", mart_path,
                                           "fecha_viaje", TRIP_MART_SCHEMA)
    assert registered.count() == 1
    ext = os.path.join(scratch, "external")
    kept = S.external_table_write_drop(spark, spark.createDataFrame([row], TRIP_MART_SCHEMA),
                                       "farelake_test_ext", ext, "fecha_viaje")
    assert kept.count() == 1
    assert not spark.catalog.tableExists("farelake_test_ext")
    S.create_table_from_query(spark, "farelake_test_gold.events_shape",
                              spark.createDataFrame([], EVENT_SCHEMA),
                              os.path.join(scratch, "gold", "events"), "fecha_evento")
    assert spark.table("farelake_test_gold.events_shape").columns[-1] == "fecha_evento"
    out = S.sql_over_layers(spark, {"m": registered},
                            "SELECT COUNT(*) AS n FROM m WHERE id_ruta = :route", {"route": "R1"})
    assert out.first().n == 1


def test_raw_folder_ingest_loads_only_new_files(spark, scratch):
    from farelake.plans import ingest as G
    raw = os.path.join(scratch, "raw", "2022", "02", "01")
    os.makedirs(raw)
    _write(raw, "taps_000.csv", GOOD)
    log = os.path.join(scratch, "log")
    first = G.ingest_raw_folder(spark, os.path.join(scratch, "raw", "*", "*", "*"), log)
    assert first.appended.count() == 3
    _write(raw, "taps_001.csv", BAD)
    _write(raw, "taps_003.csv", GOOD[:1])
    second = G.ingest_raw_folder(spark, os.path.join(scratch, "raw", "*", "*", "*"), log)
    assert second.appended.count() == 1
    assert [os.path.basename(r.file_path) for r in second.rejected_files().collect()] == ["taps_001.csv"]
    assert G.read_log(spark, log).count() == 4


def test_tables_are_written_with_the_declared_compression(spark, scratch):
    rows = spark.range(3).select("id", F.lit("2022-01-03").cast("date").alias("day"))
    S.write_partitioned_sorted(rows, f"{scratch}/sorted", "day", "id")
    S.write_dates_in_place(rows, f"{scratch}/placed", "day", 1)
    files = [name for _, _, names in os.walk(scratch) for name in names if name.endswith(".parquet")]
    assert files and all(name.endswith(".zstd.parquet") for name in files)
