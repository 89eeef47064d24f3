"""Runs that follow a stopped one end in the tables of a clean run."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.testing import assertDataFrameEqual

from farelake.operators import conform as C
from farelake.operators.marts import daily_user_activity, trips_per_bus_hour
from farelake.plans import common as c
from farelake.plans import ingest as G
from farelake.schemas import  EVENT_SCHEMA
from farelake.sources import tables as S
from farelake.streaming import jobs as J

FIRST, LAST = "2022-01-01", "2022-01-31"


def _log_with_new_files(spark, folder):
    """Stored log and the typed rows of the landing files it lacks, straight from the operators."""
    events = S.conform_to(c.events(spark, folder), EVENT_SCHEMA)
    new = C.conform_events(c.landing(spark, folder)).join(events.select("_source_file").distinct(), "_source_file", "left_anti")
    return events.unionByName(new)


def test_file_cut_short_by_a_stop_is_loaded_whole(spark, sf0001, scratch):
    landing, events = c.landing(spark, sf0001), c.events(spark, sf0001)
    clean, log = os.path.join(scratch, "clean"), os.path.join(scratch, "log")
    whole = G.ingest_landing_files(spark, landing, clean, earlier=events)
    # A run that stopped after one row: its manifest is there, its batch isn't marked as written.
    whole.manifest.write.parquet(f"{log}/manifests/batch=b1")
    (whole.appended.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .partitionBy("fecha_evento").parquet(f"{log}/rows/batch=b1"))
    assert G.read_log(spark, log).count() == 0
    G.ingest_landing_files(spark, landing, log, earlier=events)
    assertDataFrameEqual(G.read_log(spark, log), whole.appended)


def test_csv_folder_streamed_in_two_steps_loads_each_file_once(spark, scratch):
    raw, log, ck = (os.path.join(scratch, name) for name in ("raw", "log", "ck"))
    os.makedirs(raw)
    # Made-up taps.
    line = "0000000000AAAA,00000000B1,2022/02/01 08:00:0{}.0,ST,100,1,1,4,1.5,2.5,0001,1\n"
    for step in range(2):
        with open(os.path.join(raw, f"taps_{step}.csv"), "w") as out:
            out.writelines(line.format(second) for second in range(step + 1))
        J.stream_ingest_landing(spark, J.raw_file_stream(spark, raw), log, ck)
    files = G.read_log(spark, log).groupBy(F.element_at(F.split("_source_file", "/"), -1)).count()
    assert {tuple(r) for r in files.collect()} == {("taps_0.csv", 1), ("taps_1.csv", 2)}
