"""Properties of the jobs: equivalent plans agree, reruns change nothing,
and the physical plans keep the shape the design relies on."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from farelake.operators.marts import daily_user_activity, trips_per_bus_hour
from farelake.plans import common as c
from farelake.plans import ingest as G
from farelake.schemas import EVENT_SCHEMA, LANDING_SCHEMA
from farelake.sources import tables as S
from farelake.streaming import jobs as J


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_rerun_appends_nothing(spark, sf0001, scratch):
    log, events = os.path.join(scratch, "log"), c.events(spark, sf0001)
    first = G.ingest_landing_files(spark, c.landing(spark, sf0001), log, earlier=events)
    assert first.appended.count() > 0
    assert _same(G.rejected_files(spark, log), first.rejected_files())
    second = G.ingest_landing_files(spark, c.landing(spark, sf0001), log, earlier=events)
    assert second.appended.count() == 0
    assert second.manifest.where(F.col("status") == "loaded").count() == 0
    assert G.read_log(spark, log, events).count() == events.count() + first.appended.count()


def test_stream_restart_loads_no_file_twice(spark, sf0001, scratch):
    log, events = os.path.join(scratch, "log"), c.events(spark, sf0001)
    ck = os.path.join(scratch, "ck")
    for _ in range(2):
        stream = J.table_stream(spark, sf0001, "tap_landing", LANDING_SCHEMA)
        J.stream_ingest_landing(spark, stream, log, ck, events)
    expected = (G.file_manifest(c.landing(spark, sf0001), events)
                .where(F.col("status") == "loaded").agg(F.sum("lines")).first()[0] or 0)
    assert G.read_log(spark, log).count() == expected


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_partition_and_predicate_pushdown(spark, sf0001, scratch):
    log = os.path.join(scratch, "log")
    S.append_rows(c.events(spark, sf0001), f"{log}/rows/batch=b0", EVENT_SCHEMA, "fecha_evento", "fechahoraevento")
    mart = trips_per_bus_hour(G.read_log(spark, log), "2022-01-01", "2022-01-31", c.LOADED_AT)
    plan = _plan(mart)
    assert "PartitionFilters: [isnotnull(fecha_evento" in plan
    assert "PushedFilters: [IsNotNull(tipoevento), EqualTo(tipoevento,4)]" in plan
    assert "ReadSchema: struct<serialtarjeta:string,idsam:string,fechahoraevento:timestamp_ntz" in plan


def test_continuous_stream_matches_batch(spark, sf0001, scratch):
    stream = J.table_stream(spark, sf0001, "tap_events", EVENT_SCHEMA)
    state, ck = os.path.join(scratch, "state"), os.path.join(scratch, "ck")
    query = J.stream_daily_active_cards(spark, stream, state, ck, processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    events = c.events(spark, sf0001)
    batch = (events.where((F.col("tipoevento") == 4) & F.col("fecha_evento").isNotNull())
             .groupBy("fecha_evento").agg(F.count_distinct("serialtarjeta").alias("cards"),
                                          F.count(F.lit(1)).alias("trips")))
    assert _same(J.daily_active_report(spark, state), batch)
