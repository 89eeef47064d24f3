"""Sketch-based estimates stay within their stated error of the exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelake.operators import analytics as A
from farelake.operators.marts import trips_per_bus_hour
from farelake.plans import common as c

KEYS = ["id_transporte", "id_ruta", "tipo_transporte", "latitude", "longitude", "hora_viaje",
        "fecha_viaje"]


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_cards_per_bus_hour_within_ten_percent(spark, data_root, sample):
    events = c.events(spark, f"{data_root}/{sample}")
    approx = A.approx_cards_per_bus_hour(events, "2022-01-01", "2022-01-31").alias("a")
    exact = trips_per_bus_hour(events, "2022-01-01", "2022-01-31", c.LOADED_AT).alias("e")
    on = [F.col(f"a.{k}").eqNullSafe(F.col(f"e.{k}")) for k in KEYS]
    cond = on[0]
    for o in on[1:]:
        cond = cond & o
    joined = approx.join(exact, cond, "full_outer").select(
        "a.approx_cards", "a.trips", "e.cantidad_tarjetas", "e.cantidad_viajes").collect()
    assert all(r.approx_cards is not None and r.cantidad_tarjetas is not None for r in joined)
    for r in joined:
        assert r.trips == r.cantidad_viajes
        if r.cantidad_tarjetas == 0:
            assert r.approx_cards == 0
        else:
            assert abs(r.approx_cards - r.cantidad_tarjetas) <= 0.1 * r.cantidad_tarjetas


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_cards_per_day_within_five_percent(spark, data_root, sample):
    events = c.events(spark, f"{data_root}/{sample}")
    exact = (events.where((F.col("tipoevento") == 4) & F.col("fecha_evento").isNotNull())
             .groupBy("fecha_evento").agg(F.count_distinct("serialtarjeta").alias("exact"),
                                          F.count(F.lit(1)).alias("n")))
    rows = A.approx_distinct_cards_per_day(events).join(exact, "fecha_evento", "full_outer").collect()
    for r in rows:
        assert r.trips == r.n
        assert abs(r.approx_cards - r.exact) <= 0.05 * r.exact


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_route_day_cards_from_hourly_sketches(spark, data_root, sample):
    from farelake.plans import reports
    folder = f"{data_root}/{sample}"
    est = reports.route_day_cards_from_hourly_sketches(spark, folder)
    exact = (A.daily_route_revenue(c.events(spark, folder))
             .where(F.col("fecha_evento").between(F.lit("2022-01-01").cast("date"),
                                                  F.lit("2022-01-31").cast("date"))))
    on = (est["fecha_evento"] == exact["fecha_evento"]) & \
        est["idrutaestacion"].eqNullSafe(exact["idrutaestacion"])
    rows = est.join(exact, on, "full_outer").select(
        est["est_cards"], est["trips"].alias("t1"), exact["cards"], exact["trips"].alias("t2")).collect()
    assert rows
    for r in rows:
        assert r.t1 == r.t2
        assert abs(r.est_cards - r.cards) <= 0.05 * max(r.cards, 1)
