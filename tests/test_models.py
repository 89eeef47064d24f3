"""Predictive reports: held-out accuracy for churn, brute force for the forecast
and the stop clustering.  Rows built here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from farelake.operators import clustering as K
from farelake.operators import models as Mo
from farelake.plans import models as P
from farelake.schemas import EVENT_SCHEMA


def _events(spark, rows):
    """Event-log rows from (card, bus, time, route, lat, lon) tuples; all trips."""
    full = [(card, bus, ts, "ST", 1000, 1, 1, 4, lat, lon, route, 1, ts.date(), "f")
            for card, bus, ts, route, lat, lon in rows]
    return spark.createDataFrame(full, EVENT_SCHEMA)


def test_churn_model_beats_chance_on_held_out_days(spark, sf001):
    history = P.january_history(spark, sf001)
    model = Mo.fit_churn_model(history, "2022-01-17")
    held_out = (Mo.churn_features(history)
                .where(F.col("snapshot_date").between(F.lit("2022-01-18").cast("date"),
                                                      F.lit("2022-01-24").cast("date")))
                .join(Mo.churn_labels(history), ["user_id", "snapshot_date"]))
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(held_out))
    assert auc > 0.7
    scored = Mo.score_churn(model, history, "2022-01-31")
    risks = [r.churn_risk for r in scored.collect()]
    assert risks and all(0.0 <= r <= 1.0 for r in risks)


def test_forecast_is_the_weekday_hour_mean_of_recent_weeks(spark):
    start = dt.date(2022, 1, 10)
    rows = []
    for day in range(21):
        d = start + dt.timedelta(days=day)
        for k in range(day % 4):
            rows.append((f"c{k}", "B1", dt.datetime.combine(d, dt.time(8, k)), "R1", 1.0, 2.0))
        if d.weekday() == 0:
            rows.append(("c9", "B2", dt.datetime.combine(d, dt.time(17, 30)), None, None, None))
    events = _events(spark, rows)
    end = start + dt.timedelta(days=20)
    got = {(r.idrutaestacion, r.forecast_hour): r.forecast_trips
           for r in Mo.forecast_route_demand(events, end.isoformat(), weeks=3).collect()}
    expected = defaultdict(float)
    for _, _, ts, route, _, _ in rows:
        expected[(route, ts.weekday(), ts.hour)] += 1 / 3
    assert len(got) == 2 * 7 * 24
    for (route, hour_ts), value in got.items():
        assert value == pytest.approx(expected.get((route, hour_ts.weekday(), hour_ts.hour), 0.0))
        assert end < hour_ts.date() <= end + dt.timedelta(days=7)


def test_clusters_assign_each_point_to_its_nearest_centre(spark):
    base = dt.datetime(2022, 1, 5, 9)
    pts = []
    for i, (dlat, dlon) in enumerate([(0, 0), (0.0003, 0.0001), (-0.0002, 0.0002), (0.0001, -0.0003)]):
        pts.append(("c1", "B1", base, "R1", -27.4000 + dlat, -58.9000 + dlon))
        pts.append(("c2", "B1", base, "R1", -27.4100 + dlat, -58.9000 + dlon))
        pts.append(("c3", "B1", base, "R2", -27.4000 + dlat, -58.9000 + dlon))
    pts.append(("c4", "B1", base, "R1", -27.5, -58.5))          # a far, isolated position
    pts.append(("c5", "B1", base, None, -27.4, -58.9))          # a route without a code
    pts.append(("c5", "B1", base, "R1", None, -58.9))           # no position: not clustered
    events = _events(spark, pts)
    assigned = K.cluster_points(events, radius=0.002, rounds=5).collect()
    centres = defaultdict(list)
    for r in assigned:
        centres[(r.route, r.cid)].append((r.lat, r.lon, r.taps))
    means = {k: (sum(a * w for a, _, w in v) / sum(w for *_, w in v),
                 sum(b * w for _, b, w in v) / sum(w for *_, w in v)) for k, v in centres.items()}
    for r in assigned:
        own = means[(r.route, r.cid)]
        near = min(math.dist((r.lat, r.lon), m) for (route, _), m in means.items() if route == r.route)
        assert math.dist((r.lat, r.lon), own) <= near + 1e-9
    clusters = K.stop_location_clusters(events, radius=0.002).collect()
    by_route = defaultdict(list)
    for c in clusters:
        by_route[c.idrutaestacion].append(c)
    assert sorted(c.positions for c in by_route["R1"]) == [1, 4, 4]
    assert [c.positions for c in by_route["R2"]] == [4]
    assert [c.positions for c in by_route[None]] == [1]
    assert sum(c.taps for c in clusters) == len(pts) - 1
