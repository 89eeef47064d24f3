"""Nearest stops, journeys and quoted landing files against plain Python. All taps are made up."""

from __future__ import annotations

import csv
import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from farelake.operators import stops
from farelake.plans import ingest as G
from farelake.schemas import EVENT_SCHEMA
from farelake.streaming import jobs as J
from farelake.streaming import journeys


def kilometres(a, b):
    (lat1, lon1), (lat2, lon2) = a, b
    h = math.sin(math.radians(lat1 - lat2) / 2) ** 2 + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(math.radians(lon1 - lon2) / 2) ** 2
    return round(2 * 6371.0088 * math.asin(min(1, math.sqrt(h))), 9)


def test_nearest_stops_match_brute_force(spark):
    draw = random.Random(1)
    anywhere = lambda: (draw.uniform(-90, 90), draw.uniform(-180, 180))
    town = lambda: (-27.4 + draw.uniform(0, 0.05), -59 + draw.uniform(0, 0.05))
    places = {"world": [anywhere() for _ in range(40)], "town": [town() for _ in range(60)], "tie": [(1.0, 2.0), (1.0, 0.0), (3.0, 1.0)], "date line": [(0.0, 179.99), (0.0, -170.0)]}
    points = [(g, *p) for g, p in [*(("world", anywhere()) for _ in range(60)), *(("town", town()) for _ in range(60)), ("town", (60.0, 100.0)),
                                   ("tie", (1.0, 1.0)), ("date line", (0.0, -179.99)), ("world", (90.0, 5.0))]]
    schema = "route string, latitude double, longitude double"
    table = spark.createDataFrame([(g, *p) for g, own in places.items() for p in own], schema)
    found = stops.nearest_stops(spark.createDataFrame([*points, *points, ("no stops", 1.0, 1.0)], schema), table, "route").collect()
    expected = {(g, *p, *min(places[g], key=lambda s: (kilometres(s, p), s))) for g, *p in points}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def tap(card, at, delivered, bus="b", amount=5):
    file = f"s3a://taps/landing/{delivered:%Y/%m/%d}/c/t.csv" if delivered else "elsewhere.csv"
    return (card, bus, at, "ST", amount, 1, 1, 4, 1.0, 2.0, "r", 1, at.date(), file)


def expected_journeys(taps):
    by_card, out = {}, []
    for t in sorted(taps, key=lambda t: (t[0], t[2])):
        delivered = t[13].split("landing/")
        if len(delivered) == 1 or (dt.date(*map(int, delivered[1].split("/")[:3])) - t[2].date()).days > 40:
            continue
        own = by_card.setdefault(t[0], [])
        if own and t[2] - own[-1][-1][2] <= dt.timedelta(hours=1):
            own[-1].append(t)
        else:
            own.append([t])
    for card, own in by_card.items():
        for j in own:
            amounts = [t[4] for t in j if t[4] is not None]
            out.append((card, j[0][2], j[-1][2], len(j), len({t[1] for t in j}), 1, sum(amounts) if amounts else None))
    return sorted(out, key=str)


def test_journeys_across_restarts_late_taps_and_a_repeated_batch(spark, scratch):
    draw, start, taps, portions = random.Random(3), dt.datetime(2022, 1, 1), [], []
    for day in range(0, 120, 8):
        delivered = (start + dt.timedelta(days=day)).date()
        own = []
        for _ in range(60):
            at = dt.datetime.combine(delivered, dt.time()) - dt.timedelta(days=draw.choice([0, 0, 1, 8, 39, 40, 41])) + dt.timedelta(minutes=draw.randint(0, 1439))
            own.append(tap(draw.choice("abc"), at, draw.choice([delivered] * 9 + [None]), draw.choice("xyz"), draw.choice([5, None, -2])))
        taps += own
        portions.append(own)
    path, source, checkpoint = (os.path.join(scratch, n) for n in ("state", "taps", "checkpoint"))
    for own in portions:
        spark.createDataFrame(own, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        journeys.stream_card_journeys(spark, spark.readStream.schema(EVENT_SCHEMA).parquet(source), path, checkpoint, settle_every=3)
    result = lambda: sorted((tuple(r) for r in journeys.card_journeys(spark, path).collect()), key=str)
    assert result() == expected_journeys(taps)
    journeys.settle_journeys(spark, path, 14)  # as after a stop behind the last batch
    assert result() == expected_journeys(taps)
    newest = spark.read.parquet(f"{path}/journeys/batch=14")
    assert newest.where("settled = 'true'").count() > 0
    assert newest.where("settled = 'false'").agg(F.min("journey_end")).first()[0] >= dt.datetime(2022, 4, 23) - dt.timedelta(days=40, hours=1)


def test_quoted_fields_come_back_unchanged(spark, scratch):
    folder, log, checkpoint = (os.path.join(scratch, n) for n in ("raw", "log", "checkpoint"))
    os.makedirs(folder)
    promos = ['a, b', 'say "yes"', 'back\\slash', 'two\nlines', 'dos\r\nlines', '  spaces ', '"', '\\"', "é, ü", ""]
    for k, part in enumerate((promos[:5], promos[5:], ["x"])):
        with open(os.path.join(folder, f"taps_{k}.csv"), "w", newline="", encoding="utf-8") as out:
            amount = "abc" if k == 2 else "100"  # the last file holds a malformed amount
            csv.writer(out, lineterminator="\n").writerows(["0A", "B1", "2022/02/01 08:00:00.0", p, amount, "1", "1", "4", " ", "2.5", "0001", "1"] for p in part)
        J.stream_ingest_landing(spark, J.raw_file_stream(spark, folder), log, checkpoint)
    rows = G.read_log(spark, log)
    assert sorted((r["producto"] for r in rows.collect()), key=str) == sorted((p or None for p in promos), key=str)
    assert [r[0].rsplit("/", 1)[1] for r in G.rejected_files(spark, log).collect()] == ["taps_2.csv"]
    again = G.ingest_raw_folder(spark, folder, os.path.join(scratch, "batch-log"))
    assert again.appended.count() == len(promos)
