"""Flags and trailing metrics against a plain-Python computation, and typing edge cases.

The histories and raw values are generated or made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from farelake.operators import conform as C
from farelake.schemas import LANDING_SCHEMA


def _random_history(seed: int, n: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        length = rnd.choice([0, 1, 2, 6, 7, 8, 29, 30, 31])
        arrays = []
        for k in range(7):
            lo, hi = (0, 1) if k == 0 else (0, 9)
            arrays.append([None if rnd.random() < 0.15 else rnd.randint(lo, hi)
                           for _ in range(length + (1 if k == 6 and rnd.random() < 0.1 else 0))])
        rows.append((f"U{i % (n // 2)}", *arrays, dt.date(2021, 12, 31)))
    return rows


def _sum(xs):
    kept = [x for x in xs if x is not None]
    return sum(kept) if kept else None


def _mean(xs):
    kept = [x for x in xs if x is not None]
    return sum(kept) / len(kept) if kept else None


def _expected(row):
    user, act, amount, internal, normal, ac, first, last, day = row
    out = {"is_daily_active": act[0] if act else None,
           "is_monthly_active": 1 if (_sum(act) or 0) > 0 else 0,
           "is_weekly_active": 1 if (_sum(act[:7]) or 0) > 0 else 0}
    for suffix, n in (("7d", 7), ("30d", None)):
        out[f"amount_spent_{suffix}"] = _sum(amount[:n])
        out[f"num_internal_bus_{suffix}"] = _sum(internal[:n])
        out[f"num_normal_bus_{suffix}"] = _sum(normal[:n])
        out[f"num_ac_bus_{suffix}"] = _sum(ac[:n])
        out[f"median_first_travel_hour_{suffix}"] = _mean(first[:n])
        out[f"median_last_travel_hour_{suffix}"] = _mean(last[:n])
    return out


# Made-up raw values covering the typing rules' edges.
EDGES = [
    ("007", False), ("-0", False), ("+5", True), (" 5", True), ("5 ", True), ("1e3", True),
    ("2147483647", False), ("-2147483648", False), ("-2147483649", True), ("", True), ("٣", True),
]


@pytest.mark.parametrize("amount,rejected", EDGES)
def test_integer_edges(spark, amount, rejected):
    row = ("C1", "B1", "2022/01/01 06:15:00.1", "MO", amount, "1", "1", "4", "1.5", "-2.5", "R1", "1", "f")
    kept = C.conform_events(spark.createDataFrame([row], LANDING_SCHEMA)).count()
    assert kept == (0 if rejected else 1)


@pytest.mark.parametrize("lat,value", [
    ("\t-27.5 ", -27.5), ("  ", None), ("", None), (None, None), ("+1.", 1.0), (".5", 0.5),
    ("1e5", "reject"), ("1,5", "reject"), ("--1", "reject"), ("NaN", "reject")])
def test_coordinate_edges(spark, lat, value):
    row = ("C1", "B1", "2022/01/01 06:15:00.1", "MO", "1", "1", "1", "4", lat, "-2.5", "R1", "1", "f")
    rows = C.conform_events(spark.createDataFrame([row], LANDING_SCHEMA)).collect()
    if value == "reject":
        assert rows == []
    else:
        assert len(rows) == 1 and rows[0].latitude == value


@pytest.mark.parametrize("text,ok", [
    ("2022/01/01 06:15:00.1", True), ("2022/01/01 06:15:00.123456789", True),
    ("2022/01/01 06:15:00.1234567890", False), ("2022/01/01 06:15:00", False),
    ("2022/02/29 06:15:00.1", False), ("2024/02/29 06:15:00.1", True), ("2022/01/01 24:00:00.0", False),
    ("2022/01/01 06:60:00.0", False), ("2022/01/01 06:15:60.0", False), ("2022-01-01 06:15:00.1", False),
    ("2022/1/01 06:15:00.1", False)])
def test_tap_time_edges(spark, text, ok):
    row = ("C1", "B1", text, "MO", "1", "1", "1", "4", "1.5", "-2.5", "R1", "1", "f")
    assert C.conform_events(spark.createDataFrame([row], LANDING_SCHEMA)).count() == (1 if ok else 0)
