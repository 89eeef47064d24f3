"""A small hand-checked example: eight raw taps in two files, typed, aggregated
and rolled into the card history, with the expected values worked out by hand.

The card serials, readers and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from farelake.operators import conform as C
from farelake.operators import marts as M
from farelake.schemas import LANDING_SCHEMA

RAW = [
    ("C1", "B1", "2022/01/01 06:15:00.123456", "MO", "2300", "1", "1", "4", "-25.30", "-57.60", "R1", "1", "f1"),
    ("C1", "B1", "2022/01/01 06:45:10.5", "MO", "2300", "2", "1", "4", "-25.30", "-57.60", "R1", "1", "f1"),
    ("C2", "B1", "2022/01/01 06:59:59.999", "MO", "2300", "1", "1", "4", " -25.30 ", "-57.60", "R1", "1", "f1"),
    ("C1", "B2", "2022/01/01 18:00:00.000", "MO", "3400", "3", "2", "4", "", "  ", "R2", "3", "f1"),
    ("C2", "B1", "2022/01/01 07:00:00.000", "MO", "50000", "2", "1", "10", "-25.30", "-57.60", "R1", "1", "f1"),
    ("C1", "B3", "2022/01/02 00:00:00.000", "MO", "1000", "4", "3", "4", "-25.28", "-57.63", "R3", "0", "f2"),
    ("C3", "B4", "2022/01/02 23:59:59.999", "ES", "1150", "1", "3", "4", "-25.28", "-57.63", "R3", "2", "f2"),
    ("C2", "B1", "2022/01/04 08:30:00.000", "MO", "2300", "3", "1", "4", "-25.30", "-57.60", "R1", "1", "f2"),
]


@pytest.fixture(scope="module")
def events(spark):
    landing = spark.createDataFrame(RAW, LANDING_SCHEMA)
    return C.conform_events(landing).cache()


def test_conform_keeps_every_row_and_truncates_to_millis(events):
    rows = events.orderBy("fechahoraevento").collect()
    assert len(rows) == 8
    first = [r for r in rows if r.consecutivoevento == 1 and r.serialtarjeta == "C1"][0]
    assert first.fechahoraevento == dt.datetime(2022, 1, 1, 6, 15, 0, 123000)
    blank = [r for r in rows if r.idsam == "B2"][0]
    assert blank.latitude is None and blank.longitude is None
    padded = [r for r in rows if r.serialtarjeta == "C2" and r.consecutivoevento == 1][0]
    assert padded.latitude == -25.30


def test_trips_per_bus_hour(events):
    mart = M.trips_per_bus_hour(events, "2022-01-01", "2022-01-04", "2022-03-01 00:00:00")
    got = {(r.id_transporte, r.hora_viaje): (r.total_recaudado, r.cantidad_tarjetas, r.cantidad_viajes)
           for r in mart.collect()}
    assert got == {
        ("B1", dt.datetime(2022, 1, 1, 6)): (6900.0, 2, 3),
        ("B2", dt.datetime(2022, 1, 1, 18)): (3400.0, 1, 1),
        ("B3", dt.datetime(2022, 1, 2, 0)): (1000.0, 1, 1),
        ("B4", dt.datetime(2022, 1, 2, 23)): (1150.0, 1, 1),
        ("B1", dt.datetime(2022, 1, 4, 8)): (2300.0, 1, 1),
    }


def test_daily_user_activity(events):
    daily = M.daily_user_activity(events, "2022-01-01", "2022-01-04")
    got = {(str(r.snapshot_date), r.user_id): tuple(r)[1:9] for r in daily.collect()}
    assert got == {
        ("2022-01-01", "C1"): (1, 3, 8000, 0, 2, 1, 6, 18),
        ("2022-01-01", "C2"): (1, 1, 2300, 0, 1, 0, 6, 6),
        ("2022-01-02", "C1"): (1, 1, 1000, 1, 0, 0, 0, 0),
        ("2022-01-02", "C3"): (1, 1, 1150, 0, 0, 0, 23, 23),
        ("2022-01-04", "C2"): (1, 1, 2300, 0, 1, 0, 8, 8),
    }


def _empty_history(spark):
    from farelake.schemas import HISTORY_SCHEMA
    return spark.createDataFrame([], HISTORY_SCHEMA)


def test_malformed_values_reject_the_whole_file(spark):
    # Made-up rows: file g holds one amount that is not an integer.
    good = ("C1", "B1", "2022/01/01 06:15:00.1", "MO", "2300", "1", "1", "4", "1.0", "2.0", "R1", "1", "ok")
    bad_rows = [
        ("C1", "B1", "2022/01/01 06:15:00.1", "MO", "12.5", "1", "1", "4", "1.0", "2.0", "R1", "1", "g"),
        ("C1", "B1", "2022/01/01 06:16:00.1", "MO", "100", "1", "1", "4", "1.0", "2.0", "R1", "1", "g"),
        ("C1", "B1", "2022/02/30 06:15:00.1", "MO", "1", "1", "1", "4", "1.0", "2.0", "R1", "1", "h"),
        ("C1", "B1", "2022/01/01 06:15:00", "MO", "1", "1", "1", "4", "1.0", "2.0", "R1", "1", "i"),
        ("C1", "B1", "2022/01/01 06:15:00.1", "MO", "2147483648", "1", "1", "4", "1.0", "2.0", "R1", "1", "j"),
        ("C1", "B1", "2022/01/01 06:15:00.1", "MO", "", "1", "1", "4", "1.0", "2.0", "R1", "1", "k"),
        ("C1", "B1", "2022/01/01 06:15:00.1", "MO", "1", "1", "1", "4", "abc", "2.0", "R1", "1", "l"),
    ]
    landing = spark.createDataFrame([good] + bad_rows, LANDING_SCHEMA)
    kept = C.conform_events(landing).select("_source_file").distinct().collect()
    assert [r[0] for r in kept] == ["ok"]
    bad = {(r.file_path, r.column_name, r.raw_value) for r in C.validate_landing_rows(landing).collect()}
    assert bad == {("g", "montoevento", "12.5"), ("h", "fechahoraevento", "2022/02/30 06:15:00.1"),
                   ("i", "fechahoraevento", "2022/01/01 06:15:00"), ("j", "montoevento", "2147483648"),
                   ("k", "montoevento", ""), ("l", "latitude", "abc")}


def test_word_count_keeps_empty_tokens(spark):
    df = spark.createDataFrame([("a  b ",), ("",), (None,), ("A a\tb",)], "text string")
    got = {r.word: r["count"] for r in M.word_count(df, "text").collect()}
    assert got == {"a": 1, "": 3, "b": 1, "A": 1, "a\tb": 1}
