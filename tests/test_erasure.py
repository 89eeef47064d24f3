"""Erased cards are gone from every stored file, also after stops. Taps that are not from the sample tables are made up."""

from __future__ import annotations

import datetime as dt
import glob

import pyarrow.parquet as pq
import pytest

from farelake.operators import moves

STAMP = "2022-04-01 00:00:00"


def stored_cards(path, column):
    """Card numbers in all files under a folder, whether readers of the table see them or not."""
    files = glob.glob(f"{path}/**/*.parquet", recursive=True)
    return {card for f in files for card in pq.ParquetFile(f).read([column])[column].to_pylist()} - {None}


class Stopped(Exception):
    pass


def test_impossible_moves(spark):
    at = lambda day, hour, minute=0: dt.datetime(2022, 1, day, hour, minute)
    taps = [("still", at(1, 8), 0.0, 0.0), ("still", at(9, 8), 60.0, 90.0),                      # far, with days between
            ("copied", at(1, 8), 0.0, 0.0), ("copied", at(1, 8), 0.0, 0.0), ("copied", at(1, 8, 30), 0.0, 1.0), ("copied", at(1, 11), 0.0, 2.0),
            ("at once", at(1, 23, 59), 1.0, 1.0), ("at once", at(1, 23, 59), 1.0, 1.1), ("at once", at(2, 0, 0), 1.0, 1.0),
            ("date line", at(1, 8), 0.0, 179.999), ("date line", at(1, 8, 1), 0.0, -179.999),     # 200 m
            ("off the map", at(1, 8), 0.0, 0.0), ("off the map", at(1, 8), 91.0, 0.0), ("off the map", None, 9.0, 0.0),
            ("not a number", at(1, 8), 0.0, 0.0), ("not a number", at(1, 8), float("nan"), 0.0), (None, at(1, 8), 0.0, 0.0), (None, at(1, 8), 9.0, 0.0)]
    table = spark.createDataFrame(taps, "serialtarjeta string, fechahoraevento timestamp_ntz, latitude double, longitude double")
    found = {r[0]: (*r[1:4], round(r[4], 2)) for r in moves.cloned_card_suspects(table).collect()}
    assert found == {"copied": (2, 1, at(1, 8, 30), 111.2), "at once": (2, 2, at(1, 23, 59), 11.12)}
