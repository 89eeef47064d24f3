"""Files sent twice are found without moving the rows of all others."""

from __future__ import annotations

from farelake.operators import log_repair as R
from farelake.plans import log_repair as L
from farelake.schemas import EVENT_SCHEMA

ROWS = {"a": [1, 5, 9], "b": [9, 9, 5, 1], "c": [1, 9], "d": [2, 3]}  # taps by file, made up for this test


def tap_log(spark):
    taps = [{f.name: None for f in EVENT_SCHEMA.fields} | {"consecutivoevento": tap, "_source_file": name}
            for name, held in ROWS.items() for tap in held]
    return spark.createDataFrame(taps, EVENT_SCHEMA)


def test_only_files_that_may_be_copies_are_compared(spark):
    alike = {r[0] for r in R.files_alike(tap_log(spark)).collect()}
    assert {"a", "b"} <= alike
    assert "d" not in alike


def test_file_that_shares_only_some_rows_stays(spark, scratch):
    log = tap_log(spark)
    assert [tuple(r) for r in R.resent_files(log).collect()] == [("b", "a")]
    left = L.drop_resent(log, scratch).log.select("_source_file", "consecutivoevento").collect()
    assert sorted(map(tuple, left)) == [(name, tap) for name in "acd" for tap in ROWS[name]]
