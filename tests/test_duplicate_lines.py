"""Lines that occur twice, in one landing file or in several."""

from __future__ import annotations

from farelake.operators.analytics import duplicate_line_report
from farelake.schemas import LANDING_SCHEMA


def landing(spark, *lines):
    """Made-up lines: the file, then the first columns' texts; all others are NULL."""
    return spark.createDataFrame([(*cells, *[None] * (12 - len(cells)), file) for file, *cells in lines], LANDING_SCHEMA)


def test_only_equal_lines_count_as_repeated_or_shared(spark):
    rows = landing(spark, ("a", "x", "yz"), ("a", "x", "yz"), ("b", "x", "yz"), ("b", "xy", "z"), ("c", "x", None, "yz"),
                   ("c", "", "-"), ("d", None, "-"), ("d", None, "1:-"), ("e",), ("f",))
    found = {r["file_path"]: (r["lines"], r["repeated_lines"], r["shared_lines"]) for r in duplicate_line_report(rows).collect()}
    assert found == {"a": (2, 1, 1), "b": (2, 0, 1), "c": (2, 0, 0), "d": (2, 0, 0), "e": (1, 0, 1), "f": (1, 0, 1)}


def test_texts_of_lines_are_not_shuffled(spark, capsys):
    duplicate_line_report(landing(spark, ("a", "x"))).explain("formatted")
    shuffles = [part for part in capsys.readouterr().out.split("\n\n") if ") Exchange" in part and "Input" in part]
    assert shuffles
    assert not [part for part in shuffles if "serialtarjeta" in part]
