"""Card statements from the store laid out by card. All taps are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from farelake.plans import statements
from farelake.schemas import EVENT_SCHEMA


def taps_of(cards):
    at = dt.datetime(2022, 1, 3, 7)
    return [(card, f"bus {i % 7}", at + dt.timedelta(minutes=i), "ST", i, 1, 1, 4, 1.0, 2.0, "r", 1, at.date() if i % 5 else None, "f.csv")
            for i, card in enumerate(cards)]


def rows_read(df) -> int:
    """Rows that the scan hands on, before the filter sees them."""
    plan = df._jdf.queryExecution().executedPlan()
    df._jdf.queryExecution().toRdd().count()
    scan = plan.collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_statement_lists_exactly_the_taps_of_its_cards(spark, scratch):
    cards = ["busy"] * 300 + [f"c{i:03}" for i in range(200)] * 2 + ["Ab", "ab", "ab ", "", None, None]
    taps = taps_of(cards)
    taps += taps[-8:]
    path = f"{scratch}/store"
    events = spark.createDataFrame(taps, EVENT_SCHEMA)
    statements.store_taps_by_card(events.limit(0), path)
    statements.store_taps_by_card(events, path)
    many = [f"c{i:03}" for i in range(0, 200, 3)]
    for asked in (["ab"], ["ab", "ab", None, "unknown"], ["", "busy"], many, [], [None]):
        found = Counter(map(tuple, statements.card_statement(spark, path, asked).collect()))
        assert found == Counter(t for t in taps if t[0] is not None and t[0] in asked)
    report = statements.skipped_share(spark, path, ["c007"]).first()
    assert report.files_needed == 1 < report.files and 0.9 < report.skipped < 1
    assert statements.skipped_share(spark, path, ["unknown"]).first().skipped == 1


def test_search_skips_row_groups_by_range_and_by_bloom_filter(spark, scratch, monkeypatch):
    monkeypatch.setattr(statements, "CARD_GROUPS", 1)
    path = f"{scratch}/store"
    events = spark.createDataFrame(taps_of([f"c{i:05}" for i in range(0, 40_000, 2)]), EVENT_SCHEMA)
    statements.store_taps_by_card(events, path, row_group_bytes=64 << 10)
    assert 0 < rows_read(statements.card_statement(spark, path, ["c00100"])) < 20_000 / 2
    # Between two cards of the store, so only the Bloom filter can tell that it is absent.
    assert rows_read(statements.card_statement(spark, path, ["c00101"])) == 0
