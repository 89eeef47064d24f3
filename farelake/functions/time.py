"""Zone-independent time expressions on TIMESTAMP_NTZ columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to_hour(c) -> Column:
    """Floor a zone-less timestamp to the hour.

    Built from the timestamp's fields rather than ``date_trunc``, which
    converts to the session zone and moves times on clock-change days.
    """
    ts = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def floor_to_minutes(c, minutes: int) -> Column:
    """Floor a zone-less timestamp to a multiple of ``minutes`` (a divisor of 60) within its hour."""
    ts = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.minute(ts) - F.minute(ts) % minutes, F.lit(0))


def hour_of_day(c) -> Column:
    ts = F.col(c) if isinstance(c, str) else c
    return F.hour(ts)


def hours_between(start: Column, end: Column) -> Column:
    """Hours from one zone-less timestamp to another, with fractions."""
    second = lambda ts: F.extract(F.lit("SECOND"), ts).cast("double")
    return (F.datediff(end, start) * 24 + F.hour(end) - F.hour(start) + (F.minute(end) - F.minute(start)) / 60
            + (second(end) - second(start)) / 3600)


def as_date(value) -> Column:
    """A date literal from a date or ISO text."""
    return F.lit(str(value)).cast("date")


def as_timestamp_ntz(value) -> Column:
    """A zone-less timestamp literal from a datetime or ISO text."""
    return F.lit(str(value)).cast("timestamp_ntz")
