"""Strict typing of raw tap text, as JVM-side column expressions.

Each field has a pair of expressions: one says whether a raw value is
malformed, the other gives the typed value of a well-formed one.  A NULL
raw value is never malformed and types to NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z: a dollar sign would also match before a final line break.
# Integer text: an optional minus sign then ASCII decimal digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Tap time text: yyyy/MM/dd HH:mm:ss, a dot and 1 to 9 fraction digits.
TIMESTAMP_PATTERN = r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,9}\z"
# Coordinate text after trimming: a plain decimal number.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# White space stripped from coordinates: space, tab, CR, LF, VT, FF.
COORD_BLANKS = " \t\r\n\u000b\u000c"



def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_value(c) -> Column:
    """32-bit integer of well-formed text, else NULL."""
    s = _col(c)
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("int"))


def integer_malformed(c) -> Column:
    """True when non-NULL text is not an in-range 32-bit integer."""
    s = _col(c)
    return s.isNotNull() & integer_value(s).isNull()


def _tap_time(s: Column) -> tuple:
    """(well-formed flag, zone-less timestamp to the millisecond) of tap time text.

    The fields are cut out by position and built into a TIMESTAMP_NTZ with
    ``try_make_timestamp_ntz``, which is NULL for impossible dates such as
    30 February; second 60 is rejected explicitly.  Building from fields
    never involves the session time zone, and the fraction is cut (not
    rounded) to three digits so a value never moves into the next second.
    """
    def part(pos, length):
        return F.substring(s, pos, length).try_cast("int")

    seconds = F.concat(F.substring(s, 18, 2), F.lit("."),
                       F.rpad(F.substring(s, 21, 3), 3, "0")).try_cast("decimal(5,3)")
    ts = F.call_function("try_make_timestamp_ntz", part(1, 4), part(6, 2), part(9, 2),
                         part(12, 2), part(15, 2), seconds)
    ok = s.rlike(TIMESTAMP_PATTERN) & (part(18, 2) < 60) & ts.isNotNull()
    return ok, ts


def timestamp_malformed(c) -> Column:
    """True when non-NULL text is not a real tap time with a 1-9 digit fraction."""
    s = _col(c)
    ok, _ = _tap_time(s)
    return s.isNotNull() & ~F.coalesce(ok, F.lit(False))


def timestamp_value(c) -> Column:
    """Zone-less timestamp of well-formed tap time text, truncated to the millisecond."""
    ok, ts = _tap_time(_col(c))
    return F.when(ok, ts)


def coordinate_text(c) -> Column:
    """Trimmed coordinate text; blank becomes NULL."""
    trimmed = F.btrim(_col(c), F.lit(COORD_BLANKS))
    return F.nullif(trimmed, F.lit(""))


def coordinate_malformed(c) -> Column:
    t = coordinate_text(c)
    return t.isNotNull() & ~t.rlike(DECIMAL_PATTERN)


def coordinate_value(c) -> Column:
    t = coordinate_text(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def event_date_from_text(c) -> Column:
    """Calendar date of the first ten characters read as yyyy/MM/dd, NULL if not a real date."""
    s = _col(c)
    head = F.substring(s, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"),
                  F.try_to_timestamp(head, F.lit("yyyy/MM/dd")).cast("date"))
