"""Cleaning and derivation expressions for incident columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.schemas import REPORT_DATE_FORMAT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hhmm_to_time(c: Column | str) -> Column:
    """An ``HHMM`` integer as ``HH:MM:00`` text; impossible times become null.

    930 gives 09:30:00 and 5 gives 00:05:00.  Values outside 0..2359, or whose
    last two digits are 60 or more, are null.
    """
    t = _col(c)
    valid = t.between(0, 2359) & ((t % 100) < 60)
    return F.when(valid, F.format_string("%02d:%02d:00", (t / 100).cast("int"), t % 100))


def parse_report_date(c: Column | str) -> Column:
    """Date of an ``M/D/YYYY h:mm:ss AM`` text, fields padded or not; null if invalid."""
    return F.try_to_date(_col(c), REPORT_DATE_FORMAT)


# A valid clock time as text: two-digit hour 00-23, minute and second 00-59.
CLOCK_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def coerce_date(c: Column | str, strict: bool = False) -> Column:
    """An ISO ``YYYY-MM-DD`` text (or a date) as a date.

    Text that is not a date becomes null, or, with ``strict``, fails the
    query under ANSI mode.
    """
    v = _col(c)
    return F.to_date(v) if strict else v.try_cast("date")


def coerce_time(c: Column | str) -> Column:
    """An ``HH:MM:SS`` text kept as it is when it is a valid clock time, else null."""
    t = _col(c)
    return F.when(t.rlike(CLOCK_TIME), t)


def hour_of_day(c: Column | str) -> Column:
    """Hour 0-23 of an ``HH:MM:SS`` text; null when the text is not a valid time."""
    return F.substring(coerce_time(c), 1, 2).cast("int")


def report_delay(reported: Column | str, occurred: Column | str) -> Column:
    """Signed whole days from occurrence to report."""
    return F.datediff(_col(reported), _col(occurred))


def null_nonpositive(c: Column | str) -> Column:
    """Values of zero or below become null; there is no upper bound."""
    v = _col(c)
    return F.when(v > 0, v)


def keep_allowed(c: Column | str, values: list[str]) -> Column:
    """Keep a value only when it is exactly one of ``values``."""
    v = _col(c)
    return F.when(v.isin(values), v)


def letters_only(c: Column | str) -> Column:
    """Null the whole value when it holds any character other than an ASCII letter."""
    v = _col(c)
    return F.when(~v.rlike("[^A-Za-z]"), v)
