"""Date helpers that do not depend on the session time zone where it matters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")


def months_apart(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier``'s month to ``later``'s month."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of a timestamp's UTC calendar date."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(utc_day_number(ts))
