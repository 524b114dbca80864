"""Dollar text for display copies of reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money_full(c: Column | str) -> Column:
    """'$' + amount with comma thousands separators and two decimals.
    A negative amount prints as '$-1,234.50'. NULL gives NULL."""
    x = _col(c)
    return F.when(x.isNotNull(), F.concat(F.lit("$"), F.format_number(x, 2)))


def _plain(x: Column, places: int) -> Column:
    # format_number with a pattern string rounds half to even and adds no
    # grouping separators.
    pattern = "0." + "0" * places
    return F.call_function("format_number", x, F.lit(pattern))


def money_compact(c: Column | str) -> Column:
    """Compact dollars chosen by absolute value before rounding:
    >= 1e6 '$1.23M', >= 1e3 '$1.2K', otherwise whole dollars with separators."""
    # Four decimals leave room for the exact quotient by 10^3 and 10^6.
    x = _col(c).cast("decimal(28,4)")
    ax = F.abs(x)
    millions = F.concat(F.lit("$"), _plain(x / F.lit(1_000_000), 2), F.lit("M"))
    thousands = F.concat(F.lit("$"), _plain(x / F.lit(1_000), 1), F.lit("K"))
    whole = F.concat(F.lit("$"), F.format_number(F.bround(x, 0), 0))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(ax >= 1_000_000, millions)
        .when(ax >= 1_000, thousands)
        .otherwise(whole)
    )
