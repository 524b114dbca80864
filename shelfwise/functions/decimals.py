"""Exact decimal ratios.

Spark's decimal division keeps a bounded number of fractional digits, and a
later ROUND then rounds a second time. These helpers instead scale both
operands to integers and round the integer quotient once, half away from
zero, so a ratio is exact at any magnitude a decimal(38, 0) can hold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _pow10(n: int) -> Column:
    return F.lit(10**n).cast(_INT)


def exact_ratio(
    num: Column | str,
    den: Column | str,
    places: int = 2,
    *,
    num_scale: int = 2,
    den_scale: int = 0,
    factor: int = 1,
    result_precision: int = 22,
) -> Column:
    """``round(factor * num / den, places)``, half away from zero, as decimal.

    ``num_scale`` and ``den_scale`` are the decimal scales of the operands (0
    for integer counts). NULL when either operand is NULL or ``den`` is 0.
    """
    n = (_col(num) * _pow10(num_scale)).cast(_INT)
    d = (_col(den) * _pow10(den_scale)).cast(_INT)
    shift = den_scale - num_scale + places
    a = n * (F.lit(factor).cast(_INT) * _pow10(max(shift, 0)))
    b = d * _pow10(max(-shift, 0))
    magnitude = F.call_function("div", F.abs(a) * 2 + F.abs(b), F.abs(b) * 2)
    sign = F.when((a < 0) != (b < 0), -1).otherwise(1)
    rounded = (magnitude * sign).cast("long").cast(_INT)
    value = (rounded / _pow10(places)).cast(f"decimal({result_precision},{places})")
    return F.when(b != 0, value)


def exact_mean(
    total: Column | str, count: Column | str, places: int = 2, *, total_scale: int = 2
) -> Column:
    """Mean from an exact sum and a count, rounded once."""
    return exact_ratio(total, count, places, num_scale=total_scale, den_scale=0)


def exact_sum(c: Column | str) -> Column:
    """Sum of a money column as decimal(22, 2); NULLs skipped, NULL if all are."""
    return F.sum(_col(c)).cast("decimal(22,2)")
