"""Column-expression helpers. Each returns a native Spark Column, so it stays
inside whole-stage code generation and needs no Python at run time."""

from shelfwise.functions.dates import month_start, months_apart, utc_date, utc_day_number
from shelfwise.functions.decimals import exact_mean, exact_ratio, exact_sum
from shelfwise.functions.money import money_compact, money_full
from shelfwise.functions.text import file_slug, title_case

__all__ = [
    "exact_mean",
    "exact_ratio",
    "exact_sum",
    "file_slug",
    "money_compact",
    "money_full",
    "month_start",
    "months_apart",
    "title_case",
    "utc_date",
    "utc_day_number",
]
