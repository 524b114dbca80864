"""Display copies of reports with money as dollar text."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.functions import money_compact, money_full


def format_money_columns(df: DataFrame, columns: tuple[str, ...] = ("revenue", "profit"), compact: tuple[str, ...] = ("revenue",)) -> DataFrame:
    """Add ``<col>_display`` (full form) for each money column present and
    ``<col>_compact`` for each compact column present; absent columns are skipped."""
    out = df
    for c in columns:
        if c in df.columns:
            out = out.withColumn(f"{c}_display", money_full(c))
    for c in compact:
        if c in df.columns:
            out = out.withColumn(f"{c}_compact", money_compact(c))
    return out
