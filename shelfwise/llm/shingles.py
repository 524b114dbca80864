"""Word shingles as Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def words_of(text: Column) -> Column:
    """Lower-case words between white space; none for null or blank text."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")


def runs(words: Column, width: int) -> Column:
    """Each run of ``width`` neighbouring words as a struct; without words, none.
    The last ``width - 1`` runs lack words and hold nulls."""
    later = [F.slice(words, i + 1, F.greatest(F.size(words) - i, F.lit(0))).alias(f"w{i}") for i in range(width)]
    return F.arrays_zip(*later)


def shingle_rows(texts: DataFrame, text: str, width: int, *keep: str) -> DataFrame:
    """A row for each shingle of ``text``: the columns ``keep``, its words w0, w1
    and so on, and their hash ``h``. Texts of fewer words have none."""
    split = texts.select(*keep, words_of(F.col(text)).alias("_words"))
    names = [f"w{i}" for i in range(width)]
    # An inner inline would have Spark compute the runs twice, once to filter.
    rows = split.select(*keep, F.inline_outer(_named(runs(F.col("_words"), width), names)))
    return rows.where(F.col(names[-1]).isNotNull()).withColumn("h", F.xxhash64(*names))


def _named(zipped: Column, names: list[str]) -> Column:
    return zipped.cast("array<struct<" + ",".join(f"{n}:string" for n in names) + ">>")
