"""Weighted sampling with replacement and seasonal date weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.ordering import running_totals

_FRACTION_BITS = 53
_INT = "decimal(38,0)"


def _uniform_cents(draw_id: Column, seed: int, total_cents: Column) -> Column:
    """A point in [0, total_cents) from a hash of (seed, draw_id): the same
    draw for the same seed whatever the partitioning."""
    h = F.xxhash64(F.lit(seed), draw_id).bitwiseAND(F.lit((1 << _FRACTION_BITS) - 1))
    return F.call_function("div", h.cast(_INT) * total_cents, F.lit(1 << _FRACTION_BITS).cast(_INT))


def weighted_sample(
    df: DataFrame, key: str, weight: str, n: int, seed: int = 42, bins: int | None = None
) -> DataFrame:
    """Exactly ``n`` draws with replacement, each picking ``key`` with
    probability weight / total weight. Rows with weight <= 0 never appear.

    Every row owns the interval [lo, hi) of the running weight (in cents,
    ordered by ``key``). Each draw is a hashed point in [0, total). To find
    the owner without a range join, the axis is cut into ``bins`` equal bins:
    each interval is listed once per bin it touches and each draw goes to its
    one bin, so the match is an equi-join on the bin and a range filter. The
    listed rows number at most rows + bins.
    """
    spark = df.sparkSession
    bins = bins or max(n, 1)
    weighted = df.select(key, F.col(weight).cast("decimal(38,2)").alias("_w")).filter(F.col("_w") > 0)
    cum = running_totals(weighted, [F.col(key).asc()], "_w", "_hi")
    cents = cum.select(
        key,
        ((F.col("_hi") - F.col("_w")) * 100).cast(_INT).alias("lo"),
        (F.col("_hi") * 100).cast(_INT).alias("hi"),
    )
    # One row: the total weight in cents and the bin width.
    total = cents.agg(F.max("hi").alias("total")).select(
        "total", F.greatest(F.call_function("div", F.col("total") + (bins - 1), F.lit(bins)), F.lit(1)).alias("width")
    )
    total = F.broadcast(total)
    intervals = cents.crossJoin(total).select(
        key,
        "lo",
        "hi",
        F.explode(
            F.sequence(
                F.call_function("div", F.col("lo"), F.col("width")),
                F.call_function("div", F.col("hi") - 1, F.col("width")),
            )
        ).alias("bin"),
    )
    draws = (
        spark.range(n)
        .withColumnRenamed("id", "draw_id")
        .crossJoin(total)
        .withColumn("u", _uniform_cents(F.col("draw_id"), seed, F.col("total")))
        .withColumn("bin", F.call_function("div", F.col("u"), F.col("width")))
        .filter(F.col("total") > 0)
        .select("draw_id", "u", "bin")
    )
    return (
        draws.join(intervals, "bin")
        .filter((F.col("u") >= F.col("lo")) & (F.col("u") < F.col("hi")))
        .select("draw_id", key)
    )


def holiday_weight(d: Column | str = "transaction_date") -> Column:
    """Seasonal weight of a sale date, first matching rule wins: November and
    December 1.75; January 1, July 4 and September 1 1.35; May, June and
    August 1.12; otherwise 1.00."""
    d = F.col(d) if isinstance(d, str) else d
    m, day = F.month(d), F.dayofmonth(d)
    w = (
        F.when(m.isin(11, 12), F.lit("1.75"))
        .when(((m == 1) & (day == 1)) | ((m == 7) & (day == 4)) | ((m == 9) & (day == 1)), F.lit("1.35"))
        .when(m.isin(5, 6, 8), F.lit("1.12"))
        .otherwise(F.lit("1.00"))
    )
    return w.cast("decimal(3,2)")


def holiday_weights(sales: DataFrame) -> DataFrame:
    """Weight of each distinct sale date and its share of the total weight.
    Distinct dates are bounded by the calendar."""
    dates = sales.select("transaction_date").filter(F.col("transaction_date").isNotNull()).distinct()
    weighted = dates.withColumn("weight", holiday_weight())
    total = F.broadcast(weighted.agg(F.sum("weight").alias("_total")))
    return weighted.crossJoin(total).select(
        "transaction_date", "weight", (F.col("weight") / F.col("_total")).cast("double").alias("weight_share")
    )
