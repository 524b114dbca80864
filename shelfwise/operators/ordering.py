"""Exact global positions and equal-size tiles without a single-task sort.

A window with an empty PARTITION BY moves every row into one task. Instead,
rows are range-partitioned on the (total) sort order and sorted inside each
partition; ``monotonically_increasing_id`` then carries the partition number
in its upper 31 bits and the row's index inside the partition in its lower
33 bits. The frame is checkpointed so the sampled range boundaries are fixed
once, the per-partition row counts (one number per partition) become offsets,
and ``offset + index`` is the row's exact zero-based global position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import checkpoint

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def global_positions(
    df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the row's zero-based position in ``order``.

    ``order`` must be a total order (end it with a unique key), which makes
    the positions independent of partitioning and file order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_tag", F.monotonically_increasing_id())
    )
    tagged = checkpoint(tagged)
    bucket = F.shiftright(F.col("_row_tag"), _LOCAL_BITS)
    # One row per non-empty partition: bounded by the partition count.
    counts = sorted(tagged.groupBy(bucket.alias("b")).count().collect())
    offsets, running = [], 0
    for row in counts:
        offsets.append((int(row["b"]), running))
        running += int(row["count"])
    offset_df = spark.createDataFrame(
        offsets,
        T.StructType(
            [T.StructField("_bucket", T.LongType()), T.StructField("_offset", T.LongType())]
        ),
    )
    return (
        tagged.withColumn("_bucket", bucket)
        .join(F.broadcast(offset_df), "_bucket")
        .withColumn(name, F.col("_offset") + F.col("_row_tag").bitwiseAND(F.lit(_LOCAL_MASK)))
        .drop("_bucket", "_offset", "_row_tag")
    )


def tile_of_position(position: Column, total: Column, tiles: int = 5) -> Column:
    """1-based tile of a zero-based position among ``total`` rows, with tile
    sizes differing by at most one and the larger tiles first (as SQL NTILE)."""
    q = F.floor(total / tiles).cast("long")
    r = (total % tiles).cast("long")
    b = r * (q + 1)
    first = F.floor(position / (q + 1)) + 1
    rest = r + F.floor((position - b) / F.greatest(q, F.lit(1))) + 1
    return F.when(position < b, first).otherwise(rest).cast("int")


def running_totals(df: DataFrame, order: list[Column], value: str, name: str = "running_total") -> DataFrame:
    """Add ``name``: the exact sum of ``value`` over all rows up to and including
    this one in the total order ``order``.

    Rows are range-partitioned and checkpointed as in ``global_positions``;
    each partition's total (one number per partition) becomes an offset, and a
    window inside each partition adds the local running sum.
    """
    from decimal import Decimal

    from pyspark.sql import Window

    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row_tag", F.monotonically_increasing_id())
        .withColumn("_bucket", F.shiftright(F.col("_row_tag"), _LOCAL_BITS))
    )
    tagged = checkpoint(tagged)
    totals = sorted(
        tagged.groupBy("_bucket").agg(F.sum(value).cast("decimal(38,2)").alias("t")).collect()
    )
    offsets, running = [], Decimal(0)
    for row in totals:
        offsets.append((int(row["_bucket"]), running))
        running += row["t"] or Decimal(0)
    offset_df = spark.createDataFrame(
        offsets,
        T.StructType(
            [T.StructField("_bucket", T.LongType()), T.StructField("_offset", T.DecimalType(38, 2))]
        ),
    )
    local = F.sum(value).over(
        Window.partitionBy("_bucket").orderBy("_row_tag").rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        tagged.join(F.broadcast(offset_df), "_bucket")
        .withColumn(name, (F.col("_offset") + F.coalesce(local, F.lit(0))).cast("decimal(38,2)"))
        .drop("_bucket", "_offset", "_row_tag")
    )
