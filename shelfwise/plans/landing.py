"""How sale rows land: versions, repeats and lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import month_start, utc_date
from shelfwise.schema import LANDED_SALE_COLUMNS


def latest_transaction_versions(sales: DataFrame) -> DataFrame:
    """Current version of each sale id, with its version count and first arrival.

    One shuffle on transaction_id serves both windows; the version set of one
    id is the handful of times it was resent.
    """
    by_id = Window.partitionBy("transaction_id")
    newest = by_id.orderBy(F.col("ingested_at").desc())
    return (
        sales.withColumn("_rank", F.row_number().over(newest))
        .withColumn("versions", F.size(F.collect_set("ingested_at").over(by_id)).cast("long"))
        .withColumn("first_ingested_at", F.min("ingested_at").over(by_id))
        .filter(F.col("_rank") == 1)
        .select(*LANDED_SALE_COLUMNS, "versions", "first_ingested_at")
    )


def late_arrival_report(sales: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per sale month: rows landed, late rows, worst delay, exact repeats and
    resent ids. Delay is the UTC date of ingested_at minus the sale date."""
    delay = F.datediff(utc_date("ingested_at"), F.col("transaction_date"))
    landed = sales.select(
        month_start("transaction_date").alias("month"), "transaction_id", "ingested_at", delay.alias("delay")
    )
    # Each row is compared with the one landed before it, which takes a sort; an
    # aggregate per sale id would hold every id of a task in memory.
    by_id = Window.partitionBy("month", "transaction_id").orderBy("ingested_at")
    before = landed.withColumns(
        {"_before": F.lag("ingested_at").over(by_id), "_first": F.min("ingested_at").over(by_id)}
    )
    # Rows equal in (transaction_id, ingested_at) are copies, so an id's repeats are
    # the rows that bring no new landing time. Its second landing time makes it resent.
    new = F.col("ingested_at").isNotNull() & ~F.col("ingested_at").eqNullSafe(F.col("_before"))
    return before.groupBy("month").agg(
        F.count(F.lit(1)).alias("arrived_rows"),
        F.count_if(F.col("delay") > late_after_days).alias("late_rows"),
        F.max("delay").cast("int").alias("max_delay_days"),
        F.count_if(~new).alias("repeated_rows"),
        F.count_if(new & (F.col("_before") == F.col("_first"))).alias("resent_ids"),
    )
