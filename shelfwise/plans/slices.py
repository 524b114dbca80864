"""Dashboard analytics over a user-chosen slice of the wide frame.

The slice is one Column predicate over dates, regions, categories and tiers.
Because the default slice requires non-NULL dimension attributes, Catalyst
turns the wide frame's left joins into inner joins. Over the published clean
tables a date range reaches the Parquet scan as a pushed filter; over raw
landed sales it stays above the latest-version step, since a correction may
move a sale to another date. These figures are unrounded: ratios are doubles.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import exact_sum, month_start
from shelfwise.session import checkpoint

SLICE_SEGMENTS = ("Champions", "Loyal Customers", "Needs Attention", "At Risk")


@dataclass(frozen=True)
class Slice:
    """A dashboard selection. A list left as None means any non-NULL value;
    an empty list selects nothing. Dates bound the range only when both are
    given; bounds are inclusive."""

    date_from: dt.date | str | None = None
    date_to: dt.date | str | None = None
    regions: tuple[str, ...] | None = None
    categories: tuple[str, ...] | None = None
    tiers: tuple[str, ...] | None = None

    def predicate(self, columns: tuple[str, ...] | list[str] = ()) -> Column:
        """The selection as one Column. When the frame carries the published
        ``sale_month`` partition column, the implied month bounds are added
        so whole months are pruned at the scan."""
        parts = []
        if self.date_from is not None and self.date_to is not None:
            lo = F.lit(self.date_from).cast("date")
            hi = F.lit(self.date_to).cast("date")
            parts.append(F.col("transaction_date").between(lo, hi))
            if "sale_month" in columns:
                parts.append(F.col("sale_month").between(F.trunc(lo, "month"), F.trunc(hi, "month")))
        for col, values in (("region", self.regions), ("category", self.categories), ("loyalty_tier", self.tiers)):
            if values is None:
                parts.append(F.col(col).isNotNull())
            elif len(values) == 0:
                parts.append(F.lit(False))
            else:
                parts.append(F.col(col).isin(*values))
        return reduce(lambda a, b: a & b, parts)


def filter_slice(wide: DataFrame, selection: Slice = Slice()) -> DataFrame:
    """Rows of the wide frame inside the selection, all columns kept."""
    return wide.filter(selection.predicate(wide.columns))


def filter_options(wide: DataFrame) -> DataFrame:
    """(facet, value) rows: date bounds, then distinct non-NULL regions,
    categories and tiers as they stand."""
    bounds = wide.agg(F.min("transaction_date").alias("lo"), F.max("transaction_date").alias("hi")).select(
        F.inline(
            F.array(
                F.struct(F.lit("date_min").alias("facet"), F.date_format("lo", "yyyy-MM-dd").alias("value")),
                F.struct(F.lit("date_max").alias("facet"), F.date_format("hi", "yyyy-MM-dd").alias("value")),
            )
        )
    )
    facets = [
        wide.select(F.lit(name).alias("facet"), F.col(name).alias("value")).filter(F.col("value").isNotNull()).distinct()
        for name in ("region", "category", "loyalty_tier")
    ]
    return reduce(DataFrame.unionByName, [bounds.filter(F.col("value").isNotNull())] + facets)


def _ratio_double(num: Column, den: Column, factor: int = 1) -> Column:
    """Unrounded ratio as a double; NULL on a zero or NULL denominator."""
    return F.try_divide(num * F.lit(factor), den).cast("double")


def slice_kpis(s: DataFrame) -> DataFrame:
    """Headline totals of a slice (distinct sales, unrounded ratios).

    The wide frame holds each clean sale once (clean sales have one row per
    transaction_id and every dimension one row per key), so counting ids
    counts distinct sales without shuffling them.
    """
    t = s.agg(
        exact_sum("revenue").alias("total_revenue"),
        exact_sum("profit").alias("total_profit"),
        F.count("transaction_id").alias("total_transactions"),
    )
    return t.select(
        "total_revenue",
        "total_profit",
        "total_transactions",
        _ratio_double(F.col("total_revenue"), F.col("total_transactions")).alias("average_order_value"),
        _ratio_double(F.col("total_profit"), F.col("total_revenue"), 100).alias("profit_margin"),
    )


def slice_monthly(s: DataFrame) -> DataFrame:
    """Monthly revenue, profit, sales and unrounded growth of a slice."""
    m = s.groupBy(month_start("transaction_date").alias("month")).agg(
        exact_sum("revenue").alias("revenue"),
        exact_sum("profit").alias("profit"),
        F.count(F.lit(1)).alias("transactions"),
    )
    # One row per month: the unpartitioned window is bounded by the calendar.
    prev = F.lag("revenue").over(Window.orderBy("month"))
    return m.withColumn("mom_growth_percent", _ratio_double(F.col("revenue") - prev, prev, 100)).orderBy("month")


def recency_segment(days: Column | str = "recency_days") -> Column:
    """Recency-only segment of the dashboard: 0-30, 31-90, 91-180, 181-10000 days."""
    d = F.col(days) if isinstance(days, str) else days
    return (
        F.when(d.between(0, 30), "Champions")
        .when(d.between(31, 90), "Loyal Customers")
        .when(d.between(91, 180), "Needs Attention")
        .when(d.between(181, 10000), "At Risk")
    )


def slice_customers(s: DataFrame) -> DataFrame:
    """Per-customer totals of a slice, recency from the slice's last date."""
    per = s.groupBy("customer_id", "first_name", "last_name", "loyalty_tier").agg(
        F.count(F.lit(1)).alias("transactions"),
        exact_sum("revenue").alias("revenue"),
        exact_sum("profit").alias("profit"),
        F.max("transaction_date").alias("last_purchase"),
    )
    # Checkpointed once so the slice is aggregated a single time; the slice's
    # latest date is the latest of the per-customer dates. One row: a
    # bounded broadcast.
    per = checkpoint(per)
    as_of = F.broadcast(per.agg(F.max("last_purchase").alias("_as_of")))
    return (
        per.crossJoin(as_of)
        .withColumn("customer_name", F.concat("first_name", F.lit(" "), "last_name"))
        .withColumn("recency_days", F.datediff("_as_of", "last_purchase").cast("int"))
        .withColumn("rfm_segment", recency_segment())
        .drop("_as_of")
    )


def slice_segment_counts(customers: DataFrame) -> DataFrame:
    """Customers per recency segment; all four segments always present."""
    spark = customers.sparkSession
    labels = spark.createDataFrame(
        [(i, name) for i, name in enumerate(SLICE_SEGMENTS)],
        T.StructType([T.StructField("_order", T.IntegerType()), T.StructField("segment", T.StringType())]),
    )
    counts = customers.filter(F.col("rfm_segment").isNotNull()).groupBy(F.col("rfm_segment").alias("segment")).count()
    return (
        labels.join(counts, "segment", "left")
        .select("segment", F.coalesce("count", F.lit(0)).cast("long").alias("customers"), "_order")
        .orderBy(F.col("customers").desc(), "_order")
        .drop("_order")
    )


def slice_top_customers(customers: DataFrame, k: int = 10) -> DataFrame:
    return (
        customers.select("customer_id", "customer_name", "loyalty_tier", "transactions", "revenue", "profit")
        .orderBy(F.col("revenue").desc_nulls_last(), "customer_id")
        .limit(k)
    )


def slice_churn_risk(customers: DataFrame, days: int = 180, min_orders: int = 5, k: int = 20) -> DataFrame:
    return (
        customers.filter((F.col("recency_days") >= days) & (F.col("transactions") >= min_orders))
        .select("customer_id", "customer_name", "loyalty_tier", "recency_days", "transactions", "revenue")
        .orderBy(F.col("revenue").desc_nulls_last(), "customer_id")
        .limit(k)
    )


def slice_top_products(s: DataFrame, k: int = 10) -> DataFrame:
    return (
        s.groupBy("product_id", "product_name", "category")
        .agg(
            F.sum("quantity").cast("long").alias("units_sold"),
            exact_sum("revenue").alias("revenue"),
            exact_sum("profit").alias("profit"),
        )
        .orderBy(F.col("revenue").desc_nulls_last(), "product_id")
        .limit(k)
    )


def _category_totals(s: DataFrame) -> DataFrame:
    return (
        s.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            exact_sum("revenue").alias("revenue"),
            exact_sum("profit").alias("profit"),
            F.sum("quantity").cast("long").alias("units_sold"),
        )
    )


def slice_categories(s: DataFrame, by: str = "revenue") -> DataFrame:
    """Per non-NULL category: revenue, profit, units and unrounded margin."""
    if by not in ("revenue", "margin"):
        raise ValueError("by must be 'revenue' or 'margin'")
    g = _category_totals(s).withColumn(
        "profit_margin_percent", _ratio_double(F.col("profit"), F.col("revenue"), 100)
    )
    key = "revenue" if by == "revenue" else "profit_margin_percent"
    return g.orderBy(F.col(key).desc_nulls_last(), "category")


def slice_regions(s: DataFrame) -> DataFrame:
    return (
        s.groupBy("region")
        .agg(exact_sum("revenue").alias("revenue"), exact_sum("profit").alias("profit"))
        .orderBy(F.col("revenue").desc_nulls_last(), "region")
    )


def slice_store_rank(s: DataFrame, k: int = 20) -> DataFrame:
    """Stores ranked within region; the first k rows in region, rank order."""
    g = s.groupBy("region", "store_id", "store_name").agg(
        F.count(F.lit(1)).alias("transactions"),
        exact_sum("revenue").alias("revenue"),
        exact_sum("profit").alias("profit"),
    )
    w = Window.partitionBy("region").orderBy(F.col("revenue").desc_nulls_last(), "store_id")
    return (
        g.withColumn("region_rank", F.row_number().over(w))
        .orderBy(F.col("region").asc_nulls_last(), "region_rank")
        .limit(k)
    )


def _leader(df: DataFrame, name: str, metric: Column) -> Column:
    """Name with the highest metric; ties go to the alphabetically first."""
    return F.min_by(F.col(name), F.struct(-metric, F.col(name)))


def slice_recommendations(s: DataFrame) -> DataFrame:
    """Top category, top region, at-risk customer count and margin leader."""
    cats = _category_totals(s).withColumn("_margin", F.try_divide(F.col("profit") * 100, F.col("revenue")))
    top_cat = cats.filter(F.col("revenue").isNotNull()).agg(
        _leader(cats, "category", F.col("revenue")).alias("top_category")
    )
    margin = cats.filter(F.col("_margin").isNotNull()).agg(
        _leader(cats, "category", F.col("_margin")).alias("margin_leader")
    )
    regions = s.groupBy("region").agg(exact_sum("revenue").alias("revenue"))
    top_region = regions.filter(F.col("revenue").isNotNull() & F.col("region").isNotNull()).agg(
        _leader(regions, "region", F.col("revenue")).alias("top_region")
    )
    at_risk = slice_customers(s).agg(F.count_if(F.col("rfm_segment") == "At Risk").alias("at_risk_count"))
    # Each part is a global aggregate: exactly one row.
    return (
        top_cat.crossJoin(F.broadcast(top_region))
        .crossJoin(F.broadcast(at_risk))
        .crossJoin(F.broadcast(margin))
        .select("top_category", "top_region", "at_risk_count", "margin_leader")
    )


def dataset_summary(sales: DataFrame) -> DataFrame:
    """Six overall figures of the wide frame as (metric, value) rows.

    The wide frame keeps every clean sale exactly once (each dimension has one
    row per key), so these figures read the clean fact directly and skip the
    joins.
    """
    t = sales.agg(
        F.count(F.lit(1)).cast("decimal(22,2)").alias("transactions"),
        F.count_distinct("customer_id").cast("decimal(22,2)").alias("customers"),
        F.count_distinct("product_id").cast("decimal(22,2)").alias("products"),
        F.count_distinct("store_id").cast("decimal(22,2)").alias("stores"),
        exact_sum("revenue").alias("revenue"),
        exact_sum("profit").alias("profit"),
    )
    names = ("transactions", "customers", "products", "stores", "revenue", "profit")
    return t.select(
        F.inline(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in names]))
    )
