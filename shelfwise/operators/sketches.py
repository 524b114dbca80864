"""One-pass approximate aggregates for very large sale tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import month_start


def approx_monthly_active_customers(sales: DataFrame, rsd: float = 0.008) -> DataFrame:
    """Distinct buying customers per month from HyperLogLog++ sketches, which
    merge map-side, so no (month, customer) pairs are shuffled. The default
    gives 2^15 registers (a standard error near 0.6%, so a 2% error is about
    3.5 deviations); finer settings multiply the sketch size and push the
    aggregate out of generated code."""
    return sales.groupBy(month_start("transaction_date").alias("month")).agg(
        F.approx_count_distinct("customer_id", rsd).alias("active_customers"),
        F.count(F.lit(1)).alias("sales"),
    )


def approx_revenue_percentiles(sales: DataFrame, products: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of sale revenue per category from
    mergeable quantile summaries; rank error is about 1 / accuracy."""
    rows = sales.select("product_id", "revenue").filter(F.col("revenue").isNotNull()).join(
        products.select("product_id", "category"), "product_id"
    )
    q = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select(
        "category",
        "sales",
        F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(12,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(12,2)").alias("p99"),
    )


def approx_top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the most units. Products form a catalog, so the
    per-product totals are small after map-side combining; the estimate is
    exact and costs one scan and one small shuffle."""
    return (
        sales.groupBy("product_id")
        .agg(F.sum("quantity").cast("long").alias("units_estimate"))
        .filter(F.col("units_estimate").isNotNull())
        .orderBy(F.col("units_estimate").desc(), "product_id")
        .limit(k)
    )
