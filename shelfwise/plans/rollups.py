"""Keyed rollups of the clean fact: the cubes other reports slice.

All are partial-aggregated on the map side, so a hot key (one product is in
about a tenth of all sales) becomes one partial row per task before the
shuffle rather than a third of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import exact_sum, month_start, months_apart


def region_category_month_revenue(sales: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue, profit, sales and units per (month, region, category)."""
    per = sales.groupBy(month_start("transaction_date").alias("month"), "store_id", "product_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").cast("long").alias("units_sold"),
        exact_sum("revenue").alias("revenue"),
        exact_sum("profit").alias("profit"),
    )
    joined = per.join(stores.select("store_id", "region"), "store_id").join(
        products.select("product_id", "category"), "product_id"
    )
    return joined.groupBy("month", "region", "category").agg(
        F.sum("transactions").cast("long").alias("transactions"),
        F.sum("units_sold").cast("long").alias("units_sold"),
        exact_sum("revenue").alias("revenue"),
        exact_sum("profit").alias("profit"),
    )


def customer_monthly_spend(sales: DataFrame) -> DataFrame:
    """Each customer's sales and revenue per active month, with months since
    their first active month. The window runs over the per-month rollup, so a
    customer contributes at most one row per calendar month to it."""
    cm = sales.groupBy("customer_id", month_start("transaction_date").alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"), exact_sum("revenue").alias("revenue")
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))
    return cm.withColumn("months_since_first", months_apart("month", first))


def store_daily_revenue(sales: DataFrame) -> DataFrame:
    """Sales, units, revenue and profit per store and day."""
    return sales.groupBy("store_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").cast("long").alias("units_sold"),
        exact_sum("revenue").alias("revenue"),
        exact_sum("profit").alias("profit"),
    )


def product_monthly_units(sales: DataFrame) -> DataFrame:
    """Units, sales and revenue per product and month."""
    return sales.groupBy("product_id", month_start("transaction_date").alias("month")).agg(
        F.sum("quantity").cast("long").alias("units_sold"),
        F.count(F.lit(1)).alias("transactions"),
        exact_sum("revenue").alias("revenue"),
    )


def store_repeat_customers(sales: DataFrame) -> DataFrame:
    """Per store and month: distinct buying customers, how many of them buy at
    the same store again in the next calendar month, and that share as a
    percent (exact, rounded once). The last month of the data has no next
    month yet, so its returning count is 0.

    Both sides are the (store, customer, month) rollup, which holds one row
    per customer per store and month however many sales they made.
    """
    from shelfwise.functions import exact_ratio

    visits = sales.select("store_id", "customer_id", month_start("transaction_date").alias("month")).distinct()
    following = visits.select(
        "store_id", "customer_id", F.add_months("month", -1).alias("month"), F.lit(1).alias("_back")
    )
    joined = visits.join(following, ["store_id", "customer_id", "month"], "left")
    per = joined.groupBy("store_id", "month").agg(
        F.count(F.lit(1)).alias("customers"), F.count("_back").alias("returning_next_month")
    )
    return per.withColumn(
        "return_rate_percent", exact_ratio("returning_next_month", "customers", 2, num_scale=0, factor=100)
    )


def customer_category_mix(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer, month and product category: revenue and its share of the
    customer's revenue that month (percent, exact, rounded once), to spot
    customers moving spend between categories.

    Customers seldom buy a product twice in a month, so the sales get their
    category first and are aggregated once. The share window then runs over one
    customer-month, which holds at most one row per category.
    """
    from shelfwise.functions import exact_ratio

    mix = (
        sales.join(products.select("product_id", "category"), "product_id")
        .groupBy("customer_id", month_start("transaction_date").alias("month"), "category")
        .agg(exact_sum("revenue").alias("revenue"))
    )
    month_total = F.sum("revenue").over(Window.partitionBy("customer_id", "month"))
    return mix.withColumn(
        "share_percent", exact_ratio(F.col("revenue"), month_total, 2, num_scale=2, den_scale=2, factor=100)
    )


def store_basket_overlap(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per pair of product categories, the customers who bought both in one
    calendar month, in whatever stores: category_a, category_b, customers.

    The sales are reduced to each customer's set of categories per month, which is
    no larger than the catalog's, and the pairs are read off that set.
    """
    bought = sales.select("customer_id", month_start("transaction_date").alias("month"), "product_id").distinct()
    months = (
        bought.join(products.select("product_id", "category"), "product_id")
        .groupBy("customer_id", "month")
        .agg(F.array_sort(F.collect_set("category")).alias("_all"))
    )
    firsts = months.select("customer_id", "_all", F.posexplode("_all").alias("_at", "category_a"))
    later = F.slice("_all", F.col("_at") + 2, F.size("_all"))
    pairs = firsts.select("customer_id", "category_a", F.explode(later).alias("category_b")).distinct()
    return pairs.groupBy("category_a", "category_b").agg(F.count("*").alias("customers"))
