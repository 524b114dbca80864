"""The shared views: the star joins, the monthly rollup and RFM.

Reports aggregate the fact by key before touching a dimension, so a join sees
one row per customer, product or store rather than one per sale. The wide
frames join every sale to its customer with a shuffle join. A customer with a
large share of all sales makes one oversized partition, which adaptive execution
splits at run time. It can do so only if both sides are shuffled for the join, so
the clean customers are written to the shared folder first. The fixed product and store
catalogs are left to the planner's broadcast size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import exact_sum, month_start
from shelfwise.operators.ordering import global_positions, tile_of_position
from shelfwise.session import checkpoint, materialize

SEGMENTS = ("Champions", "Loyal Customers", "At Risk", "New or Promising", "Needs Attention")


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Revenue, profit, sale count and units per calendar month of clean sales."""
    return sales.groupBy(month_start("transaction_date").alias("month")).agg(
        exact_sum("revenue").alias("revenue"),
        exact_sum("profit").alias("profit"),
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").cast("long").alias("units_sold"),
    )


def transaction_details(sales: DataFrame, customers: DataFrame, products: DataFrame, stores: DataFrame) -> DataFrame:
    """One wide row per clean sale that has a customer, product and store row."""
    c = customers.select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "gender",
        "age",
        F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"),
        "signup_date",
        "loyalty_tier",
    )
    p = products.select("product_id", "product_name", "category", "subcategory")
    s = stores.select(
        "store_id",
        "store_name",
        F.col("city").alias("store_city"),
        F.col("state").alias("store_state"),
        "region",
    )
    wide = sales.join(p, "product_id").join(s, "store_id").join(materialize(c, "customers"), "customer_id")
    return wide.select(
        "transaction_id",
        "transaction_date",
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "gender",
        "age",
        "customer_city",
        "customer_state",
        "signup_date",
        "loyalty_tier",
        "product_id",
        "product_name",
        "category",
        "subcategory",
        "store_id",
        "store_name",
        "store_city",
        "store_state",
        "region",
        "quantity",
        "unit_price",
        "discount_percent",
        "payment_method",
        "revenue",
        "profit",
    )


ENRICHED_COLUMNS = (
    "transaction_id",
    "customer_id",
    "product_id",
    "store_id",
    "transaction_date",
    "quantity",
    "unit_price",
    "discount_percent",
    "payment_method",
    "revenue",
    "profit",
    "ingested_at",
    "first_name",
    "last_name",
    "email",
    "gender",
    "age",
    "city",
    "state",
    "signup_date",
    "loyalty_tier",
    "product_name",
    "category",
    "subcategory",
    "cost",
    "store_name",
    "region",
)


def enrich_transactions(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    extra_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Every clean sale with customer, product and store attributes where they
    exist (left joins), so orphan sales survive with NULL attributes.
    ``extra_columns`` of the sales (such as the published ``sale_month``
    partition column) are kept at the end."""
    c = customers.select(
        "customer_id", "first_name", "last_name", "email", "gender", "age", "city", "state", "signup_date", "loyalty_tier"
    )
    p = products.select("product_id", "product_name", "category", "subcategory", "cost")
    s = stores.select("store_id", "store_name", "region")
    wide = sales.join(p, "product_id", "left").join(s, "store_id", "left").join(materialize(c, "customers"), "customer_id", "left")
    return wide.select(*ENRICHED_COLUMNS, *extra_columns)


def customer_totals(sales: DataFrame) -> DataFrame:
    """Per buying customer: sale count, revenue, profit, first and last date."""
    return sales.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        exact_sum("revenue").alias("revenue"),
        exact_sum("profit").alias("profit"),
        F.min("transaction_date").alias("first_purchase_date"),
        F.max("transaction_date").alias("last_purchase_date"),
    )


def latest_sale_date(sales: DataFrame) -> DataFrame:
    """One row, ``as_of``: the latest transaction_date of the given sales."""
    return sales.agg(F.max("transaction_date").alias("as_of"))


def rfm_metrics(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value for every customer.

    Recency counts whole days back from the latest sale date in the data
    (sales of unknown customers included), never from today's date.
    """
    # Checkpointed once (one row per buying customer, far smaller than the
    # fact): both the totals and the latest date read it, where two branches
    # over the sales would each shuffle the fact.
    per_customer = checkpoint(customer_totals(sales))
    totals = per_customer.select(
        "customer_id", "last_purchase_date", F.col("transactions").alias("frequency"), F.col("revenue").alias("monetary")
    )
    # The latest sale date over all sales is the latest of the per-customer
    # dates (unknown customers included). One row: a bounded broadcast.
    as_of = F.broadcast(per_customer.agg(F.max("last_purchase_date").alias("as_of")))
    return (
        customers.select("customer_id", "first_name", "last_name", "loyalty_tier")
        .join(totals, "customer_id", "left")
        .crossJoin(as_of)
        .select(
            "customer_id",
            "first_name",
            "last_name",
            "loyalty_tier",
            "last_purchase_date",
            F.coalesce("frequency", F.lit(0)).cast("long").alias("frequency"),
            F.coalesce("monetary", F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("monetary_value"),
            F.datediff("as_of", "last_purchase_date").cast("int").alias("recency_days"),
        )
    )


def rfm_scores(metrics: DataFrame, tiles: int = 5) -> DataFrame:
    """Quintile scores 1..5 (5 best) for recency, frequency and monetary value.

    All three orders are sorted in one distributed pass: each customer appears
    once per score kind with a common decimal key, the kinds are sorted one
    after another, and since every kind holds exactly N rows a row's position
    inside its kind is its global position minus kind * N. Ties are broken by
    customer_id, so scores do not depend on partitioning.
    """
    key_type = "decimal(38,2)"
    # Materialize the metrics once: the orders, the count and the final join
    # all read this copy rather than recomputing it from the sales.
    metrics = checkpoint(metrics)
    kinds = metrics.select(
        "customer_id",
        F.array(
            F.struct(F.lit(0).alias("kind"), (-F.col("recency_days")).cast(key_type).alias("key")),
            F.struct(F.lit(1).alias("kind"), F.col("frequency").cast(key_type).alias("key")),
            F.struct(F.lit(2).alias("kind"), F.col("monetary_value").cast(key_type).alias("key")),
        ).alias("k"),
    ).select("customer_id", F.inline("k"))
    order = [F.col("kind").asc(), F.col("key").asc_nulls_first(), F.col("customer_id").asc()]
    placed = global_positions(kinds, order)
    n = F.broadcast(metrics.agg(F.count(F.lit(1)).alias("n")))
    scored = placed.crossJoin(n).withColumn(
        "score", tile_of_position(F.col("position") - F.col("kind") * F.col("n"), F.col("n"), tiles)
    )
    wide = scored.groupBy("customer_id").agg(
        F.max(F.when(F.col("kind") == 0, F.col("score"))).alias("recency_score"),
        F.max(F.when(F.col("kind") == 1, F.col("score"))).alias("frequency_score"),
        F.max(F.when(F.col("kind") == 2, F.col("score"))).alias("monetary_score"),
    )
    return metrics.join(wide, "customer_id")


def rfm_segment(r="recency_score", f="frequency_score", m="monetary_score"):
    """Named segment from the three scores; the first rule that holds wins."""
    r, f, m = F.col(r), F.col(f), F.col(m)
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 3) & (f >= 3), "Loyal Customers")
        .when((r <= 2) & (f >= 3), "At Risk")
        .when((r >= 4) & (f <= 2), "New or Promising")
        .otherwise("Needs Attention")
    )


def customer_rfm(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Every customer's RFM metrics, quintile scores and named segment."""
    return rfm_scores(rfm_metrics(sales, customers)).withColumn("rfm_segment", rfm_segment())
