"""SQL access to the cleaned tables and the three views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import views
from shelfwise.plans.exports import snapshot
from shelfwise.sources.tables import CleanTables

VIEW_NAMES = ("customers", "products", "stores", "transactions", "transaction_details", "monthly_revenue", "customer_rfm")


def register_sql_views(tables: CleanTables) -> tuple[str, ...]:
    """Register the cleaned tables and the views transaction_details,
    monthly_revenue and customer_rfm as temporary views, replacing earlier
    definitions of the same names. The tables are stored first, so that a query
    on a view doesn't clean them again. Returns the registered names."""
    tables = snapshot(tables)
    tables.customers.createOrReplaceTempView("customers")
    tables.products.createOrReplaceTempView("products")
    tables.stores.createOrReplaceTempView("stores")
    tables.sales.createOrReplaceTempView("transactions")
    views.transaction_details(tables.sales, tables.customers, tables.products, tables.stores).createOrReplaceTempView(
        "transaction_details"
    )
    views.monthly_revenue(tables.sales).createOrReplaceTempView("monthly_revenue")
    views.customer_rfm(tables.sales, tables.customers).createOrReplaceTempView("customer_rfm")
    return VIEW_NAMES


def view_catalog(spark: SparkSession, names: tuple[str, ...] = VIEW_NAMES) -> DataFrame:
    """One row per registered view: its name, column count and row count,
    computed through ad-hoc SQL over the views."""
    parts = []
    for name in names:
        ncols = len(spark.table(name).columns)
        parts.append(f"SELECT '{name}' AS view_name, {ncols} AS columns, count(*) AS row_count FROM {name}")
    return spark.sql(" UNION ALL ".join(parts))
