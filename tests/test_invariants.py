"""Laws that tie the reports together, on the regular tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.operators.cleaning import clean_products, clean_transactions, normalize_customers, normalize_stores
from shelfwise.plans import views
from shelfwise.sources.csv_files import derive_missing_measures, read_csv_tables
from shelfwise.sources.tables import read_raw_tables
from tests.conftest import tables_dir


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_cleaning_twice_equals_once(spark):
    raw = read_raw_tables(spark, tables_dir("odd"))
    for fn, df in (
        (clean_transactions, raw.sales),
        (clean_products, raw.products),
        (normalize_customers, raw.customers),
        (normalize_stores, raw.stores),
    ):
        once = fn(df)
        assert sorted(fn(once).collect()) == sorted(once.collect())


def test_csv_round_trip_binds_by_name(spark):
    t = jobs.clean_tables(spark, tables_dir("sf0.001"))
    folder = tempfile.mkdtemp(prefix="shelfwise-csv-")
    keep = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    t.customers.write.options(**keep).csv(os.path.join(folder, "customers.csv"))
    # Reordered columns, as some uploads arrive.
    t.products.select("cost", "unit_price", "subcategory", "category", "product_name", "product_id").write.option(
        "header", True
    ).csv(os.path.join(folder, "products.csv"))
    t.stores.write.option("header", True).csv(os.path.join(folder, "stores.csv"))
    # Sales without revenue and profit columns.
    t.sales.drop("ingested_at", "revenue", "profit").write.option("header", True).csv(
        os.path.join(folder, "transactions.csv")
    )
    back = read_csv_tables(spark, folder)
    assert sorted(back.customers.collect()) == sorted(t.customers.collect())
    assert sorted(back.products.collect()) == sorted(t.products.collect())
    assert sorted(back.stores.collect()) == sorted(t.stores.collect())
    derived = derive_missing_measures(back.sales, back.products)
    expected = t.sales.join(t.products.select("product_id", "cost"), "product_id", "left").select(
        "transaction_id",
        (F.col("quantity") * F.col("unit_price") * (1 - F.col("discount_percent"))).try_cast("decimal(12,2)").alias("r"),
    )
    got = {r["transaction_id"]: r["revenue"] for r in derived.collect()}
    for r in expected.collect():
        assert got[r["transaction_id"]] == r["r"]
    os.makedirs(os.path.join(folder, "empty"))
    try:
        read_csv_tables(spark, os.path.join(folder, "empty"))
    except FileNotFoundError:
        pass
    else:
        raise AssertionError("a missing table must fail the read")
    assert views.monthly_revenue(back.sales).count() > 0
