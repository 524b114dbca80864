"""Physical plans: native expressions only, filters at the scan, and no
single-partition sort over customers or sales."""

from __future__ import annotations

import datetime as dt
import re
import tempfile

from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.operators.cleaning import normalize_customers
from shelfwise.plans import loads, propensity, slices, views
from shelfwise.sources.tables import read_raw_tables
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_use_no_python(spark):
    path = tables_dir("sf0.001")
    for name in ("kpi_summary", "top_customers", "category_revenue", "declining_spend", "cohort_retention", "store_rank", "parse_upload_lines", "price_transactions"):
        plan = _plan(getattr(jobs, name)(spark, path))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_slice_dates_reach_the_published_scan(spark):
    src = tables_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="shelfwise-plan-")
    loads.load_retail_tables(spark, read_raw_tables(spark, src), src, out)
    t = loads.read_published(spark, out, keep_sale_month=True)
    wide = views.enrich_transactions(t.sales, t.customers, t.products, t.stores, extra_columns=("sale_month",))
    s = slices.filter_slice(wide, slices.Slice("2024-01-01", "2024-03-31", ("West",), None, None))
    full = slices.filter_slice(views.enrich_transactions(t.sales, t.customers, t.products, t.stores), slices.Slice("2024-01-01", "2024-03-31", ("West",), None, None))
    assert sorted(s.drop("sale_month").collect()) == sorted(full.collect())
    plan = s._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "transaction_date" in line]
    assert any("PushedFilters: [IsNotNull(transaction_date), GreaterThanOrEqual(transaction_date" in line for line in scans)
    assert any("PartitionFilters: [isnotnull(sale_month" in line for line in scans)
    assert "BroadcastNestedLoopJoin" not in plan


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window operators whose specification starts with an ordering, that is,
    has no partition key."""
    return [
        line
        for line in plan.splitlines()
        if "Window [" in line and re.search(r"windowspecdefinition\([^,()]*(ASC|DESC)", line)
    ]


def test_customer_windows_are_partitioned(spark):
    t = jobs.clean_tables(spark, tables_dir("sf0.001"))
    plan = _plan(views.rfm_scores(views.rfm_metrics(t.sales, t.customers)))
    assert _unpartitioned_windows(plan) == []
    plan = _plan(jobs.declining_spend(spark, tables_dir("sf0.001")))
    assert "hashpartitioning(customer_id" in plan
    assert _unpartitioned_windows(plan) == []
    # The monthly rollup's windows are unpartitioned on purpose: one row per month.
    assert _unpartitioned_windows(_plan(jobs.mom_growth(spark, tables_dir("sf0.001"))))


def test_a_large_customer_is_split_in_the_wide_join(spark, edge):
    customers = spark.range(1, 2001).select(F.col("id").alias("customer_id"), *(F.lit(None).cast(t).alias(n) for n, t in edge.customers.dtypes if n != "customer_id"))
    ids = F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 2000 + 1).cast("long")
    sale = edge.sales.limit(1).drop("customer_id", "transaction_id")
    sales = spark.range(200_000).select(F.col("id").alias("transaction_id"), ids.alias("customer_id")).crossJoin(sale)
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {k: spark.conf.get(k) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        wide = views.enrich_transactions(sales, normalize_customers(customers), edge.products, edge.stores)
        assert wide.count() == 200_000
        rows = wide.select("transaction_id", "email")
        rows.collect()
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert "skew=true" in plan


def test_churn_model_cleans_the_sales_once(spark):
    plan = _plan(jobs.churn_prediction(spark, tables_dir("sf0.001")))
    assert "transaction_date" in plan and "transaction_id" not in plan


def test_purchase_counts_stay_narrow_in_memory(spark):
    t = jobs.clean_tables(spark, tables_dir("sf0.001"))
    plan = _plan(propensity._purchases(t.sales, t.customers, t.products, dt.date(2025, 1, 1), 90))
    assert 0 < max(line.count("partial_") for line in plan.splitlines()) <= propensity.PERIODS


def test_late_arrivals_keep_no_sale_ids_in_memory(spark):
    plan = _plan(jobs.late_arrival_report(spark, tables_dir("sf0.001")))
    assert not re.search(r"Aggregate\(keys=\[[^\]]*transaction_id", plan)


def test_category_mix_aggregates_the_sales_once(spark):
    plan = _plan(jobs.customer_category_mix(spark, tables_dir("sf0.001")))
    assert not re.search(r"Aggregate\(keys=\[[^\]]*product_id", plan)


def test_views_read_stored_tables(spark):
    jobs.sql_view_catalog(spark, tables_dir("sf0.001"))
    for name in ("transactions", "monthly_revenue", "customers"):
        assert "Window" not in _plan(spark.table(name)), name
