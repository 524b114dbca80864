"""Weighted sampling, holiday weights and sketches against exact answers."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.operators import sampling, sketches
from shelfwise.plans import views
from tests.conftest import tables_dir


def test_weighted_sample_counts_within_bound(spark):
    t = jobs.clean_tables(spark, tables_dir("sf0.01"))
    metrics = views.rfm_metrics(t.sales, t.customers)
    n = 10_000
    draws = sampling.weighted_sample(metrics, "customer_id", "monetary_value", n=n, seed=42)
    got = {r["customer_id"]: r["count"] for r in draws.groupBy("customer_id").count().collect()}
    assert draws.count() == n
    assert sorted(r["draw_id"] for r in draws.select("draw_id").collect()) == list(range(n))
    weights = {r["customer_id"]: r["monetary_value"] for r in metrics.collect()}
    total = sum(w for w in weights.values() if w > 0)
    for cid, w in weights.items():
        c = got.get(cid, 0)
        if w <= 0:
            assert c == 0
            continue
        e = n * float(w / total)
        assert abs(c - e) <= 5 * math.sqrt(e) + 2, (cid, c, e)


def test_weighted_sample_ignores_partitioning(spark):
    df = spark.createDataFrame(
        [(i, Decimal(i % 17)) for i in range(1, 400)] + [(1000, Decimal("-5"))], "k long, w decimal(22,2)"
    )
    a = sampling.weighted_sample(df, "k", "w", n=2000, seed=7).collect()
    b = sampling.weighted_sample(df.repartition(11), "k", "w", n=2000, seed=7).collect()
    assert sorted(a) == sorted(b)
    c = sampling.weighted_sample(df, "k", "w", n=2000, seed=8).collect()
    assert sorted(a) != sorted(c)
    assert all(r["k"] != 1000 and r["k"] % 17 != 0 for r in a)


def test_holiday_weight_shares_sum_to_one(spark):
    raw = jobs.read_raw_tables(spark, tables_dir("sf0.01"))
    total = sampling.holiday_weights(raw.sales).agg(F.sum("weight_share")).first()[0]
    assert abs(total - 1.0) < 1e-9


def test_approx_active_customers_within_two_percent(spark):
    sales = jobs.clean_tables(spark, tables_dir("sf0.1")).sales
    approx = {r["month"]: (r["active_customers"], r["sales"]) for r in sketches.approx_monthly_active_customers(sales).collect()}
    exact = {
        r["month"]: (r["a"], r["s"])
        for r in sales.groupBy(F.trunc("transaction_date", "month").alias("month"))
        .agg(F.count_distinct("customer_id").alias("a"), F.count(F.lit(1)).alias("s"))
        .collect()
    }
    assert set(approx) == set(exact)
    for m, (a, s) in exact.items():
        assert approx[m][1] == s
        assert abs(approx[m][0] - a) <= 0.02 * a


def test_approx_percentiles_within_rank_error(spark):
    t = jobs.clean_tables(spark, tables_dir("sf0.01"))
    got = sketches.approx_revenue_percentiles(t.sales, t.products).collect()
    values = {}
    for r in t.sales.join(t.products.select("product_id", "category"), "product_id").filter(F.col("revenue").isNotNull()).select("category", "revenue").collect():
        values.setdefault(r["category"], []).append(r["revenue"])
    assert {r["category"] for r in got} == set(values)
    for r in got:
        vs = values[r["category"]]
        n = len(vs)
        assert r["sales"] == n
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in vs
            assert sum(x <= v for x in vs) >= (p - 0.01) * n
            assert sum(x >= v for x in vs) >= (1 - p - 0.01) * n


def test_approx_top_products(spark):
    sales = jobs.clean_tables(spark, tables_dir("sf0.01")).sales
    got = sketches.approx_top_products(sales).collect()
    units = {r["product_id"]: r["u"] for r in sales.groupBy("product_id").agg(F.sum("quantity").alias("u")).collect() if r["u"] is not None}
    tenth = sorted(units.values(), reverse=True)[9]
    ids = {r["product_id"] for r in got}
    assert len(ids) == 10
    assert all(units[i] >= 0.95 * tenth for i in ids)
    assert all(i in ids for i, u in units.items() if u >= 1.05 * tenth)
    assert all(abs(r["units_estimate"] - units[r["product_id"]]) <= 0.01 * units[r["product_id"]] for r in got)
