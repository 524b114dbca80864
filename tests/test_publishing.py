"""Full refresh, report export and the SQL catalog."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest

from shelfwise import jobs
from shelfwise.plans import catalog, loads
from shelfwise.sources.tables import read_raw_tables
from tests.conftest import tables_dir


def _fresh():
    return tempfile.mkdtemp(prefix="shelfwise-pub-")


def test_full_refresh_publishes_clean_tables(spark):
    src = tables_dir("sf0.001")
    raw = read_raw_tables(spark, src)
    out = _fresh()
    counts = {r["table_name"]: r["row_count"] for r in loads.load_retail_tables(spark, raw, src, out).collect()}
    t = raw.clean()
    assert counts == {"customers": t.customers.count(), "products": t.products.count(), "stores": t.stores.count(), "transactions": t.sales.count()}
    published = loads.read_published(spark, out)
    assert sorted(published.sales.collect()) == sorted(t.sales.collect())
    first = sorted(published.customers.collect())
    loads.load_retail_tables(spark, raw, src, out)
    assert sorted(loads.read_published(spark, out).customers.collect()) == first
    assert spark.sql("SELECT count(*) FROM customer_rfm").first()[0] == counts["customers"]
    assert {f.split("=")[0] for v in os.listdir(f"{out}/versions") for f in os.listdir(f"{out}/versions/{v}/transactions") if "=" in f} == {"sale_month"}


def test_strict_refresh_writes_nothing_on_violations(spark):
    src = tables_dir("sf0.001")
    out = _fresh()
    with pytest.raises(loads.QualityCheckFailed):
        loads.load_retail_tables(spark, read_raw_tables(spark, src), src, out, strict=True)
    assert not os.path.exists(f"{out}/_published")
    assert not os.path.exists(f"{out}/versions")


def test_refresh_refuses_to_write_into_its_input(spark):
    src = tables_dir("sf0.001")
    with pytest.raises(ValueError):
        loads.load_retail_tables(spark, read_raw_tables(spark, src), src, os.path.join(src, "published"))


def test_sql_catalog_replaces_views(spark):
    names = catalog.register_sql_views(jobs.clean_tables(spark, tables_dir("sf0.001")))
    first = {r["view_name"]: r["row_count"] for r in catalog.view_catalog(spark, names).collect()}
    catalog.register_sql_views(jobs.clean_tables(spark, tables_dir("sf0.01")))
    second = {r["view_name"]: r["row_count"] for r in catalog.view_catalog(spark, names).collect()}
    assert second["transactions"] > first["transactions"]
    assert spark.sql("SELECT sum(revenue) FROM monthly_revenue").first()[0] == spark.sql("SELECT sum(revenue) FROM transactions").first()[0]


def test_dashboard_refresh_writes_every_figure(spark):
    from shelfwise.plans import dashboard, slices

    out = _fresh()
    wide = jobs.enrich_transactions(spark, tables_dir("sf0.001"))
    west = slices.Slice("2024-01-01", "2024-12-31", regions=("West",))
    rows = {r["figure"]: r["rows"] for r in dashboard.refresh_dashboard(spark, wide, out, west).collect()}
    figures = dashboard.dashboard_figures(wide, west)
    assert rows == {name: figure.count() for name, figure in figures.items()}
    for name, figure in figures.items():
        written = spark.read.option("header", True).csv(f"{out}/{name}")
        assert written.columns == figure.columns and written.count() == rows[name]


def test_a_load_writes_its_tables_once(spark, monkeypatch):
    def copied(df, label):
        raise AssertionError(f"{label} stored outside the published version")

    monkeypatch.setattr(loads, "materialize", copied)
    src, out = tables_dir("sf0.001"), tempfile.mkdtemp(prefix="shelfwise-pub-")
    counts = {r.table_name: r.row_count for r in loads.load_retail_tables(spark, read_raw_tables(spark, src), src, out).collect()}
    assert counts["transactions"] == loads.read_published(spark, out).sales.count() > 0
