"""Runnable jobs: one function per query, each taking a SparkSession and the
folder holding the raw tables, and returning the result DataFrame.

These are the entry points a scheduler or notebook calls; each reads only the
tables its plan needs (Parquet column pruning drops the rest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans import reports, views
from shelfwise.sources.tables import CleanTables, read_raw_tables


def clean_tables(spark: SparkSession, tables_dir: str) -> CleanTables:
    """The four cleaned tables, as lazy DataFrames over ``tables_dir``."""
    return read_raw_tables(spark, tables_dir).clean()


def _report(name: str):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        report = next(r for r in reports.REPORTS if r.name == name)
        return report.build(clean_tables(spark, tables_dir))

    run.__name__ = name
    run.__doc__ = f"Business report {name} over the cleaned tables in ``tables_dir``."
    return run


kpi_summary = _report("kpi_summary")
monthly_trend = _report("monthly_trend")
mom_growth = _report("mom_growth")
top_customers = _report("top_customers")
top_products = _report("top_products")
category_revenue = _report("category_revenue")
region_revenue = _report("region_revenue")
monthly_aov = _report("monthly_aov")
repeat_rate = _report("repeat_rate")
lifetime_value = _report("lifetime_value")
rfm_segment_summary = _report("rfm_segment_summary")
churn_risk = _report("churn_risk")
cohort_retention = _report("cohort_retention")
best_sellers = _report("best_sellers")
top_margin_products = _report("top_margin_products")
discount_bands = _report("discount_bands")
payment_mix = _report("payment_mix")
weekday_weekend = _report("weekday_weekend")
seasonal_sales = _report("seasonal_sales")
loyalty_tiers = _report("loyalty_tiers")
declining_spend = _report("declining_spend")
top_category_by_region = _report("top_category_by_region")
product_rank = _report("product_rank")
moving_average = _report("moving_average")
store_rank = _report("store_rank")
running_revenue = _report("running_revenue")


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rollup of clean sales (unordered)."""
    return views.monthly_revenue(clean_tables(spark, tables_dir).sales)


def transaction_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner star join of clean sales with all three clean dimensions."""
    t = clean_tables(spark, tables_dir)
    return views.transaction_details(t.sales, t.customers, t.products, t.stores)


def enrich_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left star join: every clean sale, orphans included."""
    t = clean_tables(spark, tables_dir)
    return views.enrich_transactions(t.sales, t.customers, t.products, t.stores)


def rfm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of every clean customer."""
    t = clean_tables(spark, tables_dir)
    return views.rfm_metrics(t.sales, t.customers)


def rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM metrics with exact distributed quintile scores."""
    t = clean_tables(spark, tables_dir)
    return views.rfm_scores(views.rfm_metrics(t.sales, t.customers))


def customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM scores with the named segment."""
    t = clean_tables(spark, tables_dir)
    return views.customer_rfm(t.sales, t.customers)


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current valid version of every sale."""
    return clean_tables(spark, tables_dir).sales


def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products sellable at a profit."""
    return clean_tables(spark, tables_dir).products


def normalize_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tidy row per customer."""
    return clean_tables(spark, tables_dir).customers


def normalize_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores with normalized regions."""
    return clean_tables(spark, tables_dir).stores


# --- data quality --------------------------------------------------------

def _raw4(spark: SparkSession, tables_dir: str):
    r = read_raw_tables(spark, tables_dir)
    return r.customers, r.products, r.stores, r.sales


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULLs in each required column of the raw tables."""
    from shelfwise.operators import quality

    return quality.check_not_null(*_raw4(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated primary keys and emails in the raw tables."""
    from shelfwise.operators import quality

    return quality.check_unique(*_raw4(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sales whose customer, product or store has no row."""
    from shelfwise.operators import quality

    return quality.check_foreign_keys(*_raw4(spark, tables_dir))


def check_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-range numeric values in the raw tables."""
    from shelfwise.operators import quality

    return quality.check_ranges(*_raw4(spark, tables_dir))


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the fixed value lists in the raw tables."""
    from shelfwise.operators import quality

    return quality.check_domains(*_raw4(spark, tables_dir))


def check_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload fields that do not parse as their column type."""
    from shelfwise.sources import uploads
    from shelfwise.sources.tables import read_table

    return uploads.check_types(read_table(spark, tables_dir, "pos_csv_lines"))


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each cleaned table."""
    from shelfwise.operators import quality

    t = clean_tables(spark, tables_dir)
    return quality.table_row_counts(t.customers, t.products, t.stores, t.sales)


# --- rollups and landing -------------------------------------------------

def region_category_month_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The (month, region, category) cube of clean sales."""
    from shelfwise.plans import rollups

    t = clean_tables(spark, tables_dir)
    return rollups.region_category_month_revenue(t.sales, t.products, t.stores)


def customer_monthly_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's sales and revenue per active month."""
    from shelfwise.plans import rollups

    return rollups.customer_monthly_spend(clean_tables(spark, tables_dir).sales)


def store_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and revenue per store and day."""
    from shelfwise.plans import rollups

    return rollups.store_daily_revenue(clean_tables(spark, tables_dir).sales)


def product_monthly_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per product and month."""
    from shelfwise.plans import rollups

    return rollups.product_monthly_units(clean_tables(spark, tables_dir).sales)


def store_repeat_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and month: buyers and how many return to the store next month."""
    from shelfwise.plans import rollups

    return rollups.store_repeat_customers(clean_tables(spark, tables_dir).sales)


def customer_category_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's monthly revenue split by product category."""
    from shelfwise.plans import rollups

    t = clean_tables(spark, tables_dir)
    return rollups.customer_category_mix(t.sales, t.products)


def store_basket_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who buy in both of two categories in one month, per pair."""
    from shelfwise.plans import rollups

    t = clean_tables(spark, tables_dir)
    return rollups.store_basket_overlap(t.sales, t.products)


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each customer with its period of validity."""
    from shelfwise.plans import history
    from shelfwise.sources.tables import read_table

    changes = read_table(spark, tables_dir, "customer_updates")
    return history.customer_history(read_raw_tables(spark, tables_dir).customers, changes)


def tier_change_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue in the 90 days before and after customers change their loyalty tier."""
    from shelfwise.plans import history

    return history.tier_change_effect(customer_history(spark, tables_dir), clean_tables(spark, tables_dir).sales)


def revenue_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sale month's revenue as it was known at the end of each later month."""
    from shelfwise.plans import history

    return history.revenue_as_known(read_raw_tables(spark, tables_dir).sales)


def linked_customer_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person behind each customer account, by shared email addresses."""
    from shelfwise.plans import accounts
    from shelfwise.sources.tables import read_table

    changes = read_table(spark, tables_dir, "customer_updates")
    return accounts.linked_customer_accounts(read_raw_tables(spark, tables_dir).customers, changes)


def latest_transaction_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current version of each landed sale id with its version count."""
    from shelfwise.plans import landing

    return landing.latest_transaction_versions(read_raw_tables(spark, tables_dir).sales)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late, repeated and resent sale rows per sale month."""
    from shelfwise.plans import landing

    return landing.late_arrival_report(read_raw_tables(spark, tables_dir).sales)


# --- uploads and pricing -------------------------------------------------

def parse_upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed sale rows of the raw upload lines."""
    from shelfwise.sources import uploads
    from shelfwise.sources.tables import read_table

    return uploads.parse_upload_lines(read_table(spark, tables_dir, "pos_csv_lines"))


def quarantine_invalid_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upload lines that cannot become sales, with the reason."""
    from shelfwise.sources import uploads
    from shelfwise.sources.tables import read_table

    return uploads.quarantine_invalid_transactions(read_table(spark, tables_dir, "pos_csv_lines"))


def derive_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact revenue and profit for upload lines of files without them."""
    from shelfwise.operators import pricing
    from shelfwise.sources import uploads
    from shelfwise.sources.tables import read_table

    parsed = uploads.parse_upload_lines_with_raw(read_table(spark, tables_dir, "pos_csv_lines"))
    return pricing.derive_measures(parsed, clean_tables(spark, tables_dir).products)


def price_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recomputed revenue and profit of every distinct landed sale row."""
    from shelfwise.operators import pricing

    raw = read_raw_tables(spark, tables_dir)
    return pricing.price_transactions(raw.sales, raw.products)


# --- sampling, sketches, display ----------------------------------------

def weighted_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10,000 revenue-weighted customer draws with replacement, seed 42."""
    from shelfwise.operators import sampling

    t = clean_tables(spark, tables_dir)
    metrics = views.rfm_metrics(t.sales, t.customers)
    return sampling.weighted_sample(metrics, "customer_id", "monetary_value", n=10_000, seed=42)


def holiday_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal weight and weight share of each sale date."""
    from shelfwise.operators import sampling

    return sampling.holiday_weights(read_raw_tables(spark, tables_dir).sales)


def approx_monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct buyers per month."""
    from shelfwise.operators import sketches

    return sketches.approx_monthly_active_customers(clean_tables(spark, tables_dir).sales)


def approx_revenue_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate revenue percentiles per category."""
    from shelfwise.operators import sketches

    t = clean_tables(spark, tables_dir)
    return sketches.approx_revenue_percentiles(t.sales, t.products)


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best-selling products by units in one pass."""
    from shelfwise.operators import sketches

    return sketches.approx_top_products(clean_tables(spark, tables_dir).sales)


def format_money_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category revenue with dollar text columns."""
    from pyspark.sql import functions as F

    from shelfwise.plans import display

    t = clean_tables(spark, tables_dir)
    shown = display.format_money_columns(reports.category_revenue(t.sales, t.products))
    return shown.select("category", "revenue_display", "profit_display", "revenue_compact").orderBy(
        F.col("revenue").desc_nulls_last(), "category"
    )


# --- dashboard slices ----------------------------------------------------

def _default_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shelfwise.plans import slices

    return slices.filter_slice(enrich_transactions(spark, tables_dir))


def filter_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default dashboard slice of the wide frame."""
    return _default_slice(spark, tables_dir)


def filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choices a slice can offer."""
    from shelfwise.plans import slices

    return slices.filter_options(enrich_transactions(spark, tables_dir))


def slice_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shelfwise.plans import slices

    return slices.slice_kpis(_default_slice(spark, tables_dir))


def slice_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shelfwise.plans import slices

    return slices.slice_monthly(_default_slice(spark, tables_dir))


def slice_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shelfwise.plans import slices

    return slices.slice_customers(_default_slice(spark, tables_dir))


def slice_segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shelfwise.plans import slices

    return slices.slice_segment_counts(slices.slice_customers(_default_slice(spark, tables_dir)))


def slice_top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shelfwise.plans import slices

    return slices.slice_top_customers(slices.slice_customers(_default_slice(spark, tables_dir)))


def slice_churn_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shelfwise.plans import slices

    return slices.slice_churn_risk(slices.slice_customers(_default_slice(spark, tables_dir)))


def slice_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shelfwise.plans import slices

    return slices.slice_top_products(_default_slice(spark, tables_dir))


def slice_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shelfwise.plans import slices

    return slices.slice_categories(_default_slice(spark, tables_dir))


def slice_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shelfwise.plans import slices

    return slices.slice_regions(_default_slice(spark, tables_dir))


def slice_store_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shelfwise.plans import slices

    return slices.slice_store_rank(_default_slice(spark, tables_dir))


def slice_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    from shelfwise.plans import slices

    return slices.slice_recommendations(_default_slice(spark, tables_dir))


def dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Six overall figures of the wide frame."""
    from shelfwise.plans import slices

    return slices.dataset_summary(clean_tables(spark, tables_dir).sales)


# --- publishing, exports and catalog ------------------------------------

def load_retail_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full refresh into a fresh folder under the shared checkpoint folder."""
    from shelfwise.plans import loads
    from shelfwise.session import scratch_path

    out = scratch_path(spark, "published")
    return loads.load_retail_tables(spark, read_raw_tables(spark, tables_dir), tables_dir, out)


def refresh_retail_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the tables, bring in all uploads and customer changes, and tell
    what changed per table; in a fresh folder."""
    from shelfwise.plans import refresh
    from shelfwise.session import scratch_path
    from shelfwise.sources.tables import read_table

    lines, changes = (read_table(spark, tables_dir, name) for name in ("pos_csv_lines", "customer_updates"))
    raw = read_raw_tables(spark, tables_dir)
    return refresh.refresh_retail_tables(spark, raw, lines, changes, tables_dir, scratch_path(spark, "published"))


def export_report_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 26 reports as CSV files plus a manifest, in a fresh folder."""
    from shelfwise.plans import exports
    from shelfwise.session import scratch_path

    return exports.export_report_set(spark, clean_tables(spark, tables_dir), scratch_path(spark, "reports"))


def export_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly trend report written as one CSV named after its title."""
    from shelfwise.plans import exports
    from shelfwise.session import scratch_path

    df = reports.monthly_trend(clean_tables(spark, tables_dir).sales)
    return exports.export_report_csv(df, "02 Monthly Revenue Trend", scratch_path(spark, "report"))


def sql_view_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register cleaned tables and views for SQL and list them with sizes."""
    from shelfwise.plans import catalog

    names = catalog.register_sql_views(clean_tables(spark, tables_dir))
    return catalog.view_catalog(spark, names)


def slice_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dashboard figure of the default slice, written as CSV."""
    from shelfwise.plans import dashboard
    from shelfwise.session import scratch_path

    return dashboard.refresh_dashboard(spark, enrich_transactions(spark, tables_dir), scratch_path(spark, "dashboard"))


def incremental_transaction_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every upload file into the sales table, in a fresh state folder."""
    from shelfwise.plans import loads
    from shelfwise.session import scratch_path
    from shelfwise.sources.tables import read_table

    raw = read_raw_tables(spark, tables_dir)
    lines = read_table(spark, tables_dir, "pos_csv_lines")
    return loads.incremental_transaction_load(
        spark, raw.sales, lines, raw.products, scratch_path(spark, "sales-state")
    )


def customer_change_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the customer change feed to the clean customers."""
    from shelfwise.plans import loads
    from shelfwise.session import scratch_path
    from shelfwise.sources.tables import read_table

    changes = read_table(spark, tables_dir, "customer_updates")
    return loads.customer_change_merge(
        spark, read_raw_tables(spark, tables_dir).customers, changes, scratch_path(spark, "customer-state")
    )


# --- streaming ---------------------------------------------------------------

def _sales_source(tables_dir: str) -> str:
    from shelfwise.sources.tables import table_path

    return table_path(tables_dir, "sales_transactions")


def stream_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed sales to their end; return the current monthly totals."""
    from shelfwise.session import scratch_path
    from shelfwise.streaming import sales_stream

    out = scratch_path(spark, "stream-monthly")
    sales_stream.run_versioned_totals(spark, _sales_source(tables_dir), out)
    return sales_stream.read_monthly_revenue(spark, out)


def stream_running_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed sales to their end; return the current headline totals."""
    from shelfwise.session import scratch_path
    from shelfwise.streaming import sales_stream

    out = scratch_path(spark, "stream-kpis")
    sales_stream.run_versioned_totals(spark, _sales_source(tables_dir), out)
    return sales_stream.read_running_kpis(spark, out)


def stream_dedup_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed sales through deduplication; return the rows forwarded."""
    from shelfwise.session import scratch_path
    from shelfwise.streaming import sales_stream

    out = scratch_path(spark, "stream-dedup")
    sales_stream.run_dedup(spark, _sales_source(tables_dir), out)
    return sales_stream.read_dedup(spark, out)


def stream_store_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream store-day revenue with closing days; return the final table."""
    from shelfwise.session import scratch_path
    from shelfwise.streaming import sales_stream

    out = scratch_path(spark, "stream-store-daily")
    sales_stream.run_store_daily(spark, _sales_source(tables_dir), out)
    return sales_stream.read_store_daily(spark, out)


# --- models ------------------------------------------------------------------

def kmeans_customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means RFM segments of buying customers."""
    from shelfwise.plans import models

    t = clean_tables(spark, tables_dir)
    return models.kmeans_customer_segments(t.sales, t.customers)


def churn_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Churn probability per buying customer, trained on an earlier window."""
    from shelfwise.plans import models

    t = clean_tables(spark, tables_dir)
    return models.churn_prediction(t.sales, t.customers)


def category_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's probability to buy in each category in the next 90 days."""
    from shelfwise.plans import propensity

    t = clean_tables(spark, tables_dir)
    return propensity.category_propensity(t.sales, t.customers, t.products)


def revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-month revenue forecast per category."""
    from shelfwise.plans import models

    t = clean_tables(spark, tables_dir)
    return models.revenue_forecast(t.sales, t.products)
