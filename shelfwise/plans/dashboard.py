"""Refresh of every dashboard figure for one slice."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfwise.plans import slices
from shelfwise.session import materialize
from shelfwise.sources.storage import write_csv_folder


def dashboard_figures(wide: DataFrame, selection: slices.Slice = slices.Slice()) -> dict[str, DataFrame]:
    """All figures of the dashboard for ``selection``, as lazy DataFrames.
    The slice and its per-customer table are reused by several figures."""
    s = slices.filter_slice(wide, selection)
    customers = slices.slice_customers(s)
    return {
        "kpis": slices.slice_kpis(s),
        "monthly": slices.slice_monthly(s),
        "segment_counts": slices.slice_segment_counts(customers),
        "top_customers": slices.slice_top_customers(customers),
        "churn_risk": slices.slice_churn_risk(customers),
        "top_products": slices.slice_top_products(s),
        "categories": slices.slice_categories(s),
        "categories_by_margin": slices.slice_categories(s, by="margin"),
        "regions": slices.slice_regions(s),
        "store_rank": slices.slice_store_rank(s),
        "recommendations": slices.slice_recommendations(s),
    }


def refresh_dashboard(
    spark: SparkSession,
    wide: DataFrame,
    out_dir: str,
    selection: slices.Slice = slices.Slice(),
    parallel_jobs: int = 4,
) -> DataFrame:
    """Compute every figure for ``selection`` over one stored copy of the slice and
    write each one as CSV under ``out_dir``; return (figure, rows) per figure."""
    s = materialize(slices.filter_slice(wide, selection), "slice")
    figures = dashboard_figures(s, slices.Slice())
    # Figures are small independent jobs over the stored slice.
    with ThreadPoolExecutor(max_workers=parallel_jobs) as pool:
        rows = list(pool.map(lambda item: (item[0], write_csv_folder(item[1], out_dir, item[0])[0]), figures.items()))
    schema = T.StructType([T.StructField("figure", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(rows, schema)
