"""Every job with reference SQL returns the same rows and column names as the
SQL, on the regular tables and on the small tables full of odd rows."""

from __future__ import annotations

import os

import pytest

from shelfwise import jobs
from shelfwise.plans.reference_sql import QUERIES
from tests.compare import assert_same_rows
from tests.conftest import duck, tables_dir

# Queries whose row order is part of the result.
ORDERED = {
    "monthly_trend", "mom_growth", "top_customers", "top_products", "category_revenue", "region_revenue",
    "monthly_aov", "lifetime_value", "rfm_segment_summary", "churn_risk", "cohort_retention", "best_sellers",
    "top_margin_products", "discount_bands", "payment_mix", "weekday_weekend", "seasonal_sales",
    "loyalty_tiers", "declining_spend", "top_category_by_region", "product_rank", "moving_average",
    "store_rank", "running_revenue", "slice_monthly", "slice_segment_counts", "slice_top_customers",
    "slice_churn_risk", "slice_top_products", "slice_categories", "slice_regions", "slice_store_rank",
}

FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(tables_dir(f))]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, name, folder):
    path = tables_dir(folder)
    df = getattr(jobs, name)(spark, path)
    con = duck(path)
    ref = con.execute(QUERIES[name])
    ref_cols = [d[0] for d in ref.description]
    ref_rows = ref.fetchall()
    assert df.columns == ref_cols
    assert_same_rows(df.collect(), ref_rows, ordered=name in ORDERED, label=f"{name}@{folder}")
