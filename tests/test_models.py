"""Model jobs: held-out quality of the churn model and shape of the others."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shelfwise import jobs
from tests.conftest import tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_category_scores_tell_buyers_apart(spark, folder):
    t = jobs.clean_tables(spark, tables_dir(folder))
    scores = jobs.category_propensity(spark, tables_dir(folder)).cache()
    cutoff = t.sales.agg(F.max("transaction_date")).first()[0] - dt.timedelta(days=90)
    known = t.sales.where(F.col("transaction_date") <= cutoff).join(t.customers, "customer_id").select("customer_id").distinct()
    assert scores.count() == 7 * known.count() == scores.select("customer_id", "category").distinct().count()
    assert scores.where("purchase_probability between 0 and 1").count() == scores.count()
    bought = t.sales.where(F.col("transaction_date") > cutoff).join(t.products, "product_id")
    bought = bought.select("customer_id", "category", F.lit(1.0).alias("label")).distinct()
    judged = scores.join(bought, ["customer_id", "category"], "left").fillna(0.0, ["label"])
    area = BinaryClassificationEvaluator(rawPredictionCol="purchase_probability").evaluate(judged)
    assert area >= 0.72


def test_category_scores_ignore_sales_after_the_cutoff(spark):
    from shelfwise.plans import propensity

    t = jobs.clean_tables(spark, tables_dir("sf0.001"))
    latest = t.sales.agg(F.max("transaction_date")).first()[0]
    early = t.sales.where((F.col("transaction_date") <= latest - dt.timedelta(days=90)) | (F.col("transaction_date") == latest))
    both = [{(r[0], r[1]): r[2] for r in propensity.category_propensity(s, t.customers, t.products).collect()} for s in (t.sales, early)]
    assert both[0].keys() == both[1].keys() and all(abs(both[0][k] - both[1][k]) < 1e-9 for k in both[0])
    assert propensity.category_propensity(t.sales.limit(0), t.customers, t.products).count() == 0
