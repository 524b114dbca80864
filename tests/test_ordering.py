"""Distributed positions and tiles against a sort in plain Python."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.operators.ordering import global_positions, running_totals, tile_of_position
from shelfwise.plans import views


def _ntile(i: int, n: int, tiles: int = 5) -> int:
    q, r = divmod(n, tiles)
    b = r * (q + 1)
    return i // (q + 1) + 1 if i < b else r + (i - b) // q + 1


def test_tile_formula_matches_sql_ntile(spark):
    for n in list(range(1, 40)) + [101, 999]:
        sizes = [0] * 5
        for i in range(n):
            sizes[_ntile(i, n) - 1] += 1
        assert max(sizes) - min(s for s in sizes if s or n < 5) <= 1
        df = spark.range(n).select(F.col("id").alias("p"), F.lit(n).alias("n"))
        got = [r[0] for r in df.select(tile_of_position(F.col("p"), F.col("n"))).orderBy(F.col("p")).collect()]
        assert got == [_ntile(i, n) for i in range(n)]


def test_global_positions_with_heavy_ties(spark):
    rng = random.Random(3)
    # One value holds about a third of the rows, the rest spread out.
    rows = [(i, 0 if rng.random() < 0.34 else rng.randint(1, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v int").repartition(7)
    for parts in (1, 4, 13):
        got = global_positions(df, [F.col("v").desc(), F.col("id").asc()], partitions=parts).collect()
        want = {k: i for i, (k, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))}
        assert {r["id"]: r["position"] for r in got} == want


def test_running_totals(spark):
    rng = random.Random(5)
    rows = [(i, Decimal(rng.randint(0, 10_000)).scaleb(-2)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, w decimal(12,2)").repartition(5)
    got = {r["id"]: r["c"] for r in running_totals(df, [F.col("id")], "w", "c").collect()}
    total = Decimal(0)
    for i, w in rows:
        total += w
        assert got[i] == total


def _by_customer(row):
    return row["customer_id"]


def test_scores_do_not_depend_on_partitioning(spark, small_model):
    sales, customers = small_model
    a = views.rfm_scores(views.rfm_metrics(sales, customers)).collect()
    b = views.rfm_scores(views.rfm_metrics(sales.repartition(3), customers.repartition(5))).collect()
    assert sorted(a, key=_by_customer) == sorted(b, key=_by_customer)
