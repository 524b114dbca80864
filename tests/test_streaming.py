"""Streaming jobs over a landing folder that the test fills batch by batch;
final results against the batch jobs and plain-Python computations."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.functions import utc_day_number
from shelfwise.operators.cleaning import clean_transactions
from shelfwise.plans import views
from shelfwise.sources.tables import read_table
from shelfwise.streaming import sales_stream
from tests.compare import assert_same_rows
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def landing(spark):
    """Landing files of the small sales table, one per ingest week, in order."""
    sales = read_table(spark, tables_dir("sf0.001"), "sales_transactions")
    root = tempfile.mkdtemp(prefix="shelfwise-landing-")
    weeks = sales.withColumn("_week", F.floor(utc_day_number("ingested_at") / 7))
    staged = f"{root}/staged"
    weeks.write.partitionBy("_week").parquet(staged)
    files = []
    for name in sorted(os.listdir(staged), key=lambda n: int(n.split("=")[1]) if "=" in n else -1):
        if not name.startswith("_week="):
            continue
        for part in sorted(os.listdir(f"{staged}/{name}")):
            if part.endswith(".parquet"):
                files.append(f"{staged}/{name}/{part}")
    return sales, files


def _fill(files, upto: int, folder: str) -> None:
    """Land files in order; modification times follow landing order, as a
    real landing folder's do."""
    os.makedirs(folder, exist_ok=True)
    base = 1_700_000_000
    for i, f in enumerate(files[:upto]):
        target = f"{folder}/{i:05d}.parquet"
        if not os.path.exists(target):
            shutil.copy(f, target)
            os.utime(target, (base + i, base + i))


def _shuffled_fill(files, folder: str) -> None:
    """Land every file with the same modification time, so the reader may
    take them in any order."""
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files):
        target = f"{folder}/{i:05d}.parquet"
        shutil.copy(f, target)
        os.utime(target, (1_700_000_000, 1_700_000_000))


def test_dedup_forwards_each_distinct_row_once(spark, landing):
    sales, files = landing
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    _fill(files, len(files) // 3, src)
    sales_stream.run_dedup(spark, src, out, max_files_per_trigger=5)
    _fill(files, len(files), src)
    sales_stream.run_dedup(spark, src, out, max_files_per_trigger=5)
    got = sales_stream.read_dedup(spark, out).collect()
    want = sales.dropDuplicates(["transaction_id", "ingested_at"]).collect()
    assert_same_rows(got, want, ordered=False)


def test_dedup_loses_nothing_when_files_land_out_of_order(spark, landing):
    sales, files = landing
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    _shuffled_fill(files, src)
    sales_stream.run_dedup(spark, src, out, max_files_per_trigger=4)
    want = sales.dropDuplicates(["transaction_id", "ingested_at"]).collect()
    assert_same_rows(sales_stream.read_dedup(spark, out).collect(), want, ordered=False)


def test_versioned_totals_do_not_depend_on_file_order(spark, landing):
    sales, files = landing
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    _shuffled_fill(files, src)
    sales_stream.run_versioned_totals(spark, src, out, max_files_per_trigger=6)
    want = views.monthly_revenue(clean_transactions(sales)).collect()
    assert_same_rows(sales_stream.read_monthly_revenue(spark, out).collect(), want, ordered=False)


def _close(day):
    return dt.datetime.combine(day + dt.timedelta(days=3), dt.time(0))


def _store_daily_plain(rows):
    latest, late, days = {}, {}, set()
    for r in rows:
        key = (r["store_id"], r["transaction_date"])
        days.add(key)
        if r["ingested_at"] >= _close(r["transaction_date"]):
            late[key] = late.get(key, 0) + 1
            continue
        cur = latest.get(r["transaction_id"])
        if cur is None or cur["ingested_at"] < r["ingested_at"]:
            latest[r["transaction_id"]] = r
    out = {k: [0, None, late.get(k, 0)] for k in days}
    for r in latest.values():
        q, p, d = r["quantity"], r["unit_price"], r["discount_percent"]
        if (q is not None and q <= 0) or (p is not None and p <= 0) or (d is not None and (d < 0 or d > 1)):
            continue
        cell = out[(r["store_id"], r["transaction_date"])]
        cell[0] += 1
        if r["revenue"] is not None:
            cell[1] = (cell[1] or Decimal(0)) + r["revenue"]
    return [(k[0], k[1], v[0], v[1], v[2]) for k, v in out.items()]


def test_store_daily_closes_days_and_counts_late_rows(spark, landing):
    sales, files = landing
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    _fill(files, len(files) // 2, src)
    sales_stream.run_store_daily(spark, src, out, max_files_per_trigger=9)
    _fill(files, len(files), src)
    sales_stream.run_store_daily(spark, src, out, max_files_per_trigger=9)
    got = sales_stream.read_store_daily(spark, out).collect()
    assert_same_rows(got, _store_daily_plain(sales.collect()), ordered=False)
    closed = spark.read.parquet(f"{out}/closed")
    assert closed.groupBy("store_id", "transaction_date").count().filter("count > 1").count() == 0
    assert closed.count() > 0


@pytest.mark.parametrize("files_at_once", [1, None])
def test_a_moved_sale_counts_once(spark, files_at_once):
    """Made-up sales that corrections move to another day or store, before and
    after the old day closes, and files that are read long after they are due."""

    def sale(number, store, day, landed, revenue="10.00"):
        date = dt.date(2025, 1, day)
        return (number, 1, 1, store, date, 1, Decimal("10.00"), Decimal("0.00"), "Cash", Decimal(revenue), Decimal("1.00"), dt.datetime(2025, 1, *landed))

    batches = [
        [sale(n, 1, 1, (1, 20)) for n in range(1, 7)] + [sale(7, 1, 4, (4, 20))],
        [sale(1, 1, 4, (5, 1)), sale(2, 2, 1, (2, 1)), sale(3, 1, 1, (3, 1), "7.00")],  # later day, other store, same place
        [sale(8, 1, 12, (12, 1))],  # closes the days before
        [sale(4, 1, 11, (12, 2)), sale(7, 1, 3, (5, 2)), sale(5, 1, 1, (9, 1))],  # after closing, an earlier day, too late
        [sale(9, 3, 1, (2, 5)), sale(6, 2, 20, (20, 1))],  # on time, but read late
    ]
    src, out = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="out-")
    columns = read_table(spark, tables_dir("odd"), "sales_transactions").schema
    for i, rows in enumerate(batches):
        frame = spark.createDataFrame(rows, columns).coalesce(1)
        staged = f"{tempfile.mkdtemp(prefix='staged-')}/rows"
        frame.write.parquet(staged)
        part = next(f for f in os.listdir(staged) if f.endswith(".parquet"))
        _fill([f"{staged}/{part}"] * (i + 1), i + 1, src)
        if files_at_once:
            sales_stream.run_store_daily(spark, src, out, files_at_once)
    if not files_at_once:
        sales_stream.run_store_daily(spark, src, out)
    got = sales_stream.read_store_daily(spark, out).collect()
    landed = spark.createDataFrame([r for rows in batches for r in rows], columns).collect()
    assert_same_rows(got, _store_daily_plain(landed), ordered=False)
    assert sum(r.transactions for r in got) == 9


def test_streams_match_batch_on_odd_tables(spark):
    """One pass over the table full of nulls, repeats and resent sales."""
    from shelfwise import jobs

    path = tables_dir("odd")
    raw = read_table(spark, path, "sales_transactions")
    assert_same_rows(
        jobs.stream_monthly_revenue(spark, path).collect(), jobs.monthly_revenue(spark, path).collect(), ordered=False
    )
    assert tuple(jobs.stream_running_kpis(spark, path).first()) == tuple(jobs.kpi_summary(spark, path).first())
    assert_same_rows(
        jobs.stream_dedup_transactions(spark, path).collect(),
        raw.dropDuplicates(["transaction_id", "ingested_at"]).collect(),
        ordered=False,
    )
    assert_same_rows(
        jobs.stream_store_daily_revenue(spark, path).collect(), _store_daily_plain(raw.collect()), ordered=False
    )
