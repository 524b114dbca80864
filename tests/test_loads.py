"""Incremental upload merge and customer change merge: restarts, reruns and
results against plain-Python merges."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import normalize_customers
from shelfwise.plans import loads
from shelfwise.schema import CUSTOMER_CHANGES, UPLOAD_LINES
from shelfwise.sources.tables import read_raw_tables, read_table
from tests.brute import parse_lines, reason
from tests.conftest import tables_dir


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="shelfwise-test-")


def _key_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_incremental_load_is_restart_safe(spark):
    path = tables_dir("sf0.001")
    raw = read_raw_tables(spark, path)
    lines = read_table(spark, path, "pos_csv_lines")
    one_go = loads.incremental_transaction_load(spark, raw.sales, lines, raw.products, _fresh())
    state = _fresh()
    step = None
    for _ in range(6):
        step = loads.incremental_transaction_load(spark, raw.sales, lines, raw.products, state, max_files=3)
    nfiles = lines.select("file_name").distinct().count()
    while spark.read.parquet(f"{state}/_processed_files").count() < nfiles:
        step = loads.incremental_transaction_load(spark, raw.sales, lines, raw.products, state, max_files=5)
    assert _key_rows(step) == _key_rows(one_go)
    again = loads.incremental_transaction_load(spark, raw.sales, lines, raw.products, state)
    assert _key_rows(again) == _key_rows(one_go)
    assert spark.read.parquet(f"{state}/_processed_files").count() == nfiles


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_incremental_load_matches_plain_merge(spark, folder):
    path = tables_dir(folder)
    raw = read_raw_tables(spark, path)
    lines = read_table(spark, path, "pos_csv_lines")
    got = {r["transaction_id"]: r for r in loads.incremental_transaction_load(spark, raw.sales, lines, raw.products, _fresh()).collect()}
    line_rows = [tuple(r) for r in lines.collect()]
    received = {f: t for (f, _, _, t) in line_rows}
    parsed = parse_lines(line_rows)
    best = {}
    for r in raw.sales.collect():
        key = (r["ingested_at"], "", 0)
        if r["transaction_id"] not in best or best[r["transaction_id"]][0] < key:
            best[r["transaction_id"]] = (key, r["quantity"], r["unit_price"], r["discount_percent"])
    for (f, n), (values, bad, *_rest) in parsed.items():
        if reason(values, bad) is None:
            key = (received[f], f, n)
            tid = values["transaction_id"]
            if tid not in best or best[tid][0] < key:
                best[tid] = (key, values["quantity"], values["unit_price"], values["discount_percent"])

    def valid(q, p, d):
        return not ((q is not None and q <= 0) or (p is not None and p <= 0) or (d is not None and (d < 0 or d > 1)))

    want = {tid for tid, (_, q, p, d) in best.items() if valid(q, p, d)}
    assert set(got) == want
    for tid in want:
        assert got[tid]["ingested_at"] == best[tid][0][0]


# Made-up change feed: update, insert of a new id, delete, repeated rows.
T = dt.datetime


def _changes(spark):
    rows = [
        (1, "update", T(2024, 1, 1), " ann ", "LEE", " Ann@Example.COM", "Female", 31, "Tula", "WA", dt.date(2024, 1, 5), "gold"),
        (1, "update", T(2024, 2, 1), "ann", "lee-SMITH", "ann@x.com", "Female", 32, "Tula", "WA", dt.date(2024, 1, 5), "Gold"),
        (1, "update", T(2024, 2, 1), "ann", "lee-SMITH", "ann@x.com", "Female", 32, "Tula", "WA", dt.date(2024, 1, 5), "Gold"),
        (3, "delete", T(2024, 3, 1), None, None, None, None, None, None, None, None, None),
        (9, "insert", T(2024, 4, 1), "new", "person", "NEW@x.com", "Male", 40, "Ora", "TX", dt.date(2024, 4, 1), "Bronze"),
        (4, "delete", T(2024, 1, 1), None, None, None, None, None, None, None, None, None),
        (4, "insert", T(2024, 5, 1), "di", "ro", "di@x.com", "Female", 53, "Ora", "TX", dt.date(2025, 4, 5), "Silver"),
    ]
    return spark.createDataFrame(rows, CUSTOMER_CHANGES)


def test_customer_change_merge(spark, edge):
    out = loads.customer_change_merge(spark, edge.customers, _changes(spark), _fresh())
    got = {r["customer_id"]: r for r in out.collect()}
    assert set(got) == {1, 2, 4, 5, 6, 9}
    assert (got[1]["first_name"], got[1]["last_name"], got[1]["email"]) == ("Ann", "Lee-Smith", "ann@x.com")
    assert got[1]["last_changed_at"] == T(2024, 2, 1)
    assert got[9]["email"] == "new@x.com"
    assert got[4]["loyalty_tier"] == "Silver"
    assert got[2]["last_changed_at"] is None
    clean = {r["customer_id"]: r for r in normalize_customers(edge.customers).collect()}
    assert tuple(got[2])[:10] == tuple(clean[2])


def test_customer_change_merge_resumes_from_feed_position(spark, edge):
    changes = _changes(spark)
    state = _fresh()
    loads.customer_change_merge(spark, edge.customers, changes.filter(F.col("updated_at") <= T(2024, 2, 1)), state)
    resumed = loads.customer_change_merge(spark, edge.customers, changes, state)
    direct = loads.customer_change_merge(spark, edge.customers, changes, _fresh())
    assert _key_rows(resumed) == _key_rows(direct)
    again = loads.customer_change_merge(spark, edge.customers, changes, state)
    assert _key_rows(again) == _key_rows(direct)


def test_customer_changes_may_land_late(spark, edge):
    changes, state = _changes(spark), _fresh()
    early = F.col("updated_at") <= T(2024, 2, 1)
    loads.customer_change_merge(spark, edge.customers, changes.filter(~early), state)
    late = loads.customer_change_merge(spark, edge.customers, changes.filter(early), state)
    assert _key_rows(late) == _key_rows(loads.customer_change_merge(spark, edge.customers, changes, _fresh()))
    older = changes.filter("customer_id = 1").limit(1).withColumns({"customer_id": F.lit(3).cast("long"), "updated_at": F.lit(T(2024, 2, 28))})
    after = loads.customer_change_merge(spark, edge.customers, older, state)
    assert after.filter("customer_id = 3").isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_change_merge_matches_plain_merge(spark, folder):
    path = tables_dir(folder)
    customers = read_raw_tables(spark, path).customers
    changes = read_table(spark, path, "customer_updates")
    got = {r["customer_id"]: r for r in loads.customer_change_merge(spark, customers, changes, _fresh()).collect()}
    latest = {}
    for r in changes.collect():
        cur = latest.get(r["customer_id"])
        if cur is None or cur["updated_at"] < r["updated_at"]:
            latest[r["customer_id"]] = r
    clean = {r["customer_id"]: r for r in normalize_customers(customers).collect()}
    want = set(clean) | set(latest)
    want -= {k for k, r in latest.items() if r["change_type"].strip(" ").lower() == "delete"}
    assert set(got) == want
    for k, row in got.items():
        if k in latest:
            ch = latest[k]
            assert row["last_changed_at"] == ch["updated_at"]
            assert row["email"] == (None if ch["email"] is None else ch["email"].strip(" ").lower())
            assert (row["city"], row["loyalty_tier"], row["age"]) == (ch["city"], ch["loyalty_tier"], ch["age"])
        else:
            assert row["last_changed_at"] is None
            assert tuple(row)[:10] == tuple(clean[k])
