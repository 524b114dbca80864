"""Customer versions, tier moves, restated revenue, linked accounts and category
pairs on small made-up tables with late, repeated and damaged rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

from shelfwise.plans import accounts, history, rollups
from shelfwise.schema import CUSTOMER_CHANGES, CUSTOMERS, LANDED_SALES

DAY = dt.date(2024, 6, 1)


def at(days: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 6, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(days=days)


def customers(spark, *rows):
    """Customers (id, email, tier)."""
    return spark.createDataFrame([(i, "ann", "LEE", email, None, None, None, "NY", None, tier) for i, email, tier in rows], CUSTOMERS)


def changes(spark, *rows):
    """Changes (id, type, time, email, tier)."""
    return spark.createDataFrame(
        [(i, kind, when, "ann", " lee", email, None, None, None, "NY", None, tier) for i, kind, when, email, tier in rows], CUSTOMER_CHANGES
    )


def sales(spark, *rows):
    """Landed sales (id, customer, date, quantity, revenue, landing time)."""
    return spark.createDataFrame(
        [(i, c, 1, 1, date, n, D("1.00"), D("0.00"), "Cash", revenue, None, landed) for i, c, date, n, revenue, landed in rows], LANDED_SALES
    )


def test_versions_end_at_the_next_change(spark):
    feed = [
        (1, "update", at(20), "B@x.org ", "Gold"),
        (1, "update", at(10), "a@x.org", "Silver"),
        (1, "update", at(10), "a@x.org", "Silver"),
        (1, " DELETE", at(30), None, None),
        (1, "insert", at(40), "c@x.org", "Gold"),
        (2, "delete", at(5), None, None),
    ]
    found = history.customer_history(customers(spark, (1, " A@x.org", "Bronze"), (3, "d@x.org", None)), changes(spark, *feed))
    rows = {(r.customer_id, r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day, r.email, r.last_name, r.loyalty_tier) for r in found.collect()}
    assert rows == {
        (1, None, 11, "a@x.org", "Lee", "Bronze"),
        (1, 11, 21, "a@x.org", "Lee", "Silver"),
        (1, 21, 1, "b@x.org", "Lee", "Gold"),
        (1, 11, None, "c@x.org", "Lee", "Gold"),
        (3, None, None, "d@x.org", "Lee", None),
    }
    assert found.count() == 5


def test_tier_moves_with_overlapping_windows(spark):
    feed = [
        (1, "update", at(0, 23), "a@x.org", " silver"),
        (1, "update", at(3), "a@x.org", "SILVER"),  # no move
        (1, "update", at(4), "a@x.org", "Gold"),
        (2, "update", at(4), "b@x.org", "Gold"),  # no sales
        (1, "delete", at(6), None, None),
        (1, "insert", at(7), "a@x.org", "Bronze"),  # no version ends here
        (3, "update", at(-80), "c@x.org", "Gold"),  # its window starts before the sales
    ]
    versions = history.customer_history(customers(spark, (1, "a", "Bronze"), (2, "b", "Silver"), (3, "c", "Silver")), changes(spark, *feed))
    sold = [(1, d, D(10 + i)) for i, d in enumerate((-11, -10, -1, 0, 3, 4, 9, 10, 13, 14))]
    table = sales(spark, *[(i, c, DAY + dt.timedelta(days=d), 1, r, at(90)) for i, (c, d, r) in enumerate(sold + [(1, 0, None), (9, -85, D(1)), (9, 60, D(1))])])
    rows = {tuple(r) for r in history.tier_change_effect(versions, table, days=10).collect()}

    def spent(first: int, last: int) -> D:
        return sum((r for _, d, r in sold if first <= d <= last), D("0.00"))

    assert rows == {
        ("Bronze", "Silver", 1, 1, spent(-10, -1), spent(0, 9)),
        ("Silver", "Gold", 2, 2, spent(-6, 3), spent(4, 13)),
    }


def test_revenue_is_restated_by_late_and_corrected_sales(spark):
    april, may = dt.date(2024, 4, 30), dt.date(2024, 5, 2)
    table = sales(
        spark,
        (1, 1, april, 1, D(5), at(-31)),  # 1 May
        (1, 1, april, 1, D(5), at(-31)),
        (1, 1, april, 1, D(7), at(-30)),  # corrected in the same month
        (1, 1, may, 1, D(8), at(70)),  # moved to another month in August
        (2, 1, april, 1, None, at(-31)),
        (3, 1, april, 1, D(9), at(-29)),
        (3, 1, april, 0, D(9), at(1)),  # found invalid in June
        (4, 1, dt.date(2024, 7, 1), 0, D(9), at(100)),  # never valid; September
    )
    months = {(r.as_of_month.month, r.sale_month.month): (r.transactions, r.revenue) for r in history.revenue_as_known(table).collect()}
    assert months == {
        (5, 4): (3, D(16)), (6, 4): (2, D(7)), (7, 4): (2, D(7)), (8, 4): (1, None), (9, 4): (1, None), (8, 5): (1, D(8)), (9, 5): (1, D(8)),
    }


def test_accounts_linked_through_others(spark):
    rng = random.Random(6)
    rows = [(i, f"chain{i}@x.org", None) for i in range(60)] + [(100 + i, rng.choice(["", "  ", f"own{i}@x.org"]), None) for i in range(30)]
    rows += [(200 + i, f" Pair{i // 2}@X.org ", None) for i in range(20)]
    feed = [(i + 1, "update", at(i), f"CHAIN{i}@x.org", None) for i in range(59) if i != 30] + [(500, "delete", at(1), None, None)]
    found = accounts.linked_customer_accounts(customers(spark, *rows, *rows[:5]), changes(spark, *feed, *feed[:5]))
    people = defaultdict(set)
    for r in found.collect():
        people[r.person_id].add((r.customer_id, r.accounts))
    want = [set(range(31)), set(range(31, 60)), *({100 + i} for i in range(30)), *({200 + i, 201 + i} for i in range(0, 20, 2)), {500}]
    assert people == {min(p): {(i, len(p)) for i in p} for p in want}


def test_category_pairs_count_each_customer_once(spark):
    products = spark.createDataFrame([(1, "Home"), (2, "Books"), (3, "books "), (4, "Home")], "product_id long, category string")
    bought = [(1, 1, 1), (1, 2, 1), (1, 1, 2), (1, 2, 2), (2, 1, 1), (2, 2, 2), (3, 1, 1), (3, 4, 1), (3, 3, 1), (3, 9, 1), (4, 2, 5), (4, 4, 5)]
    table = spark.createDataFrame([(c, p, dt.date(2024, m, 3)) for c, p, m in bought], "customer_id long, product_id long, transaction_date date")
    assert {tuple(r) for r in rollups.store_basket_overlap(table, products).collect()} == {("Books", "Home", 2), ("Home", "books ", 1)}
