"""Reports on the hand-built edge tables, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
from shelfwise.plans import slices, views


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_rfm_scores_and_segments(edge):
    rfm = views.customer_rfm(edge.sales, edge.customers).orderBy("customer_id")
    got = rows(rfm, "recency_score", "frequency_score", "monetary_score", "rfm_segment")
    assert got == [
        (2, 5, 4, "At Risk"),
        (5, 4, 5, "Champions"),
        (1, 1, 1, "Needs Attention"),
        (4, 2, 3, "New or Promising"),
        (3, 3, 2, "Loyal Customers"),
        (1, 1, 1, "Needs Attention"),
    ]


def test_slice_recency_segments(edge):
    wide = views.enrich_transactions(edge.sales, edge.customers, edge.products, edge.stores)
    cust = slices.slice_customers(slices.filter_slice(wide)).orderBy("customer_id")
    got = rows(cust, "customer_id", "recency_days", "rfm_segment")
    assert got == [
        (1, 180, "Needs Attention"),
        (2, 0, "Champions"),
        (3, 181, "At Risk"),
        (4, 30, "Champions"),
        (5, 90, "Loyal Customers"),
    ]
    counts = dict(rows(slices.slice_segment_counts(cust), "segment", "customers"))
    assert counts == {"Champions": 2, "Loyal Customers": 1, "Needs Attention": 1, "At Risk": 1}
    churn = rows(slices.slice_churn_risk(cust), "customer_id")
    assert churn == [(1,)]


def test_empty_slice(edge):
    wide = views.enrich_transactions(edge.sales, edge.customers, edge.products, edge.stores)
    s = slices.filter_slice(wide, slices.Slice(regions=()))
    k = slices.slice_kpis(s).first()
    assert (k["total_revenue"], k["total_transactions"], k["average_order_value"]) == (None, 0, None)
    rec = slices.slice_recommendations(s).first()
    assert tuple(rec) == (None, None, 0, None)
    assert [r["customers"] for r in slices.slice_segment_counts(slices.slice_customers(s)).collect()] == [0, 0, 0, 0]


def test_narrow_slice(edge):
    wide = views.enrich_transactions(edge.sales, edge.customers, edge.products, edge.stores)
    s = slices.filter_slice(wide, slices.Slice("2025-01-01", "2025-06-30", ("West",), ("Electronics",), ("Gold",)))
    assert sorted(r["transaction_id"] for r in s.collect()) == [2, 3, 4]
    one_date = slices.filter_slice(wide, slices.Slice(date_from="2025-01-01"))
    assert one_date.count() == 10
