"""Loading CSV files: quoting, values that do not fit, and what is published."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest

from shelfwise.plans import loads
from shelfwise.sources.csv_files import WHOLE_ROW, read_csv_text

# Made-up rows with line breaks, quotes, outer spaces and values that do not fit.
FILES = {
    "customers": [
        ["email", "customer_id", "first_name", "last_name", "gender", "age", "city", "state", "signup_date", "loyalty_tier"],
        ["a@x.org", "1", ' Ann "Q"', "O'Neil,\nJr", "Female", "31", "Two\r\nLines", "NY", "2024-02-29", "Gold"],
        ["b@x.org", "2", "Bo", "Li", "", "old", "x" * 121, "ABC", "2023-02-29", "Gold"],
        ["b@x.org", "2", "Bo", "Li", "", "old", "x" * 121, "ABC", "2023-02-29", "Gold"],
    ],
    "products": [
        ["product_id", "product_name", "category", "subcategory", "unit_price", "cost"],
        ["1", 'say ""hi"", ok', "Home", "Lamps", "9.99", "5"],
        ["2", "Lamp", "Home", "Lamps", "1.005", "123456789.00"],
        ["3", "Loss", "Home", "Lamps", "1.00", "2.00"],
    ],
    "stores": [["store_id", "store_name", "city", "state", "region"], ["1", "One", "Rome", "NY", " west "]],
    "transactions": [
        ["transaction_id", "customer_id", "product_id", "store_id", "transaction_date", "quantity", "unit_price",
         "discount_percent", "payment_method", "revenue", "profit", "ingested_at"],
        ["1", "1", "1", "1", "2025-01-02", "2", "9.99", "0.00", "Cash", "19.98", "9.98", "2025-01-03T01:00:00Z"],
        ["1", "1", "1", "1", "2025-01-02", "3", "9.99", "0.00", "Cash", "29.97", "14.97", "2025-01-04T01:00:00Z"],
        ["2", "1", "1", "1", "2025-01", "0", "9.99", "5%", "Cash", "", "", "2025-01-03T01:00:00Z"],
        ["3", "1", "1", "1", "2025-02-01", "2.5", "9.99", "0.10", "Cash", "", "", "2025-02-03T01:00:00Z"],
    ],
}


@pytest.fixture(scope="module")
def folder():
    out = tempfile.mkdtemp(prefix="shelfwise-csv-")
    for name, rows in FILES.items():
        with open(os.path.join(out, f"{name}.csv"), "w", newline="") as f:
            csv.writer(f, lineterminator="\n").writerows(rows)
    return out


def test_values_load_as_written_or_are_reported(spark, folder):
    out = tempfile.mkdtemp(prefix="shelfwise-pub-")
    counts = {(r.table_name, r.column_name): (r.bad_values, r.published_values) for r in loads.load_csv_tables(spark, folder, out, skip_cleaning=True).collect()}
    assert len(counts) == 32
    published = loads.read_published(spark, out)
    for name, table in (("customers", published.customers), ("products", published.products), ("stores", published.stores)):
        header, *rows = FILES[name]
        got = table.select(*header).collect()
        assert len(got) == len(rows)
        for column in [c for c in header if table.schema[c].dataType.simpleString() == "string"]:
            at = header.index(column)
            fits = [r[at] for r in rows if r[at] and not (column == "city" and len(r[at]) > 120) and r[at] != "ABC"]
            assert sorted(r[column] for r in got if r[column] is not None) == sorted(fits)
    version = spark.read.parquet(f"{out}/_published").first().version
    bad = sorted((r.table_name, os.path.basename(r.file_name), r.column_name, r.value) for r in spark.read.parquet(f"{version}/bad_values").collect())
    twice = [("age", "old"), ("city", "x" * 121), ("signup_date", "2023-02-29"), ("state", "ABC")]
    assert bad == sorted(
        [("customers", "customers.csv", c, v) for c, v in twice * 2]
        + [("products", "products.csv", "cost", "123456789.00"), ("products", "products.csv", "unit_price", "1.005")]
        + [("transactions", "transactions.csv", c, v) for c, v in (("discount_percent", "5%"), ("quantity", "2.5"), ("transaction_date", "2025-01"))]
    )
    assert counts["customers", "age"] == (2, 1) and counts["transactions", "quantity"] == (1, 3)


def test_tables_are_cleaned_unless_told_not_to(spark, folder):
    out = tempfile.mkdtemp(prefix="shelfwise-pub-")
    counts = {(r.table_name, r.column_name): r.published_values for r in loads.load_csv_tables(spark, folder, out).collect()}
    assert counts["customers", "customer_id"] == 2 and counts["products", "product_id"] == 2
    sales = {r.transaction_id: r.quantity for r in loads.read_published(spark, out).sales.collect()}
    assert sales == {1: 3, 3: None}  # the later version; sale 2 has no quantity to sell
    assert [r.region for r in loads.read_published(spark, out).stores.collect()] == ["West"]
    assert {"transaction_details", "monthly_revenue", "customer_rfm"} <= {t.name for t in spark.catalog.listTables()}


def test_a_row_with_too_few_fields_is_reported(spark, folder):
    short = tempfile.mkdtemp(prefix="shelfwise-csv-")
    for name, rows in FILES.items():
        with open(os.path.join(short, f"{name}.csv"), "w", newline="") as f:
            csv.writer(f, lineterminator="\n").writerows([*rows, ["9", "only two"]] if name == "stores" else rows)
    out = tempfile.mkdtemp(prefix="shelfwise-pub-")
    loads.load_csv_tables(spark, short, out)
    version = spark.read.parquet(f"{out}/_published").first().version
    rows = spark.read.parquet(f"{version}/bad_values").where("table_name = 'stores'").collect()
    assert [(r.column_name, r.value.strip()) for r in rows] == [(WHOLE_ROW, "9,only two")]


def test_a_missing_file_is_named(spark):
    with pytest.raises(FileNotFoundError, match="customers.csv"):
        loads.load_csv_tables(spark, tempfile.mkdtemp(prefix="shelfwise-csv-"), tempfile.mkdtemp(prefix="shelfwise-pub-"))


def test_a_large_file_is_split_unless_a_value_breaks_lines(spark):
    out = tempfile.mkdtemp(prefix="shelfwise-csv-")
    for name, last in (("plain", '"a ""b"", c"'), ("broken", '"a\nb"')):
        with open(os.path.join(out, f"{name}.csv"), "w") as f:
            f.write("id,text\n" + "".join(f'{i},"x, y"\n' for i in range(20_000)) + f"20000,{last}\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        plain, broken = (read_csv_text(spark, os.path.join(out, f"{name}.csv")) for name in ("plain", "broken"))
        assert plain.rdd.getNumPartitions() > 1 and broken.rdd.getNumPartitions() == 1
        for table, text in ((plain, 'a "b", c'), (broken, "a\nb")):
            rows = {r.id: r.text for r in table.collect()}
            assert len(rows) == 20_001 and rows["20000"] == text and rows["7"] == "x, y"
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
