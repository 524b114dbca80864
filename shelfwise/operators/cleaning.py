"""Cleaning and normalization of the raw retail tables.

Sales land as versions: the same transaction_id can arrive again with a later
``ingested_at`` carrying a correction, and whole rows can be repeated. The
current sale is the latest version; a sale whose latest version is out of
range is dropped entirely, even when an older version was valid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import title_case

SALE_ID = "transaction_id"


def _not_flagged(bad: Column) -> Column:
    """Keep a row unless ``bad`` is definitely true; a NULL comparison keeps it."""
    return ~F.coalesce(bad, F.lit(False))


def sale_out_of_range(quantity="quantity", unit_price="unit_price", discount="discount_percent") -> Column:
    """True when quantity or price is not positive or the discount fraction
    lies outside [0, 1]; NULL when no tested value is known to be bad."""
    q, p, d = (F.col(c) if isinstance(c, str) else c for c in (quantity, unit_price, discount))
    return (q <= 0) | (p <= 0) | (d < 0) | (d > 1)


def sale_in_range(**cols) -> Column:
    """Filter predicate of the sale range rule (NULL operands pass)."""
    return _not_flagged(sale_out_of_range(**cols))


def latest_versions(sales: DataFrame, key: str = SALE_ID, order: str = "ingested_at") -> DataFrame:
    """One row per ``key``: the version with the greatest ``order`` value.

    Rows tied on (key, order) are exact copies, so whichever survives is the
    same row. The top-1-per-key window lets Spark prune each partition to its
    local latest row before the shuffle.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return sales.withColumn("_version_rank", F.row_number().over(w)).filter(
        F.col("_version_rank") == 1
    ).drop("_version_rank")


def clean_transactions(sales: DataFrame) -> DataFrame:
    """Current, valid sales: latest version per transaction_id, then the range
    rule (quantity > 0, unit_price > 0, 0 <= discount <= 1; NULLs kept).
    All columns pass unchanged. Idempotent."""
    return latest_versions(sales).filter(sale_in_range())


def clean_products(products: DataFrame) -> DataFrame:
    """Products that can sell at a profit: positive price and cost, cost below
    price. NULL comparisons keep the row; nothing else changes."""
    p, c = F.col("unit_price"), F.col("cost")
    return products.filter(_not_flagged((p <= 0) | (c <= 0) | (c >= p)))


def trim_spaces(c: Column | str) -> Column:
    """Remove outer U+0020 spaces only; tabs and other blanks stay."""
    return F.trim(F.col(c) if isinstance(c, str) else c)


def normalize_email(c: Column | str) -> Column:
    return F.lower(trim_spaces(c))


def normalize_customers(customers: DataFrame) -> DataFrame:
    """Trimmed lower-case email, trimmed title-cased names, one row per id.

    Among rows repeating an id the first in ascending (city, state,
    signup_date, loyalty_tier, gender, age, email, first_name, last_name),
    NULLs first, is kept, so the choice never depends on file order.
    """
    tidy = customers.withColumns(
        {
            "email": normalize_email("email"),
            "first_name": title_case(trim_spaces("first_name")),
            "last_name": title_case(trim_spaces("last_name")),
        }
    )
    order = [
        F.col(c).asc_nulls_first()
        for c in (
            "city",
            "state",
            "signup_date",
            "loyalty_tier",
            "gender",
            "age",
            "email",
            "first_name",
            "last_name",
        )
    ]
    w = Window.partitionBy("customer_id").orderBy(*order)
    return (
        tidy.withColumn("_pick", F.row_number().over(w))
        .filter(F.col("_pick") == 1)
        .drop("_pick")
        .select(*customers.columns)
    )


def normalize_stores(stores: DataFrame) -> DataFrame:
    """Region trimmed and title-cased so that '  west' and 'WEST' group as
    'West'. Non-standard regions such as 'Mid-West' stay distinct."""
    return stores.withColumn("region", title_case(trim_spaces("region")))
