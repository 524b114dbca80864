"""Declared schemas of the retail tables and the fixed value lists of the model."""

from __future__ import annotations

from pyspark.sql import types as T

# Allowed values of the enumerated columns, in their declared order.
LOYALTY_TIERS = ("Bronze", "Silver", "Gold", "Platinum")
CATEGORIES = ("Electronics", "Clothing", "Beauty", "Home", "Grocery", "Sports", "Books")
REGIONS = ("Northeast", "South", "Midwest", "West")
PAYMENT_METHODS = ("Credit Card", "Debit Card", "PayPal", "Cash", "Gift Card")

# The most characters that a text column holds, and that of all others.
TEXT_SIZES = {
    "state": 2,
    "loyalty_tier": 20,
    "gender": 30,
    "region": 30,
    "payment_method": 30,
    "first_name": 100,
    "last_name": 100,
    "category": 100,
    "subcategory": 100,
    "city": 120,
}
TEXT_SIZE = 255

MONEY = T.DecimalType(10, 2)
DISCOUNT = T.DecimalType(5, 2)
AMOUNT = T.DecimalType(12, 2)
TOTAL = T.DecimalType(22, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMER_FIELDS = (
    ("customer_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("gender", T.StringType()),
    ("age", T.IntegerType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("signup_date", T.DateType()),
    ("loyalty_tier", T.StringType()),
)
PRODUCT_FIELDS = (
    ("product_id", T.LongType()),
    ("product_name", T.StringType()),
    ("category", T.StringType()),
    ("subcategory", T.StringType()),
    ("unit_price", MONEY),
    ("cost", MONEY),
)
STORE_FIELDS = (
    ("store_id", T.LongType()),
    ("store_name", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("region", T.StringType()),
)
SALE_FIELDS = (
    ("transaction_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("product_id", T.LongType()),
    ("store_id", T.LongType()),
    ("transaction_date", T.DateType()),
    ("quantity", T.IntegerType()),
    ("unit_price", MONEY),
    ("discount_percent", DISCOUNT),
    ("payment_method", T.StringType()),
    ("revenue", AMOUNT),
    ("profit", AMOUNT),
)
LANDED_SALE_FIELDS = SALE_FIELDS + (("ingested_at", T.TimestampType()),)
UPLOAD_LINE_FIELDS = (
    ("file_name", T.StringType()),
    ("line_number", T.IntegerType()),
    ("line", T.StringType()),
    ("received_at", T.TimestampType()),
)
CUSTOMER_CHANGE_FIELDS = (
    ("customer_id", T.LongType()),
    ("change_type", T.StringType()),
    ("updated_at", T.TimestampType()),
) + CUSTOMER_FIELDS[1:]

CUSTOMERS = _struct(*CUSTOMER_FIELDS)
PRODUCTS = _struct(*PRODUCT_FIELDS)
STORES = _struct(*STORE_FIELDS)
SALES = _struct(*SALE_FIELDS)
LANDED_SALES = _struct(*LANDED_SALE_FIELDS)
UPLOAD_LINES = _struct(*UPLOAD_LINE_FIELDS)
CUSTOMER_CHANGES = _struct(*CUSTOMER_CHANGE_FIELDS)

# Table name -> schema of the raw tables as they land.
RAW_TABLES = {
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "stores": STORES,
    "sales_transactions": LANDED_SALES,
    "pos_csv_lines": UPLOAD_LINES,
    "customer_updates": CUSTOMER_CHANGES,
}

SALE_COLUMNS = tuple(name for name, _ in SALE_FIELDS)
LANDED_SALE_COLUMNS = tuple(name for name, _ in LANDED_SALE_FIELDS)
CUSTOMER_COLUMNS = tuple(name for name, _ in CUSTOMER_FIELDS)
PRODUCT_COLUMNS = tuple(name for name, _ in PRODUCT_FIELDS)
STORE_COLUMNS = tuple(name for name, _ in STORE_FIELDS)
