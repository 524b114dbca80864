"""Headered CSV files of the four star-schema tables.

Columns are bound to the declared schema by header name, so reordered or missing
columns (an upload without revenue and profit) still load. A value that does not
fit its column loads as NULL and is reported with its file, column and text.
Text that fits stays exactly as written; cleaning is a later step.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.schema import CUSTOMERS, LANDED_SALES, PRODUCTS, STORES, TEXT_SIZE, TEXT_SIZES
from shelfwise.session import materialize
from shelfwise.sources.storage import path_exists
from shelfwise.sources.tables import RawTables

CSV_TABLES = {"customers": CUSTOMERS, "products": PRODUCTS, "stores": STORES, "transactions": LANDED_SALES}
WHOLE_ROW = "(row)"


def may_break_lines(spark: SparkSession, path: str) -> bool:
    """Whether a value in the CSV files at ``path`` may hold a line break.

    A row that goes on in the next line leaves a quote open, so its first line has an
    odd number of quotes. Lines of blanks alone count too, as they may be rows."""
    line = F.col("value")
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"')))
    return not spark.read.text(path).where((quotes % 2 == 1) | line.rlike(r"^[\x00-\x20]+$")).isEmpty()


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """A headered CSV file, or a folder of them with equal headers, with every
    column as text, and ``_row``: the text of a row with too few or many fields.

    Quoted values may hold commas, doubled quotes and line breaks. Files are split among
    tasks unless a value may hold a line break: then one task reads a whole file, so
    large tables with such values should come as several. Without ``multi_line`` files
    are always split, and no value may hold a line break. Where rows end in a carriage
    return and a line feed, such breaks in values read as line feeds."""
    multi_line = multi_line and may_break_lines(spark, path)
    reader = spark.read.options(
        header=True, multiLine=multi_line, quote='"', escape='"', enforceSchema=False,
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
    )
    fields = [T.StructField(name, T.StringType()) for name in reader.csv(path).columns]
    whole = T.StructField("_row", T.StringType())
    return reader.option("columnNameOfCorruptRecord", "_row").schema(T.StructType([*fields, whole])).csv(path)


def parse_value(raw: Column, name: str, target: T.DataType, limit_text: bool = True) -> Column:
    """``raw`` as a value of column ``name``, NULL where it does not fit."""
    if isinstance(target, T.StringType):
        return raw if not limit_text else F.when(F.char_length(raw) <= TEXT_SIZES.get(name, TEXT_SIZE), raw)
    value = raw.try_cast(target)
    if isinstance(target, T.DateType):  # a cast would also take 2025-01 for a date
        return F.when(raw.rlike(r"^\d{4}-\d{2}-\d{2}$"), value)
    if isinstance(target, T.DecimalType):  # or round further digits away
        return F.when(value == raw.try_cast("decimal(38,10)"), value)
    return value


def parse_csv_table(text: DataFrame, schema: T.StructType, limit_text: bool = True) -> DataFrame:
    """The columns of ``schema`` bound by name, the row's ``file_name``, and
    ``bad_values``: column_name and value of all that does not fit. Empty fields
    are NULL, and so are columns that the file lacks."""
    present = {c.strip(): c for c in text.columns}
    columns, bad = [], [F.when(F.col("_row").isNotNull(), F.struct(F.lit(WHOLE_ROW).alias("column_name"), F.col("_row").alias("value")))]
    for field in schema.fields:
        if field.name not in present:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        raw = F.nullif(F.col(f"`{present[field.name]}`"), F.lit(""))
        value = parse_value(raw, field.name, field.dataType, limit_text)
        columns.append(value.alias(field.name))
        bad.append(F.when(raw.isNotNull() & value.isNull(), F.struct(F.lit(field.name).alias("column_name"), raw.alias("value"))))
    return text.select(*columns, F.col("_metadata.file_path").alias("file_name"), F.array_compact(F.array(*bad)).alias("bad_values"))


def read_csv_tables(spark: SparkSession, folder: str, multi_line: bool = True) -> RawTables:
    """The tables of :func:`parse_csv_tables` with text of any length, without the report."""
    return parse_csv_tables(spark, folder, multi_line, limit_text=False)[0]


def parse_csv_tables(
    spark: SparkSession, folder: str, multi_line: bool = True, limit_text: bool = True
) -> tuple[RawTables, DataFrame]:
    """Read ``customers.csv``, ``products.csv``, ``stores.csv`` and
    ``transactions.csv`` (a file or folder each) from ``folder``; fail if one is missing.

    Returns the tables and a report with one row for each value that did not fit:
    table_name, file_name, column_name, value. Without ``limit_text``, text of any
    length fits. Each file is parsed once."""
    paths = {name: os.path.join(folder, f"{name}.csv") for name in CSV_TABLES}
    for path in paths.values():
        if not path_exists(spark, path):
            raise FileNotFoundError(f"missing input table {path}")
    parsed = {
        name: materialize(parse_csv_table(read_csv_text(spark, paths[name], multi_line), schema, limit_text), f"csv-{name}")
        for name, schema in CSV_TABLES.items()
    }
    bad = [
        table.select(F.lit(name).alias("table_name"), "file_name", F.inline("bad_values")) for name, table in parsed.items()
    ]
    customers, products, stores, sales = (table.drop("file_name", "bad_values") for table in parsed.values())
    return RawTables(customers=customers, products=products, stores=stores, sales=sales), reduce(DataFrame.union, bad)


def derive_missing_measures(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Fill revenue and profit from quantity, price, discount and catalog cost
    where the upload had no such column (the value is NULL in every row),
    rounded to the cent, leaving present values alone."""
    from shelfwise.operators.pricing import exact_profit, exact_revenue

    cost = products.select("product_id", F.col("cost").alias("_cost"))
    joined = sales.join(cost, "product_id", "left")
    revenue = exact_revenue()
    return joined.withColumns(
        {
            "revenue": F.coalesce(F.col("revenue"), revenue.try_cast("decimal(12,2)")),
            "profit": F.coalesce(F.col("profit"), exact_profit(revenue, cost="_cost").try_cast("decimal(12,2)")),
        }
    ).drop("_cost")
