"""Loads that publish tables: the full refresh, the incremental merge of
store upload files, and the customer change feed.

Each load writes new data into a fresh folder and commits by writing a small
log entry last. Readers only see folders named in the log, so a load that
stops half-way leaves nothing visible, and a restart picks up exactly the
work that was not committed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import month_start
from shelfwise.operators import quality
from shelfwise.functions.text import title_case
from shelfwise.operators.cleaning import (
    latest_versions,
    normalize_customers,
    normalize_email,
    sale_in_range,
    trim_spaces,
)
from shelfwise.operators.pricing import exact_profit, exact_revenue
from shelfwise.plans import views
from shelfwise.schema import CUSTOMER_COLUMNS, LANDED_SALE_COLUMNS
from shelfwise.session import checkpoint, materialize
from shelfwise.sources.csv_files import CSV_TABLES, parse_csv_tables
from shelfwise.sources.storage import new_batch_id, read_parquet_or_none
from shelfwise.sources.tables import RawTables
from shelfwise.sources.uploads import parse_upload_lines_with_raw, rejection_reason


class QualityCheckFailed(RuntimeError):
    """A strict load found violations; nothing was published."""


def _commit(spark: SparkSession, log_dir: str, batch_id: str, rows: DataFrame) -> None:
    rows.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(log_dir)


def _check_paths(source: str, target: str) -> None:
    s, t = source.rstrip("/") + "/", target.rstrip("/") + "/"
    if s.startswith(t) or t.startswith(s):
        raise ValueError(f"output {target} overlaps input {source}; a run never overwrites what it reads")


# --- full refresh -----------------------------------------------------------

ROW_COUNT_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def load_retail_tables(
    spark: SparkSession,
    raw: RawTables,
    source_dir: str,
    out_dir: str,
    strict: bool = False,
    skip_cleaning: bool = False,
    notes: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Clean, validate and publish the four tables; return rows kept per table.

    The cleaned tables are written once, into a new version which readers see only
    after the checks have run on it. In strict mode the checks run before any write
    to ``out_dir``, and any violation stops the load.
    With ``skip_cleaning`` the tables are published as they are. ``notes`` are
    further tables to publish with them, by name.
    """
    _check_paths(source_dir, out_dir)
    tables = raw if skip_cleaning else raw.clean()
    if strict:
        tables = RawTables(
            customers=materialize(tables.customers, "customers"),
            products=materialize(tables.products, "products"),
            stores=materialize(tables.stores, "stores"),
            sales=materialize(tables.sales, "sales"),
        )
        if quality.violation_total(quality_report(tables)) > 0:
            raise QualityCheckFailed("quality checks reported violations; nothing was written")
    version = write_version(tables, out_dir, notes or {})
    tables = read_version(spark, version)
    quality_report(tables).write.parquet(f"{version}/quality_report")
    commit_version(spark, out_dir, version)
    return checkpoint(quality.table_row_counts(tables.customers, tables.products, tables.stores, tables.sales))


def quality_report(tables: RawTables) -> DataFrame:
    """The rows of the five table checks, computed once."""
    checks = (
        quality.check_not_null,
        quality.check_unique,
        quality.check_foreign_keys,
        quality.check_ranges,
        quality.check_domains,
    )
    reports = [check(tables.customers, tables.products, tables.stores, tables.sales) for check in checks]
    return checkpoint(reduce(DataFrame.unionByName, reports))


def write_version(tables: RawTables, out_dir: str, notes: dict[str, DataFrame]) -> str:
    """Write the four tables and ``notes`` into a new version folder of ``out_dir``,
    the fact by sale month, and return it. Readers don't see it before its commit."""
    version = f"{out_dir.rstrip('/')}/versions/{new_batch_id()}"
    tables.customers.write.parquet(f"{version}/customers")
    tables.products.write.parquet(f"{version}/products")
    tables.stores.write.parquet(f"{version}/stores")
    sales = tables.sales.withColumn("sale_month", month_start("transaction_date"))
    sales.write.partitionBy("sale_month").parquet(f"{version}/transactions")
    for name, note in notes.items():
        note.write.parquet(f"{version}/{name}")
    return version


def commit_version(spark: SparkSession, out_dir: str, version: str) -> None:
    """Make ``version`` the published one, all its tables at once, and register its views."""
    batch = version.rsplit("/", 1)[1]
    _commit(spark, f"{out_dir.rstrip('/')}/_published", batch, spark.createDataFrame([(version,)], "version string"))
    register_views(read_published(spark, out_dir))


CSV_COLUMN_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("bad_values", T.LongType()),
        T.StructField("published_values", T.LongType()),
    ]
)


def load_csv_tables(spark: SparkSession, folder: str, out_dir: str, skip_cleaning: bool = False) -> DataFrame:
    """Load the four source CSV files in ``folder`` and publish the tables and views.

    Every value that does not fit its column is published as NULL and listed in
    the version's ``bad_values`` table with its file, column and text. Returns a
    row for each column of the files: table_name, column_name, bad_values (how many
    did not fit) and published_values (how many the published column holds).
    """
    raw, bad = parse_csv_tables(spark, folder)
    load_retail_tables(spark, raw, folder, out_dir, skip_cleaning=skip_cleaning, notes={"bad_values": bad})
    counted = {(r.table_name, r.column_name): r.n for r in bad.groupBy("table_name", "column_name").agg(F.count("*").alias("n")).collect()}
    published = read_published(spark, out_dir)
    rows = []
    for name, table in zip(CSV_TABLES, (published.customers, published.products, published.stores, published.sales), strict=True):
        columns = [c for c in table.columns if c != "ingested_at"]
        filled = table.agg(*[F.count(c).alias(c) for c in columns]).first()
        rows += [(name, c, counted.get((name, c), 0), filled[c]) for c in columns]
    return spark.createDataFrame(rows, CSV_COLUMN_SCHEMA)


def read_published(spark: SparkSession, out_dir: str, keep_sale_month: bool = False) -> RawTables:
    """The four tables of the latest committed full refresh in ``out_dir``.
    With ``keep_sale_month`` the fact keeps its partition column, so filters
    on it prune whole months."""
    log = read_parquet_or_none(spark, f"{out_dir.rstrip('/')}/_published")
    if log is None:
        raise FileNotFoundError(f"no committed load in {out_dir}")
    return read_version(spark, log.orderBy(F.col("batch_id").desc()).first()["version"], keep_sale_month)


def read_version(spark: SparkSession, version: str, keep_sale_month: bool = False) -> RawTables:
    """The four tables in one version folder."""
    sales = spark.read.parquet(f"{version}/transactions")
    if not keep_sale_month:
        sales = sales.drop("sale_month")
    return RawTables(
        customers=spark.read.parquet(f"{version}/customers"),
        products=spark.read.parquet(f"{version}/products"),
        stores=spark.read.parquet(f"{version}/stores"),
        sales=sales,
    )


def register_views(tables: RawTables) -> None:
    """Expose the published tables and the three views to SQL, replacing
    earlier definitions of the same names."""
    tables.customers.createOrReplaceTempView("customers")
    tables.products.createOrReplaceTempView("products")
    tables.stores.createOrReplaceTempView("stores")
    tables.sales.createOrReplaceTempView("transactions")
    views.transaction_details(tables.sales, tables.customers, tables.products, tables.stores).createOrReplaceTempView(
        "transaction_details"
    )
    views.monthly_revenue(tables.sales).createOrReplaceTempView("monthly_revenue")
    views.customer_rfm(tables.sales, tables.customers).createOrReplaceTempView("customer_rfm")


# --- incremental upload merge ------------------------------------------------

def _accepted_versions(parsed: DataFrame, products: DataFrame) -> DataFrame:
    """Accepted upload lines as sale versions; revenue and profit are priced
    from the catalog when the file's header lacks them."""
    catalog = products.select("product_id", F.col("cost").alias("_cost"), F.lit(True).alias("_known"))
    ok = parsed.filter(rejection_reason(parsed).isNull()).join(catalog, "product_id", "left")
    exact = exact_revenue()
    # As price_transactions: a product missing from the catalog gives NULL.
    known = F.col("_known").isNotNull()
    priced_revenue = F.when(known, F.round(exact, 2)).try_cast("decimal(12,2)")
    priced_profit = F.when(known, F.round(exact_profit(exact, cost="_cost"), 2)).try_cast("decimal(12,2)")
    return ok.select(
        "transaction_id",
        "customer_id",
        "product_id",
        "store_id",
        "transaction_date",
        "quantity",
        "unit_price",
        "discount_percent",
        "payment_method",
        F.when(F.col("has_revenue"), F.col("revenue")).otherwise(priced_revenue).alias("revenue"),
        F.when(F.col("has_profit"), F.col("profit")).otherwise(priced_profit).alias("profit"),
        F.col("received_at").alias("ingested_at"),
        "file_name",
        "line_number",
    )


def incremental_transaction_load(
    spark: SparkSession,
    sales: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    state_dir: str,
    max_files: int | None = None,
) -> DataFrame:
    """Merge newly uploaded store files into the sales table.

    Files not yet in the processed-file log are taken in received_at order
    (at most ``max_files`` per run). Their accepted lines are appended as sale
    versions and their rejected lines to the quarantine; the log entry naming
    the files is written last, so a stopped run is redone in full and a
    finished one is never repeated. The sales table is merge-on-read: the
    current sale is the latest version over the base table and every
    committed batch (ties: greater file name, then line number). Returns the
    cleaned current sales.
    """
    root = state_dir.rstrip("/")
    log = read_parquet_or_none(spark, f"{root}/_processed_files")
    files = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    if log is not None:
        files = files.join(log.select("file_name"), "file_name", "left_anti")
    if max_files is not None:
        # The file list holds one row per upload file, not per line.
        order = Window.orderBy("received_at", "file_name")
        files = files.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= max_files).drop("_n")
    files = checkpoint(files)
    if files.limit(1).count() > 0:
        batch = new_batch_id()
        new_lines = lines.join(files.select("file_name"), "file_name", "left_semi")
        parsed = checkpoint(parse_upload_lines_with_raw(new_lines))
        _accepted_versions(parsed, products).write.parquet(f"{root}/versions/batch_id={batch}")
        parsed.withColumn("reason", rejection_reason(parsed)).filter(F.col("reason").isNotNull()).select(
            "file_name", "line_number", "line", "reason"
        ).write.parquet(f"{root}/quarantine/batch_id={batch}")
        _commit(spark, f"{root}/_processed_files", batch, files)
    return current_sales(spark, sales, state_dir)


def current_sales(spark: SparkSession, sales: DataFrame, state_dir: str) -> DataFrame:
    """Clean current sales: base table plus every committed upload batch."""
    root = state_dir.rstrip("/")
    log = read_parquet_or_none(spark, f"{root}/_processed_files")
    base = sales.select(*LANDED_SALE_COLUMNS).withColumns(
        {"file_name": F.lit(None).cast("string"), "line_number": F.lit(None).cast("int")}
    )
    merged = base
    if log is not None:
        versions = spark.read.parquet(f"{root}/versions").join(
            log.select("batch_id").distinct(), "batch_id", "left_semi"
        )
        merged = base.unionByName(versions.drop("batch_id"))
    w = Window.partitionBy("transaction_id").orderBy(
        F.col("ingested_at").desc(), F.col("file_name").desc_nulls_last(), F.col("line_number").desc_nulls_last()
    )
    latest = merged.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    return latest.filter(sale_in_range()).select(*LANDED_SALE_COLUMNS)


def quarantined_lines(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Rejected upload lines of every committed batch."""
    root = state_dir.rstrip("/")
    log = read_parquet_or_none(spark, f"{root}/_processed_files")
    q = read_parquet_or_none(spark, f"{root}/quarantine")
    if log is None or q is None:
        return None
    return q.join(log.select("batch_id").distinct(), "batch_id", "left_semi").drop("batch_id")


# --- customer change feed ------------------------------------------------------

CUSTOMER_STATE_COLUMNS = CUSTOMER_COLUMNS + ("last_changed_at",)


def apply_customer_changes(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes to a customer table with ``last_changed_at`` and ``deleted``.

    A change counts if it is newer than the last one applied to its own customer,
    however late it lands; of several, the latest does. A delete leaves a row
    marked as deleted, so that an older change can't bring the customer back.
    """
    # Rows tied on (customer_id, updated_at) are exact copies, so any one serves.
    latest = latest_versions(changes, key="customer_id", order="updated_at")
    applied = current.select("customer_id", "last_changed_at")
    newer = latest.join(applied, "customer_id", "left").filter(
        F.col("last_changed_at").isNull() | (F.col("updated_at") > F.col("last_changed_at"))
    )
    images = newer.select(
        "customer_id",
        title_case(trim_spaces("first_name")).alias("first_name"),
        title_case(trim_spaces("last_name")).alias("last_name"),
        normalize_email("email").alias("email"),
        "gender",
        "age",
        "city",
        "state",
        "signup_date",
        "loyalty_tier",
        F.col("updated_at").alias("last_changed_at"),
        F.coalesce(F.lower(trim_spaces("change_type")) == "delete", F.lit(False)).alias("deleted"),
    )
    untouched = current.join(newer.select("customer_id"), "customer_id", "left_anti")
    return untouched.select(*CUSTOMER_STATE_COLUMNS, "deleted").unionByName(images)


def customer_change_merge(
    spark: SparkSession, customers: DataFrame, changes: DataFrame, state_dir: str
) -> DataFrame:
    """Merge the change feed into the customer table and publish it.

    The first run starts from the clean customers, later runs from the last
    published table. Each customer's own last change decides what is new, so
    changes may land in any order and a rerun changes nothing. The new table is
    written to a fresh folder and committed, which replaces the earlier version
    for readers in one step.
    """
    root = state_dir.rstrip("/")
    log = read_parquet_or_none(spark, f"{root}/_commits")
    if log is None:
        current = normalize_customers(customers).withColumns(
            {"last_changed_at": F.lit(None).cast("timestamp"), "deleted": F.lit(False)}
        )
    else:
        current = spark.read.parquet(log.orderBy(F.col("batch_id").desc()).first()["version"])
    batch = new_batch_id()
    version = f"{root}/versions/{batch}"
    apply_customer_changes(current, changes).write.parquet(version)
    _commit(spark, f"{root}/_commits", batch, spark.createDataFrame([(version,)], "version string"))
    return spark.read.parquet(version).filter(~F.col("deleted")).select(*CUSTOMER_STATE_COLUMNS)
