"""Streaming jobs over sale rows as they land.

Sale rows arrive in ingested_at order; a later row with the same
transaction_id is a correction that replaces the earlier version, and rows
equal in (transaction_id, ingested_at) are exact repeats. All jobs keep their
progress in a checkpoint folder, so a restarted query resumes without double
counting or losing rows.

* Monthly revenue and running KPIs share one stateful pipeline: per
  transaction_id the state store holds its versions; each micro-batch turns
  a newer version into a retraction of the old contribution plus the new
  one. A ``foreachBatch`` sink folds those deltas into a small per-month
  table, committed per micro-batch id so a replayed batch is skipped.
* Deduplication checks each micro-batch against the rows already forwarded
  on the same ingest dates, so no row is lost whatever order files land in.
* Store-day revenue stores on-time rows by sale date and emits each day
  once, when the landing-time watermark passes its close (00:00 UTC three
  days after it); late rows go to a side table instead of reopening a
  closed day. Reading the result counts each sale where its last on-time
  version puts it, also if it left a day that had been emitted.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions import exact_ratio, month_start, utc_date
from shelfwise.operators.cleaning import sale_in_range
from shelfwise.schema import LANDED_SALE_COLUMNS, LANDED_SALES
from shelfwise.sources.storage import is_directory, read_parquet_or_none

_DAY_MS = 86_400_000
CLOSE_AFTER_DAYS = 3


def landed_sales_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The sale rows under ``source`` (a landing folder, or one file) as a stream."""
    reader = spark.readStream.schema(LANDED_SALES)
    if not is_directory(spark, source):
        # The file source lists a folder or a glob; a one-alternative glob
        # names a single file.
        parent, name = source.rsplit("/", 1)
        source = f"{parent}/{{{name}}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _run(query, timeout_s: float | None = None) -> None:
    query.awaitTermination(timeout_s) if timeout_s else query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- versioned monthly totals -------------------------------------------------

_DELTA = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("sales", T.LongType()),
        T.StructField("revenue", T.DecimalType(22, 2)),
        T.StructField("revenue_n", T.LongType()),
        T.StructField("profit", T.DecimalType(22, 2)),
        T.StructField("profit_n", T.LongType()),
        T.StructField("units", T.LongType()),
        T.StructField("units_n", T.LongType()),
    ]
)
_DELTA_COLUMNS = [f.name for f in _DELTA.fields]


def _contribution(v, sign: int):
    """Delta row of one version (a struct), scaled by +1 or -1."""
    s = F.lit(sign)
    return F.struct(
        v["month"].alias("month"),
        s.cast("long").alias("sales"),
        (F.coalesce(v["revenue"], F.lit(0)) * s).cast("decimal(22,2)").alias("revenue"),
        (v["revenue"].isNotNull().cast("long") * s).alias("revenue_n"),
        (F.coalesce(v["profit"], F.lit(0)) * s).cast("decimal(22,2)").alias("profit"),
        (v["profit"].isNotNull().cast("long") * s).alias("profit_n"),
        (F.coalesce(v["quantity"], F.lit(0)).cast("long") * s).alias("units"),
        (v["quantity"].isNotNull().cast("long") * s).alias("units_n"),
    )


def version_deltas(versions: DataFrame) -> DataFrame:
    """Retract/add rows from per-id version lists of one micro-batch.

    Each version carries the timestamp of the micro-batch it arrived in, and
    every id in the batch has at least one version from it, so the newest
    arrival time in a list is the batch's. The version current before the
    batch is the newest of the earlier arrivals; the current one is the
    newest of all. Ordering structs start with ingested_us, so "newest" is
    the latest landing.
    """
    vs = F.col("versions")
    batch_ts = F.array_max(F.transform(vs, lambda v: v["arrival"]))
    before = F.filter(vs, lambda v: v["arrival"] < batch_ts)
    old = F.array_max(before)
    new = F.array_max(vs)
    changed = versions.select(old.alias("old"), new.alias("new")).filter(
        F.col("old").isNull() | (F.col("old.ingested_us") < F.col("new.ingested_us"))
    )
    parts = F.array(
        F.when(F.col("old").isNotNull() & F.col("old.valid"), _contribution(F.col("old"), -1)),
        F.when(F.col("new.valid"), _contribution(F.col("new"), 1)),
    )
    return changed.select(F.explode(parts).alias("d")).filter(F.col("d").isNotNull()).select("d.*")


def _committed(spark: SparkSession, root: str) -> DataFrame | None:
    return read_parquet_or_none(spark, f"{root}/_commits")


def _fold_deltas(root: str):
    """foreachBatch sink: add a micro-batch's deltas to the per-month table.

    Each batch writes a new version of the (small, one row per month) table
    and then records its batch id; a batch id already recorded is skipped, so
    a replay after a restart changes nothing.
    """

    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = _committed(spark, root)
        if log is not None and log.filter(F.col("batch_id") == batch_id).limit(1).count() > 0:
            return
        sums = [F.sum(c).alias(c) for c in _DELTA_COLUMNS if c != "month"]
        delta = version_deltas(batch).groupBy("month").agg(*sums)
        if log is not None:
            last = log.orderBy(F.col("batch_id").desc()).first()
            delta = delta.unionByName(spark.read.parquet(last["path"])).groupBy("month").agg(*sums)
        path = f"{root}/months/batch_id={batch_id}-{uuid.uuid4().hex[:12]}"
        delta.write.parquet(path)
        spark.createDataFrame([(batch_id, path)], "batch_id long, path string").write.mode("append").parquet(
            f"{root}/_commits"
        )

    return fold


def run_versioned_totals(
    spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Stream ``source`` to the end of what has landed, keeping the per-month
    totals of current valid sale versions in ``out_dir``.

    A streaming aggregation keeps, per transaction_id, the list of its
    versions in Spark's checkpointed state store (a sale is resent a handful
    of times at most); in update mode each micro-batch hands the lists of the
    ids it touched to the sink, which turns them into deltas.
    """
    root = out_dir.rstrip("/")
    version = F.struct(
        F.unix_micros("ingested_at").alias("ingested_us"),
        F.col("_arrival").alias("arrival"),
        month_start("transaction_date").alias("month"),
        F.col("revenue"),
        F.col("profit"),
        F.col("quantity"),
        sale_in_range().alias("valid"),
    )
    versions = (
        landed_sales_stream(spark, source, max_files_per_trigger)
        .withColumn("_arrival", F.current_timestamp())
        .groupBy("transaction_id")
        .agg(F.collect_list(version).alias("versions"))
    )
    query = (
        versions.writeStream.outputMode("update")
        .foreachBatch(_fold_deltas(root))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def _month_table(spark: SparkSession, out_dir: str) -> DataFrame:
    log = _committed(spark, out_dir.rstrip("/"))
    if log is None:
        return spark.createDataFrame([], _DELTA)
    return spark.read.parquet(log.orderBy(F.col("batch_id").desc()).first()["path"])


def read_monthly_revenue(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current monthly revenue, profit, sales and units of the stream."""
    m = _month_table(spark, out_dir).filter(F.col("sales") > 0)
    return m.select(
        "month",
        F.when(F.col("revenue_n") > 0, F.col("revenue")).cast("decimal(22,2)").alias("revenue"),
        F.when(F.col("profit_n") > 0, F.col("profit")).cast("decimal(22,2)").alias("profit"),
        F.col("sales").cast("long").alias("transactions"),
        F.when(F.col("units_n") > 0, F.col("units")).cast("long").alias("units_sold"),
    )


def read_running_kpis(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current headline totals of the stream (one row)."""
    m = _month_table(spark, out_dir)
    t = m.agg(
        F.sum("sales").cast("long").alias("total_transactions"),
        F.when(F.sum("revenue_n") > 0, F.sum("revenue")).cast("decimal(22,2)").alias("total_revenue"),
        F.when(F.sum("profit_n") > 0, F.sum("profit")).cast("decimal(22,2)").alias("total_profit"),
        F.when(F.sum("units_n") > 0, F.sum("units")).cast("long").alias("total_units_sold"),
    )
    return t.select(
        "total_revenue",
        "total_profit",
        F.coalesce("total_transactions", F.lit(0)).cast("long").alias("total_transactions"),
        "total_units_sold",
        exact_ratio("total_revenue", "total_transactions", 2, num_scale=2).alias("average_order_value"),
        exact_ratio("total_profit", "total_revenue", 2, num_scale=2, den_scale=2, factor=100).alias(
            "profit_margin_percent"
        ),
    )


# --- deduplication -------------------------------------------------------------

def _forward_new_rows(root: str):
    """foreachBatch sink: append the batch's rows not forwarded before.

    The forwarded rows are stored partitioned by UTC ingest date, so the
    check against earlier output reads only the dates present in the batch.
    Each attempt writes under its own id and the batch counts once its id is
    in the commit log; a replayed batch id is skipped.
    """

    def forward(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = _committed(spark, root)
        if log is not None and log.filter(F.col("batch_id") == batch_id).limit(1).count() > 0:
            return
        rows = batch.dropDuplicates(["transaction_id", "ingested_at"]).withColumn("ingest_date", utc_date("ingested_at"))
        cached = rows = rows.persist()
        # One value per ingest day in the batch.
        dates = [r[0] for r in rows.select("ingest_date").distinct().collect()]
        if log is not None and dates:
            earlier = (
                spark.read.parquet(f"{root}/rows")
                .filter(F.col("ingest_date").isin(dates))
                .join(log.select("attempt").distinct(), "attempt", "left_semi")
                .select("transaction_id", "ingested_at")
            )
            rows = rows.join(earlier, ["transaction_id", "ingested_at"], "left_anti")
        attempt = f"{batch_id}-{uuid.uuid4().hex[:12]}"
        # Few files per ingest date, and yet several tasks for a large one.
        rows.withColumn("attempt", F.lit(attempt)).repartitionByRange("ingested_at", "transaction_id").write.mode("append").partitionBy(
            "ingest_date", "attempt"
        ).parquet(
            f"{root}/rows"
        )
        cached.unpersist()
        spark.createDataFrame([(batch_id, attempt)], "batch_id long, attempt string").write.mode("append").parquet(
            f"{root}/_commits"
        )

    return forward


def run_dedup(spark: SparkSession, source: str, out_dir: str, max_files_per_trigger: int | None = None) -> None:
    """Append each distinct landed row once to ``out_dir``. Rows equal in
    (transaction_id, ingested_at) are repeats; a correction has its own
    ingested_at and is kept. Arrival order does not matter."""
    root = out_dir.rstrip("/")
    query = (
        landed_sales_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(_forward_new_rows(root))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def read_dedup(spark: SparkSession, out_dir: str) -> DataFrame:
    """The rows forwarded so far, all columns unchanged."""
    root = out_dir.rstrip("/")
    log = _committed(spark, root)
    if log is None:
        return spark.createDataFrame([], LANDED_SALES)
    rows = spark.read.parquet(f"{root}/rows").join(log.select("attempt").distinct(), "attempt", "left_semi")
    return rows.select(*LANDED_SALE_COLUMNS)


# --- store-day revenue with a closing time -------------------------------------

CLOSE_US = CLOSE_AFTER_DAYS * 86_400_000_000


def on_time(ingested_at="ingested_at", transaction_date="transaction_date"):
    """True when a row lands before 00:00 UTC of its sale date + 3 days."""
    close_us = (F.unix_date(F.col(transaction_date)).cast("long") + CLOSE_AFTER_DAYS) * F.lit(86_400_000_000)
    return F.unix_micros(F.col(ingested_at)) < close_us


def _day_totals(versions: DataFrame) -> DataFrame:
    """Per (store, day): the latest on-time version of each sale, counted
    when it passes the range rule. A distributed aggregate, so a store-day
    holding a third of all sales is still split over many tasks."""
    latest = versions.groupBy("transaction_id").agg(
        F.max_by(F.struct("store_id", "transaction_date", "valid", "revenue"), "ingested_us").alias("v")
    )
    counted = latest.select("v.*").filter(F.col("valid"))
    return counted.groupBy("store_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("revenue").cast("decimal(22,2)").alias("revenue")
    )


def _of_attempts(spark: SparkSession, path: str, attempts: DataFrame) -> DataFrame | None:
    """The rows under ``path`` that the given attempts wrote."""
    rows = read_parquet_or_none(spark, path)
    return None if rows is None else rows.join(attempts, "attempt", "left_semi")


def _store_day_sink(root: str, delay_us: int):
    """foreachBatch sink of the store-day job.

    On-time rows are stored partitioned by sale date and late rows go to the
    side table. The watermark is the latest landing time seen, minus the
    delay; every day whose close it passes in this batch is aggregated once
    from the stored rows and written to the closed-day table. A batch counts
    once its attempt id is in the commit log; replayed batch ids are skipped.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = _committed(spark, root)
        if log is not None and log.filter(F.col("batch_id") == batch_id).limit(1).count() > 0:
            return
        prev = None if log is None else log.agg(F.max("watermark_us")).first()[0]
        rows = batch.select(
            "store_id",
            "transaction_date",
            "transaction_id",
            F.unix_micros("ingested_at").alias("ingested_us"),
            sale_in_range().alias("valid"),
            "revenue",
            on_time().alias("_on_time"),
            *[F.col(c).alias(f"_raw_{c}") for c in LANDED_SALE_COLUMNS],
        ).persist()
        newest = rows.agg(F.max("ingested_us")).first()[0]
        attempt = f"{batch_id}-{uuid.uuid4().hex[:12]}"
        marks = [w for w in (prev, None if newest is None else newest - delay_us) if w is not None]
        watermark = max(marks) if marks else None
        if newest is not None:
            (
                rows.filter("_on_time")
                .select("store_id", "transaction_date", "transaction_id", "ingested_us", "valid", "revenue")
                .withColumn("attempt", F.lit(attempt))
                .repartitionByRange("transaction_date", "transaction_id")
                .write.mode("append")
                .partitionBy("transaction_date", "attempt")
                .parquet(f"{root}/on_time")
            )
            (
                rows.filter(~F.col("_on_time"))
                .select(*[F.col(f"_raw_{c}").alias(c) for c in LANDED_SALE_COLUMNS])
                .withColumn("attempt", F.lit(attempt))
                .write.mode("append")
                .partitionBy("attempt")
                .parquet(f"{root}/late_rows")
            )
        rows.unpersist()
        if watermark is not None and (prev is None or watermark > prev):
            # Days whose close time falls in (prev, watermark] close now.
            last_day = (watermark - CLOSE_US) // 86_400_000_000
            closing = F.col("transaction_date") <= F.date_from_unix_date(F.lit(int(last_day)))
            attempts = spark.createDataFrame([(attempt,)], "attempt string")
            if log is not None:
                attempts = attempts.union(log.select("attempt").distinct())
            stored = _of_attempts(spark, f"{root}/on_time", attempts)
            if stored is not None and prev is not None:
                first_open = (prev - CLOSE_US) // 86_400_000_000 + 1
                closing = closing & (F.col("transaction_date") >= F.date_from_unix_date(F.lit(int(first_open))))
                # A sale may have moved on to a later day, or back to one that was
                # still open when the sale landed; older days need not be read.
                stored = stored.filter(
                    F.col("transaction_date") > F.date_from_unix_date(F.lit(int(first_open - CLOSE_AFTER_DAYS)))
                )
            if stored is not None:
                _day_totals(stored).filter(closing).withColumn("attempt", F.lit(attempt)).write.mode(
                    "append"
                ).partitionBy("attempt").parquet(f"{root}/closed")
        spark.createDataFrame(
            [(batch_id, attempt, watermark)], "batch_id long, attempt string, watermark_us long"
        ).write.mode("append").parquet(f"{root}/_commits")

    return sink


def run_store_daily(
    spark: SparkSession,
    source: str,
    out_dir: str,
    max_files_per_trigger: int | None = None,
    delay_seconds: int = 3600,
) -> None:
    """Stream store-day revenue into ``out_dir``: closed days in ``closed``,
    late rows in ``late_rows``.

    Whether a row is on time depends only on its own ingested_at; the delay
    only sets how long after its close a day is emitted, which lets files
    land that much out of order."""
    root = out_dir.rstrip("/")
    query = (
        landed_sales_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(_store_day_sink(root, delay_seconds * 1_000_000))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def read_store_daily(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per (store, day) with any row: transactions and revenue of the sales whose
    last on-time version lies there, and how many rows came late.

    Computed from the stored rows, so that a sale which moved to another store or
    day after its old day was emitted counts once, and a row that landed on time
    counts even if its file was read after the day had closed."""
    root = out_dir.rstrip("/")
    log = _committed(spark, root)
    if log is None:
        return spark.createDataFrame(
            [], "store_id long, transaction_date date, transactions long, revenue decimal(22,2), late_rows long"
        )
    attempts = log.select("attempt").distinct()
    on_time_rows = _of_attempts(spark, f"{root}/on_time", attempts)
    late = _of_attempts(spark, f"{root}/late_rows", attempts)
    cell = ["store_id", "transaction_date"]
    parts = []
    if on_time_rows is not None:
        parts.append(_day_totals(on_time_rows).select(*cell, "transactions", "revenue", F.lit(0).alias("late_rows")))
        # Days that all sales have left are listed too.
        parts.append(on_time_rows.select(*cell, F.lit(0), F.lit(None), F.lit(0)))
    if late is not None:
        parts.append(late.select(*cell, F.lit(0).alias("transactions"), F.lit(None).cast("decimal(22,2)").alias("revenue"), F.lit(1).alias("late_rows")))
    return (
        reduce(DataFrame.union, parts)
        .groupBy(*cell)
        .agg(
            F.sum("transactions").cast("long").alias("transactions"),
            F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
            F.sum("late_rows").cast("long").alias("late_rows"),
        )
    )
