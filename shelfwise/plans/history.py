"""What was known when: versions of customers, and restated revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions import month_start, utc_date
from shelfwise.functions.text import title_case
from shelfwise.operators.cleaning import normalize_customers, normalize_email, sale_in_range, trim_spaces
from shelfwise.schema import CUSTOMER_COLUMNS

HISTORY_COLUMNS = ("customer_id", "valid_from", "valid_to", *CUSTOMER_COLUMNS[1:])


def customer_history(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each customer with its period of validity.

    A clean customer is a first version without ``valid_from``; each update or
    insert of the change feed starts another, with normalized email and names. A
    version ends at the customer's next change of any type, so a delete ends one
    and starts none. ``valid_from`` belongs to the period, ``valid_to`` does not.
    Changes may arrive in any order, and repeated ones count once.
    """
    first = normalize_customers(customers).withColumns(
        {"valid_from": F.lit(None).cast("timestamp"), "deleted": F.lit(False)}
    )
    later = changes.withColumns(
        {
            "email": normalize_email("email"),
            "first_name": title_case(trim_spaces("first_name")),
            "last_name": title_case(trim_spaces("last_name")),
            "valid_from": F.col("updated_at"),
            "deleted": F.coalesce(F.lower(trim_spaces("change_type")) == "delete", F.lit(False)),
        }
    )
    columns = [c for c in HISTORY_COLUMNS if c != "valid_to"]
    versions = first.select(*columns, "deleted").unionByName(later.select(*columns, "deleted"))
    # Changes of one customer at one time are copies; both windows share one shuffle.
    in_order = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    once = versions.withColumn("_before", F.lag("valid_from").over(in_order)).where(
        F.col("valid_from").isNull() | F.col("_before").isNull() | (F.col("valid_from") != F.col("_before"))
    )
    return once.withColumn("valid_to", F.lead("valid_from").over(in_order)).where(~F.col("deleted")).select(*HISTORY_COLUMNS)


def tier_moves(history: DataFrame) -> DataFrame:
    """Each change of a customer's loyalty tier: customer_id, from_tier, to_tier and
    the UTC ``day`` of the change. Tiers that differ in case or outer spaces only
    are one, and a missing tier is no move."""
    in_order = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    tiers = history.select("customer_id", "valid_from", "valid_to", title_case(trim_spaces("loyalty_tier")).alias("to_tier"))
    before = tiers.withColumns({"from_tier": F.lag("to_tier").over(in_order), "_ended": F.lag("valid_to").over(in_order)})
    moved = (F.col("_ended") == F.col("valid_from")) & (F.col("from_tier") != F.col("to_tier"))
    return before.where(moved).select("customer_id", "from_tier", "to_tier", utc_date("valid_from").alias("day"))


def tier_change_effect(history: DataFrame, sales: DataFrame, days: int = 90) -> DataFrame:
    """Revenue in the ``days`` before and after customers move to another tier.

    ``sales`` are clean. Moves whose windows reach outside the sales' dates are left
    out. Returns one row per kind of move: from_tier, to_tier, moves, customers,
    revenue_before and revenue_after. A sale in the windows of several moves counts
    for each of them, but none is copied: each move reads its customer's running
    total at the three edges of its windows.
    """
    span = sales.agg(F.min("transaction_date").alias("_first"), F.max("transaction_date").alias("_last"))
    moves = tier_moves(history).crossJoin(F.broadcast(span)).where(  # one row
        (F.date_sub("day", days) >= F.col("_first")) & (F.date_add("day", days - 1) <= F.col("_last"))
    )
    # What the running total at an edge adds to the revenue before and after.
    edges = [(-days - 1, -1, 0), (-1, 1, -1), (days - 1, 0, 1)]
    asked = moves.select(
        "customer_id",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.date_add("day", shift).alias("date"),
                        F.lit(None).cast("decimal(22,2)").alias("revenue"),
                        "from_tier",
                        "to_tier",
                        F.lit(before).alias("before"),
                        F.lit(after).alias("after"),
                    )
                    for shift, before, after in edges
                ]
            )
        ),
    )
    daily = sales.groupBy("customer_id", F.col("transaction_date").alias("date")).agg(
        F.sum("revenue").cast("decimal(22,2)").alias("revenue")
    )
    # With a range frame, all sales of the edge's own day are in the total.
    so_far = Window.partitionBy("customer_id").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = daily.unionByName(asked, allowMissingColumns=True).withColumn(
        "total", F.coalesce(F.sum("revenue").over(so_far), F.lit(0)).cast("decimal(22,2)")
    )
    return (
        totals.where("from_tier is not null")
        .groupBy("from_tier", "to_tier")
        .agg(
            F.count_if(F.col("before") == 1).alias("moves"),
            F.countDistinct("customer_id").alias("customers"),
            F.sum(F.col("before") * F.col("total")).cast("decimal(22,2)").alias("revenue_before"),
            F.sum(F.col("after") * F.col("total")).cast("decimal(22,2)").alias("revenue_after"),
        )
    )


def revenue_as_known(landed: DataFrame) -> DataFrame:
    """Each sale month's figures as known at the end of each calendar month (UTC).

    ``landed`` holds every version of every sale. A version counts from the month
    it landed in until a later one lands in another month; an invalid one takes the
    sale out. These changes are added up per sale month, so no month is computed
    from the sales again. Returns as_of_month, sale_month, transactions and revenue,
    for months from the first landing to the last, with at least one sale left.
    """
    versions = landed.select(
        "transaction_id",
        "ingested_at",
        month_start(utc_date("ingested_at")).alias("month"),
        month_start("transaction_date").alias("sale_month"),
        "revenue",
        sale_in_range().alias("valid"),
    )
    next_month = F.lead("month").over(Window.partitionBy("transaction_id").orderBy("ingested_at"))
    lasting = versions.withColumn("until", next_month).where("until is null or until != month")
    steps = F.array(F.struct(F.col("month"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign")))
    changes = lasting.where("valid").select("sale_month", "revenue", F.inline(steps)).where("month is not null")
    monthly = changes.groupBy("sale_month", "month").agg(
        F.sum("sign").alias("sales"),
        F.sum(F.when(F.col("revenue").isNotNull(), F.col("sign"))).alias("priced"),
        F.sum(F.col("sign") * F.col("revenue")).alias("revenue"),
    )
    # From here on there is at most one row for each pair of months.
    last = landed.agg(month_start(utc_date(F.max("ingested_at"))).alias("last"))
    so_far = Window.partitionBy("sale_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = monthly.withColumns(
        {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("sales", "priced", "revenue")}
        | {"next": F.lead("month").over(Window.partitionBy("sale_month").orderBy("month"))}
    ).crossJoin(F.broadcast(last))  # one row
    until = F.coalesce(F.add_months("next", -1), "last")
    return known.where("sales > 0").select(
        F.explode(F.sequence("month", until, F.expr("interval 1 month"))).alias("as_of_month"),
        "sale_month",
        F.col("sales").alias("transactions"),
        F.when(F.col("priced") > 0, F.col("revenue")).cast("decimal(22,2)").alias("revenue"),
    )
