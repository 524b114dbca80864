"""How likely each customer is to buy in each product category next."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.schema import CATEGORIES
from shelfwise.session import materialize

# Sales are counted in periods of the horizon's length; the last holds all earlier ones.
PERIODS = 6


def _purchases(sales: DataFrame, customers: DataFrame, products: DataFrame, cutoff: dt.date, days: int) -> DataFrame:
    """Per clean customer with a sale up to ``cutoff``: ``all``, the number of sales in
    each period before it, newest first, and ``own``, the same for each category."""
    ago = F.least(F.floor(F.datediff(F.lit(cutoff), "transaction_date") / days), F.lit(PERIODS - 1)).alias("ago")
    past = sales.where(F.col("transaction_date") <= F.lit(cutoff)).select("customer_id", "product_id", ago)
    listed = products.select("product_id", F.when(F.col("category").isin(*CATEGORIES), F.col("category")).alias("category"))
    # Counted per category first: one aggregate with all categories' counts side by
    # side would hold some fifty numbers in memory for every customer of a task.
    counts = F.array(*[F.count_if(F.col("ago") == i) for i in range(PERIODS)])
    per = past.join(listed, "product_id", "left").groupBy("customer_id", "category").agg(counts.alias("n"))
    bought = per.groupBy("customer_id").agg(F.collect_list(F.struct("category", "n")).alias("_bought"))

    def periods(some):
        return F.array(*[F.aggregate(some, F.lit(0).cast("long"), lambda total, x: total + x["n"][i]) for i in range(PERIODS)])

    own = [periods(F.filter("_bought", lambda x: x["category"] == c)) for c in CATEGORIES]
    return bought.select("customer_id", periods(F.col("_bought")).alias("all"), F.array(*own).alias("own")).join(customers.select("customer_id"), "customer_id")


def _features(purchases: DataFrame, newest: int) -> tuple[DataFrame, list[str]]:
    """A row per customer and category with what was known before period ``newest - 1``."""

    def spans(counts):
        older = F.aggregate(F.slice(counts, newest + 5, PERIODS), F.lit(0).cast("long"), lambda total, n: total + n)
        return [counts[newest], counts[newest + 1], counts[newest + 2] + counts[newest + 3], older]

    rows = purchases.select("customer_id", "all", F.posexplode("own").alias("_category", "_own"))
    named = {f"own{i}": F.log1p(n) for i, n in enumerate(spans(F.col("_own")))}
    named |= {f"all{i}": F.log1p(n) for i, n in enumerate(spans(F.col("all")))}
    named |= {f"is{i}": (F.col("_category") == i).cast("double") for i in range(1, len(CATEGORIES))}
    category = F.array(*map(F.lit, CATEGORIES))[F.col("_category")]
    return rows.select("customer_id", category.alias("category"), "_own", *[c.alias(name) for name, c in named.items()]), list(named)


def category_propensity(sales: DataFrame, customers: DataFrame, products: DataFrame, days: int = 90) -> DataFrame:
    """Each customer's probability to buy in each category in the last ``days`` days
    of the data, learned from earlier sales only: customer_id, category,
    purchase_probability.

    With C the latest sale date minus ``days``, the model learns to tell the last
    period up to C from those before it, and is then applied to all periods up to
    C. Scored are the clean customers with a sale up to C. All three tables are clean.
    """
    latest = sales.agg(F.max("transaction_date")).first()[0]
    cutoff = (latest or dt.date(1970, 1, 1)) - dt.timedelta(days=days)
    purchases = materialize(_purchases(sales, customers, products, cutoff, days), "purchases")
    scored, names = _features(purchases, 0)
    # Customers who had bought before the last period, and what they bought in it.
    earlier = purchases.where(F.exists(F.slice("all", 2, PERIODS), lambda n: n > 0))
    known = _features(earlier, 1)[0].withColumn("label", (F.col("_own")[0] > 0).cast("double"))
    if known.isEmpty():  # nothing to learn from yet: even odds for all
        return scored.select("customer_id", "category", F.lit(0.5).alias("purchase_probability"))
    stages = [
        VectorAssembler(inputCols=names, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(maxIter=50, regParam=0.001),
    ]
    found = Pipeline(stages=stages).fit(known).transform(scored)
    return found.select("customer_id", "category", vector_to_array("probability")[1].alias("purchase_probability"))
