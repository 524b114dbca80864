"""Connected components of a graph of integer nodes, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's smallest node, for all nodes
    that ``links`` (a, b) links to another one.

    Each round, a node takes the smallest label among its neighbours and then
    that label's own label, so labels cross long chains in few rounds. Every
    round's labels go to the shared folder; only a count reaches the driver.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = materialize(both.where("a != b").distinct(), "links")
    nearest = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("_n"))
    labels = materialize(nearest.select("node", F.least("node", "_n").alias("component")), "labels")
    while True:
        offers = (
            edges.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("_offer"))
        )
        nearer = materialize(labels.join(offers, "node").select("node", "component", F.least("component", "_offer").alias("_next")), "labels")
        onward = labels.select(F.col("node").alias("_next"), F.col("component").alias("_further"))
        moved = materialize(nearer.join(onward, "_next").select("node", "component", F.least("_next", "_further").alias("_next")), "labels")
        labels = moved.select("node", F.col("_next").alias("component"))
        if moved.where("component != _next").isEmpty():
            return labels
