"""Connected components of a graph of integer nodes, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.shared import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its component's smallest node, for all nodes
    of ``links`` (a, b).

    Each round, a node takes the smallest label among its neighbours and then
    that label's own label, so labels cross long chains in few rounds. Every
    round's labels go to the shared folder; only a count reaches the driver.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = written(both.where("a != b").distinct(), "links")
    labels = written(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("n")).select("node", F.least("node", "n").alias("component")), "labels")
    while True:
        offered = (
            edges.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("offer"))
        )
        nearer = written(labels.join(offered, "node").select("node", "component", F.least("component", "offer").alias("next")), "labels")
        onward = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = written(nearer.join(onward, "next").select("node", "component", F.least("next", "further").alias("next")), "labels")
        labels = moved.select("node", F.col("next").alias("component"))
        if moved.where("component != next").isEmpty():
            return labels
