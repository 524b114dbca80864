"""Relational databases over JDBC.

Writes append in batches; reads run a query in the database and split its
result over executors by a numeric column's range, so no single connection
carries the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc_table(
    df: DataFrame, url: str, table: str, batch_size: int = 5000, properties: dict | None = None, num_partitions: int | None = None
) -> None:
    """Append ``df`` to ``table`` at ``url`` in batches of ``batch_size`` rows.
    ``num_partitions`` caps the number of concurrent connections."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()


def read_jdbc_query(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    properties: dict | None = None,
) -> DataFrame:
    """The result of ``query`` run by the database, as a DataFrame. With a
    partition column and bounds, each of ``num_partitions`` tasks reads one
    range of it over its own connection."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", f"({query}) AS q")
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
