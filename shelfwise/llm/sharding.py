"""Shuffling a corpus into shards that are written in random order.

Two passes, as for a deck too large for the hands: records scatter by a seeded
hash into buckets that fit a task's memory, then each bucket is shuffled by
Fisher-Yates and written. Buckets follow each other in one global order, which
is cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.session import scratch_path

PLACE = "shard int, slot long"
# A column of this name is added and dropped on the way.
BUCKET = "_shuffle_bucket"


def shuffle_into_shards(
    docs: DataFrame, path: str, shards: int = 24, seed: int = 42, key: str = "doc_id", bucket_bytes: int = 64 << 20
) -> DataFrame:
    """Write all rows of ``docs`` to Parquet folders ``path/shard=N`` in random
    order and return them as read back, with ``shard`` and ``slot``, the row's
    place in its shard from 0. Earlier columns of these names are replaced.

    The order depends on ``seed`` and ``key`` alone, so a lost task's rerun gives
    the same rows. ``key`` should tell rows apart: equal keys share a bucket.
    ``bucket_bytes`` bounds the text that a task holds; only the buckets' row
    counts pass through the driver.
    """
    docs = docs.drop("shard", "slot")
    size = docs.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    buckets = max(1, -(-size // bucket_bytes))
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(buckets)).cast("int")
    counts = np.zeros(buckets, np.int64)
    for row in docs.groupBy(bucket.alias("bucket")).count().collect():
        counts[row["bucket"]] = row["count"]
    starts, total = np.cumsum(counts) - counts, int(counts.sum())

    def shuffled(group: tuple, rows: pa.Table) -> pa.Table:
        number = group[0].as_py()
        rows = rows.drop_columns([BUCKET])
        rows = rows.take(pc.sort_indices(rows, [(key, "ascending")]))  # rows arrive in any order
        rows = rows.take(np.random.default_rng([seed, number]).permutation(len(rows)))
        place = starts[number] + np.arange(len(rows))
        # Shard s holds the places from ceil(s * total / shards) on.
        shard = place * shards // total
        slot = place + shard * total // -shards
        return rows.append_column("shard", pa.array(shard, pa.int32())).append_column("slot", pa.array(slot, pa.int64()))

    schema = StructType([*docs.schema, *StructType.fromDDL(PLACE)])
    (
        docs.withColumn(BUCKET, bucket)
        .groupBy(BUCKET)
        .applyInArrow(shuffled, schema)
        .write.partitionBy("shard")
        .parquet(path)
    )
    return docs.sparkSession.read.schema(schema).parquet(path)


def shard_in_scratch(docs: DataFrame, **options) -> DataFrame:
    """As :func:`shuffle_into_shards`, to a new folder in the shared scratch space."""
    return shuffle_into_shards(docs, scratch_path(docs.sparkSession, "shards"), **options)
