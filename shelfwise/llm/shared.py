"""Files and tables in the folder that a cluster's machines share."""

from __future__ import annotations

import io
import uuid
from typing import NamedTuple
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.session import scratch_path

DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The folder of each table that ``written`` made.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Cuts the lineage, survives lost executors, and gives the planner real sizes.
    The shuffle files that it took are deleted at once; ``remove`` deletes the table."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    before = spark.conf.get(DELETE_SHUFFLES)
    spark.conf.set(DELETE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(DELETE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def remove(*tables: DataFrame) -> None:
    """Delete the folders that ``written`` made for these very frames. Nothing
    that is yet to run may read them."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def ship_file(spark: SparkSession, label: str, data: bytes) -> str:
    """Write ``data`` to the shared folder and have Spark copy it to every
    executor; tasks find it with ``SparkFiles.get`` under the returned name."""
    name = f"{label}-{uuid.uuid4().hex}.npy"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{scratch_path(spark, label)}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, False)
    out.write(bytearray(data))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


# Each hash sets two bits of a filter: its value from these bits on says which.
PROBES = (1, 33)


class HashFilter(NamedTuple):
    """A shipped set of 64-bit hashes that may say yes to others, but never no to its own."""

    file: str
    bits: int  # the filter has 2 ** bits bits

    def open(self) -> np.ndarray:
        """The filter's bits, for use in a task."""
        return np.load(SparkFiles.get(self.file), mmap_mode="r")

    def holds(self, opened: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        held = np.ones(len(hashes), bool)
        for start in PROBES:
            slot = hashes << np.uint64(start) >> np.uint64(64 - self.bits)
            held &= (opened[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
        return held


def ship_filter(hashes: DataFrame, label: str, most_bits: int = 27) -> HashFilter:
    """A filter of the hashes in column ``h``, with 32 bits for each of them but at
    most 2 ** ``most_bits`` in all (16 MB). The fuller it is, the more it lets through."""
    bits = min(max((32 * hashes.count()).bit_length(), 16), most_bits)
    slots = F.array(*[F.shiftrightunsigned(F.shiftleft("h", start), 64 - bits) for start in PROBES])
    slot = F.col("slot")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))
    found = hashes.select(F.explode(slots).alias("slot")).groupBy(F.shiftrightunsigned(slot, 6).alias("word")).agg(F.bit_or(bit).alias("set")).toArrow()
    filled = np.zeros(1 << bits - 6, np.uint64)
    filled[found["word"].to_numpy()] = found["set"].to_numpy().view(np.uint64)
    out = io.BytesIO()
    np.save(out, filled)
    return HashFilter(ship_file(hashes.sparkSession, label, out.getvalue()), bits)


def text_slices(batch: pa.RecordBatch, column: str = "text", chars: int = 2_000_000):
    """Cut a batch into runs of rows that hold about ``chars`` characters, so
    that the memory of a task doesn't follow the batch size. Rows stay whole."""
    texts, first, size = batch.column(column), 0, 0
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_pylist()
    for i, n in enumerate(lengths):
        if size and size + n > chars:
            yield batch.slice(first, i - first)
            first, size = i, 0
        size += n
    if first < len(lengths):
        yield batch.slice(first)
