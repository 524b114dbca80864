"""Session settings and shared storage locations.

Jobs that must survive a lost executor cut their lineage by writing to the
shared folder the cluster names in ``spark.checkpoint.dir``. The library only
reads that setting; deployments (and tests) set it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a deployment should run these jobs with: adaptive execution to
# coalesce small shuffles and split skewed join partitions at run time, UTC so
# dates of timestamps mean the same everywhere, and removal of checkpoint files
# once the DataFrames that made them are gone (long-lived sessions).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; fails if none is set."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make the SparkContext use ``spark.checkpoint.dir`` and return it."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back. Unlike a
    checkpoint this forgets how rows were partitioned, so a join shuffles them
    anew and adaptive execution can split its large partitions."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one run."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex}"
