"""Session settings the jobs rely on, and tables written between the steps of a job."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Streaming dedup keeps one entry per position key ever seen; keep that state off-heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the operators assume: UTC wall clock, ANSI, adaptive execution."""
    for key, value in RECOMMENDED_CONF.items():
        if key == "spark.sql.streaming.stateStore.providerClass" and spark.conf.get(key, None):
            continue
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Only a local-mode session without the setting gets a fresh folder of its
    own; on a cluster the setting must name shared storage.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    if spark.sparkContext.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="bookwright-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", d)
        return d
    return None


def new_store(spark: SparkSession, name: str) -> str:
    """The name of a new folder below the shared checkpoint folder."""
    root = checkpoint_dir(spark)
    if root is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    What is used several times is computed once, and the planner knows the size of
    the written table when it chooses a join.
    """
    path = new_store(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
