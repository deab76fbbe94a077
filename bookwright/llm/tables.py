"""Reading corpus tables and storing intermediate results where every executor can see them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.session import checkpoint_dir


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One corpus table of a folder that holds ``<name>.parquet`` for each."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name inside the shared checkpoint folder of the session."""
    root = checkpoint_dir(spark)
    if root is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    This cuts the lineage: what follows restarts from the written files when an
    executor is lost, and Spark knows the table's size when it plans a join.
    """
    spark = df.sparkSession
    path = shared_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: A table of single keys is broadcast up to this many rows (about 32 MB), and shuffled beyond.
MAX_BROADCAST_KEYS = 2_000_000


def checked_keys(keys: DataFrame) -> DataFrame:
    """A stored table of one key column, marked for broadcast if its row count allows that."""
    return F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def free_name(df: DataFrame, name: str) -> str:
    """A name for a further column that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name
