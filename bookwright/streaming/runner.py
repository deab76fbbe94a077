"""Running a stream to completion and reading back its change log."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bookwright.session import checkpoint_dir
from bookwright.sources.tables import SCHEMAS, table_path

#: A micro-batch takes files up to this size together, one at least.  Each batch runs a task for
#: every state partition and reports on it, so a batch per file would cost most where files are many.
BATCH_BYTES = 256 << 20


def stream_root(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """Folder for one stream's checkpoint and logs, under ``spark.checkpoint.dir``."""
    root = checkpoint_dir(spark)
    if root is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running streams")
    return f"{root.rstrip('/')}/streams/{name}/{run_id or uuid.uuid4().hex}"


def read_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table as a stream of its Parquet files, with the table's declared schema.

    A table is normally a folder of files; a table stored as one file is read
    from its parent folder filtered to that file name.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", BATCH_BYTES)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def log_batch(df: DataFrame, log_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own partition of the log (idempotent on replay)."""
    df.write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")


def run_available(stream: DataFrame, root: str, handle: Callable[[DataFrame, int], None],
                  output_mode: str = "append") -> None:
    """Process everything available now, then stop."""
    q = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", f"{root}/checkpoint")
         .foreachBatch(handle).trigger(availableNow=True).start())
    q.awaitTermination()


def read_log(spark: SparkSession, log_dir: str, schema: str) -> DataFrame:
    """All rows of a change log (an empty frame when nothing was written)."""
    try:
        return spark.read.schema(schema + ", batch_id bigint").parquet(log_dir)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], schema + ", batch_id bigint")
        raise
