"""Writers for job outputs: partition replacement, run snapshots and status logs.

Parquet has no row-level update, so a job never rewrites what it reads:

* the position history is partitioned by date and a load replaces exactly one
  date folder (an empty replacement leaves the date empty);
* tables replaced whole (the account master, a calendar) are written as a new
  snapshot per run under ``run=<run_id>``; readers take the latest run;
* staging statuses are appended to a status log per run and phase, and the
  current staging is the base rows overlaid with each row's latest status.

Run ids must sort in run order (for example ``20260701T070000``).  A run reads
only what earlier runs wrote and overwrites only its own folders, so a stopped
run can be repeated under its own id and ends with the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATUS_LOG = ("row_id bigint, row_status string, modified_at timestamp_ntz, modified_by string, "
              "purged boolean, run string, phase int")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists (listing it, without reading data)."""
    try:
        spark.read.schema("_probe int").parquet(path)
        return True
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return False
        raise


def write_partition(rows: DataFrame, root: str, column: str, value: str) -> None:
    """Replace one partition folder of a table partitioned by ``column``."""
    rows.drop(column).write.mode("overwrite").parquet(f"{root}/{column}={value}")


def write_partitioned(df: DataFrame, root: str, column: str) -> None:
    """First write of a partitioned table; what a stopped first write left is replaced, a finished table never."""
    if finished(df.sparkSession, root):
        raise ValueError(f"{root} is already written")
    df.repartition(column).write.mode("overwrite").partitionBy(column).parquet(root)


def write_snapshot(df: DataFrame, root: str, run_id: str) -> None:
    df.write.mode("overwrite").parquet(f"{root}/run={run_id}")


def finished(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose write ended.

    A finished write leaves a marker file even where it holds no row, so an
    empty table counts and an interrupted one does not.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    marks = folder.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folder)
    return sorted(str(m.getPath().getParent()) for m in marks or [])


def finished_runs(spark: SparkSession, root: str, before: str | None = None) -> list[str]:
    """The runs with a finished snapshot under ``root``, earlier than ``before`` if given, in order."""
    runs = [p.rpartition("run=")[2] for p in finished(spark, f"{root}/run=*")]
    return [r for r in runs if before is None or r < before]


def latest_run(spark: SparkSession, root: str, before: str | None = None) -> str | None:
    """The newest run with a finished snapshot under ``root``, of those earlier than ``before`` if given."""
    return max(finished_runs(spark, root, before), default=None)


def read_runs(spark: SparkSession, root: str, runs: list[str], schema: str) -> DataFrame:
    """The rows that the given runs wrote under ``root``."""
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/run={r}" for r in runs])


def read_latest_snapshot(spark: SparkSession, root: str, before: str | None = None) -> DataFrame | None:
    """Rows of the newest snapshot under ``root``, or None if there is none.

    Columns have the types that the snapshot was written with, and keep what it
    declares about them, such as defaults.  The run is resolved once, so later runs
    writing new snapshots never change what this frame reads.
    """
    latest = latest_run(spark, root, before)
    return None if latest is None else spark.read.parquet(f"{root}/run={latest}")


def append_statuses(statuses: DataFrame, root: str, run_id: str, phase: int) -> None:
    """Log the statuses of one run and phase (1: flags before the target, 2: final)."""
    out = statuses.select("row_id", "row_status", "modified_at", "modified_by",
                          F.coalesce(F.col("purged"), F.lit(False)).alias("purged"))
    out.write.mode("overwrite").parquet(f"{root}/run={run_id}/phase={phase}")


def overlay_statuses(spark: SparkSession, base: DataFrame, root: str, before: str | None = None) -> DataFrame:
    """Base staging rows with each row's latest logged status; purged rows dropped.

    With ``before``, only runs earlier than that one count.  A log whose write was
    stopped is left out: it may hold the end status of some rows of a load and lack others.
    """
    logs = [p for p in finished(spark, f"{root}/run=*/phase=*")
            if before is None or p.split("run=")[-1].split("/")[0] < before]
    if not logs:
        return base
    log = spark.read.schema(STATUS_LOG).option("basePath", root).parquet(*logs)
    latest = log.groupBy("row_id").agg(F.max_by(
        F.struct("row_status", "modified_at", "modified_by", "purged"), F.struct("run", "phase")).alias("_s"))
    j = base.join(latest, "row_id", "left")
    hit = F.col("_s").isNotNull()
    return (j.filter(~F.coalesce(F.col("_s.purged"), F.lit(False)))
            .withColumns({
                "row_status": F.when(hit, F.col("_s.row_status")).otherwise(F.col("row_status")),
                "modified_at": F.when(hit, F.col("_s.modified_at")).otherwise(F.col("modified_at")),
                "modified_by": F.when(hit, F.col("_s.modified_by")).otherwise(F.col("modified_by")),
            }).drop("_s").select(*base.columns))
