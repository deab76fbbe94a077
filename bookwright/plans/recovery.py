"""Restart safety of the loads: resuming after a stop between the target and the staging write.

The loads write the target first and the staging statuses second.  If a run
stops between the two, staging still shows the batch as pending and the
rerun applies the same batch again to the already-written target.  This
report performs that resume on the real tables and counts what it would
change, which must be nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.operators import accounts as acc
from bookwright.operators import holdings as h
from bookwright.plans.clock import LOADER, NOW
from bookwright.session import written
from bookwright.sources import exports as ex
from bookwright.sources.tables import Tables


def _report(job: str, first: DataFrame, resumed: DataFrame, scope=None) -> DataFrame:
    """Rows of each side and rows whose count differs between them, compared by a hash of each row.

    ``scope`` limits the row-by-row comparison to the rows a resume can touch.
    """
    cols = sorted(first.columns)
    row = F.xxhash64(*cols).alias("_row") if scope is None else F.when(scope, F.xxhash64(*cols)).alias("_row")
    both = first.select(row, F.lit(1).alias("_side")).unionByName(resumed.select(row, F.lit(-1).alias("_side")))
    per_row = both.groupBy("_row").agg(
        F.count_if(F.col("_side") == 1).alias("_a"), F.count_if(F.col("_side") == -1).alias("_b"))
    # Rows outside the scope are counted, not compared.
    changed = F.when(F.col("_row").isNotNull(), F.abs(F.col("_a") - F.col("_b"))).otherwise(0)
    return per_row.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(name) for name, c in (
        ("target_rows", F.col("_a")), ("resumed_rows", F.col("_b")), ("rows_changed_by_resume", changed))]).select(
        F.lit(job).alias("job"), "*")


def load_restart_recovery(spark: SparkSession, base_dir: str, now=NOW, user=LOADER) -> DataFrame:
    """Per load: target rows after a run, after a resumed rerun, and rows the resume changed.

    The written targets are what a resumed run meets, so each first run is computed once.
    """
    t = Tables(spark, base_dir)
    first = h.daily_load(t.holding_staging, t.position_history, t.system_lookups, now, user)
    target = written(first["positions"], "resumed-history")
    # Stopped before the staging write: the same pending staging meets the written target.
    resumed = h.daily_load(t.holding_staging, target, t.system_lookups, now, user)
    # A load replaces only its own date, so only the two runs' load dates can differ.
    touched = F.col("as_of_date").isin(first["load_date"], resumed["load_date"])
    holdings = _report("holdings_daily_load", target, resumed["positions"], touched)

    rows = ex.accounts_staging_rows(t.export_elements)
    survivors = written(acc.batch_survivors(rows, ex.file_arrival(t.export_elements, "accounts")), "resumed-batches")
    master = written(acc.synchronise(t.account_master, survivors, now, user), "resumed-master")
    last = survivors.filter(F.col("_k") == survivors.agg(F.max("_k")).scalar()).withColumn("_k", F.lit(1))
    accounts = _report("accounts_daily_load", master, acc.synchronise(master, last, now, user))
    return holdings.unionByName(accounts)
