"""Scrubbing of text staging tables.

Staging rows carry ``row_id`` (arrival order) and ``row_status``:
NULL pending, ``I`` in progress, ``C`` complete, ``E`` error, ``D`` duplicate,
``P`` left over from an interrupted run.  Only pending rows are scrubbed, so
``C``, ``E``, ``D`` and ``P`` are final.

The operators are column-level status transitions.  Deduplication keeps the
highest ``row_id`` per parsed key: the key's maximum is found by an
aggregation (combined map-side, so a key repeated by many copies never lands
in one task) and survivors are marked by joining on the unique ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.functions.values import ts_literal

PENDING = None
IN_PROGRESS = "I"
COMPLETE = "C"
ERROR = "E"
DUPLICATE = "D"
PARKED = "P"


def is_pending(status: Column | str = "row_status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return s.isNull()


def retention_purge(staging: DataFrame, days: Column, now) -> DataFrame:
    """Drop rows of any status created strictly before ``now - days``.

    ``days`` is a (scalar) column; NULL keeps every row.
    """
    cutoff = F.timestamp_add("DAY", -days, ts_literal(now))
    return staging.filter(days.isNull() | (F.col("created_at") >= cutoff))


def flag_stale(staging: DataFrame) -> DataFrame:
    """Rows left in progress by an interrupted run become parked; no audit stamp."""
    return staging.withColumn(
        "row_status",
        F.when(F.col("row_status") == IN_PROGRESS, F.lit(PARKED)).otherwise(F.col("row_status")),
    )


def _stamp(staging: DataFrame, changed: Column, status: Column, now, user: str) -> DataFrame:
    return staging.withColumns({
        "row_status": F.when(changed, status).otherwise(F.col("row_status")),
        "modified_at": F.when(changed, ts_literal(now)).otherwise(F.col("modified_at")),
        "modified_by": F.when(changed, F.lit(user)).otherwise(F.col("modified_by")),
    })


def flag_inactive(staging: DataFrame, now, user: str) -> DataFrame:
    """Pending rows that were deactivated become errors, before any validation."""
    changed = is_pending() & ~F.col("active")
    return _stamp(staging, changed, F.lit(ERROR), now, user)


def flag_bad_keys(staging: DataFrame, reason: Column, now, user: str) -> DataFrame:
    """Pending rows whose key fields fail validation (``reason`` not NULL) become errors."""
    changed = is_pending() & reason.isNotNull()
    return _stamp(staging, changed, F.lit(ERROR), now, user)


def latest_per_key(candidates: DataFrame, keys: dict[str, Column], order_col: str = "row_id") -> DataFrame:
    """``order_col`` of the latest row per key: one row per key with the survivor's id."""
    return (
        candidates.select(*[c.alias(k) for k, c in keys.items()], F.col(order_col))
        .groupBy(*keys)
        .agg(F.max(order_col).alias(order_col))
    )


def mark_survivors(staging: DataFrame, keys: dict[str, Column], candidate: Column,
                   order_col: str = "row_id") -> DataFrame:
    """Add boolean ``_survivor``: the candidate with the highest ``order_col`` per key.

    Non-candidates get NULL.
    """
    survivors = latest_per_key(staging.filter(candidate), keys, order_col).select(
        order_col, F.lit(True).alias("_survivor")
    )
    return (
        staging.join(survivors, order_col, "left")
        .withColumn("_survivor", F.when(candidate, F.coalesce("_survivor", F.lit(False))))
    )


def dedup_latest(staging: DataFrame, keys: dict[str, Column], now, user: str,
                 candidate: Column | None = None) -> DataFrame:
    """Among pending rows, the highest ``row_id`` per key survives; the rest become duplicates.

    Run after error flagging, so only valid pending rows compete.  Adds
    ``_survivor`` for the caller's next step.
    """
    cand = is_pending() if candidate is None else (is_pending() & candidate)
    marked = mark_survivors(staging, keys, cand)
    return _stamp(marked, cand & ~F.col("_survivor"), F.lit(DUPLICATE), now, user)


def mark_complete(staging: DataFrame, scope: Column, now, user: str) -> DataFrame:
    """Pending rows in scope are complete; other pending rows stay pending."""
    return _stamp(staging, is_pending() & scope, F.lit(COMPLETE), now, user)


def stale_rows(staging: DataFrame, table_name: str) -> DataFrame:
    """The rows :func:`flag_stale` changes: table_name, row_id, new status."""
    return staging.filter(F.col("row_status") == IN_PROGRESS).select(
        F.lit(table_name).alias("table_name"), "row_id", F.lit(PARKED).alias("row_status")
    )


def inactive_rows(staging: DataFrame, table_name: str, now, user: str) -> DataFrame:
    """The rows :func:`flag_inactive` changes, with their new audit stamp."""
    return staging.filter(is_pending() & ~F.col("active")).select(
        F.lit(table_name).alias("table_name"),
        "row_id",
        F.lit(ERROR).alias("row_status"),
        ts_literal(now).alias("modified_at"),
        F.lit(user).alias("modified_by"),
    )
