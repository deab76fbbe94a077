"""Holdings staging: key validation, typing, survivors and date replacement.

A position is keyed by the parsed holdings date, the account number compared
ignoring case and trailing spaces, and the parsed entity id, so ``7`` and
``07`` are one key.  Within a key the latest arrival survives and several lots
of one security collapse to that row (they are not summed).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.functions.casts import account_key, lenient_date, lenient_decimal, lenient_long
from bookwright.functions.values import date_literal, ts_literal
from bookwright.operators import staging as stg
from bookwright.operators.settings import HOLDINGS_RETENTION, retention_days

MAX_ACCOUNT_LENGTH = 20

POSITION_COLUMNS = [
    "as_of_date", "account_number", "entity_id", "security_name", "cusip", "symbol",
    "asset_class", "strategy", "quantity", "price", "notional", "purchase_date",
]
AUDIT_COLUMNS = ["created_at", "created_by", "modified_at", "modified_by", "active"]


def bad_key_reason(df: DataFrame | None = None) -> Column:
    """First failing key check of a holdings staging row, or NULL when the key is valid."""
    return (
        F.when(lenient_date("as_of_date").isNull(), F.lit("bad_date"))
        .when(F.col("account_number").isNull(), F.lit("no_account"))
        .when(F.length(F.rtrim("account_number")) > MAX_ACCOUNT_LENGTH, F.lit("long_account"))
        .when(lenient_long("entity_id").isNull(), F.lit("bad_entity"))
    )


def position_key() -> dict[str, Column]:
    return {
        "_date": lenient_date("as_of_date"),
        "_account": account_key("account_number"),
        "_entity": lenient_long("entity_id"),
    }


def bad_keys(staging: DataFrame) -> DataFrame:
    """Pending active rows whose key fields are invalid: row_id and the first reason."""
    return (
        staging.filter(stg.is_pending() & F.col("active"))
        .select("row_id", bad_key_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def candidate() -> Column:
    return stg.is_pending() & F.col("active") & bad_key_reason().isNull()


def dedup_survivors(staging: DataFrame) -> DataFrame:
    """Valid pending rows with a ``survivor`` flag: the latest arrival per position key."""
    cand = staging.filter(candidate())
    marked = stg.mark_survivors(cand, position_key(), F.lit(True))
    return marked.select(
        "row_id",
        lenient_date("as_of_date").alias("as_of_date"),
        lenient_long("entity_id").alias("entity_id"),
        F.col("_survivor").alias("survivor"),
    )


def typed_holdings(staging: DataFrame) -> DataFrame:
    """Every staging row typed by the lenient casts; failing non-key values become NULL."""
    return staging.select(
        "row_id",
        lenient_long("entity_id").alias("entity_id"),
        lenient_date("as_of_date").alias("as_of_date"),
        F.rtrim("account_number").alias("account_number"),
        "security_name", "cusip", "symbol", "asset_class", "strategy",
        lenient_decimal("quantity").alias("quantity"),
        lenient_decimal("price").alias("price"),
        lenient_decimal("notional").alias("notional"),
        lenient_date("purchase_date").alias("purchase_date"),
    )


def scrub(staging: DataFrame, settings: DataFrame, now, user: str) -> DataFrame:
    """Purge, park, flag errors and duplicates.  Adds ``_survivor`` and ``_date``.

    The result holds every unpurged row; survivors keep status NULL until
    :func:`complete` marks those of the load date.
    """
    s = stg.retention_purge(staging, retention_days(settings, HOLDINGS_RETENTION), now)
    s = stg.flag_stale(s)
    s = stg.flag_inactive(s, now, user)
    s = stg.flag_bad_keys(s, F.when(F.col("active"), bad_key_reason()), now, user)
    s = stg.dedup_latest(s, position_key(), now, user)
    return s.withColumn("_date", lenient_date("as_of_date"))


def surviving_rows(staging: DataFrame, settings: DataFrame, now) -> DataFrame:
    """The rows that :func:`scrub` lets survive, and nothing else.

    Each key's latest row comes whole out of one aggregation, so only valid pending rows
    are shuffled, once, and staging isn't joined with itself.
    """
    kept = stg.retention_purge(staging, retention_days(settings, HOLDINGS_RETENTION), now).filter(candidate())
    latest = kept.groupBy(*[c.alias(k) for k, c in position_key().items()]).agg(
        F.max(F.struct("row_id", *POSITION_COLUMNS)).alias("_latest"))
    return latest.select("_date", F.lit(True).alias("_survivor"), "_latest.*")


def survivors(scrubbed: DataFrame) -> DataFrame:
    return scrubbed.filter(F.col("_survivor"))


def latest_pending_date(scrubbed: DataFrame) -> Column:
    """The latest date among survivors, as a scalar column (NULL when none)."""
    return survivors(scrubbed).agg(F.max("_date")).scalar()


def pending_date_summary(scrubbed: DataFrame) -> DataFrame:
    """One row: load_date, survivors of that date and survivors of earlier dates."""
    per_date = survivors(scrubbed).groupBy("_date").agg(F.count("*").alias("n"))
    return per_date.agg(
        F.max("_date").alias("load_date"),
        F.coalesce(F.max_by("n", "_date"), F.lit(0)).cast("bigint").alias("pending_rows"),
        F.coalesce(F.sum("n") - F.max_by("n", "_date"), F.lit(0)).cast("bigint").alias("older_pending_rows"),
    )


def complete(scrubbed: DataFrame, load_date: Column, now, user: str) -> DataFrame:
    """Survivors dated the load date become complete; other survivors stay pending."""
    scope = F.coalesce(F.col("_survivor") & (F.col("_date") == load_date), F.lit(False))
    return stg.mark_complete(scrubbed, scope, now, user)


def new_positions(scrubbed: DataFrame, load_date: Column, now, user: str) -> DataFrame:
    """Typed survivors of the load date, stamped as fresh position rows."""
    rows = survivors(scrubbed).filter(F.col("_date") == load_date)
    typed = typed_holdings(rows)
    return typed.select(
        *POSITION_COLUMNS,
        ts_literal(now).alias("created_at"),
        F.lit(user).alias("created_by"),
        ts_literal(now).alias("modified_at"),
        F.lit(user).alias("modified_by"),
        F.lit(True).alias("active"),
    )


def replace_date_partition(target: DataFrame, rows: DataFrame, load_date: Column) -> DataFrame:
    """Every target row of ``load_date`` is replaced by ``rows``; a NULL date changes nothing."""
    kept = target.filter(load_date.isNull() | (F.col("as_of_date") != load_date))
    return kept.unionByName(rows.select(*target.columns))


def replace_dates(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Replace every date present in ``rows``: the closed form of repeated one-date loads.

    There are fewer than four million dates of four-digit years, so the list of
    dates is always small enough to broadcast, and the target is not shuffled.
    """
    dates = F.broadcast(rows.select("as_of_date").distinct())
    kept = target.join(dates, "as_of_date", "left_anti")
    return kept.unionByName(rows.select(*target.columns))


def status_rows(scrubbed: DataFrame) -> DataFrame:
    return scrubbed.select("row_id", "row_status")


def given_date(value) -> Column:
    return date_literal(value)


def daily_load(staging: DataFrame, positions: DataFrame, settings: DataFrame, now, user: str,
               load_date=None) -> dict[str, DataFrame | Column]:
    """One daily load as named lazy parts: ``scrubbed``, ``load_date``, ``rows``, ``positions``, ``statuses``."""
    s, found = scrub(staging, settings, now, user), surviving_rows(staging, settings, now)
    d = date_literal(load_date) if load_date is not None else latest_pending_date(found)
    rows = new_positions(found, d, now, user)
    return {
        "scrubbed": s,
        "load_date": d,
        "rows": rows,
        "positions": replace_date_partition(positions, rows, d),
        "statuses": complete(s, d, now, user),
    }


#: Amounts further apart than this share of the larger one differ.
TOLERANCE = 1e-9


def differs(a: Column, b: Column, tolerance: float = TOLERANCE) -> Column:
    """Whether two amounts differ: only one is NULL, or they are more than a relative tolerance apart."""
    x, y = a.cast("double"), b.cast("double")
    apart = F.abs(x - y) > F.greatest(F.abs(x), F.abs(y)) * tolerance
    return F.coalesce(apart, a.isNull() != b.isNull())


def load_audit(staging: DataFrame, positions: DataFrame) -> DataFrame:
    """Per date that staging marks as loaded: its rows against those that the position history holds.

    Both sides are matched by date, account key and entity, so the large account is
    spread over its securities.
    """
    amounts = ("quantity", "price", "notional")
    done = staging.filter((F.col("row_status") == stg.COMPLETE) & bad_key_reason().isNull())
    loaded = done.groupBy(*[c.alias(k) for k, c in position_key().items()]).agg(
        F.max(F.struct("row_id", *[lenient_decimal(c).alias(c) for c in amounts])).alias("_loaded"))
    stored = positions.select(F.col("as_of_date").alias("_date"), account_key("account_number").alias("_account"),
                              F.col("entity_id").alias("_entity"), F.struct(*amounts).alias("_stored"))
    j = loaded.join(stored, ["_date", "_account", "_entity"], "full_outer")
    is_loaded, is_stored = F.col("_loaded").isNotNull(), F.col("_stored").isNotNull()
    changed = is_loaded & is_stored & reduce(
        Column.__or__, [differs(F.col(f"_loaded.{c}"), F.col(f"_stored.{c}")) for c in amounts])
    counts = j.groupBy(F.col("_date").alias("as_of_date")).agg(
        F.count_if(is_stored).alias("stored"), F.count_if(~is_stored).alias("missing"),
        F.count_if(~is_loaded).alias("extra"), F.count_if(changed).alias("changed"))
    return loaded.groupBy(F.col("_date").alias("as_of_date")).agg(F.count("*").alias("loaded")).join(
        counts, "as_of_date").select("as_of_date", "loaded", "stored", "missing", "extra", "changed")
