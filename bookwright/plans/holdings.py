"""Holdings jobs: scrub staging, pick the load date and replace it in the position history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.functions.casts import (
    account_key, is_blank, lenient_date, lenient_decimal, lenient_long,
)
from bookwright.functions.values import date_literal
from bookwright.operators import holdings as h
from bookwright.operators import staging as stg
from bookwright.operators.settings import HOLDINGS_RETENTION, retention_days
from bookwright.operators import settings as cfg
from bookwright.plans.clock import LOADER, NOW
from bookwright.sources import exports as ex
from bookwright.sources.tables import Tables


def scrubbed_staging(spark: SparkSession, base_dir: str, now=NOW, user=LOADER) -> DataFrame:
    t = Tables(spark, base_dir)
    return h.scrub(t.holding_staging, t.system_lookups, now, user)


def holdings_daily_load(spark: SparkSession, base_dir: str, now=NOW, user=LOADER,
                        load_date=None) -> DataFrame:
    """The whole position history after one daily load.

    Scrubs pending staging rows, takes the latest pending date (or
    ``load_date``) and replaces every stored row of that date by its typed
    survivors.  With no valid pending date nothing changes.
    """
    t = Tables(spark, base_dir)
    s = h.surviving_rows(t.holding_staging, t.system_lookups, now)
    d = date_literal(load_date) if load_date is not None else h.latest_pending_date(s)
    return h.replace_date_partition(t.position_history, h.new_positions(s, d, now, user), d)


def holdings_staging_statuses(spark: SparkSession, base_dir: str, now=NOW, user=LOADER,
                              load_date=None) -> DataFrame:
    """Status of every unpurged holdings staging row after the daily load."""
    s = scrubbed_staging(spark, base_dir, now, user)
    d = date_literal(load_date) if load_date is not None else h.latest_pending_date(s)
    return h.status_rows(h.complete(s, d, now, user))


def holdings_replace_given_date(spark: SparkSession, base_dir: str, load_date="2026-06-29",
                                now=NOW, user=LOADER) -> DataFrame:
    """Reload one named date from staging; it is left empty when nothing valid is pending for it."""
    return holdings_daily_load(spark, base_dir, now, user, load_date=load_date)


def holdings_catch_up_load(spark: SparkSession, base_dir: str, now=NOW, user=LOADER) -> DataFrame:
    """Position history after repeating the daily load until no valid pending date is left.

    Survivor keys include the date, so each round's survivors are fixed by the
    first scrub: the repeated loads equal one replacement of every survivor
    date by that date's survivors, computed here in a single pass.
    """
    t = Tables(spark, base_dir)
    s = h.surviving_rows(t.holding_staging, t.system_lookups, now)
    # Every survivor is its date's row: the date filter compares each row with its own date.
    rows = h.new_positions(s, F.col("_date"), now, user)
    return h.replace_dates(t.position_history, rows)


def holdings_bad_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending active staging rows with an invalid key and the first failing check."""
    return h.bad_keys(Tables(spark, base_dir).holding_staging)


def holdings_dedup_survivors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid pending staging rows and whether each is the latest arrival of its key."""
    return h.dedup_survivors(Tables(spark, base_dir).holding_staging)


def latest_pending_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The date the next load replaces, with survivor counts of that and earlier dates."""
    d = h.dedup_survivors(Tables(spark, base_dir).holding_staging)
    sv = d.filter("survivor").select(F.col("as_of_date").alias("_date"), F.lit(True).alias("_survivor"))
    return h.pending_date_summary(sv)


def typed_holdings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every holdings staging row typed by the lenient casts."""
    return h.typed_holdings(Tables(spark, base_dir).holding_staging)


def staging_retention_purge(spark: SparkSession, base_dir: str, now=NOW) -> DataFrame:
    """Holdings staging rows kept by the retention period (all rows when it is unset)."""
    t = Tables(spark, base_dir)
    return stg.retention_purge(t.holding_staging, retention_days(t.system_lookups, HOLDINGS_RETENTION), now)


def staging_flag_stale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of both staging tables that an interrupted run left in progress, now parked."""
    t = Tables(spark, base_dir)
    return stg.stale_rows(t.holding_staging, "holding_staging").unionByName(
        stg.stale_rows(t.session_staging, "session_staging"))


def staging_flag_inactive(spark: SparkSession, base_dir: str, now=NOW, user=LOADER) -> DataFrame:
    """Pending deactivated rows of both staging tables, flagged as errors."""
    t = Tables(spark, base_dir)
    return stg.inactive_rows(t.holding_staging, "holding_staging", now, user).unionByName(
        stg.inactive_rows(t.session_staging, "session_staging", now, user))


def holdings_key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed position keys reached by more than one distinct raw key text."""
    s = Tables(spark, base_dir).holding_staging
    keyed = s.select(
        lenient_date("as_of_date").alias("as_of_date"),
        account_key("account_number").alias("account_key"),
        lenient_long("entity_id").alias("entity_id"),
        F.struct(F.col("as_of_date").alias("d"), F.col("account_number").alias("a"),
                 F.col("entity_id").alias("e")).alias("_raw"),
    ).filter(F.col("as_of_date").isNotNull() & F.col("entity_id").isNotNull()
             & F.col("account_key").isNotNull())
    # Count distinct raw triples per key in two aggregations, each combined map-side.
    per_raw = keyed.groupBy("as_of_date", "account_key", "entity_id", "_raw").agg(F.count("*").alias("n"))
    return (
        per_raw.groupBy("as_of_date", "account_key", "entity_id")
        .agg(F.count("*").alias("raw_variants"), F.sum("n").alias("rows"))
        .filter(F.col("raw_variants") > 1)
    )


CAST_TARGETS = [
    ("entity_id", lenient_long),
    ("as_of_date", lenient_date),
    ("purchase_date", lenient_date),
    ("quantity", lenient_decimal),
    ("price", lenient_decimal),
    ("notional", lenient_decimal),
]


def lenient_cast_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per staging column: non-empty values and how many fail their lenient cast."""
    s = Tables(spark, base_dir).holding_staging
    aggs = []
    for name, cast in CAST_TARGETS:
        filled = ~is_blank(name)
        aggs.append(F.count_if(filled).alias(f"{name}__n"))
        aggs.append(F.count_if(filled & cast(name).isNull()).alias(f"{name}__f"))
    wide = s.agg(*aggs)
    rows = [
        F.struct(F.lit(name).alias("column_name"), F.col(f"{name}__n").alias("non_empty"),
                 F.col(f"{name}__f").alias("failed"))
        for name, _ in CAST_TARGETS
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def restatement_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions the pending load adds, removes or changes against the stored load date."""
    t = Tables(spark, base_dir)
    st = t.holding_staging
    cand = st.filter(h.candidate())
    marked = stg.mark_survivors(cand, h.position_key(), F.lit(True)).filter("_survivor")
    marked = marked.withColumn("_date", lenient_date("as_of_date"))
    d = marked.agg(F.max("_date")).scalar()
    new = h.typed_holdings(marked.filter(F.col("_date") == d)).select(
        "as_of_date", "account_number", "entity_id", "quantity", "price", "notional",
        account_key("account_number").alias("_k"))
    old = t.position_history.filter(F.col("as_of_date") == d).select(
        "as_of_date", "account_number", "entity_id", "quantity", "price", "notional",
        account_key("account_number").alias("_k"))
    n, o = new.alias("n"), old.alias("o")
    j = n.join(o, (F.col("n._k") == F.col("o._k")) & (F.col("n.entity_id") == F.col("o.entity_id")), "full_outer")
    same = (F.col("n.quantity").eqNullSafe(F.col("o.quantity"))
            & F.col("n.price").eqNullSafe(F.col("o.price"))
            & F.col("n.notional").eqNullSafe(F.col("o.notional")))
    change = (F.when(F.col("o._k").isNull(), F.lit("added"))
              .when(F.col("n._k").isNull(), F.lit("removed"))
              .when(~same, F.lit("changed")))
    return j.select(
        F.coalesce("n.as_of_date", "o.as_of_date").alias("as_of_date"),
        F.coalesce("n.account_number", "o.account_number").alias("account_number"),
        F.coalesce("n.entity_id", "o.entity_id").alias("entity_id"),
        change.alias("change_type"),
        F.col("o.quantity").alias("old_quantity"),
        F.col("n.quantity").alias("new_quantity"),
    ).filter(F.col("change_type").isNotNull())


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def holdings_import_and_load(spark: SparkSession, base_dir: str, now=NOW, user=LOADER) -> DataFrame:
    """Import the holdings export files into staging, then run the daily load on the combined staging.

    The parsed files feed the scrub, the load-date choice and the new positions, so
    they are written once (the Python parse is the costliest step).
    """
    t = Tables(spark, base_dir)
    staging = ex.with_imported_holdings(t.holding_staging, t.export_elements, user)
    return h.daily_load(staging, t.position_history, t.system_lookups, now, user)["positions"]


def holdings_load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per loaded date: staging rows marked as loaded that the position history lacks, holds differently or has besides."""
    t = Tables(spark, base_dir)
    return h.load_audit(t.holding_staging, t.position_history)


def retention_settings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retention days of the three staging loads, resolved the way every load reads them."""
    return cfg.retention_settings(spark, Tables(spark, base_dir).system_lookups)
