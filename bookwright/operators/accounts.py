"""Accounts: typing of export rows and synchronisation of the account master.

Each accounts export file is one batch, applied in arrival order.  A batch's
valid rows (entity id a lenient int; the highest element position per entity)
upsert the master: an existing entity takes the 19 typed attributes and keeps
its active flag, a new one is inserted active, and every master row absent
from the batch is deactivated (even if already inactive).  A batch without
valid rows changes nothing.

Applying batches one after another has a closed form, so all of them are
processed in one pass with no driver loop: an entity's attributes come from
the last batch that carries it, and it ends inactive when any batch after its
entry lacks it.  Per-batch merge actions are generated per entity from its
entry batch onward, which is exactly the set of rows each batch touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookwright.functions.casts import (
    lenient_boolean, lenient_date, lenient_decimal, lenient_long, placeholder_to_null,
)
from bookwright.functions.values import ts_literal

ATTRIBUTES = [
    "account_name", "account_number", "relationship", "inception_date", "registration",
    "account_value", "senior_advisor", "senior_manager_1", "senior_manager_2", "market_leader",
    "pcs", "financial_service", "erisa_pooled_plan", "discretionary", "risk_profile",
    "risk_profile_date", "total_net_worth", "liquid_net_worth", "o_account",
]
MASTER_COLUMNS = ["entity_id", *ATTRIBUTES, "created_at", "created_by", "modified_at", "modified_by", "active"]
PLACEHOLDER_COLUMNS = ["senior_advisor", "senior_manager_1", "senior_manager_2", "market_leader", "pcs"]
MONEY = "decimal(19,4)"


def typed_accounts(rows: DataFrame) -> DataFrame:
    """Accounts staging text typed by the lenient casts; staff placeholders ``-`` become NULL."""
    money = {c: lenient_decimal(c, 19, 4).alias(c) for c in ("account_value", "total_net_worth", "liquid_net_worth")}
    out = {
        "entity_id": lenient_long("entity_id").alias("entity_id"),
        "inception_date": lenient_date("inception_date").alias("inception_date"),
        "risk_profile_date": lenient_date("risk_profile_date").alias("risk_profile_date"),
        **money,
        **{c: lenient_boolean(c).alias(c) for c in ("erisa_pooled_plan", "discretionary", "o_account")},
        **{c: placeholder_to_null(c).alias(c) for c in PLACEHOLDER_COLUMNS},
    }
    keep = [c for c in rows.columns if c not in out and c not in ATTRIBUTES and c != "entity_id"]
    return rows.select(*keep, out["entity_id"], *[out.get(c, F.col(c)) for c in ATTRIBUTES])


def staging_statuses(rows: DataFrame, *names: str) -> DataFrame:
    """Per staging row: ``E`` bad entity id, ``D`` a later element of the file has the same id, else ``C``.

    Rows are named by the columns ``names``, by default their file and position.
    """
    keyed = rows.select("export_file", "element_pos", *[n for n in names if n not in ("export_file", "element_pos")],
                        lenient_long("entity_id").alias("_e"))
    latest = keyed.filter(F.col("_e").isNotNull()).groupBy("export_file", "_e").agg(
        F.max("element_pos").alias("_last"))
    j = keyed.join(latest, ["export_file", "_e"], "left")
    status = (F.when(F.col("_e").isNull(), F.lit("E"))
              .when(F.col("element_pos") < F.col("_last"), F.lit("D")).otherwise(F.lit("C")))
    return j.select(*(names or ("export_file", "element_pos")), status.alias("row_status"))


def batch_survivors(rows: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Typed survivors of every batch with the batch ordinal ``_k`` (1 = first valid batch)."""
    typed = typed_accounts(rows).filter(F.col("entity_id").isNotNull())
    # The highest element position per file and entity wins; one aggregation, combined map-side.
    surv = typed.groupBy("export_file", "entity_id").agg(
        F.max(F.struct("element_pos", *ATTRIBUTES)).alias("_r")).select("export_file", "entity_id", "_r.*")
    # Batches are files: a small table, ordered once by arrival.
    batches = surv.select("export_file").distinct().join(arrivals, "export_file", "left")
    order = Window.orderBy(F.col("exported_at").asc_nulls_last(), F.col("export_file"))
    batches = batches.withColumn("_k", F.row_number().over(order))
    return surv.join(batches.select("export_file", "_k"), "export_file")


def synchronise(master: DataFrame, survivors: DataFrame, now, user: str, reactivate: bool = False) -> DataFrame:
    """The account master after every batch, in one pass (see module notes).

    By default a returning inactive account is updated but stays inactive; with
    ``reactivate`` an account carried by every batch since its last absence ends
    active again.
    """
    n = survivors.agg(F.max("_k")).scalar()
    per_entity = survivors.groupBy("entity_id").agg(
        F.min("_k").alias("_first"), F.max("_k").alias("_last"), F.count("*").alias("_hits"))
    last_rows = survivors.join(per_entity.withColumnRenamed("_last", "_k"), ["entity_id", "_k"]) \
        .select("entity_id", "_first", F.col("_k").alias("_last"), "_hits",
                *[F.col(c).alias(f"_n_{c}") for c in ATTRIBUTES])
    old = master.select(*MASTER_COLUMNS, F.lit(True).alias("_in_master"))
    j = old.join(last_rows, "entity_id", "full_outer")
    in_master = F.coalesce("_in_master", F.lit(False))
    seen = F.col("_last").isNotNull()
    stamp = ts_literal(now)
    # Batches after entry that carried the entity, against all batches after entry.
    carried_all = F.when(in_master, F.coalesce(F.col("_hits"), F.lit(0)) == F.coalesce(n, F.lit(0))) \
        .otherwise(F.col("_hits") - 1 == n - F.col("_first"))
    start_active = F.lit(True) if reactivate else F.when(in_master, F.col("active")).otherwise(F.lit(True))
    if reactivate:
        # Active exactly when the last batch carried the entity.
        carried_all = F.coalesce(F.col("_last") == n, F.lit(False))
    active = start_active & carried_all
    touched = n.isNotNull()
    cols = [F.col("entity_id")]
    for c in ATTRIBUTES:
        cols.append(F.when(seen, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c))
    cols += [
        F.when(in_master, F.col("created_at")).otherwise(stamp).alias("created_at"),
        F.when(in_master, F.col("created_by")).otherwise(F.lit(user)).alias("created_by"),
        F.when(touched, stamp).otherwise(F.col("modified_at")).alias("modified_at"),
        F.when(touched, F.lit(user)).otherwise(F.col("modified_by")).alias("modified_by"),
        F.when(touched, active).otherwise(F.col("active")).alias("active"),
    ]
    return j.select(*cols)


def merge_actions(master: DataFrame, survivors: DataFrame) -> DataFrame:
    """Per batch with survivors, each master row it updates or deactivates and each row it inserts."""
    n = survivors.agg(F.max("_k")).scalar()
    first = survivors.groupBy("entity_id").agg(F.min("_k").alias("_first"))
    entry = master.select("entity_id", F.lit(0).alias("_entry")).join(first, "entity_id", "full_outer") \
        .select("entity_id", F.coalesce("_entry", "_first").alias("_entry"))
    spans = entry.select("entity_id", "_entry",
                         F.explode(F.sequence(F.greatest(F.col("_entry"), F.lit(1)), n)).alias("_k"))
    files = survivors.select("_k", "export_file").distinct()
    hits = survivors.select("entity_id", "_k", F.lit(True).alias("_hit"))
    j = spans.join(hits, ["entity_id", "_k"], "left").join(files, "_k")
    action = (F.when(F.col("_entry") == F.col("_k"), F.lit("insert"))
              .when(F.col("_hit"), F.lit("update")).otherwise(F.lit("deactivate")))
    return j.select("export_file", "entity_id", action.alias("merge_action"))


def merge_action_counts(master: DataFrame, survivors: DataFrame) -> DataFrame:
    """Rows each batch updated, inserted and deactivated.

    A batch touches every row that the master has by then, so what it neither
    inserted nor updated it deactivated; those rows need not be built.
    """
    stored = master.where("entity_id is not null").groupBy("entity_id").agg(F.count("*").alias("_stored"))
    first = survivors.groupBy("entity_id").agg(F.min("_k").alias("_first"))
    hits = survivors.select("export_file", "_k", "entity_id").join(first, "entity_id").join(stored, "entity_id", "left")
    new = F.col("_stored").isNull() & (F.col("_k") == F.col("_first"))
    batches = hits.groupBy("_k", "export_file").agg(
        F.count_if(new).alias("insert"),
        F.sum(F.when(new, 0).otherwise(F.coalesce("_stored", F.lit(1)))).alias("update"))
    # Batches are files: a small table, ordered once.
    so_far = F.sum("insert").over(Window.orderBy("_k").rowsBetween(Window.unboundedPreceding, -1))
    before = master.agg(F.count("*")).scalar() + F.coalesce(so_far, F.lit(0))
    return (batches.withColumn("deactivate", before - F.col("update"))
            .unpivot("export_file", ["insert", "update", "deactivate"], "merge_action", "rows").where("rows > 0"))


def attribute_changes(master: DataFrame, survivors: DataFrame) -> DataFrame:
    """Each attribute value that a batch changes in the master: file, entity, attribute, old and new text.

    An entity's state before a batch is what the last batch carrying it left.  An insert
    sets ``active``; the first batch after its entry that lacks an active entity ends it,
    and nothing makes it active again.
    """
    n = survivors.agg(F.max("_k")).scalar()
    values = F.array(*[F.col(c).cast("string") for c in ATTRIBUTES]).alias("_now")
    states = master.select("entity_id", F.lit(0).alias("_k"), "active", values).unionByName(
        survivors.select("entity_id", "_k", F.lit(True).alias("active"), values))
    by_batch = Window.partitionBy("entity_id").orderBy("_k")
    states = states.select(
        "entity_id", "_k", "_now", F.lag("_now").over(by_batch).alias("_before"),
        F.first("active").over(by_batch).alias("_was_active"),
        # The same for all batches in a row from the entry on.
        (F.col("_k") - F.row_number().over(by_batch)).alias("_run"), F.lead("_k").over(by_batch).alias("_next"))
    states = states.withColumn("_first_run", F.first("_run").over(by_batch))

    def change(k: Column, attribute: Column, old: Column, new: Column) -> Column:
        return F.struct(k.alias("_k"), attribute.alias("attribute"), old.alias("old_value"), new.alias("new_value"))

    k, none, active = F.col("_k"), F.lit(None).cast("string"), F.lit("active")
    pairs = F.zip_with("_before", "_now", lambda old, new: F.struct(old.alias("old"), new.alias("new")))
    updates = F.filter(
        F.zip_with(F.array(*map(F.lit, ATTRIBUTES)), pairs, lambda c, v: change(k, c, v["old"], v["new"])),
        lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    own = F.when(k == 0, F.array()).when(F.col("_before").isNull(), F.array(change(k, active, none, F.lit("true")))) \
        .otherwise(updates)
    ends = (F.col("_was_active") & (F.col("_run") == F.col("_first_run")) & (k < n)
            & (F.col("_next").isNull() | (F.col("_next") > k + 1)))
    end = F.when(ends, F.array(change(k + 1, active, F.lit("true"), F.lit("false")))).otherwise(F.array())
    files = survivors.select("_k", "export_file").distinct()
    return states.select("entity_id", F.inline(F.concat(own, end))).join(files, "_k").select(
        "export_file", "entity_id", "attribute", "old_value", "new_value")
