"""Accounts jobs: import export files, type them and synchronise the account master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.operators import accounts as acc
from bookwright.plans.clock import LOADER, NOW
from bookwright.plans.runs import run_day_end, run_export_staging
from bookwright.session import new_store
from bookwright.sources import exports as ex
from bookwright.sources.tables import Tables


def accounts_export_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text staging rows of the accounts export files, one per account element."""
    return ex.accounts_staging_rows(Tables(spark, base_dir).export_elements)


def typed_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flattened accounts rows typed by the lenient casts."""
    return acc.typed_accounts(accounts_export_import(spark, base_dir))


def accounts_staging_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final status of every accounts staging row: error, duplicate or complete."""
    return acc.staging_statuses(accounts_export_import(spark, base_dir))


def _survivors(t: Tables) -> DataFrame:
    rows = ex.accounts_staging_rows(t.export_elements)
    return acc.batch_survivors(rows, ex.file_arrival(t.export_elements, "accounts"))


def accounts_daily_load(spark: SparkSession, base_dir: str, now=NOW, user=LOADER) -> DataFrame:
    """The account master after applying every accounts batch in arrival order."""
    t = Tables(spark, base_dir)
    return acc.synchronise(t.account_master, _survivors(t), now, user)


def accounts_merge_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch, the master rows it updates, inserts or deactivates."""
    t = Tables(spark, base_dir)
    return acc.merge_actions(t.account_master, _survivors(t))


def merge_action_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch and action, the number of master rows touched."""
    t = Tables(spark, base_dir)
    return acc.merge_action_counts(t.account_master, _survivors(t))


def holdings_export_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text staging rows of the holdings export files, one per nested security."""
    return ex.holdings_staging_rows(Tables(spark, base_dir).export_elements)


def export_staging_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Import every landed export file into staging; per file, the rows appended or its rejection.

    The parsed files and staging rows are written below the shared checkpoint folder.
    """
    return run_export_staging(spark, base_dir, new_store(spark, "export-staging"), "import")


def day_end_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the landed account and holdings exports, then reconcile each account's reported value with its positions."""
    return run_day_end(spark, base_dir, new_store(spark, "day-end"), "day")


def account_master_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every attribute value of the account master that each accounts batch changes."""
    t = Tables(spark, base_dir)
    return acc.attribute_changes(t.account_master, _survivors(t))


def export_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed file: rows, elements, repeats, parse status and nested securities."""
    return ex.file_inventory(Tables(spark, base_dir).export_elements)


def accounts_batch_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts export files in the order the load applies them, with their valid entity counts.

    Files without a valid row are listed with ``valid_entities`` 0 and no order: the load skips them.
    """
    t = Tables(spark, base_dir)
    rows = ex.accounts_staging_rows(t.export_elements)
    survivors = acc.batch_survivors(rows, ex.file_arrival(t.export_elements, "accounts"))
    per_batch = survivors.groupBy("export_file").agg(F.first("_k").alias("batch_order"),
                                                     F.count("*").alias("valid_entities"))
    files = ex.file_arrival(t.export_elements, "accounts")
    return files.join(per_batch, "export_file", "left").select(
        "export_file", "exported_at", F.col("batch_order").cast("int").alias("batch_order"),
        F.coalesce("valid_entities", F.lit(0)).cast("bigint").alias("valid_entities"))
