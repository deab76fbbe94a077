"""Schema jobs: audit columns, computed columns and the constraint report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.functions.casts import account_key
from bookwright.operators import schema as sc
from bookwright.plans.clock import NOW
from bookwright.plans.runs import run_column_changes
from bookwright.session import new_store
from bookwright.sources.tables import Tables


def add_audit_columns(spark: SparkSession, base_dir: str, now=NOW) -> DataFrame:
    """``job_statuses`` with the five audit columns added and backfilled."""
    return sc.audit_columns(Tables(spark, base_dir).job_statuses, now)


def add_audit_columns_lookups(spark: SparkSession, base_dir: str, now=NOW) -> DataFrame:
    """``system_lookups`` with its missing audit columns added; ``active`` is kept."""
    return sc.audit_columns(Tables(spark, base_dir).system_lookups, now)


def schema_add_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position history with ``market_value`` (quantity times price, 6 decimals) added if absent."""
    p = Tables(spark, base_dir).position_history
    value = F.round(F.col("quantity") * F.col("price"), 6).cast("decimal(38,6)")
    return sc.add_or_alter_column(p, "market_value", value, computed=True)


#: Requested column changes: table, column, new type, and whether NULLs are allowed.
COLUMN_CHANGES = [
    ("job_queue", "details", "string", False),
    ("job_queue", "status_id", "bigint", False),
    ("job_queue", "priority", "int", False),
    ("session_staging", "calendar_id", "int", False),
    ("session_staging", "as_of_date", "date", False),
    ("account_master", "account_number", "string", False),
    ("account_master", "created_by", "string", True),
    ("holding_staging", "purchase_date", "date", True),
]


def schema_alter_columns(spark: SparkSession, base_dir: str, changes=COLUMN_CHANGES) -> DataFrame:
    """Change the requested columns where no stored row forbids it; per request, those rows and the outcome.

    The changed tables are written below the shared checkpoint folder.
    """
    return run_column_changes(spark, base_dir, new_store(spark, "column-changes"), "change", changes)


def constraint_violations_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows breaking each declared not-null, key and reference rule of the back-office tables."""
    t = Tables(spark, base_dir)
    q, d, s, codes, days = t.job_queue, t.job_definitions, t.job_statuses, t.calendar_codes, t.calendar_days
    m, p, st = t.account_master, t.position_history, t.session_staging
    m_numbered = m.filter(F.col("account_number").isNotNull())
    return sc.union_rules([
        sc.reference_violations("job_queue.fk_definition", q, "definition_id", d, "id"),
        sc.reference_violations("job_queue.fk_status", q, "status_id", s, "id"),
        sc.reference_violations("job_definitions.fk_calendar", d, "calendar_id", days, "calendar_id"),
        sc.reference_violations("session_staging.fk_calendar", st, "calendar_id", codes, "id"),
        sc.not_null_violations("account_master.nn_account_number", m, "account_number"),
        sc.key_violations("account_master.uq_account_number", m_numbered, [account_key("account_number")]),
        sc.key_violations("position_history.pk", p, ["as_of_date", "account_number", "entity_id"]),
        sc.key_violations("calendar_days.pk", days, ["calendar_id", "as_of_date"]),
    ])
