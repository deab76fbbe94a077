"""Typed readers for the back-office Parquet tables.

Each table is read with its declared schema, never inferred, so a job always
sees the same column types whatever the files hold.  A folder holds one
``<name>.parquet`` per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AUDIT = (
    "created_at timestamp_ntz, created_by string, "
    "modified_at timestamp_ntz, modified_by string, active boolean"
)

SCHEMAS: dict[str, str] = {
    "calendar_codes": f"id int, code string, {AUDIT}",
    "calendar_days": (
        "calendar_id int, as_of_date date, next_business_day date, "
        "market_open timestamp_ntz, market_close timestamp_ntz, trade_day boolean, "
        "week_end boolean, month_end boolean, quarter_end boolean, year_end boolean, "
        "day_offset int, week_offset int, month_offset int, quarter_offset int, "
        f"year_offset int, inserted_at timestamp_ntz, {AUDIT}"
    ),
    "session_staging": (
        "row_id bigint, calendar_id int, as_of_date string, market_open string, "
        f"market_close string, row_status string, {AUDIT}"
    ),
    "system_lookups": "process_name string, lookup_name string, lookup_value string, active boolean",
    "job_definitions": (
        "id int, job_name string, calendar_id int, start_seconds int, relative_start int, "
        "relative_end int, query_template string, import_step string, load_step string, "
        f"load_parameter string, {AUDIT}"
    ),
    "job_statuses": "id int, status_name string, is_open boolean",
    "job_queue": f"id bigint, definition_id int, as_of_date date, status_id int, details string, {AUDIT}",
    "status_requests": "request_seq bigint, job_id bigint, details string, status_id int, status_name string",
    "export_elements": (
        "export_file string, export_kind string, exported_at timestamp_ntz, "
        "element_pos int, payload string"
    ),
    "account_master": (
        "entity_id bigint, account_name string, account_number string, relationship string, "
        "inception_date date, registration string, account_value decimal(19,4), "
        "senior_advisor string, senior_manager_1 string, senior_manager_2 string, "
        "market_leader string, pcs string, financial_service string, erisa_pooled_plan boolean, "
        "discretionary boolean, risk_profile string, risk_profile_date date, "
        "total_net_worth decimal(19,4), liquid_net_worth decimal(19,4), o_account boolean, "
        f"{AUDIT}"
    ),
    "holding_staging": (
        "row_id bigint, entity_id string, as_of_date string, account_number string, "
        "security_name string, cusip string, symbol string, asset_class string, strategy string, "
        "quantity string, price string, notional string, purchase_date string, import_file string, "
        f"row_status string, {AUDIT}"
    ),
    "position_history": (
        "as_of_date date, account_number string, entity_id bigint, security_name string, "
        "cusip string, symbol string, asset_class string, strategy string, "
        "quantity decimal(38,20), price decimal(38,20), notional decimal(38,20), "
        f"purchase_date date, {AUDIT}"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one back-office table from ``base_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).job_queue``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
