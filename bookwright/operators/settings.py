"""Configuration lookups against the ``system_lookups`` table.

A lookup matches when process and lookup name equal the request ignoring case
and trailing spaces (leading spaces count); the ``active`` flag is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.functions.casts import lenient_int, name_key

PROCESS = "PortfolioRecon"
ACCOUNTS_RETENTION = "AccountsImportRetentionDays"
HOLDINGS_RETENTION = "HoldingsImportRetentionDays"
CALENDAR_RETENTION = "CalendarImportRetentionDays"
RETENTION_LOOKUPS = (ACCOUNTS_RETENTION, HOLDINGS_RETENTION, CALENDAR_RETENTION)


def config_lookup(requests: DataFrame, settings: DataFrame, process_col: str = "process_name",
                  name_col: str = "lookup_name") -> DataFrame:
    """Attach ``lookup_value`` to each request row (NULL when nothing matches).

    Several matching settings resolve to one of them (the greatest value), so
    each request keeps exactly one row.
    """
    values = (
        settings.select(
            name_key("process_name").alias("_p"),
            name_key("lookup_name").alias("_n"),
            "lookup_value",
        )
        .groupBy("_p", "_n")
        .agg(F.max("lookup_value").alias("lookup_value"))
    )
    keyed = requests.withColumns({"_p": name_key(process_col), "_n": name_key(name_col)})
    return keyed.join(values, ["_p", "_n"], "left").drop("_p", "_n")


def retention_settings(spark: SparkSession, settings: DataFrame, process: str = PROCESS,
                       names=RETENTION_LOOKUPS) -> DataFrame:
    """Retention days of the staging loads: lookup_name, lookup_value, retention_days."""
    requests = spark.createDataFrame([(process, n) for n in names], "process_name string, lookup_name string")
    return config_lookup(requests, settings).select(
        "lookup_name",
        "lookup_value",
        lenient_int("lookup_value").alias("retention_days"),
    )


def _setting(settings: DataFrame, process: str, name: str) -> DataFrame:
    return settings.filter((name_key("process_name") == process.rstrip().lower())
                           & (name_key("lookup_name") == name.rstrip().lower())).agg(
        F.max("lookup_value").alias("lookup_value"))


def setting_value(settings: DataFrame, process: str, name: str) -> Column:
    """One setting as a scalar column (a scalar subquery, evaluated once)."""
    return _setting(settings, process, name).scalar()


def retention_days(settings: DataFrame, name: str, process: str = PROCESS) -> Column:
    """Retention period in days as one scalar column; NULL keeps every staging row."""
    return _setting(settings, process, name).select(lenient_int("lookup_value")).scalar()
