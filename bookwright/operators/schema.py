"""Table conventions as operations on a table's data.

Columns are added only when absent and existing values are never
overwritten; defaults fill columns a later insert omits; declared rules
(not-null, unique, primary key, foreign key) are reported as violation counts
rather than enforced on write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.functions.casts import is_blank, lenient_cast
from bookwright.functions.values import ts_literal

HISTORICAL_USER = "historical"
AUDIT_NAMES = ["created_at", "created_by", "modified_at", "modified_by", "active"]


def audit_defaults(now, user: str = HISTORICAL_USER) -> dict[str, Column]:
    stamp = ts_literal(now)
    return {"created_at": stamp, "created_by": F.lit(user), "modified_at": stamp,
            "modified_by": F.lit(user), "active": F.lit(True)}


def add_or_alter_column(df: DataFrame, name: str, type_or_expr: str | Column, computed: bool = False,
                        update: bool = False) -> DataFrame:
    """Add ``name`` only if absent; with ``update`` change the type of a plain column.

    A computed column (``computed=True``, an expression) is added once and never
    recomputed or altered.
    """
    if name not in df.columns:
        if computed or isinstance(type_or_expr, Column):
            expr = type_or_expr if isinstance(type_or_expr, Column) else F.expr(type_or_expr)
            return df.withColumn(name, expr)
        return df.withColumn(name, F.lit(None).cast(type_or_expr))
    if update and not computed and isinstance(type_or_expr, str):
        return df.withColumn(name, F.col(name).cast(type_or_expr))
    return df


def _converted(name: str, data_type: str) -> Column:
    return F.col(name).cast("string") if data_type == "string" else lenient_cast(F.col(name).cast("string"), data_type)


def blocking_rows(df: DataFrame, name: str, data_type: str, nullable: bool) -> DataFrame:
    """One row: how many stored rows forbid a column's new type and nullability; NULL if there is no such column.

    A value that fails the lenient cast forbids it, and so does a NULL where none
    is allowed.  Blank text counts as NULL in a column that becomes a date.
    """
    if name not in df.columns:
        return df.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("blocking_rows"))
    text = F.col(name).cast("string")
    given = ~is_blank(text) if data_type == "date" else text.isNotNull()
    lost = _converted(name, data_type).isNull()
    return df.agg(F.count_if(lost & given if nullable else lost).alias("blocking_rows"))


def judged_changes(tables: dict[str, DataFrame], changes) -> DataFrame:
    """Per requested change (table, column, type, NULLs allowed): the rows that forbid it, and whether it can be applied."""
    return union_rules([
        blocking_rows(tables[table], column, data_type, nullable).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit(data_type).alias("data_type"),
            F.lit(nullable).alias("nullable"), "blocking_rows",
            F.coalesce(F.col("blocking_rows") == 0, F.lit(False)).alias("applied"))
        for table, column, data_type, nullable in changes])


def alter_column(df: DataFrame, name: str, data_type: str, nullable: bool = True) -> DataFrame:
    """``df`` with another type and nullability of a column; for columns that no row blocks.

    A column without NULLs is also written as one that cannot hold any.
    """
    value = _converted(name, data_type)
    if not nullable:
        # No row is NULL here; the second value only tells Spark so.
        value = F.coalesce(value, F.lit("1970-01-01" if data_type.startswith(("date", "timestamp")) else "0").cast(data_type))
    return df.withColumn(name, value)


def audit_columns(df: DataFrame, now, user: str = HISTORICAL_USER) -> DataFrame:
    """Add whichever of the five audit columns are absent, backfilled as active and ``historical``.

    Present columns keep their values, so rerunning never overwrites real audit data.
    """
    missing = {k: v for k, v in audit_defaults(now, user).items() if k not in df.columns}
    return df.withColumns(missing) if missing else df


#: Column metadata: the SQL expression that fills the column where an insert omits it.
DEFAULT = "default"


def with_defaults(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """``df`` with defaults, given as SQL, declared on its columns; names it lacks are skipped.

    Written tables keep the declaration, so every later insert finds it.
    """
    return df.select(*[
        F.col(f.name).alias(f.name, metadata={**f.metadata, DEFAULT: defaults[f.name]}) if f.name in defaults
        else F.col(f.name) for f in df.schema.fields])


def declared_defaults(df: DataFrame) -> dict[str, Column]:
    """The defaults declared on the columns of ``df``."""
    return {f.name: F.expr(f.metadata[DEFAULT]) for f in df.schema.fields if DEFAULT in f.metadata}


def declared_like(df: DataFrame, table: DataFrame) -> DataFrame:
    """``df`` with what the columns of ``table`` declare; an expression over a column loses its declaration."""
    declared = {f.name: f.metadata for f in table.schema.fields}
    return df.select(*[F.col(c).alias(c, metadata=declared[c]) if declared.get(c) else F.col(c) for c in df.columns])


def column_defaults(target: DataFrame, rows: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Rows to insert into ``target``, omitted columns filled by their default.

    Defaults for columns the target lacks are skipped; explicit NULLs stay NULL.
    """
    fill = {c: v for c, v in defaults.items() if c in target.columns and c not in rows.columns}
    out = rows.withColumns(fill) if fill else rows
    for f in target.schema.fields:
        if f.name not in out.columns:
            out = out.withColumn(f.name, F.lit(None).cast(f.dataType))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in target.schema.fields])


def _rule(name: str, violations: DataFrame) -> DataFrame:
    return violations.agg(F.count("*").alias("violations")).select(F.lit(name).alias("rule"), "violations")


def not_null_violations(name: str, df: DataFrame, column: str) -> DataFrame:
    return _rule(name, df.filter(F.col(column).isNull()))


def key_violations(name: str, df: DataFrame, key: list[Column]) -> DataFrame:
    """Rows whose key occurs on more than one row (counted per group, combined map-side)."""
    groups = df.groupBy(*key).agg(F.count("*").alias("_n")).filter(F.col("_n") > 1)
    return groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(name).alias("rule"), "violations")


def reference_violations(name: str, df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows whose ``column`` is NULL or missing from ``parent``."""
    keys = parent.select(F.col(parent_column).alias("_pk")).distinct()
    missing = df.join(keys, F.col(column) == F.col("_pk"), "left_anti")
    return _rule(name, missing)


def check_violations(name: str, df: DataFrame, condition: Column) -> DataFrame:
    """Rows where a declared check condition is false (NULL counts as satisfied, as in SQL)."""
    return _rule(name, df.filter(~F.coalesce(condition, F.lit(True))))


def expectation_report(df: DataFrame, actual: str, expected: str, by: list[str] | None = None) -> DataFrame:
    """Null-safe comparison of two columns per row; totals, passed, failed and pass rate.

    With ``by`` the report has one row per group, else one row.
    """
    ok = F.col(actual).eqNullSafe(F.col(expected))
    grouped = df.groupBy(*(by or []))
    return grouped.agg(F.count("*").alias("total"), F.count_if(ok).alias("passed")).select(
        *(by or []), "total", "passed", (F.col("total") - F.col("passed")).alias("failed"),
        F.try_divide(F.col("passed").cast("double"), F.col("total").cast("double")).alias("pass_rate"))


def union_rules(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
