"""Table conventions: columns added once, defaults on insert, audit backfill, rule reports."""

import datetime as dt

from pyspark.sql import functions as F

from bookwright.operators import schema as sc
from bookwright.plans import schema
from bookwright.sources.tables import Tables

NOW = "2026-07-01 07:00:00"


def test_add_column_only_if_absent(spark):
    df = spark.createDataFrame([(1, 2.0)], "a int, b double")
    added = sc.add_or_alter_column(df, "c", F.col("a") * 2, computed=True)
    assert added.first()["c"] == 2
    again = sc.add_or_alter_column(added, "c", F.lit(99), computed=True)
    assert again.first()["c"] == 2
    altered = sc.add_or_alter_column(df, "a", "bigint", update=True)
    assert dict(altered.dtypes)["a"] == "bigint"


def test_audit_columns_keep_existing_values(spark):
    t = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame([(1, False, t)], "id int, active boolean, created_at timestamp_ntz")
    out = sc.audit_columns(df, NOW).first()
    assert out["active"] is False and out["created_at"] == t
    assert out["created_by"] == "historical" and out["modified_at"] == dt.datetime(2026, 7, 1, 7, 0)


def test_defaults_fill_omitted_columns_only(spark):
    target = spark.createDataFrame([], "id int, created_by string, active boolean")
    rows = spark.createDataFrame([(1, None)], "id int, created_by string")
    out = sc.column_defaults(target, rows, {"active": F.lit(True), "created_by": F.lit("svc"), "gone": F.lit(1)})
    r = out.first()
    assert out.columns == ["id", "created_by", "active"] and r["active"] is True and r["created_by"] is None


def test_rule_reports(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (3, "c")], "id int, v string")
    parent = spark.createDataFrame([(1,), (2,)], "id int")
    rules = {r["rule"]: r["violations"] for r in sc.union_rules([
        sc.not_null_violations("nn", df, "v"),
        sc.key_violations("pk", df, ["id"]),
        sc.reference_violations("fk", df, "id", parent, "id"),
        sc.check_violations("ck", df, F.col("id") < 3),
    ]).collect()}
    assert rules == {"nn": 1, "pk": 2, "fk": 1, "ck": 1}


def test_expectation_report_is_null_safe(spark):
    df = spark.createDataFrame([(1, 1), (None, None), (1, None), (2, 3)], "a int, e int")
    r = sc.expectation_report(df, "a", "e").first()
    assert (r["total"], r["passed"], r["failed"], r["pass_rate"]) == (4, 2, 2, 0.5)


def test_rows_that_forbid_a_column_change(spark):
    df = spark.createDataFrame([("7", "2026-07-01"), ("x", " "), (None, "N/A"), ("8", None)], "n string, d string")
    found = {(c, kind, nullable): sc.blocking_rows(df, c, kind, nullable).first()[0]
             for c, kind in (("n", "int"), ("n", "string"), ("d", "date"), ("z", "int")) for nullable in (True, False)}
    assert found == {("n", "int", True): 1, ("n", "int", False): 2, ("n", "string", True): 0, ("n", "string", False): 1,
                     ("d", "date", True): 1, ("d", "date", False): 3, ("z", "int", True): None, ("z", "int", False): None}
    whole = sc.alter_column(df.where("n != 'x'"), "n", "int")
    assert [r.n for r in whole.collect()] == [7, 8] and whole.schema["n"].dataType.simpleString() == "int"


def test_lookups_get_the_audit_columns_they_lack(spark, sf001):
    before = {(r.process_name, r.lookup_name, r.lookup_value, r.active) for r in Tables(spark, sf001).system_lookups.collect()}
    rows = schema.add_audit_columns_lookups(spark, sf001).collect()
    assert {(r.process_name, r.lookup_name, r.lookup_value, r.active) for r in rows} == before
    stamp = dt.datetime(2026, 7, 1, 7)
    assert {(r.created_at, r.created_by, r.modified_at, r.modified_by) for r in rows} == {
        (stamp, "historical", stamp, "historical")}
