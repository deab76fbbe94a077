"""Holdings scrubbing and loading on a small dirty staging table."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from bookwright.operators import holdings as h

NOW = "2026-07-01 07:00:00"
STAGING = ("row_id bigint, entity_id string, as_of_date string, account_number string, security_name string, "
           "cusip string, symbol string, asset_class string, strategy string, quantity string, price string, "
           "notional string, purchase_date string, import_file string, row_status string, "
           "created_at timestamp_ntz, created_by string, modified_at timestamp_ntz, modified_by string, active boolean")
POSITIONS = ("as_of_date date, account_number string, entity_id bigint, security_name string, cusip string, "
             "symbol string, asset_class string, strategy string, quantity decimal(38,20), price decimal(38,20), "
             "notional decimal(38,20), purchase_date date, created_at timestamp_ntz, created_by string, "
             "modified_at timestamp_ntz, modified_by string, active boolean")
T = dt.datetime(2026, 6, 30, 8, 0)


def row(rid, date, acct, ent, active=True, status=None, qty="1.5"):
    return (rid, ent, date, acct, "Sec", None, None, None, None, qty, "2", "3", None, "f.json", status,
            T, "x", T, "x", active)


def staging(spark):
    rows = [
        row(1, "2023-01-09", "A1", "7"),
        row(2, "2023-01-09", "a1 ", "07"),
        row(3, "2023-01-09", "A1", "7", active=False),
        row(4, "soon", "A1", "8"),
        row(5, "2023-01-09", None, "8"),
        row(6, "2023-01-09", "A" * 21, "8"),
        row(7, "2023-01-09", "A1", "1.5"),
        row(8, "2023-01-06", "A1", "7"),
        row(9, "2023-01-09", "A2", "7", status="I"),
        row(10, "2023-01-09", "A3", "9", status="C"),
    ]
    return spark.createDataFrame(rows, STAGING)


def settings(spark, days):
    return spark.createDataFrame([("PortfolioRecon ", "holdingsimportretentiondays", days, True)],
                                 "process_name string, lookup_name string, lookup_value string, active boolean")


def test_statuses_after_daily_load(spark):
    out = h.daily_load(staging(spark), spark.createDataFrame([], POSITIONS), settings(spark, "thirty"), NOW, "t")
    got = {r["row_id"]: r["row_status"] for r in out["statuses"].collect()}
    assert got == {1: "D", 2: "C", 3: "E", 4: "E", 5: "E", 6: "E", 7: "E", 8: None, 9: "P", 10: "C"}


def test_bad_key_reasons(spark):
    got = {r["row_id"]: r["reason"] for r in h.bad_keys(staging(spark)).collect()}
    assert got == {4: "bad_date", 5: "no_account", 6: "long_account", 7: "bad_entity"}


def test_load_replaces_only_the_load_date(spark):
    old = spark.createDataFrame([
        (dt.date(2023, 1, 9), "OLD", 1, None, None, None, None, None, None, None, None, None, T, "x", T, "x", True),
        (dt.date(2023, 1, 6), "KEEP", 1, None, None, None, None, None, None, None, None, None, T, "x", T, "x", True),
    ], POSITIONS)
    out = h.daily_load(staging(spark), old, settings(spark, None), NOW, "t")["positions"]
    got = sorted((r["as_of_date"], r["account_number"], r["entity_id"]) for r in out.collect())
    assert got == [(dt.date(2023, 1, 6), "KEEP", 1), (dt.date(2023, 1, 9), "a1", 7)]


def test_retention_purges_old_rows_and_unset_keeps_all(spark):
    s = staging(spark)
    kept = h.scrub(s, settings(spark, "0"), NOW, "t").count()
    assert kept == 0
    assert h.scrub(s, settings(spark, "x"), NOW, "t").count() == s.count()


def test_rerun_after_load_changes_nothing(spark):
    empty = spark.createDataFrame([], POSITIONS)
    first = h.daily_load(staging(spark), empty, settings(spark, None), NOW, "t")["positions"]
    again = h.daily_load(staging(spark), first, settings(spark, None), NOW, "t")["positions"]
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0


def test_explicit_date_with_nothing_pending_empties_it(spark):
    old = spark.createDataFrame([
        (dt.date(2023, 1, 2), "GONE", 1, None, None, None, None, None, None, None, None, None, T, "x", T, "x", True),
    ], POSITIONS)
    out = h.daily_load(staging(spark), old, settings(spark, None), NOW, "t", load_date="2023-01-02")
    assert out["positions"].filter(F.col("as_of_date") == dt.date(2023, 1, 2)).count() == 0


def test_imported_rows_append_in_arrival_order(spark, sf001):
    from bookwright.sources import exports as ex
    from bookwright.sources.tables import Tables

    t = Tables(spark, sf001)
    imported = ex.holdings_staging_rows(t.export_elements)
    combined = ex.with_imported_holdings(t.holding_staging, t.export_elements, "t")
    top = t.holding_staging.agg(F.max("row_id")).first()[0]
    added = combined.filter(F.col("row_id") > top)
    assert added.count() == imported.count() == combined.count() - t.holding_staging.count()
    assert added.select("row_id").distinct().count() == added.count()
    assert added.filter(F.col("row_status").isNotNull() | ~F.col("active")).count() == 0
    ordered = [(r["created_at"], r["import_file"]) for r in added.orderBy("row_id").collect()]
    assert ordered == sorted(ordered)


def test_audit_finds_missing_extra_and_changed_rows(spark):
    day, other = "2023-01-09", dt.date(2023, 1, 10)
    staged = spark.createDataFrame([
        row(1, day, "A1", "1", status="C"), row(2, day, "a1 ", "01", status="C", qty="2", active=False),
        row(3, day, "A1", "2", status="C", qty="1000000000"), row(4, day, "A1", "3", status="C"),
        row(5, day, "A2", "4", status="C", qty="NaN"), row(6, day, "A2", "5", status="C"),
        row(7, day, None, "6", status="C"), row(8, day, "A9", "7"), row(9, "2023-01-06", "A1", "1", status="C")], STAGING)

    def held(date, account, entity, quantity):
        number = None if quantity is None else Decimal(quantity)
        return (date, account, entity, *[None] * 5, number, Decimal(2), Decimal(3), None, T, "x", T, "x", True)

    d = dt.date(2023, 1, 9)
    stored = spark.createDataFrame([
        held(d, "A1", 1, "2"), held(d, "A1", 2, "1000000000.5"), held(d, "A1", 3, "1.6"), held(d, "A2", 4, None),
        held(d, "A2", 9, "1"), held(other, "A1", 1, "1")], POSITIONS)
    found = {str(r.as_of_date): tuple(r)[1:] for r in h.load_audit(staged, stored).collect()}
    # Row 2 is the latest of its key; half a share in a thousand million is within the tolerance.
    assert found == {day: (5, 5, 1, 1, 1), "2023-01-06": (1, 0, 1, 0, 0)}
