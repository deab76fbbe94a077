"""Calendar refresh: derived columns, incremental equals stored, closures, untouched calendars."""

import datetime as dt

from pyspark.sql import functions as F
from bookwright.plans import calendar as plans
from bookwright.sources.tables import SCHEMAS, Tables

NOW = "2026-07-01 07:00:00"
T = dt.datetime(2026, 6, 30, 21, 0)


def test_stored_calendars_pass_self_check(spark, sf001):
    rows = plans.calendar_self_check(spark, sf001).collect()
    assert len(rows) == 10 and all(r["pass_rate"] == 1.0 for r in rows)


def sessions_from_stored(spark, stored, calendar_id, lo, hi, drop=()):
    days = (stored.filter((F.col("calendar_id") == calendar_id) & F.col("trade_day")
                          & F.col("as_of_date").between(lo, hi) & ~F.col("as_of_date").isin(*drop))
            .select("calendar_id", "as_of_date", "market_open", "market_close").collect())
    rows = [(i, r["calendar_id"], r["as_of_date"].strftime("%Y%m%d"),
             r["market_open"].strftime("%Y-%m-%dT%H:%M:%S") if r["market_open"] else "",
             r["market_close"].strftime("%Y-%m-%d %H:%M:%S") if r["market_close"] else None,
             None, T, "dl", T, "dl", True) for i, r in enumerate(days)]
    return spark.createDataFrame(rows, SCHEMAS["session_staging"])


def no_settings(spark):
    return spark.createDataFrame([], SCHEMAS["system_lookups"])


def test_window_clamp_and_spine(spark, sf001):
    w = {r["calendar_id"]: r for r in plans.calendar_window_clamp(spark, sf001).collect()}
    spine = plans.calendar_date_spine(spark, sf001)
    per = {r["calendar_id"]: r for r in spine.groupBy("calendar_id").agg(
        F.count("*").alias("n"), F.countDistinct("as_of_date").alias("d"),
        F.min("as_of_date").alias("lo"), F.max("as_of_date").alias("hi")).collect()}
    assert set(per) == set(w)
    for c, r in per.items():
        assert r["n"] == r["d"] == (r["hi"] - r["lo"]).days + 1
        assert r["lo"] <= w[c]["window_start"] and r["hi"] >= w[c]["window_end"]


def test_refresh_windows_filters(spark, sf001):
    assert plans.calendar_refresh_windows(spark, sf001, code="nope").count() == 0
    assert plans.calendar_refresh_windows(spark, sf001, id=1).count() == 1


def test_self_check_counts_perturbed_rows_like_sql(spark, sf001, scratch_dir):
    import shutil
    from pathlib import Path

    from tests.compare import TABLES, compare_with_sql

    sql = (Path(__file__).resolve().parent.parent / "bookwright/plans/sql/calendar_self_check.sql").read_text()
    stored = Tables(spark, sf001).calendar_days
    # Alter a few stored values so some rows must fail the recomputation.
    bad = stored.withColumns({
        "week_end": F.when(F.dayofmonth("as_of_date") == 13, ~F.col("week_end")).otherwise(F.col("week_end")),
        "day_offset": F.when(F.col("as_of_date") == dt.date(2001, 9, 11), F.lit(-1)).otherwise(F.col("day_offset")),
        "next_business_day": F.when(F.month("as_of_date") == 2, F.lit(None).cast("date"))
                              .otherwise(F.col("next_business_day")),
    })
    bad.write.parquet(f"{scratch_dir}/calendar_days.parquet")
    for t in TABLES:
        if t != "calendar_days":
            shutil.copy(f"{sf001}/{t}.parquet", f"{scratch_dir}/{t}.parquet")
    got = plans.calendar_self_check(spark, scratch_dir)
    assert all(r["failed"] > 0 for r in got.collect())
    compare_with_sql(got, sql, scratch_dir)
