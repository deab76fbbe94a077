"""Calendar jobs: session scrubbing, refresh stages, the full refresh and date arithmetic queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.functions.periods import FRIDAY, period_offsets
from bookwright.functions.values import date_literal
from bookwright.operators import calendar as cal
from bookwright.operators import holdings as h
from bookwright.operators import trade_dates as td
from bookwright.plans.clock import CALENDAR_USER, DEFAULT_CALENDAR, NOW, TODAY
from bookwright.sources.tables import Tables


def _refresh(spark: SparkSession, base_dir: str, now=NOW, user=CALENDAR_USER) -> dict[str, DataFrame]:
    t = Tables(spark, base_dir)
    return cal.refresh(t.session_staging, t.calendar_days, t.system_lookups, now, user)


def calendar_session_statuses(spark: SparkSession, base_dir: str, now=NOW, user=CALENDAR_USER) -> DataFrame:
    """Final status of every unpurged session staging row after scrubbing."""
    return _refresh(spark, base_dir, now, user)["statuses"].select("row_id", "row_status")


def calendar_window_clamp(spark: SparkSession, base_dir: str, now=NOW) -> DataFrame:
    """Refresh window and stored active bounds of each calendar with new sessions."""
    return _refresh(spark, base_dir, now)["windows"]


def calendar_date_spine(spark: SparkSession, base_dir: str, now=NOW) -> DataFrame:
    """Every day a refreshed calendar must cover, gap-free."""
    return _refresh(spark, base_dir, now)["spine"]


def calendar_overlay(spark: SparkSession, base_dir: str, now=NOW) -> DataFrame:
    """Trading days after the refresh: new sessions in the window, stored ones outside it."""
    return _refresh(spark, base_dir, now)["overlay"]


def calendar_densify(spark: SparkSession, base_dir: str, now=NOW) -> DataFrame:
    """The overlaid sessions attached to every spine day."""
    return _refresh(spark, base_dir, now)["densified"]


def calendar_refresh_load(spark: SparkSession, base_dir: str, now=NOW, user=CALENDAR_USER) -> DataFrame:
    """The stored calendar after merging the scrubbed downloads and recomputing derived columns."""
    return _refresh(spark, base_dir, now, user)["calendar"].drop("merge_action")


def calendar_refresh_one(spark: SparkSession, base_dir: str, calendar_id: int = 4, start="2026-07-01",
                         end="2026-12-31", zero_date="2000-01-01", end_of_week: int = FRIDAY, now=NOW,
                         user=CALENDAR_USER) -> DataFrame:
    """One calendar after a refresh with its own window, zero date and last weekday."""
    t = Tables(spark, base_dir)
    parts = cal.refresh(t.session_staging, t.calendar_days, t.system_lookups, now, user, start, end, zero_date,
                        end_of_week, calendar_id)
    return parts["calendar"].filter(F.col("calendar_id") == calendar_id).drop("merge_action")


def calendar_refresh_windows(spark: SparkSession, base_dir: str, today=TODAY, look_back: int = 30,
                             look_forward: int = 730, id=None, code=None) -> DataFrame:
    """Download window of every active calendar code."""
    return cal.refresh_windows(Tables(spark, base_dir).calendar_codes, today, look_back, look_forward, id, code)


def calendar_self_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pass rates of the stored derived columns against a recomputation from trading flags."""
    return cal.self_check(Tables(spark, base_dir).calendar_days)


def ledger_date_period_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Week, month, quarter and year numbers of each ledger date."""
    d = Tables(spark, base_dir).job_queue.select("as_of_date").distinct()
    return d.select("as_of_date", *[c.alias(n) for n, c in period_offsets(F.col("as_of_date")).items()])


SHIFT_CALENDARS = [1, 5, 6, 9]
SHIFT_PARTS = ["Day", "w", "Month ", "q", "YEAR", "Days", " D", None]
SHIFT_AMOUNTS = [-3, 0, 2]
SHIFT_ADJUSTS = [-1, 0, 1, 2, None]


def trade_date_shift(spark: SparkSession, base_dir: str, calendars=SHIFT_CALENDARS, parts=SHIFT_PARTS,
                     shifts=SHIFT_AMOUNTS, adjusts=SHIFT_ADJUSTS) -> DataFrame:
    """Every ledger date shifted over a grid of calendars, parts, shifts and adjust modes."""
    t = Tables(spark, base_dir)
    dates = t.job_queue.select("as_of_date").distinct()
    grid = dates.select(
        "as_of_date",
        F.explode(F.array(*[F.lit(c) for c in calendars])).alias("calendar_id"),
    ).select("*", F.explode(F.array(*[F.lit(p).cast("string") for p in parts])).alias("part")) \
     .select("*", F.explode(F.array(*[F.lit(s) for s in shifts])).alias("shift")) \
     .select("*", F.explode(F.array(*[F.lit(a).cast("int") for a in adjusts])).alias("adjust"))
    return td.trade_date_add(grid, t.calendar_days, "part", "shift", "as_of_date", "calendar_id", "adjust")


def trade_date_snap(spark: SparkSession, base_dir: str, calendars=(1, 2, 3, 4, 5, 6)) -> DataFrame:
    """Each purchase date snapped to the previous and next trading day of every calendar."""
    t = Tables(spark, base_dir)
    dates = t.position_history.select("purchase_date").filter(F.col("purchase_date").isNotNull()).distinct()
    grid = dates.select("purchase_date", F.explode(F.array(*[F.lit(c) for c in calendars])).alias("calendar_id"))
    return td.snap_dates(grid, t.calendar_days, "purchase_date", "calendar_id")


def settlement_dates(spark: SparkSession, base_dir: str, calendar_id: int = DEFAULT_CALENDAR,
                     days: int = 2) -> DataFrame:
    """Settlement date of each purchase date: ``days`` trading days later."""
    t = Tables(spark, base_dir)
    dates = t.position_history.select("purchase_date").filter(F.col("purchase_date").isNotNull()).distinct()
    return td.trade_date_add(dates, t.calendar_days, "Day", days, "purchase_date", calendar_id, 0,
                             out="settle_date")


PERIOD_ENDS = [("W", 0, "week_end_date"), ("M", -1, "prior_month_end"),
               ("Q", -1, "prior_quarter_end"), ("Y", -1, "prior_year_end")]


def reporting_period_ends(spark: SparkSession, base_dir: str, calendar_id: int = DEFAULT_CALENDAR) -> DataFrame:
    """Current week end and previous month, quarter and year ends of each holdings date.

    The four shifts are stacked, resolved against the calendar in one pass and
    pivoted back to one row per date.
    """
    t = Tables(spark, base_dir)
    dates = t.position_history.select("as_of_date").distinct()
    specs = F.array(*[F.struct(F.lit(p).alias("part"), F.lit(n).alias("shift"), F.lit(name).alias("name"))
                      for p, n, name in PERIOD_ENDS])
    stacked = dates.select("as_of_date", F.explode(specs).alias("s")).select("as_of_date", "s.*")
    shifted = td.trade_date_add(stacked, t.calendar_days, "part", "shift", "as_of_date", calendar_id, 0)
    names = [name for _, _, name in PERIOD_ENDS]
    return shifted.groupBy("as_of_date").pivot("name", names).agg(F.first("result")).select("as_of_date", *names)


def holdings_t_minus_one_check(spark: SparkSession, base_dir: str, today=TODAY, now=NOW,
                               calendar_id: int = DEFAULT_CALENDAR) -> DataFrame:
    """Warn when the date about to be loaded is not the trading day before today."""
    t = Tables(spark, base_dir)
    summary = h.pending_date_summary(
        h.dedup_survivors(t.holding_staging).filter("survivor")
        .select(F.col("as_of_date").alias("_date"), F.lit(True).alias("_survivor")))
    df = summary.select("load_date").withColumn("_today", date_literal(today))
    df = td.trade_date_add(df, t.calendar_days, "Day", -1, "_today", calendar_id, 0, out="expected_date")
    warn = F.when(F.col("load_date").isNotNull() & F.col("expected_date").isNotNull(),
                  F.col("load_date") != F.col("expected_date"))
    return df.select("load_date", "expected_date", warn.alias("warning"))


def month_end_positions(spark: SparkSession, base_dir: str, calendar_id: int = DEFAULT_CALENDAR) -> DataFrame:
    """Accounts, positions and notional held on each month-end trading day."""
    t = Tables(spark, base_dir)
    ends = t.calendar_days.filter((F.col("calendar_id") == calendar_id) & F.col("active") & F.col("month_end")) \
        .select("as_of_date").distinct()
    p = t.position_history.join(ends, "as_of_date", "left_semi")
    return p.groupBy("as_of_date").agg(
        F.countDistinct("account_number").alias("accounts"),
        F.count("*").alias("positions"),
        F.sum("notional").cast("decimal(38,20)").alias("total_notional"),
    )


def position_history_date_gaps(spark: SparkSession, base_dir: str, calendar_id: int = DEFAULT_CALENDAR) -> DataFrame:
    """Trading days inside the history's span with no holdings rows."""
    t = Tables(spark, base_dir)
    dates = t.position_history.select("as_of_date").distinct()
    lo_hi = dates.agg(F.min("as_of_date"), F.max("as_of_date"))
    lo, hi = lo_hi.select(F.col("min(as_of_date)")).scalar(), lo_hi.select(F.col("max(as_of_date)")).scalar()
    days = t.calendar_days.filter(
        (F.col("calendar_id") == calendar_id) & F.col("active") & F.col("trade_day")
        & (F.col("as_of_date") >= lo) & (F.col("as_of_date") <= hi)).select("as_of_date").distinct()
    return days.join(dates, "as_of_date", "left_anti")


def calendar_merge_counts(spark: SparkSession, base_dir: str, now=NOW, user=CALENDAR_USER) -> DataFrame:
    """Rows one refresh merges into each calendar, split into updated and inserted days."""
    merged = _refresh(spark, base_dir, now, user)["calendar"].filter(F.col("merge_action").isNotNull())
    return merged.groupBy("calendar_id", "merge_action").agg(F.count("*").alias("rows"))


def holdings_load_report(spark: SparkSession, base_dir: str, today=TODAY, now=NOW,
                         calendar_id: int = DEFAULT_CALENDAR) -> DataFrame:
    """What the next daily holdings load does: load date, rows it deletes and inserts, and the warning.

    The load date is taken after the load's own retention purge, as the load takes it.
    """
    t = Tables(spark, base_dir)
    s = h.scrub(t.holding_staging, t.system_lookups, now, "report")
    per_date = h.survivors(s).groupBy("_date").agg(F.count("*").alias("_n"))
    load = per_date.agg(F.max("_date").alias("load_date"),
                        F.coalesce(F.max_by("_n", "_date"), F.lit(0)).cast("bigint").alias("rows_inserted"))
    stored = t.position_history.groupBy(F.col("as_of_date").alias("load_date")).agg(
        F.count("*").alias("rows_deleted"))
    df = load.join(stored, "load_date", "left").withColumn("_today", date_literal(today))
    df = td.trade_date_add(df, t.calendar_days, "Day", -1, "_today", calendar_id, 0, out="expected_date")
    warn = F.when(F.col("load_date").isNotNull() & F.col("expected_date").isNotNull(),
                  F.col("load_date") != F.col("expected_date"))
    return df.select("load_date", F.coalesce("rows_deleted", F.lit(0)).cast("bigint").alias("rows_deleted"),
                     "rows_inserted", "expected_date", warn.alias("warning"))
