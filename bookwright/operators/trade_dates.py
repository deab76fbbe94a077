"""Date arithmetic on a stored trading calendar.

``trade_date_add`` moves a date by trading days, weeks, months, quarters or
years and returns a trading day or the matching period end:

1. The part is ``Day``, ``Week``, ``Month``, ``Quarter``, ``Year`` or an
   initial, ignoring case and trailing spaces (a leading space does not match).
   Any other part, NULL included, or an ``adjust`` outside -1, 0, 1 gives NULL;
   a NULL ``adjust`` is allowed and acts as 0 without step 4.
2. The basis is the date, snapped back to the latest trading day on or before
   it for -1 or forward to the earliest on or after it for +1, with no
   distance limit.
3. The target ordinal is the basis row's offset for the part plus the shift.
4. Plus 1 when the part is days, the shift negative, ``adjust`` 0 and the
   date itself not a trading day: from a Saturday, shifts of 0 and -1 both
   give the Friday before.
5. The result is the day with that ordinal that is a trading day (days) or
   carries the part's period-end flag; NULL when there is none.

Only active calendar rows count.  The plan is equi-joins of the rows against
two lookups derived from the calendar.  These are broadcast if the days that the
calendars span allow it, so the rows are not shuffled at all; beyond that, each
distinct combination of arguments is looked up once and joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTS = {"day": "D", "d": "D", "week": "W", "w": "W", "month": "M", "m": "M",
         "quarter": "Q", "q": "Q", "year": "Y", "y": "Y"}
OFFSET_OF_PART = {"D": "day_offset", "W": "week_offset", "M": "month_offset",
                  "Q": "quarter_offset", "Y": "year_offset"}
FLAG_OF_PART = {"D": "trade_day", "W": "week_end", "M": "month_end", "Q": "quarter_end", "Y": "year_end"}


def part_code(part: Column) -> Column:
    """Canonical part letter, or NULL for an unknown or NULL part."""
    key = F.lower(F.rtrim(part))
    expr = None
    for name, letter in PARTS.items():
        expr = F.when(key == name, F.lit(letter)) if expr is None else expr.when(key == name, F.lit(letter))
    return expr


def day_lookup(calendar: DataFrame) -> DataFrame:
    """Dense per-calendar day lookup over the stored span.

    One row per calendar and day from its first to its last stored day, with
    ``present`` (an active row exists), its trading flag and offsets, and the
    previous and next active trading day (on or before / on or after).
    """
    active = calendar.filter("active").select(
        "calendar_id", "as_of_date", "trade_day", *OFFSET_OF_PART.values(), F.lit(True).alias("present"))
    span = calendar.groupBy("calendar_id").agg(F.min("as_of_date").alias("_lo"), F.max("as_of_date").alias("_hi"))
    days = span.select("calendar_id", F.explode(F.sequence("_lo", "_hi")).alias("as_of_date"))
    dense = days.join(active, ["calendar_id", "as_of_date"], "left")
    cal = Window.partitionBy("calendar_id")
    up = cal.orderBy("as_of_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = cal.orderBy(F.col("as_of_date").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    td = F.when(F.coalesce("trade_day", F.lit(False)), F.col("as_of_date"))
    return dense.withColumns({
        "present": F.coalesce("present", F.lit(False)),
        "prev_trading_day": F.last(td, ignorenulls=True).over(up),
        "next_trading_day": F.last(td, ignorenulls=True).over(down),
    })


def calendar_bounds(lookup: DataFrame) -> DataFrame:
    """Per calendar: first and last day of the lookup, first and last trading day."""
    td = F.when(F.col("present") & F.col("trade_day"), F.col("as_of_date"))
    return lookup.groupBy("calendar_id").agg(
        F.min("as_of_date").alias("_first_day"), F.max("as_of_date").alias("_last_day"),
        F.min(td).alias("_first_td"), F.max(td).alias("_last_td"))


def period_targets(calendar: DataFrame) -> DataFrame:
    """(calendar_id, part, ordinal) -> date of the trading day or period end with that ordinal."""
    active = calendar.filter("active")
    entries = F.array(*[
        F.struct(F.lit(p).alias("part"), F.col(OFFSET_OF_PART[p]).alias("ordinal"),
                 F.col(FLAG_OF_PART[p]).alias("flag"))
        for p in OFFSET_OF_PART
    ])
    return (
        active.select("calendar_id", "as_of_date", F.explode(entries).alias("e"))
        .filter(F.col("e.flag"))
        .groupBy("calendar_id", F.col("e.part").alias("part"), F.col("e.ordinal").alias("ordinal"))
        .agg(F.max("as_of_date").alias("target_date"))
    )


def snap(df: DataFrame, lookup: DataFrame, date_col: str, calendar_col: str) -> DataFrame:
    """Add ``_prev`` / ``_next`` trading days and the date row's ``_present`` / ``_trade``."""
    lk = lookup.select(
        F.col("calendar_id").alias("_cal"), F.col("as_of_date").alias("_d"),
        F.col("present").alias("_present"), F.col("trade_day").alias("_trade"),
        F.col("prev_trading_day").alias("_lprev"), F.col("next_trading_day").alias("_lnext"))
    b = calendar_bounds(lookup).withColumnRenamed("calendar_id", "_cal")
    j = (df.join(lk, (F.col(calendar_col) == F.col("_cal")) & (F.col(date_col) == F.col("_d")), "left")
         .drop("_cal", "_d")
         .join(b, F.col(calendar_col) == F.col("_cal"), "left").drop("_cal"))
    d = F.col(date_col)
    return j.withColumns({
        "_prev": F.when(d > F.col("_last_day"), F.col("_last_td"))
                  .when(d >= F.col("_first_day"), F.col("_lprev")),
        "_next": F.when(d < F.col("_first_day"), F.col("_first_td"))
                  .when(d <= F.col("_last_day"), F.col("_lnext")),
    }).drop("_lprev", "_lnext", "_first_day", "_last_day", "_first_td", "_last_td")


MAX_BROADCAST_DAYS = 2_000_000


def spanned_days(calendar: DataFrame) -> int:
    """Days between the first and last stored day of each calendar, over all calendars."""
    spans = calendar.groupBy("calendar_id").agg(
        (F.datediff(F.max("as_of_date"), F.min("as_of_date")) + 1).alias("days"))
    return spans.agg(F.coalesce(F.sum("days"), F.lit(0))).first()[0]


def can_broadcast(calendar: DataFrame, max_days: int = MAX_BROADCAST_DAYS) -> bool:
    """Whether the lookups of a calendar are small: they have a row per spanned day, or fewer."""
    return spanned_days(calendar) <= max_days


def _resolve(keys: DataFrame, lookup: DataFrame, targets: DataFrame) -> DataFrame:
    """Add ``_result`` to rows that hold the arguments _part_in, _shift_in, _date_in, _cal_in and _adj_in."""
    j = snap(keys, lookup, "_date_in", "_cal_in")
    adj = F.col("_adj_in")
    j = j.withColumn("_part", part_code(F.col("_part_in"))).withColumn(
        "_basis", F.when(adj == -1, F.col("_prev")).when(adj == 1, F.col("_next")).otherwise(F.col("_date_in")))
    basis = lookup.filter("present").select(
        F.col("calendar_id").alias("_bcal"), F.col("as_of_date").alias("_bd"),
        *[F.col(c).alias(f"_b_{c}") for c in OFFSET_OF_PART.values()])
    j = j.join(basis, (F.col("_cal_in") == F.col("_bcal")) & (F.col("_basis") == F.col("_bd")), "left")
    part_offset = None
    for p, c in OFFSET_OF_PART.items():
        cond = F.col("_part") == p
        part_offset = F.when(cond, F.col(f"_b_{c}")) if part_offset is None else part_offset.when(cond, F.col(f"_b_{c}"))
    bump = F.when((F.col("_part") == "D") & (F.col("_shift_in") < 0) & (adj == 0)
                  & ~F.coalesce(F.col("_trade"), F.lit(False)), 1).otherwise(0)
    j = j.withColumn("_target", part_offset + F.col("_shift_in") + bump)
    t = targets.select(F.col("calendar_id").alias("_tcal"), F.col("part").alias("_tpart"),
                       F.col("ordinal").alias("_tord"), F.col("target_date").alias("_tdate"))
    j = j.join(t, (F.col("_cal_in") == F.col("_tcal")) & (F.col("_part") == F.col("_tpart"))
               & (F.col("_target") == F.col("_tord")), "left")
    valid = F.col("_part").isNotNull() & (adj.isNull() | adj.isin(-1, 0, 1))
    return j.select(*keys.columns, F.when(valid, F.col("_tdate")).alias("_result"))


ARG_COLUMNS = ["_part_in", "_shift_in", "_date_in", "_cal_in", "_adj_in"]


def trade_date_add(df: DataFrame, calendar: DataFrame, part, shift, date, calendar_id,
                   adjust=-1, out: str = "result", lookup: DataFrame | None = None,
                   targets: DataFrame | None = None) -> DataFrame:
    """Add column ``out``: ``date`` shifted by ``shift`` ``part``s on calendar ``calendar_id``.

    Each argument is a column name, a Column or a literal.  ``lookup`` and
    ``targets`` may be passed in when one calendar serves several shifts.
    """
    cols = list(df.columns)
    args = {"_part_in": (part, "string"), "_shift_in": (shift, "int"), "_date_in": (date, "date"),
            "_cal_in": (calendar_id, "int"), "_adj_in": (adjust, "int")}
    tagged = df.withColumns({
        name: (F.col(v) if isinstance(v, str) and v in df.columns else
               (v if isinstance(v, Column) else F.lit(v))).cast(kind)
        for name, (v, kind) in args.items()})
    lookup = day_lookup(calendar) if lookup is None else lookup
    targets = period_targets(calendar) if targets is None else targets
    if can_broadcast(calendar):
        rows = tagged.select(F.struct(*cols).alias("_row"), *ARG_COLUMNS)
        return _resolve(rows, F.broadcast(lookup), F.broadcast(targets)).select(
            *[F.col("_row")[c].alias(c) for c in cols], F.col("_result").alias(out))
    resolved = _resolve(tagged.select(*ARG_COLUMNS).distinct(), lookup, targets)
    r = resolved.select(*[F.col(c).alias(f"_r{c}") for c in ARG_COLUMNS], "_result")
    cond = None
    for c in ARG_COLUMNS:
        eq = F.col(c).eqNullSafe(F.col(f"_r{c}"))
        cond = eq if cond is None else cond & eq
    return tagged.join(r, cond, "left").select(*cols, F.col("_result").alias(out))


def snap_dates(df: DataFrame, calendar: DataFrame, date_col: str, calendar_col: str,
               lookup: DataFrame | None = None) -> DataFrame:
    """Add ``prev_trading_day`` and ``next_trading_day`` (active trading days, no distance limit)."""
    lookup = day_lookup(calendar) if lookup is None else lookup
    cols = list(df.columns)
    j = snap(df, F.broadcast(lookup) if can_broadcast(calendar) else lookup, date_col, calendar_col)
    return j.select(*cols, F.col("_prev").alias("prev_trading_day"), F.col("_next").alias("next_trading_day"))


def day_offset_of(df: DataFrame, calendar: DataFrame, date_col: str, calendar_col: str,
                  out: str = "day_offset") -> DataFrame:
    """Add the stored ``day_offset`` of the active calendar row of each date (NULL if absent)."""
    cal = calendar.filter("active").select(
        F.col("calendar_id").alias("_ocal"), F.col("as_of_date").alias("_od"), F.col("day_offset").alias(out))
    return df.join(cal, (F.col(calendar_col) == F.col("_ocal")) & (F.col(date_col) == F.col("_od")),
                   "left").drop("_ocal", "_od")
