"""Reports over the loaded positions and the account master.

Positions are the large table and the omnibus account may hold a large share
of them, so every report aggregates positions first (partial aggregation
combines a hot account map-side) and joins the much smaller per-account or
per-date results to the master afterwards.  Master matching ignores case and
trailing spaces of the account number; when several active master rows share
a number the one with the greatest entity id represents it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookwright.functions.casts import account_key

SUM_TYPE = "decimal(38,20)"


def latest_date_positions(positions: DataFrame) -> DataFrame:
    d = positions.agg(F.max("as_of_date")).scalar()
    return positions.filter(F.col("as_of_date") == d)


def master_by_account(master: DataFrame, *columns: str, active_only: bool = True) -> DataFrame:
    """One master row per account key: the greatest entity id among matching rows."""
    m = master.filter("active") if active_only else master
    m = m.filter(F.col("account_number").isNotNull())
    return m.groupBy(account_key("account_number").alias("_key")).agg(
        F.max_by(F.struct("entity_id", *columns), "entity_id").alias("_m")
    ).select("_key", *[F.col(f"_m.{c}").alias(c) for c in ("entity_id", *columns)])


def account_holdings_summary(positions: DataFrame, master: DataFrame) -> DataFrame:
    per = positions.groupBy("as_of_date", "account_number").agg(
        F.count("*").alias("positions"), F.sum("notional").cast(SUM_TYPE).alias("total_notional"))
    m = master_by_account(master, "account_name", "senior_advisor").drop("entity_id")
    return per.join(m, account_key("account_number") == F.col("_key"), "left").select(
        "as_of_date", "account_number", "positions", "total_notional", "account_name", "senior_advisor")


def advisor_aum(positions: DataFrame, master: DataFrame) -> DataFrame:
    per = latest_date_positions(positions).groupBy(account_key("account_number").alias("_key")).agg(
        F.count("*").alias("_n"), F.sum("notional").alias("_aum"))
    m = master_by_account(master, "senior_advisor")
    j = per.join(m, "_key")
    return j.groupBy("senior_advisor").agg(
        F.countDistinct("entity_id").alias("accounts"),
        F.sum("_n").cast("bigint").alias("positions"),
        F.sum("_aum").cast(SUM_TYPE).alias("aum"))


def asset_class_allocation(positions: DataFrame) -> DataFrame:
    per = positions.groupBy("as_of_date", "asset_class").agg(F.sum("notional").cast(SUM_TYPE).alias("notional"))
    total = F.sum("notional").over(Window.partitionBy("as_of_date"))
    share = F.when(total != 0, F.col("notional").cast("double") / total.cast("double"))
    return per.withColumn("share", share)


def position_day_changes(positions: DataFrame) -> DataFrame:
    """Positions opened, closed or resized between consecutive holdings dates."""
    dates = positions.select("as_of_date").distinct()
    # The list of dates is small (one row per date), so one ordered pass and a broadcast suffice.
    nxt = dates.withColumn("_next", F.lead("as_of_date").over(Window.orderBy("as_of_date")))
    cur = positions.select("as_of_date", "account_number", "entity_id", F.col("quantity").alias("quantity_after"),
                           F.lit(True).alias("_cur"))
    prev = positions.join(F.broadcast(nxt.filter(F.col("_next").isNotNull())), "as_of_date").select(
        F.col("_next").alias("as_of_date"), "account_number", "entity_id",
        F.col("quantity").alias("quantity_before"), F.lit(True).alias("_prev"))
    first = dates.agg(F.min("as_of_date")).scalar()
    j = cur.filter(F.col("as_of_date") > first).join(prev, ["as_of_date", "account_number", "entity_id"], "full_outer")
    change = (F.when(F.col("_prev").isNull(), F.lit("opened"))
              .when(F.col("_cur").isNull(), F.lit("closed"))
              .when(~F.col("quantity_before").eqNullSafe(F.col("quantity_after")), F.lit("changed")))
    return j.select("as_of_date", "account_number", "entity_id", change.alias("change_type"),
                    "quantity_before", "quantity_after").filter(F.col("change_type").isNotNull())


def account_value_recon(positions: DataFrame, master: DataFrame) -> DataFrame:
    per = latest_date_positions(positions).groupBy(account_key("account_number").alias("_key")).agg(
        F.sum("notional").alias("positions_notional"))
    m = master.filter("active").select("entity_id", "account_number", "account_value",
                                       account_key("account_number").alias("_key"))
    j = m.join(per, "_key", "left")
    diff = (F.col("account_value").cast(SUM_TYPE) - F.col("positions_notional")).cast(SUM_TYPE)
    # Decimals on both sides: 0.01 as a double would count a difference of exactly 1 %.
    over_one_percent = F.abs(diff) > (F.abs(F.col("account_value")) / F.lit(100).cast("decimal(3,0)"))
    mismatch = diff.isNull() | over_one_percent
    return j.select("entity_id", "account_number", "account_value",
                    F.col("positions_notional").cast(SUM_TYPE).alias("positions_notional"),
                    diff.alias("difference"), mismatch.alias("mismatch"))


def orphan_positions(positions: DataFrame, master: DataFrame) -> DataFrame:
    keys = master.filter(F.col("account_number").isNotNull()).select(
        account_key("account_number").alias("_key")).distinct()
    per = positions.groupBy("as_of_date", "account_number").agg(
        F.count("*").alias("positions"), F.sum("notional").cast(SUM_TYPE).alias("notional"))
    return per.join(keys, account_key("account_number") == F.col("_key"), "left_anti")


def top_securities(positions: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` securities by total notional per date; ties go to the smaller entity id."""
    per_holder = positions.groupBy("as_of_date", "entity_id", "account_number").agg(
        F.sum("notional").alias("_n"))
    per = per_holder.groupBy("as_of_date", "entity_id").agg(
        F.sum("_n").cast(SUM_TYPE).alias("total_notional"),
        F.count("account_number").alias("holders"))
    per = per.filter(F.col("total_notional").isNotNull())
    w = Window.partitionBy("as_of_date").orderBy(F.col("total_notional").desc(), F.col("entity_id").asc())
    return per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "as_of_date", F.col("rank").cast("int").alias("rank"), "entity_id", "total_notional", "holders")


def duplicate_account_numbers(master: DataFrame) -> DataFrame:
    return (master.filter(F.col("account_number").isNotNull())
            .groupBy(account_key("account_number").alias("account_key"))
            .agg(F.count("*").alias("rows"), F.count_if("active").alias("active_rows"),
                 F.countDistinct("entity_id").alias("entity_ids"))
            .filter(F.col("rows") > 1))


def approx_distinct_per_date(positions: DataFrame, lg_k: int = 16) -> DataFrame:
    """HyperLogLog estimates of distinct securities and accounts per date.

    DataSketches HLL with ``2**lg_k`` buckets (relative error about
    ``1.04 / sqrt(2**lg_k)``, 0.4% at the default); the sketches are
    mergeable, so partial results can be kept per partition and unioned.
    """
    return positions.groupBy("as_of_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("entity_id", lg_k)).cast("double").alias("securities_est"),
        F.hll_sketch_estimate(F.hll_sketch_agg("account_number", lg_k)).cast("double").alias("accounts_est"))


def notional_quantiles(positions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of notional per asset class on the latest date.

    ``percentile_approx`` with ``accuracy`` a bounds the rank error by n / a.
    """
    p = latest_date_positions(positions).filter(F.col("notional").isNotNull())
    q = F.percentile_approx(F.col("notional").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return p.groupBy("asset_class").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "asset_class", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def day_end_reconciliation(positions: DataFrame, master: DataFrame) -> DataFrame:
    """Active accounts against their positions on the latest date, and that date's accounts without an active master row."""
    d = positions.agg(F.max("as_of_date")).scalar()
    held = positions.filter(F.col("as_of_date") == d).groupBy("account_number").agg(
        F.count("*").alias("_n"), F.sum("notional").alias("_sum")).withColumn("_key", account_key("account_number"))
    total = F.round("_sum", 4).cast("decimal(38,4)").alias("positions_notional")
    per_key = held.groupBy("_key").agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"))
    active = master.filter("active").withColumn("_key", account_key("account_number"))
    known = active.join(per_key, "_key", "left").select(
        "entity_id", "account_number", "account_value", F.coalesce("_n", F.lit(0)).alias("positions"), total)
    difference = (F.col("account_value") - F.col("positions_notional")).cast("decimal(38,4)")
    too_large = F.abs("difference") > F.abs("account_value") / F.lit(100).cast("decimal(3,0)")
    known = known.withColumn("difference", difference).withColumn(
        "result", F.when(F.col("positions") == 0, "no_positions")
        .when(F.coalesce(too_large, F.lit(True)), "mismatch").otherwise("match"))
    unknown = held.join(active.select("_key"), "_key", "left_anti").select(
        F.lit(None).cast("bigint").alias("entity_id"), "account_number", F.lit(None).cast("decimal(19,4)").alias("account_value"),
        F.col("_n").alias("positions"), total, F.lit(None).cast("decimal(38,4)").alias("difference"),
        F.lit("no_account").alias("result"))
    return known.unionByName(unknown).select(d.alias("as_of_date"), "*")


def security_master(positions: DataFrame) -> DataFrame:
    """Per security: the latest known value of each description and of the price, and when it was held.

    A security is described alike in most accounts that hold it, so equal rows of a day
    are merged first.  The latest values are one aggregation, which partial results can join.
    """
    texts = ["security_name", "cusip", "symbol", "asset_class"]
    days = positions.select("entity_id", "as_of_date", *texts, "price").distinct()
    age = (-F.unix_date("as_of_date")).alias("age")

    def latest(c: str) -> Column:
        """The youngest value; of several on that day the least."""
        return F.min(F.when(F.col(c).isNotNull(), F.struct(age, F.col(c).alias("value")))).alias(f"_{c}")

    found = days.groupBy("entity_id").agg(*[latest(c) for c in (*texts, "price")],
                                          F.min("as_of_date").alias("first_held"), F.max("as_of_date").alias("last_held"))
    return found.select("entity_id", *[F.col(f"_{c}.value").alias(c) for c in (*texts, "price")],
                        F.date_from_unix_date(-F.col("_price.age")).alias("price_date"), "first_held", "last_held")


def account_value_changes(positions: DataFrame) -> DataFrame:
    """Each account's change in value between consecutive dates, split into price moves and trades.

    What a price move does to the quantity held before is its effect; the rest of the
    change comes from trades, so the parts always add up.
    """
    amount = "decimal(38,6)"
    dates = positions.select("as_of_date").distinct()
    # One row per date: small enough to order at once and to broadcast.
    nxt = F.broadcast(dates.withColumn("_next", F.lead("as_of_date").over(Window.orderBy("as_of_date"))))
    value = positions.groupBy("as_of_date", "account_number").agg(
        F.round(F.coalesce(F.sum("notional"), F.lit(0)), 6).cast(amount).alias("_value"))
    zero = F.lit(0).cast(amount)
    after = value.select("as_of_date", "account_number", zero.alias("value_before"), F.col("_value").alias("value_after"))
    before = value.join(nxt, "as_of_date").filter(F.col("_next").isNotNull()).select(
        F.col("_next").alias("as_of_date"), "account_number", F.col("_value").alias("value_before"), zero.alias("value_after"))
    key = ["as_of_date", "account_number", "entity_id"]
    old = positions.join(nxt, "as_of_date").select(
        F.col("_next").alias("as_of_date"), "account_number", "entity_id", "quantity", F.col("price").alias("_old_price"))
    # One digit less before the point keeps all decimals of the difference.
    move = F.col("price").cast("decimal(37,20)") - F.col("_old_price").cast("decimal(37,20)")
    effects = positions.select(*key, "price").join(old, key).groupBy("as_of_date", "account_number").agg(
        F.sum(F.round(F.col("quantity") * move, 6)).cast(amount).alias("price_effect"))
    first = dates.agg(F.min("as_of_date")).scalar()
    both = after.filter(F.col("as_of_date") > first).unionByName(before).groupBy("as_of_date", "account_number").agg(
        F.sum("value_before").cast(amount).alias("value_before"), F.sum("value_after").cast(amount).alias("value_after"))
    return both.join(effects, ["as_of_date", "account_number"], "left").withColumn(
        "price_effect", F.coalesce("price_effect", zero)).withColumn(
        "trade_effect", (F.col("value_after") - F.col("value_before") - F.col("price_effect")).cast(amount))


def household_concentration(positions: DataFrame, master: DataFrame) -> DataFrame:
    """Per client relationship on the latest date: assets over all its accounts, and its largest security.

    Positions are summed per account and security before they meet the master, and per
    relationship and security after that.
    """
    held = latest_date_positions(positions).groupBy(account_key("account_number").alias("_key"), "entity_id").agg(
        F.sum("notional").alias("_sum"))
    m = master_by_account(master, "relationship").withColumnRenamed("entity_id", "_account")
    j = held.join(m, "_key")
    accounts = j.groupBy("relationship", "_account").agg(F.lit(1).alias("_one")).groupBy("relationship").agg(
        F.count("*").alias("accounts"))
    per_security = j.groupBy("relationship", "entity_id").agg(F.sum("_sum").alias("_sum"))
    top = F.min(F.when(F.col("_sum").isNotNull(), F.struct((-F.col("_sum")).alias("less"), "entity_id")))
    sums = per_security.groupBy(F.col("relationship").alias("_r")).agg(
        F.count("*").alias("securities"), F.sum("_sum").cast(SUM_TYPE).alias("aum"), top.alias("_top"))
    top_notional = (-F.col("_top.less")).cast(SUM_TYPE)
    return accounts.join(sums, F.col("relationship").eqNullSafe(F.col("_r"))).select(
        "relationship", "accounts", "securities", "aum", F.col("_top.entity_id").alias("top_entity_id"),
        top_notional.alias("top_notional"),
        F.when(F.col("aum") != 0, top_notional.cast("double") / F.col("aum").cast("double")).alias("top_share"))


def account_monthly_returns(positions: DataFrame) -> DataFrame:
    """Per account and month: value at its start and end, price and trade effects, and growth by price moves alone.

    Growth is the product of the days' relative price effects, so money that comes or
    goes doesn't count.
    """
    amount = "decimal(38,6)"
    before = F.col("value_before")
    growth = F.when(before > 0, 1 + F.col("price_effect").cast("double") / before.cast("double"))
    return account_value_changes(positions).groupBy(
        F.trunc("as_of_date", "month").alias("month"), "account_number").agg(
        F.min_by("value_before", "as_of_date").alias("start_value"), F.sum("price_effect").cast(amount).alias("price_effect"),
        F.sum("trade_effect").cast(amount).alias("trade_effect"), F.max_by("value_after", "as_of_date").alias("end_value"),
        F.product(growth).alias("growth"))


def position_periods(positions: DataFrame) -> DataFrame:
    """Per position: the periods over which it was held in one quantity without a gap.

    Dates are numbered, so weekends are no gap.  A position has at most a row per date, so the
    windows stay small, and the largest account is spread over its securities.
    """
    dates = positions.select("as_of_date").distinct()
    # One row per date: small enough to order at once and to broadcast.
    numbered = F.broadcast(dates.withColumn("_n", F.row_number().over(Window.orderBy("as_of_date"))))
    last = dates.agg(F.max("as_of_date")).scalar()
    by_date = Window.partitionBy("account_number", "entity_id").orderBy("_n")
    goes_on = (F.lag("_n").over(by_date) == F.col("_n") - 1) & F.lag("quantity").over(by_date).eqNullSafe(F.col("quantity"))
    rows = positions.select("as_of_date", "account_number", "entity_id", "quantity").join(numbered, "as_of_date")
    rows = rows.withColumn("_starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
    periods = rows.withColumn("_period", F.sum("_starts").over(by_date)).groupBy("account_number", "entity_id", "_period").agg(
        F.min("as_of_date").alias("valid_from"), F.max("as_of_date").alias("valid_to"),
        F.first("quantity").alias("quantity"), F.count("*").alias("holding_dates"))
    return periods.drop("_period").withColumn("is_current", F.col("valid_to") == last)
