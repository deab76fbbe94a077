"""Approximate reports stay inside their error bounds; exact reports add up."""

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from bookwright.operators import reports as operators
from bookwright.sources.tables import Tables


def test_a_difference_of_exactly_one_percent_is_no_mismatch(spark):
    positions = spark.sql("""SELECT DATE'2026-06-26' AS as_of_date, * FROM VALUES
        ('A', CAST(0.3465 AS DECIMAL(38,20))), ('B', 0.3464), ('C', 0.3535) AS t(account_number, notional)""")
    master = spark.sql("""SELECT *, true AS active, CAST(0.35 AS DECIMAL(19,4)) AS account_value
        FROM VALUES (1L, 'a '), (2L, 'B'), (3L, 'C'), (4L, 'D') AS t(entity_id, account_number)""")
    rows = operators.account_value_recon(positions, master).collect()
    assert {r["entity_id"]: r["mismatch"] for r in rows} == {1: False, 2: True, 3: False, 4: True}


def held(day, account, entity, notional, name=None, price=None, quantity=None):
    """One made-up position."""
    number = [None if v is None else Decimal(v) for v in (price, quantity, notional)]
    return (dt.date(2026, 6, day), account, entity, name, *number)


HELD = ("as_of_date date, account_number string, entity_id bigint, security_name string, price decimal(38,20), "
        "quantity decimal(38,20), notional decimal(38,20)")


def test_security_master_keeps_what_later_rows_lack(spark):
    df = spark.createDataFrame([
        held(1, "A", 1, "1", "old", "5"), held(2, "A", 1, "1", "b", None), held(2, "B", 1, "1", "a", None),
        held(3, "A", 1, "1", None, None), held(1, "A", 2, None)], HELD)
    df = df.withColumns({c: F.lit(None).cast("string") for c in ("cusip", "symbol", "asset_class")})
    found = {r.entity_id: r for r in operators.security_master(df).collect()}
    r = found[1]
    assert (r.security_name, r.price, r.price_date, r.cusip) == ("a", 5, dt.date(2026, 6, 1), None)
    assert (r.first_held, r.last_held) == (dt.date(2026, 6, 1), dt.date(2026, 6, 3))
    assert (found[2].security_name, found[2].price, found[2].price_date) == (None, None, None)


def test_concentration_with_ties_short_positions_and_zero_totals(spark):
    master = spark.createDataFrame(
        [(1, "A", "x", True), (2, "B ", "x", True), (3, "C", "zero", True), (4, "D", None, True), (5, "E", "gone", False)],
        "entity_id bigint, account_number string, relationship string, active boolean")
    df = spark.createDataFrame([
        held(1, "A", 9, "1000"), held(2, "A", 7, "50"), held(2, "b", 7, "10"), held(2, "B", 6, "60"), held(2, "B", 5, "-20"),
        held(2, "C", 1, "5"), held(2, "C", 2, "-5"), held(2, "D", 3, None), held(2, "E", 1, "9")], HELD)
    found = {r.relationship: tuple(r)[1:] for r in operators.household_concentration(df, master).collect()}
    assert found == {"x": (2, 3, 100, 6, 60, 0.6), "zero": (1, 2, 0, 1, 5, None), None: (1, 1, None, None, None, None)}


def test_growth_leaves_money_that_comes_and_goes_out(spark, sf001):
    df = spark.createDataFrame([
        (dt.date(2026, 5, 29), "A", 1, None, Decimal(10), Decimal(10), Decimal(100)),
        # Up by a tenth, then five times as many shares, then down by a half.
        held(1, "A", 1, "110", price="11", quantity="10"), held(2, "A", 1, "550", price="11", quantity="50"),
        held(3, "A", 1, "275", price="5.5", quantity="50"), held(3, "B", 1, "1", price="5.5", quantity="1")], HELD)
    found = {r.account_number: r for r in operators.account_monthly_returns(df).collect()}
    a = found["A"]
    assert tuple(a)[2:6] == (100, -265, 440, 275) and math.isclose(a.growth, 1.1 * 0.5)
    assert (a.month, found["B"].growth, found["B"].trade_effect) == (dt.date(2026, 6, 1), None, 1)


def test_periods_cover_each_row_once(spark, sf001):
    df = spark.createDataFrame([
        held(1, "A", 1, None, quantity="5"), held(2, "A", 1, None, quantity="5"), held(5, "A", 1, None, quantity="5"),
        held(6, "A", 2, None), held(8, "A", 1, None, quantity="5"), held(8, "A", 2, None)], HELD)
    found = {(r.entity_id, r.valid_from.day): (r.valid_to.day, r.holding_dates, r.is_current)
             for r in operators.position_periods(df).collect()}
    assert found == {(1, 1): (5, 3, False), (1, 8): (8, 1, True), (2, 6): (8, 2, True)}
    p = Tables(spark, sf001).position_history
    assert operators.position_periods(p).agg(F.sum("holding_dates")).first()[0] == p.count()
