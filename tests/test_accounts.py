"""Account master synchronisation: the one-pass form against batches applied one by one."""

import datetime as dt

from pyspark.sql import functions as F

from bookwright.operators import accounts as acc
from bookwright.plans import accounts
from bookwright.sources.tables import SCHEMAS, Tables

NOW = "2026-07-01 07:00:00"
T0 = dt.datetime(2026, 1, 1)
ROWS = ("export_file string, element_pos int, entity_id string, account_name string, account_number string, "
        "relationship string, inception_date string, registration string, account_value string, "
        "senior_advisor string, senior_manager_1 string, senior_manager_2 string, market_leader string, "
        "pcs string, financial_service string, erisa_pooled_plan string, discretionary string, "
        "risk_profile string, risk_profile_date string, total_net_worth string, liquid_net_worth string, "
        "o_account string")


def text_row(file, pos, eid, name):
    return (file, pos, eid, name, "N" + str(eid), None, None, None, "10", " - ", None, None, None, None,
            None, "1", "0", None, None, None, None, None)


def master_row(eid, name, active):
    return (eid, name, "N" + str(eid)) + (None,) * 17 + (T0, "old", T0, "old", active)


BATCHES = [
    ("b1.json", dt.datetime(2026, 6, 1), [(0, "1", "one"), (1, "2", "two"), (2, "x", "bad"), (3, "2", "two-b")]),
    ("b0.json", dt.datetime(2026, 5, 1), [(0, "3", "three")]),
    ("b2.json", dt.datetime(2026, 6, 2), [(0, "1", "one-c"), (1, "07", "seven")]),
    ("b3.json", dt.datetime(2026, 6, 3), [(0, "bad", "nothing valid")]),
]
MASTER = [(1, "one-old", True), (4, "four", True), (5, "five", False)]


def brute_force():
    """Apply the batches one at a time, in arrival order, as plain Python."""
    state = {e: {"name": n, "active": a, "created": "old", "modified": "old"} for e, n, a in MASTER}
    for _, _, elements in sorted(BATCHES, key=lambda b: b[1]):
        valid = {}
        for pos, eid, name in elements:
            if eid.strip().lstrip("+-").isdigit():
                e = int(eid)
                if e not in valid or pos > valid[e][0]:
                    valid[e] = (pos, name)
        if not valid:
            continue
        for e, rec in state.items():
            if e in valid:
                rec["name"] = valid[e][1]
            else:
                rec["active"] = False
            rec["modified"] = "t"
        for e, (_, name) in valid.items():
            if e not in state:
                state[e] = {"name": name, "active": True, "created": "t", "modified": "t"}
    return state


def frames(spark):
    rows = [text_row(f, p, e, n) for f, _, els in BATCHES for p, e, n in els]
    arrivals = spark.createDataFrame([(f, t) for f, t, _ in BATCHES], "export_file string, exported_at timestamp_ntz")
    master = spark.createDataFrame([master_row(*m) for m in MASTER], SCHEMAS["account_master"])
    return spark.createDataFrame(rows, ROWS), arrivals, master


def test_one_pass_equals_sequential(spark):
    rows, arrivals, master = frames(spark)
    survivors = acc.batch_survivors(rows, arrivals)
    out = {r["entity_id"]: r for r in acc.synchronise(master, survivors, NOW, "t").collect()}
    expected = brute_force()
    assert set(out) == set(expected)
    for e, rec in expected.items():
        r = out[e]
        assert (r["account_name"], r["active"], r["created_by"], r["modified_by"]) == (
            rec["name"], rec["active"], rec["created"], rec["modified"]), e
    assert out[7]["senior_advisor"] is None and out[7]["erisa_pooled_plan"] is True


def test_merge_actions(spark):
    rows, arrivals, master = frames(spark)
    survivors = acc.batch_survivors(rows, arrivals)
    got = {(r["export_file"], r["entity_id"]): r["merge_action"] for r in acc.merge_actions(master, survivors).collect()}
    expected = {
        ("b0.json", 1): "deactivate", ("b0.json", 4): "deactivate", ("b0.json", 5): "deactivate",
        ("b0.json", 3): "insert",
        ("b1.json", 1): "update", ("b1.json", 2): "insert", ("b1.json", 3): "deactivate",
        ("b1.json", 4): "deactivate", ("b1.json", 5): "deactivate",
        ("b2.json", 1): "update", ("b2.json", 7): "insert", ("b2.json", 2): "deactivate",
        ("b2.json", 3): "deactivate", ("b2.json", 4): "deactivate", ("b2.json", 5): "deactivate",
    }
    assert got == expected


def test_staging_statuses(spark):
    rows, _, _ = frames(spark)
    got = {(r["export_file"], r["element_pos"]): r["row_status"] for r in acc.staging_statuses(rows).collect()}
    assert got[("b1.json", 1)] == "D" and got[("b1.json", 3)] == "C" and got[("b1.json", 2)] == "E"
    assert got[("b3.json", 0)] == "E"


def test_no_batches_leaves_master_unchanged(spark):
    rows, arrivals, master = frames(spark)
    none = acc.batch_survivors(rows.filter(F.lit(False)), arrivals)
    out = acc.synchronise(master, none, NOW, "t")
    assert out.exceptAll(master.select(*out.columns)).count() == 0


def test_reactivate_option(spark):
    rows, arrivals, master = frames(spark)
    survivors = acc.batch_survivors(rows, arrivals)
    out = {r["entity_id"]: r["active"] for r in acc.synchronise(master, survivors, NOW, "t", reactivate=True).collect()}
    assert out[1] is True and out[7] is True and out[2] is False and out[5] is False


def test_attribute_changes_of_each_batch(spark):
    rows, arrivals, master = frames(spark)
    found = acc.attribute_changes(master, acc.batch_survivors(rows, arrivals)).collect()
    names = {(r.export_file, r.entity_id, r.attribute): (r.old_value, r.new_value) for r in found}
    assert len(names) == len(found)
    assert {k: v for k, v in names.items() if k[2] in ("active", "account_name")} == {
        ("b0.json", 3, "active"): (None, "true"), ("b0.json", 1, "active"): ("true", "false"),
        ("b0.json", 4, "active"): ("true", "false"),
        ("b1.json", 1, "account_name"): ("one-old", "one"), ("b1.json", 2, "active"): (None, "true"),
        ("b1.json", 3, "active"): ("true", "false"),
        ("b2.json", 1, "account_name"): ("one", "one-c"), ("b2.json", 7, "active"): (None, "true"),
        ("b2.json", 2, "active"): ("true", "false")}
    assert names[("b1.json", 1, "account_value")] == (None, "10.0000")
    assert names[("b1.json", 1, "erisa_pooled_plan")] == (None, "true")
    assert ("b2.json", 1, "account_value") not in names


def test_replaying_the_changes_gives_the_final_master(spark, sf001):
    def text(df):
        return {r[0]: dict(zip(columns, r[1:])) for r in df.select(
            "entity_id", *[F.col(c).cast("string") for c in columns]).collect()}

    columns = [*acc.ATTRIBUTES, "active"]
    master = Tables(spark, sf001).account_master
    state, final = text(master), text(accounts.accounts_daily_load(spark, sf001))
    order = {r.export_file: r.batch_order for r in accounts.accounts_batch_order(spark, sf001).collect()}
    changes = accounts.account_master_changes(spark, sf001).collect()
    assert len({r.export_file for r in changes}) > 1 and len({r.attribute for r in changes}) > 10
    for r in sorted(changes, key=lambda r: order[r.export_file]):
        if r.entity_id in state:
            assert state[r.entity_id][r.attribute] == r.old_value
            state[r.entity_id][r.attribute] = r.new_value
    assert state == {e: final[e] for e in state}
