"""Due work in its three modes, status request validation and application."""

import datetime as dt

from bookwright.operators import ledger as lg
from bookwright.plans import ledger, runs
from bookwright.sources.tables import SCHEMAS, Tables

T = dt.datetime(2026, 6, 1)
NOW = "2026-07-01 07:00:00"


def defs(spark):
    rows = [
        (1, "early", 1, 3600, -1, -1, None, "imp", "load", None, T, "x", T, "x", True),
        (2, "late", 1, 30000, -1, -1, None, "imp", "load", None, T, "x", T, "x", True),
        (3, "closed-cal", 2, 3600, -1, -1, None, "imp", "load", None, T, "x", T, "x", True),
        (4, "no-cal", 9, 3600, -1, -1, None, "imp", "load", None, T, "x", T, "x", True),
        (5, "ran", 1, 3600, -1, -1, None, "imp", "load", None, T, "x", T, "x", True),
        (6, "failed", 1, 3600, -1, -1, None, "imp", "load", None, T, "x", T, "x", True),
        (7, "inactive", 1, 3600, -1, -1, None, "imp", "load", None, T, "x", T, "x", False),
    ]
    return spark.createDataFrame(rows, SCHEMAS["job_definitions"])


def queue(spark):
    d = dt.date(2026, 7, 1)
    rows = [(100, 5, d, 20, "x", T, "x", T, "x", True), (101, 6, d, 99, "x", T, "x", T, "x", True)]
    return spark.createDataFrame(rows, SCHEMAS["job_queue"])


def calendar(spark):
    d = dt.date(2026, 7, 1)
    tail = (False, False, False, False, 0, 0, 0, 0, 0, T, T, "x", T, "x", True)
    return spark.createDataFrame([(1, d, None, None, None, True) + tail,
                                  (2, d, None, None, None, False) + tail], SCHEMAS["calendar_days"])


def due(spark, **kw):
    out = lg.due_work(defs(spark), queue(spark), calendar(spark), NOW, "t", **kw)
    return {r["definition_id"]: r for r in out.collect()}


def test_default_mode(spark):
    got = due(spark)
    assert set(got) == {1, 6}
    assert all(r["id"] > 101 and r["status_id"] == 10 and r["details"] == "Created" for r in got.values())


def test_date_override_skips_time_and_calendar(spark):
    assert set(due(spark, as_of="2026-07-01")) == {1, 2, 3, 4, 6}


def test_force_skips_everything_but_active(spark):
    assert set(due(spark, force=True)) == {1, 2, 3, 4, 5, 6}


def test_second_run_queues_nothing(spark):
    first = lg.due_work(defs(spark), queue(spark), calendar(spark), NOW, "t")
    q2 = queue(spark).unionByName(first)
    assert lg.due_work(defs(spark), q2, calendar(spark), NOW, "t").count() == 0


def statuses(spark):
    return spark.createDataFrame([(10, "Queued", True), (20, "Posted", True), (30, "Downloaded", True),
                                  (40, "Imported", True), (50, "Completed", False), (99, "Error", False)],
                                 SCHEMAS["job_statuses"])


def test_validation_reasons(spark):
    reqs = [(1, 100, "x", None, None), (2, 100, "x", 15, None), (3, 100, "x", None, "queued "),
            (4, 100, "12.5", 20, None), (5, 100, " 42 ", None, "posted"), (6, 100, "x", 30, "Posted"),
            (7, 999, "f", None, " Downloaded"), (8, 100, None, 50, "completed  ")]
    df = spark.createDataFrame(reqs, SCHEMAS["status_requests"])
    got = {r["request_seq"]: (r["resolved_status_id"], r["reason"])
           for r in lg.validate_requests(df, statuses(spark)).collect()}
    assert got == {1: (None, "no_status"), 2: (None, "unknown_status"), 3: (10, "queued_not_allowed"),
                   4: (20, "details_not_integer"), 5: (20, None), 6: (None, "unknown_status"),
                   7: (None, "unknown_status"), 8: (50, "details_not_integer")}


def test_last_valid_request_wins(spark):
    reqs = [(1, 100, "7", 20, None), (2, 100, "f.json", 30, None), (3, 100, "x", 10, None), (4, 555, "1", 50, None)]
    df = spark.createDataFrame(reqs, SCHEMAS["status_requests"])
    v = lg.validate_requests(df, statuses(spark))
    out = {r["id"]: r for r in lg.apply_requests(queue(spark), v, NOW, "ops").collect()}
    assert (out[100]["status_id"], out[100]["details"], out[100]["modified_by"]) == (30, "f.json", "ops")
    assert out[101]["modified_by"] == "x"


def test_outcome_of_each_request(spark, sf001):
    t = Tables(spark, sf001)
    known = {r.id for r in t.job_queue.select("id").collect()}
    valid = {r.request_seq: r.valid for r in ledger.status_request_validation(spark, sf001).collect()}
    requests = t.status_requests.collect()
    last = {}
    for r in sorted(requests, key=lambda r: r.request_seq):
        if valid[r.request_seq]:
            last[r.job_id] = r.request_seq
    found = {r.request_seq: r.changed_row for r in ledger.job_status_request_outcomes(spark, sf001).collect()}
    assert found == {r.request_seq: r.job_id in known and last.get(r.job_id) == r.request_seq for r in requests}
    assert set(found.values()) == {True, False}


def test_missed_runs_are_the_trading_days_without_a_live_run(spark, sf001, scratch_dir):
    t = Tables(spark, sf001)
    queue, days = t.job_queue.collect(), {}
    for r in t.calendar_days.filter("trade_day").collect():
        days.setdefault(r.calendar_id, set()).add(r.as_of_date)
    expected = set()
    for d in t.job_definitions.filter("active").collect():
        own = [q for q in queue if q.definition_id == d.id]
        live = {q.as_of_date for q in own if q.active and q.status_id != 99}
        first = min((q.as_of_date for q in own), default=dt.date.max)
        expected |= {(d.id, day) for day in days.get(d.calendar_id, ()) if first <= day < dt.date(2026, 7, 1)} - {
            (d.id, day) for day in live}
    rows = ledger.missed_runs_backfill(spark, sf001).collect()
    assert len(rows) == len(expected) and {(r.definition_id, r.as_of_date) for r in rows} == expected
    assert len({r.id for r in rows} - {q.id for q in queue}) == len(rows)
    assert runs.run_missed_backfill(spark, sf001, scratch_dir, "1") == len(rows)
    assert runs.run_missed_backfill(spark, sf001, scratch_dir, "2") == 0
