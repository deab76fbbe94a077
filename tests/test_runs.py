"""Runs that write: target before statuses, one-partition replacement, safe reruns after a stop."""

import itertools
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from bookwright.operators import schema as sc
from bookwright.plans import accounts as accounts_plans
from bookwright.plans import holdings as holdings_plans
from bookwright.plans import recovery, runs
from bookwright.sources import sinks
from bookwright.sources.tables import SCHEMAS, Tables
from tests.conftest import data_root


def positions(spark, store):
    return spark.read.schema(SCHEMAS["position_history"]).parquet(f"{store}/position_history")


def test_holdings_run_matches_query_and_second_run_moves_on(spark, sf001, scratch_dir):
    report = runs.run_holdings_load(spark, sf001, scratch_dir, "r001")
    assert report["load_date"] == "2026-06-30" and report["inserted"] > 0
    expected = holdings_plans.holdings_daily_load(spark, sf001)
    got = positions(spark, scratch_dir).select(*expected.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    staged = runs.current_holding_staging(spark, sf001, scratch_dir)
    assert staged.filter(F.col("row_status") == "I").count() == 0
    second = runs.run_holdings_load(spark, sf001, scratch_dir, "r002")
    assert second["load_date"] != "2026-06-30"


def test_rerun_after_stop_between_target_and_statuses(spark, sf001, scratch_dir, monkeypatch):
    real = sinks.append_statuses

    def stop_at_final(statuses, root, run_id, phase):
        if phase == 2:
            raise RuntimeError("stopped")
        real(statuses, root, run_id, phase)

    monkeypatch.setattr(sinks, "append_statuses", stop_at_final)
    with pytest.raises(RuntimeError):
        runs.run_holdings_load(spark, sf001, scratch_dir, "r001")
    after_stop = positions(spark, scratch_dir).collect()
    monkeypatch.setattr(sinks, "append_statuses", real)
    report = runs.run_holdings_load(spark, sf001, scratch_dir, "r001")
    assert report["load_date"] == "2026-06-30"
    again = positions(spark, scratch_dir)
    assert again.exceptAll(spark.createDataFrame(after_stop, again.schema)).count() == 0


def test_catch_up_run_equals_one_pass_query(spark, sf001, scratch_dir):
    reports = runs.run_holdings_catch_up(spark, sf001, scratch_dir, "c")
    assert len(reports) >= 2
    expected = holdings_plans.holdings_catch_up_load(spark, sf001)
    got = positions(spark, scratch_dir).select(*expected.columns)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_accounts_run_and_rerun(spark, sf001, scratch_dir):
    counts = runs.run_accounts_load(spark, sf001, scratch_dir, "a001")
    assert counts.count() > 0
    master = sinks.read_latest_snapshot(spark, f"{scratch_dir}/account_master")
    expected = accounts_plans.accounts_daily_load(spark, sf001)
    assert master.exceptAll(expected.select(*master.columns)).count() == 0
    # Every file is now complete, so a second run has no batch and changes nothing.
    runs.run_accounts_load(spark, sf001, scratch_dir, "a002")
    again = sinks.read_latest_snapshot(spark, f"{scratch_dir}/account_master")
    assert again.exceptAll(master).count() == 0


def test_calendar_preview_writes_nothing(spark, sf001, scratch_dir):
    rebuilt = runs.run_calendar_refresh(spark, sf001, scratch_dir, "k001", preview=True)
    assert rebuilt.count() > 0
    assert not sinks.path_exists(spark, f"{scratch_dir}/calendar_days")
    merged = {r["calendar_id"]: r["rows_merged"] for r in
              runs.run_calendar_refresh(spark, sf001, scratch_dir, "k002").collect()}
    assert set(merged) == {1, 4}


def test_queue_twice_queues_nothing_the_second_time(spark, sf001, scratch_dir):
    first = runs.run_queue_due_jobs(spark, sf001, scratch_dir, "q001")
    assert first > 0
    assert runs.run_queue_due_jobs(spark, sf001, scratch_dir, "q002") == 0


def test_load_report_predicts_the_run(spark, sf001, scratch_dir):
    from bookwright.plans import calendar as calendar_plans

    predicted = calendar_plans.holdings_load_report(spark, sf001).first()
    report = runs.run_holdings_load(spark, sf001, scratch_dir, "p001")
    assert str(predicted["load_date"]) == report["load_date"]
    assert (predicted["rows_deleted"], predicted["rows_inserted"]) == (report["deleted"], report["inserted"])
    assert predicted["warning"] == report["warning"]


def written(spark, store, table):
    return spark.read.parquet(f"{store}/{table}").drop("run")


@pytest.mark.parametrize("run, table", [
    (runs.run_holdings_load, "position_history"), (runs.run_accounts_load, "account_master"),
    (runs.run_calendar_refresh, "calendar_days"), (runs.run_queue_due_jobs, "job_queue"),
    (runs.run_status_update, "job_queue"), (runs.run_export_staging, "holdings_staging")])
def test_a_repeated_run_id_ends_with_the_same_table(spark, sf001, scratch_dir, run, table):
    run(spark, sf001, scratch_dir, "s1")
    first = written(spark, scratch_dir, table)
    before = spark.createDataFrame(first.collect(), first.schema)
    run(spark, sf001, scratch_dir, "s1")
    again = written(spark, scratch_dir, table)
    assert before.count() == again.count() > 0
    assert again.exceptAll(before).isEmpty()


def test_ledger_goes_from_queued_to_posted_to_failed_and_is_queued_again(spark, sf001, scratch_dir):
    requests = "request_seq bigint, job_id bigint, details string, status_id int, status_name string"
    n = runs.run_queue_due_jobs(spark, sf001, scratch_dir, "l1")
    added = runs.current_ledger(spark, sf001, scratch_dir).orderBy(F.desc("id")).first()
    posted = spark.createDataFrame([(1, added["id"], "77", 20, None)], requests)
    runs.run_status_update(spark, sf001, scratch_dir, "l2", requests=posted)
    assert runs.run_queue_due_jobs(spark, sf001, scratch_dir, "l3") == 0 < n
    failed = spark.createDataFrame([(2, added["id"], "made up for the test", 99, None)], requests)
    runs.run_status_update(spark, sf001, scratch_dir, "l4", requests=failed)
    assert runs.run_queue_due_jobs(spark, sf001, scratch_dir, "l5") == 1
    ledger = runs.current_ledger(spark, sf001, scratch_dir).filter(F.col("definition_id") == added["definition_id"])
    assert ledger.filter((F.col("id") >= added["id"])).select("status_id").orderBy("id").collect() == [(99,), (10,)]


def test_only_changed_statuses_are_logged(spark, sf001, scratch_dir):
    before = runs.current_holding_staging(spark, sf001, scratch_dir).select("row_id", F.col("row_status").alias("old"))
    runs.run_holdings_load(spark, sf001, scratch_dir, "c1")
    after = runs.current_holding_staging(spark, sf001, scratch_dir)
    changed = after.join(before, "row_id").filter(~F.col("old").eqNullSafe(F.col("row_status"))).count()
    logged = spark.read.parquet(f"{scratch_dir}/holding_staging_status").filter("not purged")
    assert logged.count() == changed > 0


def test_export_staging_appends_each_file_once(spark, sf001, scratch_dir):
    report = runs.run_export_staging(spark, sf001, scratch_dir, "e1").collect()
    assert {r["status"] for r in report} == {"imported", "rejected"}
    assert all(r["rows_appended"] == 0 for r in report if r["bad_elements"])
    for kind in ("accounts", "holdings"):
        rows = written(spark, scratch_dir, f"{kind}_staging")
        assert rows.count() == rows.select("row_id").distinct().count()
        assert rows.count() == sum(r["rows_appended"] for r in report if r["export_kind"] == kind)
    assert runs.run_export_staging(spark, sf001, scratch_dir, "e2").isEmpty()


class Stopped(Exception):
    pass


@pytest.fixture
def stop_at(monkeypatch):
    """Stop the n-th write from here on when only part of its files is in place."""
    real = DataFrameWriter.parquet

    def arm(n):
        writes = itertools.count(1)

        def parquet(self, path, *args, **kwargs):
            real(self, path, *args, **kwargs)
            if next(writes) == n:
                (Path(path) / "_SUCCESS").unlink()
                for part in sorted(Path(path).rglob("*.parquet"))[::2]:
                    part.unlink()
                raise Stopped

        monkeypatch.setattr(DataFrameWriter, "parquet", parquet)

    yield arm


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b.select(*a.columns)).isEmpty()


@pytest.mark.parametrize("next_id", ["r1", "r2"])
def test_history_survives_a_stop_at_any_write(spark, tmp_path, stop_at, next_id):
    base = str(data_root() / "sf0.001")
    expected = holdings_plans.holdings_daily_load(spark, base).persist()
    for n in itertools.count(1):
        store = f"{tmp_path}/{n}"
        stop_at(n)
        try:
            runs.run_holdings_load(spark, base, store, "r1")
            break
        except Stopped:
            stop_at(0)
            runs.run_holdings_load(spark, base, store, next_id)
        assert same_rows(positions(spark, store), expected)
    assert n == 5


def test_loads_read_what_an_import_appended(spark, sf001, scratch_dir):
    runs.run_export_staging(spark, sf001, scratch_dir, "1")
    before = Tables(spark, sf001).holding_staging.count()
    appended = runs.current_holding_staging(spark, sf001, scratch_dir).count() - before
    assert appended == spark.read.parquet(f"{scratch_dir}/holdings_staging").count() > 0
    runs.run_holdings_load(spark, sf001, scratch_dir, "2")
    expected = holdings_plans.holdings_import_and_load(spark, sf001)
    assert same_rows(positions(spark, scratch_dir), expected)
    runs.run_accounts_load(spark, sf001, scratch_dir, "2")
    assert same_rows(runs.current_master(spark, sf001, scratch_dir), accounts_plans.accounts_daily_load(spark, sf001))
    assert runs.current_account_staging(spark, scratch_dir).filter("row_status is null").isEmpty()


def test_files_of_a_stopped_import_are_left_to_the_next(spark, tmp_path, stop_at):
    base = str(data_root() / "sf0.001")
    complete = runs.run_export_staging(spark, base, f"{tmp_path}/0", "1").persist()
    for n in (1, 3, 4, 8):
        store = f"{tmp_path}/{n}"
        stop_at(n)
        with pytest.raises(Stopped):
            runs.run_export_staging(spark, base, store, "1")
        stop_at(0)
        second = runs.run_export_staging(spark, base, store, "2")
        if n < 5:
            assert same_rows(second, complete)
        staged = runs.current_holding_staging(spark, base, store)
        assert staged.count() == staged.select("row_id").distinct().count()
        assert same_rows(staged, runs.current_holding_staging(spark, base, f"{tmp_path}/0"))
        assert same_rows(runs.current_account_staging(spark, store), runs.current_account_staging(spark, f"{tmp_path}/0"))
    with pytest.raises(ValueError):
        runs.run_export_staging(spark, base, store, "1")


def test_day_end_reconciles_the_tables_it_wrote(spark, sf001, scratch_dir):
    report = runs.run_day_end(spark, sf001, scratch_dir, "1").collect()
    master = runs.current_master(spark, sf001, scratch_dir).filter("active").collect()
    held = positions(spark, scratch_dir)
    day = held.agg(F.max("as_of_date")).first()[0]
    assert day > Tables(spark, sf001).position_history.agg(F.max("as_of_date")).first()[0]
    sums = {}
    for r in held.filter(F.col("as_of_date") == day).collect():
        n, total = sums.get(r.account_number.rstrip(" ").lower(), (0, None))
        total = total if r.notional is None else (total or 0) + r.notional
        sums[r.account_number.rstrip(" ").lower()] = n + 1, total
    found = {r.entity_id: r for r in report if r.entity_id is not None}
    assert len(found) == len(master) and {r.as_of_date for r in report} == {day}
    for m in master:
        n, total = sums.get((m.account_number or "").rstrip(" ").lower(), (0, None))
        r = found[m.entity_id]
        assert (r.positions, r.positions_notional is None) == (n, total is None)
        if total is not None:
            assert abs(r.positions_notional - total) <= 0.00005
        known = total is not None and m.account_value is not None
        match = known and abs(m.account_value - r.positions_notional) <= abs(m.account_value) / 100
        assert r.result == ("no_positions" if not n else "match" if match else "mismatch")
    known = {(m.account_number or "").rstrip(" ").lower() for m in master}
    assert {r.account_number.rstrip(" ").lower() for r in report if r.result == "no_account"} == set(sums) - known


def test_every_later_insert_uses_the_declared_defaults(spark, sf001, scratch_dir):
    runs.run_ledger_defaults(spark, sf001, scratch_dir, "1", {**runs.LEDGER_DEFAULTS, "priority": "5"})
    first = spark.createDataFrame([(7, None), (8, "given")], "definition_id int, details string")
    rows = {r.definition_id: r for r in runs.run_ledger_insert(spark, sf001, scratch_dir, "2", first).collect()}
    assert (rows[7].details, rows[8].details, rows[7].status_id, rows[7].created_by, rows[7].active) == (
        None, "given", 10, "svc_loader", True)
    # Runs in between change columns and add rows, but keep what the table declares.
    runs.run_ledger_day(spark, sf001, scratch_dir, "3")
    second = runs.run_ledger_insert(spark, sf001, scratch_dir, "4", spark.createDataFrame([(9,)], "definition_id int")).first()
    assert (second.details, second.status_id, second.modified_by) == ("Created", 10, "svc_loader")
    assert second.id > max(r.id for r in rows.values())
    ledger = runs.current_ledger(spark, sf001, scratch_dir)
    assert ledger.count() == ledger.select("id").distinct().count() and "priority" not in ledger.columns


def test_applied_column_changes_are_read_back_and_refused_ones_change_nothing(spark, sf001, scratch_dir):
    changes = [("job_queue", "status_id", "bigint", False), ("job_queue", "priority", "int", False),
               ("account_master", "senior_advisor", "string", False), ("account_master", "created_by", "string", True)]
    before = Tables(spark, sf001)
    report = {(r.table_name, r.column_name): r.applied for r in
              runs.run_column_changes(spark, sf001, scratch_dir, "1", changes).collect()}
    assert report == {("job_queue", "status_id"): True, ("job_queue", "priority"): False,
                      ("account_master", "senior_advisor"): False, ("account_master", "created_by"): True}
    ledger = runs.current_ledger(spark, sf001, scratch_dir)
    assert dict(ledger.dtypes)["status_id"] == "bigint"
    assert same_rows(ledger.withColumn("status_id", F.col("status_id").cast("int")), before.job_queue)
    part = next(Path(f"{scratch_dir}/job_queue/run=1").glob("*.parquet"))
    assert not pq.read_schema(part).field("status_id").nullable and pq.read_schema(part).field("details").nullable
    assert same_rows(runs.current_master(spark, sf001, scratch_dir), before.account_master)
    # The ledger's own runs go on with the changed column.
    assert runs.run_queue_due_jobs(spark, sf001, scratch_dir, "2") > 0
    refused = runs.run_column_changes(spark, sf001, f"{scratch_dir}/b", "1", changes[2:3])
    assert not refused.first().applied and not sinks.finished(spark, f"{scratch_dir}/b/account_master/run=*")


def test_a_whole_ledger_day_queues_again_what_was_just_moved_to_error(spark, sf001, scratch_dir, tmp_path):
    t = Tables(spark, sf001)
    for name in ("job_definitions", "calendar_days", "job_statuses"):
        getattr(t, name).write.parquet(f"{tmp_path}/{name}.parquet")
    due = runs.lg.due_work(t.job_definitions, t.job_queue.limit(0), t.calendar_days, runs.NOW, "x").select("definition_id")
    a, b = sorted(r[0] for r in due.limit(2).collect())
    day = "date'2026-07-01' as as_of_date"
    stamp = "timestamp_ntz'2026-07-01 01:00:00'"
    audit = f"{stamp} as created_at, 'x' as created_by, {stamp} as modified_at, 'x' as modified_by, true as active"
    # Made-up ledger and requests: job 1 runs and fails now, job 2 had failed and goes on.
    spark.sql(f"select 1L as id, {a} as definition_id, {day}, 20 as status_id, '5' as details, {audit} union all "
              f"select 2L, {b}, {day}, 99, 'failed', {audit}").write.parquet(f"{tmp_path}/job_queue.parquet")
    requests = spark.createDataFrame([(1, 1, "broken", 99, None), (2, 2, "file", 30, None), (3, 5, "x", 99, None)],
                                     SCHEMAS["status_requests"])
    requests.write.parquet(f"{tmp_path}/status_requests.parquet")
    done = runs.run_ledger_day(spark, str(tmp_path), scratch_dir, "1")
    assert {r.request_seq: r.changed_row for r in done["requests"].collect()} == {1: True, 2: True, 3: False}
    open_rows = {r.definition_id: r for r in done["open"].collect()}
    assert done["queued"] == due.count() - 1 == sum(r.queued_now for r in open_rows.values())
    assert open_rows[a].queued_now and open_rows[a].action == "request_export"
    assert not open_rows[b].queued_now and (open_rows[b].id, open_rows[b].action) == (2, "import")
    again = runs.run_ledger_day(spark, str(tmp_path), scratch_dir, "2")
    assert again["queued"] == 0 and again["requests"].isEmpty()
    assert sc.declared_defaults(runs.current_ledger(spark, str(tmp_path), scratch_dir)) == {}


def test_a_resumed_load_changes_nothing_and_a_change_would_be_counted(spark, sf001):
    found = {r.job: r for r in recovery.load_restart_recovery(spark, sf001).collect()}
    assert set(found) == {"holdings_daily_load", "accounts_daily_load"}
    assert all(r.target_rows == r.resumed_rows > 0 == r.rows_changed_by_resume for r in found.values())
    assert found["holdings_daily_load"].target_rows == holdings_plans.holdings_daily_load(spark, sf001).count()
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y"), (3, "z")], "k int, v string")
    b = spark.createDataFrame([(1, "x"), (2, "n"), (3, "changed")], "k int, v string")
    assert tuple(recovery._report("a", a, b, F.col("k") < 3).first()) == ("a", 4, 3, 3)
