"""Streams reach the same final result as the batch jobs, also across batches and restarts."""

import shutil
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bookwright.operators import ledger as lg
from bookwright.plans import accounts, holdings
from bookwright.sources.tables import Tables
from bookwright.streaming import jobs, runner
from tests.compare import assert_same_rows, rows_of


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(runner, "BATCH_BYTES", 1)


def same(a, b):
    cols = a.columns
    assert_same_rows(rows_of(a.collect(), cols), rows_of(b.select(*cols).collect(), cols), cols)


def split_copy(spark, src_dir, dst_dir, name, parts, order):
    """Copy a table into ``parts`` files by ``order`` so a stream sees several batches."""
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    df.repartitionByRange(parts, order).write.mode("errorifexists").parquet(f"{dst_dir}/{name}.parquet")


def copy_tables(src_dir, dst_dir, names):
    for n in names:
        shutil.copy(f"{src_dir}/{n}.parquet", f"{dst_dir}/{n}.parquet")


def test_holdings_stream_dedup_matches_batch(spark, sf001, scratch_dir):
    split_copy(spark, sf001, scratch_dir, "holding_staging", 4, "row_id")
    got = jobs.holdings_stream_dedup(spark, scratch_dir)
    d = holdings.holdings_dedup_survivors(spark, sf001).filter("survivor").select("row_id")
    s = Tables(spark, sf001).holding_staging.join(d, "row_id").select(
        "row_id", F.rtrim("account_number").alias("account_number"))
    expected = got.select("row_id").join(s, "row_id", "right")
    assert got.count() == d.count()
    same(got.select("row_id", "account_number"), expected)


def test_status_stream_matches_batch(spark, sf001, scratch_dir):
    split_copy(spark, sf001, scratch_dir, "status_requests", 3, "request_seq")
    copy_tables(sf001, scratch_dir, ["job_queue", "job_statuses"])
    got = jobs.status_request_stream_apply(spark, scratch_dir)
    t = Tables(spark, sf001)
    v = lg.validate_requests(t.status_requests, t.job_statuses)
    batch = lg.apply_requests(t.job_queue, v, "2026-07-01 07:00:00", "ops").filter("_changed")
    same(got, batch.select("id", "status_id", "details"))


def test_export_stream_processes_each_file_once(spark, sf001, scratch_dir):
    split_copy(spark, sf001, scratch_dir, "export_elements", 3, "exported_at")
    run = uuid.uuid4().hex
    got = jobs.export_stream_import(spark, scratch_dir, run_id=run)
    batch = accounts.holdings_export_import(spark, sf001).select(*got.columns)
    same(got, batch)
    # The same files delivered again land in a new batch and are skipped.
    again = Path(scratch_dir) / "export_elements.parquet"
    first = sorted(again.glob("*.parquet"))[0]
    shutil.copy(first, again / f"redelivered-{first.name}")
    got2 = jobs.export_stream_import(spark, scratch_dir, run_id=run)
    same(got2, batch)


def test_calendar_alerts_stream_matches_batch(spark, sf001, scratch_dir):
    split_copy(spark, sf001, scratch_dir, "session_staging", 3, "row_id")
    copy_tables(sf001, scratch_dir, ["calendar_days"])
    same(jobs.calendar_change_alerts(spark, scratch_dir), jobs.calendar_change_alerts_batch(spark, sf001))


def test_dedup_restart_with_same_checkpoint_keeps_the_answer(spark, sf001, scratch_dir):
    split_copy(spark, sf001, scratch_dir, "holding_staging", 2, "row_id")
    run = uuid.uuid4().hex
    first = jobs.holdings_stream_dedup(spark, scratch_dir, run_id=run)
    rows = first.collect()
    again = jobs.holdings_stream_dedup(spark, scratch_dir, run_id=run)
    same(again, spark.createDataFrame(rows, first.schema))


def test_unparsable_file_is_quarantined(spark, scratch_dir):
    import datetime as dt

    from bookwright.streaming.runner import stream_root

    t = dt.datetime(2026, 6, 30, 6, 0)
    # Made-up export elements for the test; bad.json holds a truncated element.
    rows = [("good.json", "holdings", t, 0, '{"name": "A", "children": [{"entity_id": 1, "name": "S"}]}'),
            ("bad.json", "holdings", t, 0, '{"name": "B", "children": [{"entity_id": 2}]}'),
            ("bad.json", "holdings", t, 1, '{"name": "B", "chil')]
    df = spark.createDataFrame(rows, "export_file string, export_kind string, exported_at timestamp_ntz, "
                                     "element_pos int, payload string")
    # One element per file part, so the bad file's elements arrive in different micro-batches.
    df.repartition(3, "element_pos", "export_file").write.parquet(f"{scratch_dir}/export_elements.parquet")
    run = uuid.uuid4().hex
    got = jobs.export_stream_import(spark, scratch_dir, run_id=run).collect()
    assert [(r["export_file"], r["entity_id"]) for r in got] == [("good.json", "1")]
    root = stream_root(spark, "export_stream_import", run)
    assert [r["export_file"] for r in jobs.quarantined_files(spark, root).collect()] == ["bad.json"]


def test_an_inactive_newest_download_hides_older_ones(spark):
    staging = spark.sql("""SELECT 1 AS calendar_id, d AS as_of_date, c AS created_at, a AS active, r AS row_id FROM VALUES
        ('2026-06-01', TIMESTAMP_NTZ'2026-05-01 00:00:00', true, 1L),
        ('2026-06-03', TIMESTAMP_NTZ'2026-05-01 00:00:00', true, 2L),
        ('2026-06-01', TIMESTAMP_NTZ'2026-05-02 00:00:00', false, 3L) AS t(d, c, a, r)""")
    days = jobs.newest_download_days(jobs.download_rows(staging))
    assert days.filter("as_of_date IS NOT NULL").isEmpty()
    assert jobs.newest_download_days(jobs.download_rows(staging.filter("row_id < 3"))).count() == 2


@pytest.mark.parametrize("job, table, order, others, log", [
    (jobs.status_request_stream_apply, "status_requests", "request_seq", ["job_queue", "job_statuses"], "log"),
    (jobs.export_stream_import, "export_elements", "element_pos", [], "rows"),
    (jobs.holdings_stream_dedup, "holding_staging", "row_id", [], "log"),
    (jobs.calendar_change_alerts, "session_staging", "row_id", ["calendar_days"], "newest")])
def test_small_files_share_a_batch(spark, sf001, scratch_dir, monkeypatch, job, table, order, others, log):
    monkeypatch.undo()
    split_copy(spark, sf001, scratch_dir, table, 5, order)
    copy_tables(sf001, scratch_dir, others)
    run = uuid.uuid4().hex
    together = job(spark, scratch_dir, run_id=run)
    assert len(list(Path(runner.stream_root(spark, job.__name__, run)).glob(f"{log}/batch_id=*"))) == 1
    monkeypatch.setattr(runner, "BATCH_BYTES", 1)
    same(together, job(spark, scratch_dir))
