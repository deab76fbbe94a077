"""Ledger jobs: queue due work, list open work, validate and apply status requests, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookwright.operators import ledger as lg
from bookwright.plans.clock import LOADER, NOW, OPS_USER, TODAY
from bookwright.plans.runs import run_ledger_day
from bookwright.session import new_store
from bookwright.sources.tables import Tables


def queue_due_jobs(spark: SparkSession, base_dir: str, now=NOW, user=LOADER, id=None, name=None) -> DataFrame:
    """Morning run: new queued rows for active jobs due today on their calendar and not yet run."""
    t = Tables(spark, base_dir)
    return lg.due_work(t.job_definitions, t.job_queue, t.calendar_days, now, user, id=id, name=name)


def queue_jobs_for_date(spark: SparkSession, base_dir: str, as_of="2026-06-27", now=NOW, user=LOADER) -> DataFrame:
    """Queue every active job for a given date unless it already ran, ignoring time and calendar."""
    t = Tables(spark, base_dir)
    return lg.due_work(t.job_definitions, t.job_queue, t.calendar_days, now, user, as_of=as_of)


def missed_runs_backfill(spark: SparkSession, base_dir: str, now=NOW, user=LOADER) -> DataFrame:
    """After an outage: new queued rows for every trading day that an active job missed since its first run."""
    t = Tables(spark, base_dir)
    return lg.missed_runs(t.job_definitions, t.job_queue, t.calendar_days, now, user)


def queue_jobs_forced(spark: SparkSession, base_dir: str, now=NOW, user=LOADER) -> DataFrame:
    """Queue every active job for today even if it already ran."""
    t = Tables(spark, base_dir)
    return lg.due_work(t.job_definitions, t.job_queue, t.calendar_days, now, user, force=True)


def open_jobs_next_step(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open ledger rows with export window and the orchestrator's next step."""
    t = Tables(spark, base_dir)
    w = lg.open_work(t.job_queue, t.job_statuses, t.job_definitions, t.calendar_days)
    return w.select("id", "job_name", "as_of_date", "status_name", "start_date", "end_date",
                    "action", "target", "argument")


def status_request_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each requested status change with its resolved status and the first rejection reason."""
    t = Tables(spark, base_dir)
    v = lg.validate_requests(t.status_requests, t.job_statuses)
    return v.select("request_seq", "resolved_status_id", "valid", "reason")


def job_status_update(spark: SparkSession, base_dir: str, now=NOW, user=OPS_USER) -> DataFrame:
    """The whole ledger after applying the last valid request per job."""
    t = Tables(spark, base_dir)
    v = lg.validate_requests(t.status_requests, t.job_statuses)
    return lg.apply_requests(t.job_queue, v, now, user).drop("_changed")


def job_status_request_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request, whether applying the batch changed a ledger row."""
    t = Tables(spark, base_dir)
    v = lg.validate_requests(t.status_requests, t.job_statuses)
    return lg.request_outcomes(t.job_queue, v)


def ledger_day_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the status requests, queue what is due, and list the next step of everything then open."""
    done = run_ledger_day(spark, base_dir, new_store(spark, "ledger-day"), "day")
    return done["open"].select("id", "definition_id", "job_name", "as_of_date", "status_name", "start_date", "end_date",
                               "action", "target", "argument", "queued_now")


def job_sla_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per export job: completed, failed and open runs, error rate and date range."""
    t = Tables(spark, base_dir)
    return lg.status_counts(t.job_queue, t.job_statuses, t.job_definitions)


def ledger_duplicate_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs holding more than one live, non-failed ledger row for one date."""
    return lg.duplicate_runs(Tables(spark, base_dir).job_queue)


def job_backlog_age(spark: SparkSession, base_dir: str, today=TODAY) -> DataFrame:
    """Age in trading days of every open ledger row."""
    t = Tables(spark, base_dir)
    return lg.backlog_age(t.job_queue, t.job_statuses, t.job_definitions, t.calendar_days, today)
