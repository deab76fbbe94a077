"""Scheduled runs that write their results.

Inputs are read from ``base_dir`` and everything a run writes goes under
``store_dir``.  Each run writes its target first and its final staging statuses
second, and reads only what earlier runs wrote.  So a run that was stopped can be
repeated under the same id: it finds the same pending rows and writes the same
tables again.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.functions.periods import SATURDAY, ZERO_DATE
from bookwright.functions.values import ts_literal
from bookwright.operators import accounts as acc
from bookwright.operators import calendar as cal
from bookwright.operators import holdings as h
from bookwright.operators import ledger as lg
from bookwright.operators import reports as rp
from bookwright.operators import schema as sc
from bookwright.operators import trade_dates as td
from bookwright.plans.clock import CALENDAR_USER, DEFAULT_CALENDAR, LOADER, NOW, OPS_USER
from bookwright.sources import exports as ex
from bookwright.sources import sinks
from bookwright.sources.tables import AUDIT, SCHEMAS, Tables

ACCOUNT_STAGING = (f"row_id bigint, element_pos int, {', '.join(f'{c} string' for c in ex.ACCOUNT_COLUMNS)}, "
                   f"import_file string, row_status string, {AUDIT}")
IMPORT_REPORT = "export_kind string, export_file string, status string, rows_appended bigint, bad_elements bigint"

log = logging.getLogger(__name__)


def _positions(spark: SparkSession, t: Tables, store_dir: str) -> tuple[DataFrame, str]:
    root = f"{store_dir}/position_history"
    if not sinks.finished(spark, root):
        sinks.write_partitioned(t.position_history, root, "as_of_date")
    return current_positions(spark, t.base_dir, store_dir), root


def current_positions(spark: SparkSession, base_dir: str, store_dir: str) -> DataFrame:
    """The position history as the last load left it."""
    base, root = Tables(spark, base_dir).position_history, f"{store_dir}/position_history"
    if not sinks.finished(spark, root):
        return base
    return spark.read.schema(SCHEMAS["position_history"]).parquet(root).select(*base.columns)


def current_master(spark: SparkSession, base_dir: str, store_dir: str, before: str | None = None) -> DataFrame:
    """The account master as the last load (earlier than ``before``, if given) left it."""
    written = sinks.read_latest_snapshot(spark, f"{store_dir}/account_master", before)
    return Tables(spark, base_dir).account_master if written is None else written


def _imported(spark: SparkSession, store_dir: str, kind: str, through: str | None = None) -> DataFrame:
    """Staging rows that imports (up to run ``through``, if given) have appended.

    An import counts once its report is written, which it writes last.
    """
    runs = [r for r in sinks.finished_runs(spark, f"{store_dir}/{kind}_imports") if through is None or r <= through]
    schema = SCHEMAS["holding_staging"] if kind == "holdings" else ACCOUNT_STAGING
    return sinks.read_runs(spark, f"{store_dir}/{kind}_staging", runs, schema)


def current_holding_staging(spark: SparkSession, base_dir: str, store_dir: str,
                            before: str | None = None) -> DataFrame:
    """Holdings staging: given and imported rows, with every status that runs have set.

    With ``before``, imports up to that run and statuses of earlier runs count.
    """
    rows = Tables(spark, base_dir).holding_staging.unionByName(_imported(spark, store_dir, "holdings", before))
    return sinks.overlay_statuses(spark, rows, f"{store_dir}/holding_staging_status", before)


def current_account_staging(spark: SparkSession, store_dir: str, before: str | None = None) -> DataFrame:
    """Accounts staging: all imported rows with every status that runs have set; see :func:`current_holding_staging`."""
    return sinks.overlay_statuses(spark, _imported(spark, store_dir, "accounts", before),
                                  f"{store_dir}/accounts_staging_status", before)


def current_ledger(spark: SparkSession, base_dir: str, store_dir: str, before: str | None = None) -> DataFrame:
    """The work ledger as the last run (earlier than ``before``, if given) left it."""
    written = sinks.read_latest_snapshot(spark, f"{store_dir}/job_queue", before)
    return Tables(spark, base_dir).job_queue if written is None else written


def _changed(statuses: DataFrame) -> DataFrame:
    """The rows whose status differs from ``_before``, as rows of the status log."""
    return statuses.filter(~F.col("row_status").eqNullSafe(F.col("_before"))).select(
        "row_id", "row_status", "modified_at", "modified_by", F.lit(False).alias("purged"))


def run_holdings_load(spark: SparkSession, base_dir: str, store_dir: str, run_id: str, now=NOW,
                      user=LOADER, load_date=None, calendar_id: int = DEFAULT_CALENDAR) -> dict:
    """One daily holdings load; returns the load date and rows deleted and inserted."""
    t = Tables(spark, base_dir)
    status_root = f"{store_dir}/holding_staging_status"
    staging = current_holding_staging(spark, base_dir, store_dir, run_id).withColumn("_before", F.col("row_status"))
    positions, root = _positions(spark, t, store_dir)
    parts = h.daily_load(staging, positions, t.system_lookups, now, user, load_date)
    scrubbed = parts["scrubbed"].persist()
    purged = staging.join(scrubbed.select("row_id"), "row_id", "left_anti").select(
        "row_id", "row_status", "modified_at", "modified_by", F.lit(True).alias("purged"))
    # Error and duplicate flags are kept even if the load below fails.
    sinks.append_statuses(_changed(scrubbed).unionByName(purged), status_root, run_id, 1)
    day = scrubbed.filter("_survivor").agg(F.max("_date")).first()[0] if load_date is None else load_date
    report = {"load_date": None if day is None else str(day), "deleted": 0, "inserted": 0}
    if day is None:
        scrubbed.unpersist()
        return report
    expected = td.trade_date_add(
        spark.range(1).select(F.to_date(F.lit(str(now)[:10])).alias("d")), t.calendar_days, "Day", -1, "d",
        calendar_id, 0, out="expected").first()["expected"]
    if expected is not None and str(expected) != str(day):
        log.warning("holdings load date %s is not the previous trading day %s", day, expected)
    report["warning"] = expected is not None and str(expected) != str(day)
    d = F.lit(str(day)).cast("date")
    report["deleted"] = positions.filter(F.col("as_of_date") == d).count()
    rows = h.new_positions(scrubbed, d, now, user).select(*positions.columns)
    sinks.write_partition(rows, root, "as_of_date", str(day))
    report["inserted"] = spark.read.parquet(f"{root}/as_of_date={day}").count()
    flagged = scrubbed.withColumn("_before", F.col("row_status"))
    sinks.append_statuses(_changed(h.complete(flagged, d, now, user)), status_root, run_id, 2)
    scrubbed.unpersist()
    return report


def run_holdings_catch_up(spark: SparkSession, base_dir: str, store_dir: str, run_id: str, now=NOW,
                          user=LOADER) -> list[dict]:
    """Repeat the daily load, each round on what the previous one wrote, until nothing is pending."""
    reports = []
    while True:
        r = run_holdings_load(spark, base_dir, store_dir, f"{run_id}-{len(reports):04d}", now, user)
        if r["load_date"] is None:
            return reports
        reports.append(r)


def run_accounts_load(spark: SparkSession, base_dir: str, store_dir: str, run_id: str, now=NOW,
                      user=LOADER) -> DataFrame:
    """Load the pending rows of accounts staging: the new master snapshot first, then the staging statuses.

    Files that landed since the last import are appended to staging before that.
    Returns the rows touched per batch and action.
    """
    if run_id not in sinks.finished_runs(spark, f"{store_dir}/accounts_imports"):
        run_export_staging(spark, base_dir, store_dir, run_id, user, ("accounts",))
    staging = current_account_staging(spark, store_dir, run_id)
    pending = staging.filter(F.col("row_status").isNull()).withColumnsRenamed(
        {"import_file": "export_file", "created_at": "exported_at"})
    master = current_master(spark, base_dir, store_dir, run_id)
    survivors = acc.batch_survivors(pending, pending.groupBy("export_file").agg(F.min("exported_at").alias("exported_at")))
    counts = acc.merge_action_counts(master, survivors).cache()
    counts.count()
    sinks.write_snapshot(acc.synchronise(master, survivors, now, user), f"{store_dir}/account_master", run_id)
    statuses = acc.staging_statuses(pending, "row_id").withColumns({
        "modified_at": ts_literal(now), "modified_by": F.lit(user), "purged": F.lit(False)})
    sinks.append_statuses(statuses, f"{store_dir}/accounts_staging_status", run_id, 2)
    return counts


def run_calendar_refresh(spark: SparkSession, base_dir: str, store_dir: str, run_id: str, now=NOW,
                         user=CALENDAR_USER, preview: bool = False, start=None, end=None,
                         calendar_id: int | None = None, zero_date=ZERO_DATE,
                         end_of_week: int = SATURDAY) -> DataFrame:
    """Refresh the calendars with new sessions, or only ``calendar_id``; returns rows merged per calendar.

    In preview mode nothing is written and the rebuilt rows are returned.
    """
    t = Tables(spark, base_dir)
    cal_root = f"{store_dir}/calendar_days"
    stored = sinks.read_latest_snapshot(spark, cal_root, run_id)
    if stored is None:
        stored = t.calendar_days
    staging = sinks.overlay_statuses(spark, t.session_staging, f"{store_dir}/session_staging_status", run_id)
    parts = cal.refresh(staging, stored, t.system_lookups, now, user, start=start, end=end,
                        zero_date=zero_date, end_of_week=end_of_week, calendar_id=calendar_id)
    if preview:
        return parts["rebuilt"]
    # The calendar is written before the staging statuses, so a rerun after a stop is safe.
    sinks.write_snapshot(parts["calendar"].drop("merge_action"), cal_root, run_id)
    purged = staging.join(parts["statuses"].select("row_id"), "row_id", "left_anti").select(
        "row_id", "row_status", "modified_at", "modified_by", F.lit(True).alias("purged"))
    before = staging.select("row_id", F.col("row_status").alias("_before"))
    sinks.append_statuses(_changed(parts["statuses"].join(before, "row_id")).unionByName(purged),
                          f"{store_dir}/session_staging_status", run_id, 2)
    return parts["calendar"].filter(F.col("merge_action").isNotNull()).groupBy("calendar_id").agg(
        F.count("*").alias("rows_merged"))


def _write_ledger(ledger: DataFrame, before: DataFrame, store_dir: str, run_id: str) -> DataFrame:
    """Write the ledger as of this run, with the defaults that it declared before, and read it back."""
    root = f"{store_dir}/job_queue"
    sinks.write_snapshot(sc.declared_like(ledger, before), root, run_id)
    return ledger.sparkSession.read.parquet(f"{root}/run={run_id}")


def run_queue_due_jobs(spark: SparkSession, base_dir: str, store_dir: str, run_id: str, now=NOW,
                       user=LOADER, force: bool = False, as_of=None) -> int:
    """Write the ledger with newly due rows added; returns the number queued."""
    t = Tables(spark, base_dir)
    queue = current_ledger(spark, base_dir, store_dir, run_id)
    new = lg.due_work(t.job_definitions, queue, t.calendar_days, now, user, as_of=as_of, force=force)
    return _write_ledger(queue.unionByName(new), queue, store_dir, run_id).filter(lg.is_new(queue)).count()


def run_missed_backfill(spark: SparkSession, base_dir: str, store_dir: str, run_id: str, now=NOW, user=LOADER) -> int:
    """Write the ledger with all missed runs added; returns the number queued."""
    t = Tables(spark, base_dir)
    queue = current_ledger(spark, base_dir, store_dir, run_id)
    new = lg.missed_runs(t.job_definitions, queue, t.calendar_days, now, user)
    return _write_ledger(queue.unionByName(new), queue, store_dir, run_id).filter(lg.is_new(queue)).count()


def _new_requests(spark: SparkSession, t: Tables, store_dir: str, run_id: str) -> DataFrame:
    """The status requests that arrived since the last run that took them from their table."""
    root = f"{store_dir}/status_request_outcomes"
    seen = sinks.read_runs(spark, root, sinks.finished_runs(spark, root, run_id), "request_seq bigint")
    return t.status_requests.filter(F.col("request_seq") > F.coalesce(seen.agg(F.max("request_seq")).scalar(), F.lit(-1)))


def run_status_update(spark: SparkSession, base_dir: str, store_dir: str, run_id: str, now=NOW,
                      user=OPS_USER, requests: DataFrame | None = None) -> DataFrame:
    """Apply status requests (by default the new ones of ``base_dir``) and write the updated ledger.

    Returns what became of each request.
    """
    t = Tables(spark, base_dir)
    queue = current_ledger(spark, base_dir, store_dir, run_id)
    v = lg.validate_requests(_new_requests(spark, t, store_dir, run_id) if requests is None else requests, t.job_statuses)
    _write_ledger(lg.apply_requests(queue, v, now, user).drop("_changed"), queue, store_dir, run_id)
    outcomes = lg.request_outcomes(queue, v)
    if requests is None:
        sinks.write_snapshot(outcomes, f"{store_dir}/status_request_outcomes", run_id)
    return outcomes


def run_ledger_day(spark: SparkSession, base_dir: str, store_dir: str, run_id: str, now=NOW, user=LOADER,
                   requests_user=OPS_USER) -> dict:
    """Apply the new status requests, queue what is due then, and list what is open after that.

    The ledger is written once, with both changes, and the open work is read from it.
    Returns ``requests`` (what became of each), ``queued`` (the number of new rows) and ``open``.
    """
    t = Tables(spark, base_dir)
    queue = current_ledger(spark, base_dir, store_dir, run_id)
    v = lg.validate_requests(_new_requests(spark, t, store_dir, run_id), t.job_statuses)
    ledger = _write_ledger(lg.day_run(queue, v, t.job_definitions, t.calendar_days, now, user, requests_user),
                           queue, store_dir, run_id)
    outcomes_root = f"{store_dir}/status_request_outcomes"
    sinks.write_snapshot(lg.request_outcomes(queue, v), outcomes_root, run_id)
    new = lg.is_new(queue)
    return {"requests": spark.read.parquet(f"{outcomes_root}/run={run_id}"), "queued": ledger.filter(new).count(),
            "open": lg.open_work(ledger, t.job_statuses, t.job_definitions, t.calendar_days).withColumn("queued_now", new)}


#: What a ledger row holds where an insert gives nothing, as SQL.
LEDGER_DEFAULTS = {
    "status_id": str(lg.QUEUED), "details": "'Created'", "active": "true",
    "created_at": f"timestamp_ntz'{NOW}'", "created_by": f"'{LOADER}'",
    "modified_at": f"timestamp_ntz'{NOW}'", "modified_by": f"'{LOADER}'",
}


def run_ledger_defaults(spark: SparkSession, base_dir: str, store_dir: str, run_id: str,
                        defaults: dict[str, str] = LEDGER_DEFAULTS) -> None:
    """Declare column defaults (as SQL) on the ledger; every later insert uses them."""
    queue = current_ledger(spark, base_dir, store_dir, run_id)
    _write_ledger(queue, sc.with_defaults(queue, defaults), store_dir, run_id)


def run_ledger_insert(spark: SparkSession, base_dir: str, store_dir: str, run_id: str, rows: DataFrame) -> DataFrame:
    """Append rows that give only some columns to the ledger; returns them as they were written.

    Omitted columns take the defaults declared on the ledger; NULLs that are given stay.
    """
    queue = current_ledger(spark, base_dir, store_dir, run_id)
    ledger = _write_ledger(queue.unionByName(lg.with_new_ids(queue, rows)), queue, store_dir, run_id)
    return ledger.filter(lg.is_new(queue))


def run_column_changes(spark: SparkSession, base_dir: str, store_dir: str, run_id: str, changes) -> DataFrame:
    """Write each table with the requested column types and nullability that no stored row forbids.

    ``changes`` holds (table, column, type, NULLs allowed).  A table is written once, as a
    new version with all of its applied changes; a refused change leaves its column
    as it was.  Returns a report with a row per request.
    """
    stored = {}
    for table, *_ in changes:
        version = sinks.read_latest_snapshot(spark, f"{store_dir}/{table}", run_id)
        stored[table] = getattr(Tables(spark, base_dir), table) if version is None else version
    report_root = f"{store_dir}/column_changes"
    sinks.write_snapshot(sc.judged_changes(stored, changes), report_root, run_id)
    report = spark.read.parquet(f"{report_root}/run={run_id}")
    applied = {(r.table_name, r.column_name) for r in report.filter("applied").collect()}
    for table, before in stored.items():
        after = before
        for name, column, data_type, nullable in changes:
            if name == table and (table, column) in applied:
                after = sc.alter_column(after, column, data_type, nullable)
        if after is not before:
            sinks.write_snapshot(sc.declared_like(after, before), f"{store_dir}/{table}", run_id)
    return report


def run_day_end(spark: SparkSession, base_dir: str, store_dir: str, run_id: str, now=NOW, user=LOADER) -> DataFrame:
    """Import all landed exports, load accounts and holdings, and reconcile the tables that these loads wrote."""
    run_export_staging(spark, base_dir, store_dir, run_id, user)
    run_accounts_load(spark, base_dir, store_dir, run_id, now, user)
    run_holdings_load(spark, base_dir, store_dir, run_id, now, user)
    return rp.day_end_reconciliation(current_positions(spark, base_dir, store_dir),
                                     current_master(spark, base_dir, store_dir))


def run_export_staging(spark: SparkSession, base_dir: str, store_dir: str, run_id: str, user=LOADER,
                       kinds: tuple[str, ...] = ex.KINDS) -> DataFrame:
    """Append the rows of every landed export file to the staging table that the loads read, as pending.

    Returns a report per file.  Each file is parsed once; files that earlier runs
    imported are left out, and a file with a broken element is reported and appends
    nothing.  The report is written last: rows without it do not count, so a stopped
    run can be repeated, or its files are left to the next run.
    """
    t = Tables(spark, base_dir)
    reports = []
    for kind in kinds:
        reports_root = f"{store_dir}/{kind}_imports"
        runs = sinks.finished_runs(spark, reports_root)
        if runs and runs[-1] > run_id:
            raise ValueError(f"import {run_id} cannot run after import {runs[-1]}, which gave out later row ids")
        earlier = [r for r in runs if r < run_id]
        elements = t.export_elements.filter(F.col("export_kind") == kind)
        if earlier:
            known = sinks.read_runs(spark, reports_root, earlier, IMPORT_REPORT).select("export_file").distinct()
            elements = elements.join(known, "export_file", "left_anti")
        # The reports of this run are not counted, so these are the rows of earlier imports.
        ids = sinks.read_runs(spark, f"{store_dir}/{kind}_staging", earlier, "row_id bigint")
        if kind == "holdings":
            ids = ids.union(t.holding_staging.select("row_id"))

        def kept(df: DataFrame, name: str) -> DataFrame:
            sinks.write_snapshot(df, f"{store_dir}/{kind}_{name}", run_id)
            return spark.read.schema(df.schema).parquet(f"{store_dir}/{kind}_{name}/run={run_id}")

        parsed = kept(ex.parse_elements(elements, kind), "parsed")
        files = kept(ex.landed_files(parsed, kind), "files")
        kept(ex.pending_rows(parsed, files, kind, ids.agg(F.max("row_id")).scalar(), user), "staging")
        reports.append(kept(ex.import_report(files, kind), "imports"))
    return reduce(DataFrame.unionByName, reports)
