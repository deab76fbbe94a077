"""The work ledger of export jobs: due work, open work and validated status changes.

Ledger statuses: 10 queued, 20 posted, 30 downloaded, 40 imported (open);
50 completed, 99 error (closed).  The small dimension tables (definitions,
statuses, calendar) are joined by equality so the planner can broadcast them
by measured size; the ledger and the request stream are never collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bookwright.functions.casts import lenient_int, name_key
from bookwright.functions.values import date_literal, seconds_after_midnight, ts_literal
from bookwright.operators import schema as sc
from bookwright.operators import trade_dates as td

QUEUED = 10
POSTED = 20
DOWNLOADED = 30
IMPORTED = 40
COMPLETED = 50
FAILED = 99
NEEDS_INTEGER_DETAILS = (POSTED, IMPORTED, COMPLETED)


def optional_filters(df: DataFrame, **equals) -> DataFrame:
    """Equality filters, added only for arguments that are not None."""
    for column, value in equals.items():
        if value is not None:
            df = df.filter(F.col(column) == F.lit(value))
    return df


def due_work(defs: DataFrame, queue: DataFrame, calendar: DataFrame, now, user: str,
             id=None, name=None, as_of=None, force: bool = False) -> DataFrame:
    """New queued ledger rows for the active definitions that are due.

    Default mode: strictly after the definition's start time, on a trading day
    of its calendar (a missing calendar row means not due), and skipped when an
    active non-error row exists for that date.  A date override drops the time
    and calendar tests; ``force`` also drops the existing-row test.  New ids
    start above the ledger's greatest id.
    """
    stamp = ts_literal(now)
    day = date_literal(as_of) if as_of is not None else F.to_date(stamp)
    d = optional_filters(defs.filter("active"), id=id, job_name=name)
    if as_of is None and not force:
        d = d.filter(F.col("start_seconds") < seconds_after_midnight(stamp))
        trading = calendar.filter(F.col("as_of_date") == day).filter("trade_day").select(
            F.col("calendar_id").alias("_cal")).distinct()
        d = d.join(trading, F.col("calendar_id") == F.col("_cal"), "left_semi")
    if not force:
        ran = queue.filter(F.col("active") & (F.col("as_of_date") == day) & (F.col("status_id") != FAILED)) \
            .select(F.col("definition_id").alias("_def")).distinct()
        d = d.join(ran, F.col("id") == F.col("_def"), "left_anti")
    next_id = F.coalesce(queue.agg(F.max("id")).scalar(), F.lit(0)).cast("bigint")
    return queued_rows(d, next_id + F.col("id").cast("bigint"), day, now, user)


def queued_rows(defs: DataFrame, id: Column, day: Column, now, user: str) -> DataFrame:
    """A new queued ledger row for each row of ``defs``."""
    stamp = ts_literal(now)
    return defs.select(
        id.alias("id"),
        F.col("id").alias("definition_id"),
        day.alias("as_of_date"),
        F.lit(QUEUED).alias("status_id"),
        F.lit("Created").alias("details"),
        stamp.alias("created_at"),
        F.lit(user).alias("created_by"),
        stamp.alias("modified_at"),
        F.lit(user).alias("modified_by"),
        F.lit(True).alias("active"),
    )


def missed_runs(defs: DataFrame, queue: DataFrame, calendar: DataFrame, now, user: str) -> DataFrame:
    """New ledger rows for every past trading day on which an active job has no live run since its first one.

    Jobs and calendar days are bounded dimensions; the ledger is only aggregated and
    looked up by job and day.
    """
    first = queue.groupBy("definition_id").agg(F.min("as_of_date").alias("_first"))
    days = calendar.filter("trade_day").select("calendar_id", F.col("as_of_date").alias("_day")).distinct()
    expected = (defs.filter("active").join(first, F.col("id") == F.col("definition_id")).drop("definition_id")
                .join(days, "calendar_id").filter((F.col("_day") >= F.col("_first")) & (F.col("_day") < F.to_date(ts_literal(now)))))
    live = queue.filter(F.col("active") & (F.col("status_id") != FAILED)).select(
        F.col("definition_id").alias("_def"), F.col("as_of_date").alias("_ran"))
    missed = expected.join(live, (F.col("id") == F.col("_def")) & (F.col("_day") == F.col("_ran")), "left_anti")
    last = F.coalesce(queue.agg(F.max("id")).scalar(), F.lit(0))
    return queued_rows(missed, (last + 1 + F.monotonically_increasing_id()).cast("bigint"), F.col("_day"), now, user)


def open_rows(queue: DataFrame, statuses: DataFrame) -> DataFrame:
    """Active ledger rows whose status is open, with the status name."""
    st = statuses.filter("is_open").select(F.col("id").alias("_sid"), "status_name")
    return queue.filter("active").join(st, F.col("status_id") == F.col("_sid")).drop("_sid")


def next_step_payload(df: DataFrame) -> DataFrame:
    """Add ``action``, ``target`` and ``argument``: what the orchestrator does next.

    10: request the export with the template's date placeholders filled; 20:
    check the export; 30: import the file; 40: load, with the end date when the
    load takes one.  Values are returned as data and never executed.
    """
    s = F.col("status_id")
    start_txt = F.date_format("start_date", "yyyy-MM-dd")
    end_txt = F.date_format("end_date", "yyyy-MM-dd")
    filled = F.replace(F.replace(F.col("query_template"), F.lit("__StartDate__"), start_txt),
                       F.lit("__EndDate__"), end_txt)
    request = F.when(F.col("query_template").isNotNull() & F.col("start_date").isNotNull()
                     & F.col("end_date").isNotNull(), filled)
    action = (F.when(s == QUEUED, "request_export").when(s == POSTED, "check_export")
              .when(s == DOWNLOADED, "import").when(s == IMPORTED, "load"))
    target = F.when(s == DOWNLOADED, F.col("import_step")).when(s == IMPORTED, F.col("load_step"))
    argument = (F.when(s == QUEUED, request).when(s == POSTED, F.col("details"))
                .when(s == DOWNLOADED, F.col("details"))
                .when(s == IMPORTED, F.when(F.col("load_parameter").isNotNull(), end_txt)))
    return df.withColumns({"action": action, "target": target.cast("string"), "argument": argument.cast("string")})


def open_work(queue: DataFrame, statuses: DataFrame, defs: DataFrame, calendar: DataFrame,
              id=None, definition=None, status=None) -> DataFrame:
    """Open ledger rows with their export window in trading days and the next step."""
    q = optional_filters(queue, id=id, definition_id=definition, status_id=status)
    rows = open_rows(q, statuses)
    d = defs.select(F.col("id").alias("_did"), "job_name", F.col("calendar_id").alias("_dcal"),
                    "relative_start", "relative_end", "query_template", "import_step", "load_step",
                    "load_parameter")
    j = rows.join(d, F.col("definition_id") == F.col("_did"), "left")
    # Both window ends are resolved in one pass over a narrow stacked table, then pivoted back by id.
    ends = F.array(F.struct(F.lit("start_date").alias("which"), F.col("relative_start").alias("shift")),
                   F.struct(F.lit("end_date").alias("which"), F.col("relative_end").alias("shift")))
    stacked = j.select("id", "as_of_date", "_dcal", F.explode(ends).alias("e")).select(
        "id", "as_of_date", "_dcal", "e.which", "e.shift")
    shifted = td.trade_date_add(stacked, calendar, "Day", "shift", "as_of_date", "_dcal", 0)
    window = shifted.groupBy("id").pivot("which", ["start_date", "end_date"]).agg(F.first("result"))
    j = j.join(window, "id", "left")
    return next_step_payload(j)


def validate_requests(requests: DataFrame, statuses: DataFrame) -> DataFrame:
    """Add ``resolved_status_id``, ``valid`` and the first rejection ``reason``.

    Reasons in order: no status given; id and name resolve to no status; a
    return to queued; posted, imported or completed with non-integer details.
    """
    by_id = statuses.select(F.col("id").alias("_iid"), name_key("status_name").alias("_iname"))
    by_name = statuses.groupBy(name_key("status_name").alias("_nkey")).agg(F.max("id").alias("_nid"))
    j = (requests.join(by_id, F.col("status_id") == F.col("_iid"), "left")
         .join(by_name, name_key("status_name") == F.col("_nkey"), "left"))
    sid, sname = F.col("status_id"), F.col("status_name")
    resolved = (F.when(sid.isNotNull() & sname.isNotNull(),
                       F.when(F.col("_iname") == name_key(sname), F.col("_iid")))
                .when(sid.isNotNull(), F.col("_iid"))
                .when(sname.isNotNull(), F.col("_nid")))
    j = j.withColumn("resolved_status_id", resolved.cast("int"))
    r = F.col("resolved_status_id")
    reason = (F.when(sid.isNull() & sname.isNull(), F.lit("no_status"))
              .when(r.isNull(), F.lit("unknown_status"))
              .when(r == QUEUED, F.lit("queued_not_allowed"))
              .when(r.isin(*NEEDS_INTEGER_DETAILS) & lenient_int("details").isNull(),
                    F.lit("details_not_integer")))
    return (j.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
            .drop("_iid", "_iname", "_nkey", "_nid"))


def latest_valid_request(validated: DataFrame) -> DataFrame:
    """Per job id, the valid request with the highest sequence: job_id, status and details."""
    v = validated.filter("valid")
    return v.groupBy("job_id").agg(
        F.max_by(F.struct("resolved_status_id", "details", "request_seq"), "request_seq").alias("_r")
    ).select("job_id", F.col("_r.resolved_status_id").alias("_new_status"),
             F.col("_r.details").alias("_new_details"), F.col("_r.request_seq").alias("_seq"))


def apply_requests(queue: DataFrame, validated: DataFrame, now, user: str) -> DataFrame:
    """The ledger with each job's last valid request applied; adds boolean ``_changed``.

    Any status may follow any other and inactive rows are updated too; requests
    for unknown ids change nothing.
    """
    latest = latest_valid_request(validated)
    j = queue.join(latest, F.col("id") == F.col("job_id"), "left")
    hit = F.col("job_id").isNotNull()
    stamp = ts_literal(now)
    return j.withColumns({
        "status_id": F.when(hit, F.col("_new_status")).otherwise(F.col("status_id")),
        "details": F.when(hit, F.col("_new_details")).otherwise(F.col("details")),
        "modified_at": F.when(hit, stamp).otherwise(F.col("modified_at")),
        "modified_by": F.when(hit, F.lit(user)).otherwise(F.col("modified_by")),
        "_changed": hit,
    }).drop("job_id", "_new_status", "_new_details", "_seq")


def request_outcomes(queue: DataFrame, validated: DataFrame) -> DataFrame:
    """Per request: whether it changed a ledger row (valid, known job, last valid for that job)."""
    latest = latest_valid_request(validated).select("job_id", F.col("_seq"))
    known = queue.select(F.col("id").alias("_qid"))
    j = validated.join(latest, "job_id", "left").join(known, F.col("job_id") == F.col("_qid"), "left")
    changed = F.col("valid") & (F.col("request_seq") == F.col("_seq")) & F.col("_qid").isNotNull()
    return j.select("request_seq", "job_id", "valid", "reason", F.coalesce(changed, F.lit(False)).alias("changed_row"))


def day_run(queue: DataFrame, validated: DataFrame, defs: DataFrame, calendar: DataFrame, now, user: str,
            requests_user: str) -> DataFrame:
    """The ledger after a whole run: valid requests applied, then what is due by that state queued.

    So a job whose live row was just moved to error is due again, and one whose
    failed row was just moved to another status is not.
    """
    updated = apply_requests(queue, validated, now, requests_user).drop("_changed")
    return updated.unionByName(due_work(defs, updated, calendar, now, user))


def is_new(before: DataFrame) -> Column:
    """Whether a ledger row is newer than the state ``before``: new ids lie above all earlier ones."""
    return F.col("id") > F.coalesce(before.agg(F.max("id")).scalar(), F.lit(0))


def with_new_ids(queue: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` as ledger rows with ids of their own above the ledger's; omitted columns take their declared defaults."""
    filled = sc.column_defaults(queue, rows.drop("id"), sc.declared_defaults(queue))
    last = F.coalesce(queue.agg(F.max("id")).scalar(), F.lit(0))
    return filled.withColumn("id", (last + 1 + F.monotonically_increasing_id()).cast("bigint"))


def status_counts(queue: DataFrame, statuses: DataFrame, defs: DataFrame) -> DataFrame:
    """Per definition: runs, completed, errors, open and other rows, error rate and date range."""
    st = statuses.select(F.col("id").alias("_sid"), F.col("is_open").alias("_open"))
    q = queue.filter("active").join(st, F.col("status_id") == F.col("_sid"), "left")
    s = F.col("status_id")
    is_open = F.coalesce(F.col("_open"), F.lit(False))
    g = q.groupBy("definition_id").agg(
        F.count("*").alias("runs"),
        F.count_if(s == COMPLETED).alias("completed"),
        F.count_if(s == FAILED).alias("errors"),
        F.count_if(is_open & (s != COMPLETED) & (s != FAILED)).alias("open"),
        F.count_if(~is_open & (s != COMPLETED) & (s != FAILED)).alias("other"),
        F.min("as_of_date").alias("first_date"),
        F.max("as_of_date").alias("last_date"),
    )
    names = defs.select(F.col("id").alias("_did"), "job_name")
    return g.join(names, F.col("definition_id") == F.col("_did"), "left").select(
        "definition_id", "job_name", "runs", "completed", "errors", "open", "other",
        (F.col("errors") / F.col("runs")).cast("double").alias("error_rate"), "first_date", "last_date")


def duplicate_runs(queue: DataFrame) -> DataFrame:
    """Definition and date pairs with more than one live, non-failed ledger row."""
    return (queue.filter(F.col("active") & (F.col("status_id") != FAILED))
            .groupBy("definition_id", "as_of_date")
            .agg(F.count("*").alias("runs"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
            .filter(F.col("runs") > 1))


def backlog_age(queue: DataFrame, statuses: DataFrame, defs: DataFrame, calendar: DataFrame,
                today) -> DataFrame:
    """Age in trading days of each open ledger row, on its definition's calendar."""
    rows = open_rows(queue, statuses)
    d = defs.select(F.col("id").alias("_did"), F.col("calendar_id").alias("_cal"))
    j = rows.join(d, F.col("definition_id") == F.col("_did"), "left").withColumn("_today", date_literal(today))
    j = td.day_offset_of(j, calendar, "as_of_date", "_cal", "_off_then")
    j = td.day_offset_of(j, calendar, "_today", "_cal", "_off_now")
    return j.select("id", "definition_id", "status_id", "as_of_date",
                    (F.col("_off_now") - F.col("_off_then")).cast("int").alias("age_trading_days"))
