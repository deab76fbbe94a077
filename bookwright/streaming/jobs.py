"""Streaming jobs: staging dedup, status requests, export import and calendar change alerts."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookwright.functions.casts import account_key, lenient_date, lenient_long
from bookwright.operators import holdings as h
from bookwright.operators import ledger as lg
from bookwright.sources import exports as ex
from bookwright.sources.tables import Tables
from bookwright.streaming.runner import log_batch, read_log, read_stream, run_available, stream_root

# The per-calendar state function ships with each task by value, so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEDUP_LOG = "as_of_date date, account_key string, entity_id bigint, row_id bigint, account_number string"


def holdings_stream_dedup(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Latest valid pending staging row per position key, maintained as rows arrive.

    A streaming aggregation keeps the highest row id per key in the state
    store; each batch logs the keys it changed and the final answer is the
    latest logged row per key.
    """
    root = stream_root(spark, "holdings_stream_dedup", run_id)
    rows = read_stream(spark, base_dir, "holding_staging").filter(h.candidate())
    keyed = rows.select(
        lenient_date("as_of_date").alias("as_of_date"),
        account_key("account_number").alias("account_key"),
        lenient_long("entity_id").alias("entity_id"),
        F.struct("row_id", F.rtrim("account_number").alias("account_number")).alias("r"))
    latest = keyed.groupBy("as_of_date", "account_key", "entity_id").agg(F.max("r").alias("r"))
    log = f"{root}/log"

    def handle(batch: DataFrame, batch_id: int) -> None:
        log_batch(batch.select("as_of_date", "account_key", "entity_id", "r.row_id", "r.account_number"),
                  log, batch_id)

    run_available(latest, root, handle, output_mode="update")
    final = read_log(spark, log, DEDUP_LOG).groupBy("as_of_date", "account_key", "entity_id").agg(
        F.max(F.struct("row_id", "account_number")).alias("r"))
    return final.select("as_of_date", "r.account_number", "entity_id", "r.row_id")


REQUEST_LOG = "job_id bigint, request_seq bigint, status_id int, details string"


def status_request_stream_apply(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Ledger rows touched by valid status requests, applied as the requests arrive.

    Validation is a stream-static join with the status table; the last valid
    request per job is kept by a streaming aggregation.
    """
    t = Tables(spark, base_dir)
    root = stream_root(spark, "status_request_stream_apply", run_id)
    req = read_stream(spark, base_dir, "status_requests")
    valid = lg.validate_requests(req, t.job_statuses).filter("valid")
    last = valid.groupBy("job_id").agg(
        F.max(F.struct("request_seq", "resolved_status_id", "details")).alias("r"))
    log = f"{root}/log"

    def handle(batch: DataFrame, batch_id: int) -> None:
        log_batch(batch.select("job_id", "r.request_seq", F.col("r.resolved_status_id").alias("status_id"),
                               "r.details"), log, batch_id)

    run_available(last, root, handle, output_mode="update")
    final = read_log(spark, log, REQUEST_LOG).groupBy("job_id").agg(
        F.max(F.struct("request_seq", "status_id", "details")).alias("r"))
    ids = t.job_queue.select(F.col("id"))
    return final.join(ids, F.col("job_id") == F.col("id")).select("id", "r.status_id", "r.details")


IMPORT_LOG = ("export_file string, element_pos int, child_pos int, account_number string, "
              "entity_id string, as_of_date string")
FILES_LOG = "export_file string, parses boolean"
SEEN_LOG = "export_file string, element_pos int, payload_hash bigint"


def export_stream_import(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Holdings staging rows of export files flattened as the files land.

    A file's elements may arrive over several micro-batches, and a file may be
    delivered twice.  Each batch skips elements already recorded in the
    processed-elements log (file, position and payload hash; it survives
    restarts), parses the rest and logs their rows and each file's parse
    status.  A file with any element that fails to parse, in any batch, is
    quarantined and contributes no rows to the final answer.
    """
    root = stream_root(spark, "export_stream_import", run_id)
    files_log, rows_log, seen_log = f"{root}/files", f"{root}/rows", f"{root}/seen"
    elements = read_stream(spark, base_dir, "export_elements").filter(F.col("export_kind") == "holdings")

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = batch.dropDuplicates().withColumn("payload_hash", F.xxhash64("payload"))
        seen = read_log(spark, seen_log, SEEN_LOG).filter(F.col("batch_id") != batch_id).drop("batch_id")
        fresh = keyed.join(seen, ["export_file", "element_pos", "payload_hash"], "left_anti").persist()
        parsed = ex.parse_elements(fresh.drop("payload_hash"), "holdings")
        rows = parsed.filter(F.col("child_pos").isNotNull()).select(
            "export_file", "element_pos", "child_pos", "account_number", "entity_id", "as_of_date")
        log_batch(rows, rows_log, batch_id)
        log_batch(ex.file_validity(parsed), files_log, batch_id)
        log_batch(fresh.select("export_file", "element_pos", "payload_hash"), seen_log, batch_id)
        fresh.unpersist()

    run_available(elements, root, handle)
    bad = read_log(spark, files_log, FILES_LOG).filter(~F.col("parses")).select("export_file")
    return read_log(spark, rows_log, IMPORT_LOG).drop("batch_id").join(bad, "export_file", "left_anti")


def quarantined_files(spark: SparkSession, root: str) -> DataFrame:
    """Files a run of :func:`export_stream_import` rejected because they do not parse."""
    return read_log(spark, f"{root}/files", FILES_LOG).filter(~F.col("parses")).select("export_file").distinct()


NEWEST_LOG = "calendar_id int, created string, days string"


def download_changes(days: DataFrame, stored: DataFrame) -> DataFrame:
    """Days where a download's trading days disagree with the active stored calendar.

    ``days``: calendar_id, as_of_date of the newest download per calendar.  Its
    window runs from its first to its last day; only calendars with stored days count.
    """
    known = stored.select("calendar_id").distinct()
    days = days.join(known, "calendar_id", "left_semi").filter(F.col("as_of_date").isNotNull()) \
        .distinct().withColumn("_in", F.lit(True))
    window = days.groupBy("calendar_id").agg(F.min("as_of_date").alias("_lo"), F.max("as_of_date").alias("_hi"))
    s = stored.filter("active").join(window, "calendar_id").filter(
        F.col("as_of_date").between(F.col("_lo"), F.col("_hi"))).select("calendar_id", "as_of_date", "trade_day")
    j = s.join(days, ["calendar_id", "as_of_date"], "left")
    present = F.coalesce("_in", F.lit(False))
    change = (F.when(F.col("trade_day") & ~present, F.lit("new_closure"))
              .when(~F.col("trade_day") & present, F.lit("reopened")))
    return j.select("calendar_id", "as_of_date", change.alias("change")).filter(F.col("change").isNotNull())


def download_rows(staging: DataFrame) -> DataFrame:
    """Rows of all downloads; the day of an inactive row is NULL, as it only dates its download."""
    return staging.select("calendar_id", "created_at",
                          F.when(F.col("active"), lenient_date("as_of_date")).alias("as_of_date"), "row_id")


def newest_download_days(downloads: DataFrame) -> DataFrame:
    """Days of each calendar's newest download (a download: rows sharing calendar and created_at)."""
    newest = downloads.groupBy("calendar_id").agg(F.max("created_at").alias("_created"))
    return downloads.join(newest, (downloads.calendar_id == newest.calendar_id)
                          & (downloads.created_at == newest._created), "left_semi").select("calendar_id", "as_of_date")


def calendar_change_alerts_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch form of :func:`calendar_change_alerts` over the whole staging table."""
    t = Tables(spark, base_dir)
    return download_changes(newest_download_days(download_rows(t.session_staging)), t.calendar_days)


def _keep_newest_download(key, batches, state):
    """Per calendar, keep only the newest download's days; emit them when they change.

    State holds the newest ``created_at`` and its days as ISO text, so it stays
    the size of one download whatever the stream's length.
    """
    import pandas as pd

    created, days = (state.get[0], set(filter(None, state.get[1].split(",")))) if state.exists else (None, set())
    changed = False
    for pdf in batches:
        for c, d in zip(pdf["created_at"], pdf["as_of_date"]):
            stamp = pd.Timestamp(c).isoformat()
            if created is None or stamp > created:
                created, days, changed = stamp, set(), True
            if stamp == created and d is not None and not pd.isna(d):
                day = pd.Timestamp(d).date().isoformat()
                if day not in days:
                    days.add(day)
                    changed = True
    text = ",".join(sorted(days))
    state.update((created, text))
    if changed:
        yield pd.DataFrame({"calendar_id": [key[0]], "created": [created], "days": [text]})


def calendar_change_alerts(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Stored days whose trading status differs from the newest session download.

    A stateful operator per calendar (``applyInPandasWithState``) keeps only
    the newest download's days and emits them when they change; the final
    comparison reads the last emission per calendar.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    t = Tables(spark, base_dir)
    root = stream_root(spark, "calendar_change_alerts", run_id)
    log = f"{root}/newest"
    rows = download_rows(read_stream(spark, base_dir, "session_staging"))
    newest = rows.groupBy("calendar_id").applyInPandasWithState(
        _keep_newest_download, NEWEST_LOG, "created string, days string", "update", GroupStateTimeout.NoTimeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        log_batch(batch, log, batch_id)

    run_available(newest, root, handle, output_mode="update")
    latest = read_log(spark, log, NEWEST_LOG).groupBy("calendar_id").agg(
        F.max_by("days", "batch_id").alias("days"))
    days = latest.select("calendar_id", F.explode(F.split("days", ",")).alias("d")).filter(F.col("d") != "") \
        .select("calendar_id", F.col("d").cast("date").alias("as_of_date"))
    return download_changes(days, t.calendar_days)
