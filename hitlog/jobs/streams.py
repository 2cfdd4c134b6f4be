"""Incremental and streaming jobs over a data folder.

The landed lines dataset is read as a stream (Structured Streaming file
source, every file available now) or, for the batch-run variants, the lines
landed since the previous run are taken.  Outputs and progress are kept in
the folder's table store, so calling a job again resumes where the previous
call stopped: nothing is appended twice and nothing is lost.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.functions.grammar import BRONZE_FIELDS
from hitlog.jobs.core import store_for
from hitlog.jobs.reports import logged_ctes_sql
from hitlog.jobs.core import SILVER_OF_LINES_SQL, silver_ctes_sql
from hitlog.plans.changes import silver_changes
from hitlog.sinks.catalog import OVERWRITE
from hitlog.sources.tables import ACCESS_LINES, COLLECTOR_RECORDS, dataset_path, read_access_lines, read_dataset
from hitlog.streaming.ingest import (
    BronzeIngest,
    DatedSilver,
    ErrorAlerts,
    LateLines,
    LineConsumer,
    MinuteCounts,
    RecordMerge,
    SessionState,
    SilverMerge,
)


def consumer(spark: SparkSession, data_dir: str, job: str, kind: type[LineConsumer]) -> LineConsumer:
    """The tables that one job keeps of a data folder's lines.  Every job has
    its own, so jobs can run side by side."""
    return kind(spark, f"{store_for(spark, data_dir).root}/_ingest-2/{job}")


def run_stream(spark: SparkSession, data_dir: str, job: str, kind: type[LineConsumer]) -> LineConsumer:
    """Stream every landed-lines file available now into a job's tables and
    wait for it; progress is checkpointed next to the tables."""
    tables = consumer(spark, data_dir, job, kind)
    path = dataset_path(data_dir, ACCESS_LINES)
    checkpoint = tables.root + "/_stream_checkpoint"
    local = path[len("file://"):] if path.startswith("file://") else path
    if "://" not in local and os.path.isfile(local):
        # A single landed file: stream its folder, matching only its name.
        query = tables.start_stream(os.path.dirname(path), checkpoint, file_glob=os.path.basename(path))
    else:
        query = tables.start_stream(path, checkpoint)
    query.awaitTermination()
    return tables


def run_increment(spark: SparkSession, data_dir: str, job: str, kind: type[LineConsumer]) -> LineConsumer:
    """One batch run over the lines landed since the previous run."""
    tables = consumer(spark, data_dir, job, kind)
    tables.run_once(read_access_lines(spark, data_dir))
    return tables


def incremental_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly landed kept lines to bronze; one row per line position."""
    return run_increment(spark, data_dir, "incremental_bronze_ingest", BronzeIngest).bronze().drop("landed_at")


def refresh_silver_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver partitioned by UTC date, rebuilding only the dates new lines touch."""
    return run_increment(spark, data_dir, "refresh_silver_dates", DatedSilver).read()


def merge_collector_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver of the collector's records, with redeliveries counted once and
    corrections applied; each run takes in what has landed since."""
    merge = RecordMerge(spark, f"{store_for(spark, data_dir, COLLECTOR_RECORDS).root}/_ingest/merge_collector_feed")
    return merge.run_once(read_dataset(spark, data_dir, COLLECTOR_RECORDS))


def silver_changes_since(spark: SparkSession, data_dir: str, since: dt.datetime | None = None, until: dt.datetime | None = None) -> DataFrame:
    """What changed in the collector's silver after ``since`` and up to ``until``,
    for copies of it that follow; by default the 48 hours up to the latest landing.
    Written anew to the table ``changes.access_logs``."""
    records = read_dataset(spark, data_dir, COLLECTOR_RECORDS)
    end = F.lit(until) if until else F.timestamp_micros(F.lit(records.agg(F.unix_micros(F.max("landed_at"))).first()[0]).cast("long"))
    start = F.lit(since) if since else end - F.expr("INTERVAL 48 HOURS")
    store = store_for(spark, data_dir, COLLECTOR_RECORDS)
    store.write(silver_changes(records, start, end), "changes.access_logs", OVERWRITE)
    return store.read("changes.access_logs")


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze from the line stream, once per line position, earliest landing;
    rejected lines go to a quarantine table."""
    return run_stream(spark, data_dir, "stream_bronze_ingest", BronzeIngest).bronze()


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver kept current by merging every micro-batch by key."""
    return run_stream(spark, data_dir, "stream_silver_upsert", SilverMerge).read()


def stream_requests_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-minute request and error counts from the stream."""
    return run_stream(spark, data_dir, "stream_requests_per_minute", MinuteCounts).read()


def stream_client_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client-error alerts per client and five-minute window.  The stream
    appends alerts to a sink as windows fill; the result is the windows' final state."""
    return run_stream(spark, data_dir, "stream_client_error_alerts", ErrorAlerts).windows()


def stream_alert_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert sink itself: client, window, the count when it reached the
    threshold and the micro-batch that did it.  Each (client, window) appears
    once, however often the stream restarts."""
    return run_stream(spark, data_dir, "stream_alert_log", ErrorAlerts).alerts()


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client sessions from state that every micro-batch updates."""
    return run_stream(spark, data_dir, "stream_sessions", SessionState).read()


def stream_late_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines arriving more than two hours behind the stream's event time; all
    others are merged into silver."""
    return run_stream(spark, data_dir, "stream_late_quarantine", LateLines).late()


# --- the same results in SQL -----------------------------------------------------

_LOGGED = logged_ctes_sql()

STREAM_BRONZE_INGEST_SQL = _LOGGED + "SELECT * FROM logged"

INCREMENTAL_BRONZE_INGEST_SQL = _LOGGED + "SELECT * EXCLUDE (landed_at) FROM logged"

STREAM_SILVER_UPSERT_SQL = SILVER_OF_LINES_SQL + "SELECT * FROM silver"

REFRESH_SILVER_DATES_SQL = SILVER_OF_LINES_SQL + "SELECT *, CAST(timestamp_normalized AS DATE) AS event_date FROM silver"

def _collector_silver_sql(landed: str) -> str:
    """Silver of the collector's records that meet a condition on their landing."""
    return silver_ctes_sql("SELECT " + ", ".join(f'"{c}"' for c in BRONZE_FIELDS) + f""" FROM (
  SELECT *, row_number() OVER (PARTITION BY delivery_id, position ORDER BY landed_at DESC) AS nth FROM collector_records WHERE {landed}
) WHERE nth = 1""") + "SELECT * FROM silver"


MERGE_COLLECTOR_FEED_SQL = _collector_silver_sql("true")

SILVER_CHANGES_SINCE_SQL = f"""WITH now AS ({MERGE_COLLECTOR_FEED_SQL}), then_ AS ({_collector_silver_sql(
    "landed_at <= (SELECT max(landed_at) - INTERVAL 48 HOUR FROM collector_records)")})
SELECT CASE WHEN then_.client_ip IS NULL THEN 'insert' ELSE 'update' END AS change, now.*
FROM now LEFT JOIN then_ USING (client_ip, "timestamp")
WHERE NOT EXISTS (SELECT 1 FROM (SELECT now.* INTERSECT SELECT then_.*))
UNION ALL
SELECT 'delete', client_ip, "timestamp", NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM then_ ANTI JOIN now USING (client_ip, "timestamp")"""

STREAM_REQUESTS_PER_MINUTE_SQL = _LOGGED + """SELECT date_trunc('minute', ts) AS window_start,
  date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end, count(*) AS requests,
  count(*) FILTER (WHERE response_category = 'Client Error') AS client_errors,
  count(*) FILTER (WHERE response_category = 'Server Error') AS server_errors
FROM timed WHERE ts IS NOT NULL GROUP BY 1, 2"""

STREAM_CLIENT_ERROR_ALERTS_SQL = _LOGGED + """SELECT client_ip, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
  count(*) AS client_errors, count(DISTINCT request_url) AS distinct_urls
FROM timed WHERE ts IS NOT NULL AND response_category = 'Client Error'
GROUP BY 1, 2 HAVING count(*) >= 20"""

STREAM_LATE_QUARANTINE_SQL = _LOGGED + """, per_landing AS (
  SELECT landed_at, max(ts) AS m FROM timed GROUP BY landed_at
), marks AS (
  SELECT landed_at, max(m) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    - INTERVAL 2 HOUR AS watermark FROM per_landing
)
SELECT file_id, line_no, landed_at, ts AS event_time, watermark,
  CAST(epoch(watermark) - epoch(ts) AS BIGINT) AS lag_seconds
FROM timed JOIN marks USING (landed_at) WHERE ts IS NOT NULL AND ts < watermark"""
