"""Report jobs over a data folder: silver-based, line-based and manifest-based.

Each job reads the landed datasets it needs from ``data_dir`` and returns
the report as a DataFrame.  The ``*_SQL`` constants state the same result
as SQL over the datasets registered as views; tests run them on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.jobs.core import (
    CATEGORY_SQL,
    COUNTED_SIZE_SQL,
    INSTANT_SQL,
    LINE_PATTERN_RE2,
    SILVER_OF_LINES_SQL,
    STATIC_URL_RE2,
    request_times,
    silver_of,
    store_for,
    silver_ctes_sql,
)
from hitlog.functions.values import counted_size
from hitlog.operators.clean import dedupe_exact_requests as _dedupe_exact
from hitlog.operators.parse import logged_requests, parse_combined_fields as _parse_combined
from hitlog.operators.ranks import nearest_rank_values
from hitlog.operators.sessions import sessionize, session_summary_per_day as _session_summary
from hitlog.plans import gold, lines, traffic
from hitlog.sinks.catalog import OVERWRITE
from hitlog.sources.tables import read_access_lines, read_client_flags, read_log_files, read_request_records


def _logged(spark: SparkSession, data_dir: str, combined: bool = False) -> DataFrame:
    return logged_requests(read_access_lines(spark, data_dir), combined)


# --- silver-based --------------------------------------------------------------

def daily_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, clients, bytes and errors per UTC day."""
    return traffic.daily_requests(silver_of(spark, data_dir))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, bytes and clients per UTC hour."""
    return traffic.hourly_traffic(silver_of(spark, data_dir))


def status_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per exact status text with its class."""
    return traffic.status_code_counts(silver_of(spark, data_dir))


def top_clients_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest clients of each UTC day."""
    return traffic.top_clients_per_day(request_times(spark, data_dir))


def top_endpoints_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six most requested non-file endpoints of each UTC day."""
    return traffic.top_endpoints_per_day(silver_of(spark, data_dir))


def endpoint_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error share per URL with at least 100 requests."""
    return traffic.endpoint_error_rates(silver_of(spark, data_dir))


def not_found_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty URLs most often answered 404."""
    return traffic.not_found_urls(silver_of(spark, data_dir))


def server_error_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC minutes with server errors and their error share."""
    return traffic.server_error_minutes(silver_of(spark, data_dir))


def method_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per method and protocol version."""
    return traffic.method_version_counts(silver_of(spark, data_dir))


def bytes_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes served to each client."""
    return traffic.bytes_per_client(silver_of(spark, data_dir))


def size_stats_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response-size statistics per response class."""
    return traffic.size_stats_by_category(silver_of(spark, data_dir))


def weekday_hour_client_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client errors per UTC weekday and hour."""
    return traffic.weekday_hour_client_errors(silver_of(spark, data_dir))


def worst_client_error_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday with the most client errors, by name."""
    return traffic.worst_client_error_weekday(silver_of(spark, data_dir))


def unparseable_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time texts in silver that do not parse, with counts."""
    return traffic.unparseable_timestamps(request_times(spark, data_dir))


def utc_offset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows per UTC offset text, and how many requests of each offset are
    in files of servers that declare another one.  The check of every file is
    kept as ``quality.file_offsets``."""
    by_file = lines.offsets_by_file(_logged(spark, data_dir), read_log_files(spark, data_dir))
    store = store_for(spark, data_dir)
    store.write(by_file, "quality.offsets_by_file", OVERWRITE)
    by_file = store.read("quality.offsets_by_file")
    store.write(lines.offset_check(by_file), "quality.file_offsets", OVERWRITE)
    return traffic.utc_offset_counts(request_times(spark, data_dir), by_file)


def client_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: requests, first and last seen, active days."""
    return traffic.client_activity_span(request_times(spark, data_dir))


def client_retention_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: active, new and returning clients."""
    return traffic.client_retention_per_day(request_times(spark, data_dir, distinct=False))


def high_error_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients whose requests are mostly client errors."""
    return traffic.high_error_clients(silver_of(spark, data_dir))


def decoded_endpoint_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per decoded path, folding raw and percent-encoded spellings."""
    return traffic.decoded_endpoint_counts(silver_of(spark, data_dir))


def top_endpoints_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top six endpoints with the file filter as originally written."""
    return gold.top_endpoints(silver_of(spark, data_dir), require_dot=False)


def response_size_text_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest and smallest size compared as text."""
    return gold.response_size_text_extremes(silver_of(spark, data_dir))


def response_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median, p90, p99 and maximum of the counted sizes."""
    sizes = silver_of(spark, data_dir).select(counted_size(F.col("response_size")).alias("size"))
    return nearest_rank_values(sizes, "size", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per client split at gaps over thirty minutes."""
    times = request_times(spark, data_dir)
    return sessionize(times.select("client_ip", times["timestamp_normalized"].alias("ts")))


def session_summary_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily visit statistics over :func:`client_sessions`."""
    return _session_summary(client_sessions(spark, data_dir))


def dedupe_exact_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver of the collector records with all seven fields as the key."""
    return _dedupe_exact(read_request_records(spark, data_dir))


# --- line-based ------------------------------------------------------------------

def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines the grammar rejects, written to ``quarantine.rejected_lines``
    anew on each run, so that lines landed since are in it."""
    store = store_for(spark, data_dir)
    store.write(lines.rejected_lines(read_access_lines(spark, data_dir)), "quarantine.rejected_lines", OVERWRITE)
    return store.read("quarantine.rejected_lines")


def parse_combined_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept lines as the seven bronze fields plus referrer and user agent."""
    return _parse_combined(read_access_lines(spark, data_dir))


def duplicate_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line positions that landed more than once."""
    return lines.duplicate_lines_report(read_access_lines(spark, data_dir))


def file_parse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per manifest file: lines, kept and rejected."""
    return lines.file_parse_summary(read_access_lines(spark, data_dir), read_log_files(spark, data_dir))


def file_landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per server: how long files take to land after rotation."""
    return lines.file_landing_delays(read_log_files(spark, data_dir))


def same_second_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client and time texts shared by several logged requests."""
    return lines.same_second_collisions(_logged(spark, data_dir))


def late_arrivals_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event day: requests landing more than a day late."""
    return lines.late_arrivals_per_day(_logged(spark, data_dir))


def peak_client_minute_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each client's busiest UTC minute."""
    return lines.peak_client_minute_rate(_logged(spark, data_dir))


def rate_limit_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients above 20 logged requests in some minute."""
    return lines.rate_limit_offenders(_logged(spark, data_dir))


def user_agent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifty most common user agents."""
    return lines.user_agent_counts(_logged(spark, data_dir, combined=True))


def self_declared_bot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the share of requests from self-declared bots."""
    return lines.self_declared_bot_share(_logged(spark, data_dir, combined=True))


def referrer_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per referring host and site."""
    return lines.referrer_domains(_logged(spark, data_dir, combined=True), read_log_files(spark, data_dir))


def site_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, clients and errors per site."""
    return lines.site_traffic_summary(_logged(spark, data_dir), read_log_files(spark, data_dir))


def status_class_by_server_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status-class counts per server and UTC day."""
    return lines.status_class_by_server_day(_logged(spark, data_dir), read_log_files(spark, data_dir))


def error_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute windows where a server's error rate spiked."""
    return lines.error_rate_anomalies(_logged(spark, data_dir), read_log_files(spark, data_dir))


def offset_mismatch_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file, requests whose time offset differs from the server's."""
    return lines.offset_mismatch_by_file(_logged(spark, data_dir), read_log_files(spark, data_dir))


def label_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current analyst label per client."""
    return lines.label_in_force(read_client_flags(spark, data_dir))


# --- the same results in SQL -----------------------------------------------------

_S = SILVER_OF_LINES_SQL
_SIZE = COUNTED_SIZE_SQL
_DATE = "CAST(timestamp_normalized AS DATE)"

_C = r"([^ \t\r\n\f\v]+)"
# The combined format: the line grammar followed by two quoted trailers.
COMBINED_PATTERN_RE2 = LINE_PATTERN_RE2 + ' "([^"]*)" "([^"]*)"'
_FIELDS = ("client_ip", "timestamp", "request_method", "request_url", "http_version", "response_code", "response_size")


def logged_ctes_sql(combined: bool = False) -> str:
    """SQL CTE ``logged``: kept lines once per (file_id, line_no), earliest landing."""
    cols = ", ".join(
        f"regexp_extract(value, '{LINE_PATTERN_RE2}', {i + 1}) AS \"{c}\"" for i, c in enumerate(_FIELDS)
    )
    if combined:
        cols += (
            f", CASE WHEN regexp_matches(value, '{COMBINED_PATTERN_RE2}') THEN regexp_extract(value, '{COMBINED_PATTERN_RE2}', 8) END AS referrer"
            f", CASE WHEN regexp_matches(value, '{COMBINED_PATTERN_RE2}') THEN regexp_extract(value, '{COMBINED_PATTERN_RE2}', 9) END AS user_agent"
        )
    return f"""WITH parsed AS (
  SELECT file_id, line_no, landed_at, {cols}
  FROM access_lines WHERE regexp_matches(value, '{LINE_PATTERN_RE2}')
), logged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id, line_no ORDER BY landed_at) AS rn FROM parsed
  ) WHERE rn = 1
), timed AS (
  SELECT *, {INSTANT_SQL} AS ts, {CATEGORY_SQL} AS response_category FROM logged
)
"""


DAILY_REQUESTS_SQL = _S + f"""SELECT {_DATE} AS event_date, count(*) AS requests, count(DISTINCT client_ip) AS distinct_clients,
  CAST(sum({_SIZE}) AS BIGINT) AS bytes,
  count(*) FILTER (WHERE response_category = 'Client Error') AS client_errors,
  count(*) FILTER (WHERE response_category = 'Server Error') AS server_errors
FROM silver GROUP BY 1"""

HOURLY_TRAFFIC_SQL = _S + f"""SELECT date_trunc('hour', timestamp_normalized) AS hour_start, count(*) AS requests,
  CAST(sum({_SIZE}) AS BIGINT) AS bytes, count(DISTINCT client_ip) AS distinct_clients
FROM silver WHERE timestamp_normalized IS NOT NULL GROUP BY 1"""

STATUS_CODE_COUNTS_SQL = _S + """SELECT response_code, any_value(response_category) AS response_category, count(*) AS requests
FROM silver GROUP BY response_code"""

TOP_CLIENTS_PER_DAY_SQL = _S + f"""SELECT event_date, CAST(rnk AS INTEGER) AS rank, client_ip, access_count FROM (
  SELECT event_date, client_ip, access_count,
    row_number() OVER (PARTITION BY event_date ORDER BY access_count DESC, client_ip ASC) AS rnk
  FROM (SELECT {_DATE} AS event_date, client_ip, count(*) AS access_count
        FROM silver WHERE timestamp_normalized IS NOT NULL GROUP BY 1, 2)
) WHERE rnk <= 10"""

TOP_ENDPOINTS_PER_DAY_SQL = _S + f"""SELECT event_date, CAST(rnk AS INTEGER) AS rank, request_url, access_count FROM (
  SELECT event_date, request_url, access_count,
    row_number() OVER (PARTITION BY event_date ORDER BY access_count DESC, request_url ASC) AS rnk
  FROM (SELECT {_DATE} AS event_date, request_url, count(*) AS access_count
        FROM silver WHERE timestamp_normalized IS NOT NULL AND request_url IS NOT NULL
          AND NOT regexp_matches(request_url, '{STATIC_URL_RE2}') GROUP BY 1, 2)
) WHERE rnk <= 6"""

ENDPOINT_ERROR_RATES_SQL = _S + """SELECT request_url, count(*) AS requests,
  count(*) FILTER (WHERE response_category = 'Client Error') AS client_errors,
  count(*) FILTER (WHERE response_category = 'Server Error') AS server_errors,
  CAST(count(*) FILTER (WHERE response_category IN ('Client Error', 'Server Error')) AS DOUBLE) / count(*) AS error_share
FROM silver WHERE request_url IS NOT NULL GROUP BY request_url HAVING count(*) >= 100"""

NOT_FOUND_URLS_SQL = _S + """SELECT request_url, count(*) AS requests, count(DISTINCT client_ip) AS distinct_clients
FROM silver WHERE response_code = '404' GROUP BY request_url
ORDER BY requests DESC, request_url ASC NULLS LAST LIMIT 20"""

SERVER_ERROR_MINUTES_SQL = _S + """SELECT date_trunc('minute', timestamp_normalized) AS minute_start, count(*) AS requests,
  count(*) FILTER (WHERE response_category = 'Server Error') AS server_errors,
  CAST(count(*) FILTER (WHERE response_category = 'Server Error') AS DOUBLE) / count(*) AS error_share
FROM silver WHERE timestamp_normalized IS NOT NULL GROUP BY 1
HAVING count(*) FILTER (WHERE response_category = 'Server Error') > 0"""

METHOD_VERSION_COUNTS_SQL = _S + """SELECT request_method, http_version, count(*) AS requests FROM silver GROUP BY 1, 2"""

BYTES_PER_CLIENT_SQL = _S + f"""SELECT client_ip, count(*) AS requests, count({_SIZE}) AS sized,
  CAST(sum({_SIZE}) AS BIGINT) AS bytes, max({_SIZE}) AS max_size
FROM silver GROUP BY client_ip"""

SIZE_STATS_BY_CATEGORY_SQL = _S + f"""SELECT response_category, count(*) AS requests, count({_SIZE}) AS sized,
  CAST(sum({_SIZE}) AS BIGINT) AS total_volume, max({_SIZE}) AS max_volume, min({_SIZE}) AS min_volume,
  CAST(avg({_SIZE}) AS DOUBLE) AS avg_volume
FROM silver GROUP BY response_category"""

WEEKDAY_HOUR_CLIENT_ERRORS_SQL = _S + """SELECT CAST(dayofweek(timestamp_normalized) + 1 AS INTEGER) AS day_of_week,
  CAST(hour(timestamp_normalized) AS INTEGER) AS hour, count(*) AS error_count
FROM silver WHERE response_category = 'Client Error' AND timestamp_normalized IS NOT NULL GROUP BY 1, 2"""

WORST_CLIENT_ERROR_WEEKDAY_SQL = _S + """SELECT day_of_week,
  ['Sunday','Monday','Tuesday','Wednesday','Thursday','Friday','Saturday'][day_of_week] AS day_name, error_count
FROM (SELECT CAST(dayofweek(timestamp_normalized) + 1 AS INTEGER) AS day_of_week, count(*) AS error_count
      FROM silver WHERE response_category = 'Client Error' AND timestamp_normalized IS NOT NULL GROUP BY 1)
ORDER BY error_count DESC, day_of_week ASC LIMIT 1"""

UNPARSEABLE_TIMESTAMPS_SQL = _S + """SELECT "timestamp", count(*) AS requests FROM silver
WHERE timestamp_normalized IS NULL GROUP BY 1"""

_OFFSET_SQL = """CASE WHEN contains("timestamp", ' ') THEN regexp_extract("timestamp", ' ([^ ]*)$', 1) END"""

UTC_OFFSET_COUNTS_SQL = _S + "," + logged_ctes_sql().removeprefix("WITH") + f""", wrong AS (
  SELECT file_id, {_OFFSET_SQL} AS found FROM logged JOIN log_files USING (file_id)
  WHERE {_OFFSET_SQL} IS DISTINCT FROM utc_offset
), counts AS (
  SELECT {_OFFSET_SQL} AS utc_offset, count(*) AS requests, count(timestamp_normalized) AS parsed FROM silver GROUP BY 1
)
SELECT *, (SELECT count(*) FROM wrong WHERE found IS NOT DISTINCT FROM utc_offset) AS mismatched_requests,
  (SELECT count(DISTINCT file_id) FROM wrong WHERE found IS NOT DISTINCT FROM utc_offset) AS mismatched_files
FROM counts"""

CLIENT_ACTIVITY_SPAN_SQL = _S + f"""SELECT client_ip, count(*) AS requests, min(timestamp_normalized) AS first_seen,
  max(timestamp_normalized) AS last_seen, count(DISTINCT {_DATE}) AS active_days
FROM silver GROUP BY client_ip"""

CLIENT_RETENTION_PER_DAY_SQL = _S + f""", pairs AS (
  SELECT DISTINCT client_ip, {_DATE} AS event_date FROM silver WHERE timestamp_normalized IS NOT NULL
), firsts AS (SELECT client_ip, min(event_date) AS first_date FROM pairs GROUP BY client_ip)
SELECT event_date, count(*) AS active_clients, count(*) FILTER (WHERE event_date = first_date) AS new_clients,
  count(*) - count(*) FILTER (WHERE event_date = first_date) AS returning_clients
FROM pairs JOIN firsts USING (client_ip) GROUP BY event_date"""

HIGH_ERROR_CLIENTS_SQL = _S + """SELECT client_ip, count(*) AS requests,
  count(*) FILTER (WHERE response_category = 'Client Error') AS client_errors,
  CAST(count(*) FILTER (WHERE response_category = 'Client Error') AS DOUBLE) / count(*) AS error_share,
  count(DISTINCT request_url) FILTER (WHERE response_category = 'Client Error') AS distinct_urls
FROM silver GROUP BY client_ip
HAVING count(*) >= 20 AND CAST(count(*) FILTER (WHERE response_category = 'Client Error') AS DOUBLE) / count(*) >= 0.5"""

TOP_ENDPOINTS_AS_WRITTEN_SQL = _S + """SELECT request_url, count(*) AS access_count
FROM silver WHERE request_url IS NOT NULL AND NOT regexp_matches(request_url, '(?s).(jpg|png|css|js|gif|ico)$')
GROUP BY request_url ORDER BY access_count DESC, request_url ASC LIMIT 6"""

RESPONSE_SIZE_TEXT_EXTREMES_SQL = _S + """SELECT max(response_size) AS max_volume,
  min(CASE WHEN regexp_full_match(response_size, '[0-9]+')
            AND (length(ltrim(response_size, '0')) < 10
                 OR (length(ltrim(response_size, '0')) = 10 AND ltrim(response_size, '0') <= '2147483647'))
           THEN response_size END) AS min_volume
FROM silver"""

RESPONSE_SIZE_PERCENTILES_SQL = _S + f""", sizes AS (SELECT {_SIZE} AS s FROM silver WHERE {_SIZE} IS NOT NULL),
size_pos AS (SELECT s, row_number() OVER (ORDER BY s) AS pos, count(*) OVER () AS n FROM sizes)
SELECT (SELECT count(*) FROM sizes) AS counted,
  (SELECT s FROM size_pos WHERE pos = CAST(ceil(0.5 * n) AS BIGINT)) AS p50,
  (SELECT s FROM size_pos WHERE pos = CAST(ceil(0.9 * n) AS BIGINT)) AS p90,
  (SELECT s FROM size_pos WHERE pos = CAST(ceil(0.99 * n) AS BIGINT)) AS p99,
  (SELECT max(s) FROM sizes) AS max_size"""

# Sessions in SQL: a plain window per client (fine for a test-sized oracle).
SESSIONS_SQL = _S + """, inst AS (
  SELECT client_ip, timestamp_normalized AS ts, count(*) AS c FROM silver
  WHERE timestamp_normalized IS NOT NULL GROUP BY 1, 2
), flagged AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY client_ip ORDER BY ts) IS NULL
                   OR epoch(ts) - epoch(lag(ts) OVER (PARTITION BY client_ip ORDER BY ts)) > 1800
              THEN 1 ELSE 0 END AS st FROM inst
), numbered AS (
  SELECT *, sum(st) OVER (PARTITION BY client_ip ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session_no FROM flagged
), sessions AS (
  SELECT client_ip, CAST(session_no AS INTEGER) AS session_no, min(ts) AS session_start, max(ts) AS session_end,
    CAST(sum(c) AS BIGINT) AS requests, CAST(epoch(max(ts)) - epoch(min(ts)) AS BIGINT) AS duration_seconds
  FROM numbered GROUP BY client_ip, session_no
)
"""

CLIENT_SESSIONS_SQL = SESSIONS_SQL + "SELECT * FROM sessions"

SESSION_SUMMARY_PER_DAY_SQL = SESSIONS_SQL + """SELECT CAST(session_start AS DATE) AS event_date, count(*) AS sessions,
  CAST(sum(requests) AS BIGINT) AS requests, CAST(avg(requests) AS DOUBLE) AS avg_requests,
  CAST(avg(duration_seconds) AS DOUBLE) AS avg_duration_seconds, count(*) FILTER (WHERE requests = 1) AS bounces
FROM sessions GROUP BY 1"""

DEDUPE_EXACT_REQUESTS_SQL = silver_ctes_sql(
    "SELECT * FROM request_records WHERE " + " AND ".join(f'"{c}" IS NOT NULL' for c in _FIELDS)
).replace('PARTITION BY client_ip, "timestamp"', "PARTITION BY " + ", ".join(f'"{c}"' for c in _FIELDS)) + "SELECT * FROM silver"

REJECTED_LINES_SQL = f"""SELECT file_id, line_no, value, landed_at FROM access_lines
WHERE value IS NULL OR NOT regexp_matches(value, '{LINE_PATTERN_RE2}')"""

PARSE_COMBINED_FIELDS_SQL = logged_ctes_sql(True).split("), logged AS")[0].replace(
    "SELECT file_id, line_no, landed_at, ", "SELECT ") + ")\nSELECT * FROM parsed"

DUPLICATE_LINES_REPORT_SQL = """SELECT file_id, line_no, count(*) AS copies, count(DISTINCT landed_at) AS distinct_landings,
  min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM access_lines GROUP BY 1, 2 HAVING count(*) > 1"""

FILE_PARSE_SUMMARY_SQL = f"""SELECT f.file_id, f.path, f.server, coalesce(l.lines, 0) AS lines, coalesce(l.kept, 0) AS kept,
  coalesce(l.lines, 0) - coalesce(l.kept, 0) AS rejected
FROM log_files f LEFT JOIN (
  SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE regexp_matches(value, '{LINE_PATTERN_RE2}')) AS kept
  FROM access_lines GROUP BY file_id) l USING (file_id)"""

FILE_LANDING_DELAYS_SQL = """WITH d AS (
  SELECT server, CAST(floor(epoch(landed_at)) - floor(epoch(rotated_at)) AS BIGINT) AS delay FROM log_files
), r AS (SELECT server, delay, row_number() OVER (PARTITION BY server ORDER BY delay) AS pos,
               count(*) OVER (PARTITION BY server) AS n FROM d)
SELECT server, count(*) AS files, count(*) FILTER (WHERE delay >= 86400) AS late_files, max(delay) AS max_delay_seconds,
  max(CASE WHEN pos = CAST(ceil(n / 2.0) AS BIGINT) THEN delay END) AS median_delay_seconds
FROM r GROUP BY server"""

SAME_SECOND_COLLISIONS_SQL = logged_ctes_sql() + """SELECT client_ip, "timestamp", count(*) AS requests,
  count(DISTINCT request_url) AS distinct_urls FROM logged GROUP BY 1, 2 HAVING count(*) > 1"""

LATE_ARRIVALS_PER_DAY_SQL = logged_ctes_sql() + """SELECT CAST(ts AS DATE) AS event_date, count(*) AS requests,
  count(*) FILTER (WHERE floor(epoch(landed_at)) - epoch(ts) > 86400) AS late_requests,
  CAST(max(floor(epoch(landed_at)) - epoch(ts)) AS BIGINT) AS max_delay_seconds
FROM timed WHERE ts IS NOT NULL GROUP BY 1"""

_MINUTES = """, minutes AS (
  SELECT client_ip, date_trunc('minute', ts) AS minute, count(*) AS n FROM timed WHERE ts IS NOT NULL GROUP BY 1, 2
)
"""

PEAK_CLIENT_MINUTE_RATE_SQL = logged_ctes_sql() + _MINUTES + """SELECT client_ip, max(n) AS peak_requests,
  arg_min(minute, (-n, minute)) AS peak_minute, count(*) AS active_minutes
FROM minutes GROUP BY client_ip"""

RATE_LIMIT_OFFENDERS_SQL = logged_ctes_sql() + _MINUTES + """SELECT client_ip, count(*) FILTER (WHERE n > 20) AS offending_minutes,
  max(n) AS peak_requests, min(minute) FILTER (WHERE n > 20) AS first_offence
FROM minutes GROUP BY client_ip HAVING count(*) FILTER (WHERE n > 20) > 0"""

USER_AGENT_COUNTS_SQL = logged_ctes_sql(True) + """SELECT user_agent, count(*) AS requests, count(DISTINCT client_ip) AS distinct_clients
FROM logged WHERE user_agent IS NOT NULL GROUP BY user_agent ORDER BY requests DESC, user_agent ASC LIMIT 50"""

SELF_DECLARED_BOT_SHARE_SQL = logged_ctes_sql(True) + """SELECT CAST(ts AS DATE) AS event_date, count(*) AS requests,
  count(*) FILTER (WHERE regexp_matches(user_agent, '(?i)bot|crawler|spider')) AS bot_requests,
  CAST(count(*) FILTER (WHERE regexp_matches(user_agent, '(?i)bot|crawler|spider')) AS DOUBLE) / count(*) AS bot_share
FROM timed WHERE ts IS NOT NULL GROUP BY 1"""

REFERRER_DOMAINS_SQL = logged_ctes_sql(True) + """SELECT lower(regexp_extract(referrer, '://([^/?#:]*)', 1)) AS referrer_host, f.site,
  lower(regexp_extract(referrer, '://([^/?#:]*)', 1)) = f.site AS internal, count(*) AS requests
FROM logged JOIN log_files f USING (file_id)
WHERE referrer IS NOT NULL AND referrer <> '-' AND contains(referrer, '://') GROUP BY 1, 2, 3"""

SITE_TRAFFIC_SUMMARY_SQL = logged_ctes_sql() + """SELECT f.site, count(*) AS requests, count(DISTINCT client_ip) AS distinct_clients,
  count(*) FILTER (WHERE response_category = 'Client Error') AS client_errors,
  count(*) FILTER (WHERE response_category = 'Server Error') AS server_errors
FROM timed JOIN log_files f USING (file_id) GROUP BY f.site"""

STATUS_CLASS_BY_SERVER_DAY_SQL = logged_ctes_sql() + """SELECT f.server, CAST(ts AS DATE) AS event_date, response_category, count(*) AS requests
FROM timed JOIN log_files f USING (file_id) WHERE ts IS NOT NULL GROUP BY 1, 2, 3"""

ERROR_RATE_ANOMALIES_SQL = logged_ctes_sql() + """SELECT f.server, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS requests,
  count(*) FILTER (WHERE response_category = 'Server Error') AS server_errors,
  CAST(count(*) FILTER (WHERE response_category = 'Server Error') AS DOUBLE) / count(*) AS error_share
FROM timed JOIN log_files f USING (file_id) WHERE ts IS NOT NULL GROUP BY 1, 2
HAVING count(*) FILTER (WHERE response_category = 'Server Error') >= 10
   AND CAST(count(*) FILTER (WHERE response_category = 'Server Error') AS DOUBLE) / count(*) >= 0.2"""

OFFSET_MISMATCH_BY_FILE_SQL = logged_ctes_sql() + """SELECT file_id, f.server, f.utc_offset, count(*) AS requests,
  count(*) FILTER (WHERE (CASE WHEN contains("timestamp", ' ') THEN regexp_extract("timestamp", ' ([^ ]*)$', 1) END)
                         IS DISTINCT FROM f.utc_offset) AS mismatched
FROM logged JOIN log_files f USING (file_id) GROUP BY 1, 2, 3"""

LABEL_IN_FORCE_SQL = """WITH d AS (SELECT DISTINCT * FROM client_flags),
latest AS (SELECT client_ip, max(flagged_at) AS m FROM d GROUP BY client_ip),
cur AS (SELECT d.* FROM d JOIN latest l ON d.client_ip = l.client_ip AND d.flagged_at = l.m),
single AS (SELECT client_ip FROM cur GROUP BY client_ip HAVING count(*) = 1),
agg AS (SELECT client_ip, count(*) AS rows, count(DISTINCT label) > 1 AS changed FROM client_flags GROUP BY client_ip)
SELECT cur.client_ip, label, flagged_by, flagged_at, rows, changed
FROM cur JOIN single USING (client_ip) JOIN agg USING (client_ip)"""


def referrer_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of pages in the referrer-to-page navigation graph."""
    from hitlog.operators.pagerank import pagerank

    edges = lines.referrer_edges(_logged(spark, data_dir, combined=True), read_log_files(spark, data_dir))
    return pagerank(edges)
