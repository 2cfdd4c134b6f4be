"""Jobs that derive further tables from the landed lines: a star schema, a copy
to share, requests recovered from rejected lines, and the sales funnel.

The ``*_SQL`` constants state the same results over the datasets as views.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.functions.pseudonyms import pseudonym
from hitlog.functions.urls import url_path
from hitlog.jobs.core import COUNTED_SIZE_SQL, LINE_PATTERN_RE2, SILVER_OF_LINES_SQL, silver_of, store_for
from hitlog.jobs.reports import SESSIONS_SQL, logged_ctes_sql
from hitlog.operators.clean import SILVER_FIELDS
from hitlog.operators.overlap import overlap_groups
from hitlog.operators.parse import logged_requests, reject_malformed
from hitlog.operators.sessions import session_funnel as _session_funnel
from hitlog.operators.sessions import viewed_products
from hitlog.operators.together import seen_together
from hitlog.plans.model import star_tables, traffic_totals
from hitlog.plans.recovery import recover_requests
from hitlog.plans.releases import publish_checked
from hitlog.session import checkpoint_root
from hitlog.sinks.catalog import OVERWRITE
from hitlog.sinks.scratch import stored
from hitlog.sources.tables import read_access_lines

PSEUDONYM_KEY = "spark.hitlog.pseudonymKey"
FUNNEL_STEPS = ("/products/", "/cart", "/checkout")
LEAST_PROBED_URLS = 3
LEAST_PROBE_OVERLAP = 0.5
RELATED_PRODUCTS = 10
LEAST_SHARED_SESSIONS = 2


def build_dimensional_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic totals at every level of date, status class and method, read from
    a star schema of silver that is written anew to the database ``model``."""
    checkpoint_root(spark)
    store = store_for(spark, data_dir)
    tables = star_tables(silver_of(spark, data_dir).checkpoint())
    for name, rows in tables.items():
        store.write(rows, f"model.{name}", OVERWRITE)
    return traffic_totals({name: store.read(f"model.{name}") for name in tables})


def coordinated_scanner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of clients that were answered 404 for much the same URLs (without
    query strings): the trace of one scanner that works from many addresses."""
    missing = logged_requests(read_access_lines(spark, data_dir)).where("response_code = '404'")
    probes = missing.select(F.col("client_ip").alias("owner"), F.substring_index("request_url", "?", 1).alias("item"))
    groups = overlap_groups(probes, LEAST_PROBED_URLS, LEAST_PROBE_OVERLAP)
    return groups.toDF("client_ip", "group_id", "group_clients", "probed_urls")


def pseudonymize_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver with pseudonyms for clients and without query strings, written anew
    to ``shared.access_logs``.

    The secret key comes from the setting ``spark.hitlog.pseudonymKey``: the same
    key gives the same pseudonyms.  Without one, each run draws its own and
    forgets it, so its pseudonyms match no other run's.
    """
    key = spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex(32)
    silver = silver_of(spark, data_dir).withColumn("request_url", url_path(F.col("request_url")))
    rows = silver.select(pseudonym(F.col("client_ip"), key).alias("client_token"), *SILVER_FIELDS[1:])
    store = store_for(spark, data_dir)
    store.write(rows, "shared.access_logs", OVERWRITE)
    return store.read("shared.access_logs")


def recover_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests in lines that the grammar rejects, written anew to
    ``quarantine.recovered_requests``; the other rejected lines are in
    ``quarantine.unrecovered_lines``."""
    store = store_for(spark, data_dir)
    lines = read_access_lines(spark, data_dir)
    store.write(recover_requests(lines), "quarantine.recovered_requests", OVERWRITE)
    recovered = store.read("quarantine.recovered_requests")
    rest = reject_malformed(lines).join(recovered.select("file_id", "line_no"), ["file_id", "line_no"], "left_anti")
    store.write(rest, "quarantine.unrecovered_lines", OVERWRITE)
    return recovered


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, how many visits go from a product to the cart and to checkout."""
    requests = silver_of(spark, data_dir).select("client_ip", F.col("timestamp_normalized").alias("ts"), "request_url")
    return _session_funnel(requests, FUNNEL_STEPS)


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, those most often viewed in the same visits, for "others
    also viewed" lists."""
    # Read twice, for the sessions and for their products.
    requests = stored(silver_of(spark, data_dir).select("client_ip", F.col("timestamp_normalized").alias("ts"), "request_url"), "product-requests")
    related = seen_together(viewed_products(requests), ["client_ip", "session_no"], RELATED_PRODUCTS, LEAST_SHARED_SESSIONS)
    return related.toDF("product", "rank", "related_product", "shared_sessions", "score")


def publish_checked_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all eight tables aside and publish them together if they pass their
    checks.  Read them with ``hitlog.plans.releases.published_tables``."""
    return publish_checked(spark, read_access_lines(spark, data_dir), f"{data_dir.rstrip('/')}/access_lines")


# --- the same results in SQL -----------------------------------------------------

BUILD_DIMENSIONAL_MODEL_SQL = SILVER_OF_LINES_SQL + f"""SELECT CAST(timestamp_normalized AS DATE) AS event_date, response_category, request_method,
  grouping(CAST(timestamp_normalized AS DATE)) = 1 AS all_dates, grouping(response_category) = 1 AS all_categories,
  grouping(request_method) = 1 AS all_methods, count(*) AS requests, count(DISTINCT client_ip) AS distinct_clients,
  CAST(sum({COUNTED_SIZE_SQL}) AS BIGINT) AS bytes
FROM silver GROUP BY CUBE (CAST(timestamp_normalized AS DATE), response_category, request_method) HAVING count(*) > 0"""

_SPACE = r"[ \t\r\n\f\v]"
_TEXT = r"[^ \t\r\n\f\v]"
_LOOSE = rf'^{_SPACE}*({_TEXT}+) {_TEXT}+ ({_TEXT}+) \[([^\]]*)\] "([^"]*)" ([0-9]{{3}})'

RECOVER_REJECTED_LINES_SQL = rf"""WITH kept AS (
  SELECT file_id, line_no FROM access_lines WHERE regexp_matches(value, '{LINE_PATTERN_RE2}')
), loose AS (
  SELECT *, regexp_extract(value, '{_LOOSE}', 4) AS request,
    regexp_extract(value, '{_LOOSE} ({_TEXT}+)', 6) AS size,
    row_number() OVER (PARTITION BY file_id, line_no ORDER BY landed_at) AS nth
  FROM access_lines ANTI JOIN kept USING (file_id, line_no)
  WHERE regexp_matches(value, '{_LOOSE}({_SPACE}|$)')
), words AS (
  SELECT *, list_filter(regexp_split_to_array(request, '{_SPACE}+'), lambda x: x <> '') AS w FROM loose WHERE nth = 1
), parts AS (
  SELECT *, request <> '-' AND len(w) > 0 AS asks, len(w) > 1 AND starts_with(w[-1], 'HTTP/') AS versioned FROM words
)
SELECT file_id, line_no, regexp_extract(value, '{_LOOSE}', 1) AS client_ip, nullif(regexp_extract(value, '{_LOOSE}', 2), '-') AS user_name,
  regexp_extract(value, '{_LOOSE}', 3) AS "timestamp", CASE WHEN asks THEN w[1] END AS request_method,
  CASE WHEN asks THEN nullif(array_to_string(w[2:len(w) - CAST(versioned AS INT)], ' '), '') END AS request_url,
  CASE WHEN versioned THEN w[-1] END AS http_version, regexp_extract(value, '{_LOOSE}', 5) AS response_code,
  CASE WHEN NOT starts_with(size, '"') THEN nullif(size, '') END AS response_size
FROM parts"""

SESSION_FUNNEL_SQL = SESSIONS_SQL.rstrip() + """, visits AS (
  SELECT s.client_ip, session_no, CAST(session_start AS DATE) AS event_date, timestamp_normalized AS ts, request_url
  FROM sessions s JOIN silver r ON r.client_ip = s.client_ip AND timestamp_normalized BETWEEN session_start AND session_end
), first AS (
  SELECT client_ip, session_no, event_date, min(ts) FILTER (WHERE starts_with(request_url, '/products/')) AS t FROM visits GROUP BY ALL
), second AS (
  SELECT f.client_ip, f.session_no, f.event_date, min(ts) AS t FROM first f JOIN visits v USING (client_ip, session_no)
  WHERE starts_with(request_url, '/cart') AND ts >= t GROUP BY ALL
), third AS (
  SELECT DISTINCT s.client_ip, s.session_no, s.event_date FROM second s JOIN visits v USING (client_ip, session_no)
  WHERE starts_with(request_url, '/checkout') AND ts >= t
), reached AS (
  SELECT 1 AS step_no, event_date, client_ip FROM first WHERE t IS NOT NULL
  UNION ALL SELECT 2, event_date, client_ip FROM second UNION ALL SELECT 3, event_date, client_ip FROM third
), steps AS (
  SELECT DISTINCT event_date, step_no, step FROM first, (VALUES (1, '/products/'), (2, '/cart'), (3, '/checkout')) AS s(step_no, step)
)
SELECT event_date, step_no, step, count(client_ip) AS sessions, count(DISTINCT client_ip) AS clients
FROM steps LEFT JOIN reached USING (event_date, step_no) GROUP BY ALL"""

COORDINATED_SCANNER_GROUPS_SQL = logged_ctes_sql().replace("WITH", "WITH RECURSIVE", 1) + """, probes AS (
  SELECT DISTINCT client_ip, split_part(request_url, '?', 1) AS url FROM logged WHERE response_code = '404'
), clients AS (
  SELECT client_ip, count(*) AS n FROM probes GROUP BY 1 HAVING count(*) >= 3
), links AS (
  SELECT a.client_ip AS a, b.client_ip AS b FROM probes p JOIN probes q USING (url)
  JOIN clients a ON a.client_ip = p.client_ip JOIN clients b ON b.client_ip = q.client_ip
  WHERE a.client_ip <> b.client_ip GROUP BY a.client_ip, b.client_ip, a.n, b.n HAVING count(*) >= 0.5 * (a.n + b.n - count(*))
), reached AS (
  SELECT a, b FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a
), groups AS (
  SELECT a AS client_ip, least(a, min(b)) AS group_id FROM reached GROUP BY a
)
SELECT client_ip, group_id, count(*) OVER (PARTITION BY group_id) AS group_clients, n AS probed_urls FROM groups JOIN clients USING (client_ip)"""

RELATED_PRODUCTS_SQL = SESSIONS_SQL.rstrip() + r""", views AS (
  SELECT DISTINCT s.client_ip, session_no, regexp_extract(request_url, '^/products/([^/?#]+)', 1) AS product
  FROM sessions s JOIN silver r ON r.client_ip = s.client_ip AND timestamp_normalized BETWEEN session_start AND session_end
  WHERE regexp_matches(request_url, '^/products/[^/?#]')
), sizes AS (
  SELECT product, count(*) AS n FROM views GROUP BY 1
), pairs AS (
  SELECT a.product, b.product AS related_product, count(*) AS shared_sessions
  FROM views a JOIN views b ON a.client_ip = b.client_ip AND a.session_no = b.session_no AND a.product <> b.product
  GROUP BY 1, 2 HAVING count(*) >= 2
), scored AS (
  SELECT pairs.*, shared_sessions / (a.n + b.n - shared_sessions) AS score
  FROM pairs JOIN sizes a ON a.product = pairs.product JOIN sizes b ON b.product = related_product
)
SELECT product, CAST(row_number() OVER (PARTITION BY product ORDER BY score DESC, related_product) AS INT) AS rank,
  related_product, shared_sessions, score FROM scored QUALIFY rank <= 10"""

PUBLISH_CHECKED_REFRESH_SQL = SILVER_OF_LINES_SQL + rf""", checks AS (
  SELECT 'rejected_lines' AS check_name, count(*) AS checked, count_if(NOT regexp_matches(value, '{LINE_PATTERN_RE2}')) AS failed FROM access_lines
  UNION ALL SELECT 'unparsed_times', count(*), count_if(timestamp_normalized IS NULL) FROM silver
  UNION ALL SELECT 'unknown_status', count(*), count_if(NOT coalesce(regexp_full_match(response_code, '[0-9]{{3}}'), false)) FROM silver
), shares AS (
  SELECT *, CASE WHEN checked = 0 THEN 0 ELSE failed / checked END AS share FROM checks
)
SELECT check_name, checked, CAST(failed AS BIGINT) AS failed, share, share <= 0.05 AS passed, bool_and(share <= 0.05) OVER () AS published FROM shares"""
