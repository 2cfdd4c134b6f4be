"""Jobs of the layered build and the six gold reports, run on a data folder.

Each job takes a session and the folder holding the landed datasets, and
returns a DataFrame.  Tables are kept in a :class:`TableStore` whose
namespace is the data folder, so builds of different inputs never mix.

The ``*_SQL`` constants state the same results as SQL over the landed
datasets registered as views (``access_lines``, ``request_records``); the
test-suite runs them on DuckDB against the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hitlog.plans import layers
from hitlog.plans.gold import GOLD_REPORTS
from hitlog.sinks.catalog import SKIP, TableStore
from hitlog.operators.clean import drop_null_keys, normalize_timestamp
from hitlog.operators.parse import parse_access_log
from hitlog.sources.tables import read_access_lines, read_log_lines, read_request_records


def store_for(spark: SparkSession, data_dir: str, source: str = "access_lines") -> TableStore:
    """The table store that holds the build of one input dataset."""
    return TableStore(spark, namespace=f"{data_dir.rstrip('/')}/{source}")


def silver_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of the folder's raw lines (bronze grammar, silver rules)."""
    return layers.silver_from_lines(read_access_lines(spark, data_dir))


def request_times(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """``client_ip``, ``timestamp`` and ``timestamp_normalized`` of silver.

    These are silver's key, so different pairs are its rows; which copy survives
    does not matter and no other field is parsed or shuffled.  Reports that only
    ask which clients or dates occur skip even that (``distinct=False``).
    """
    pairs = drop_null_keys(parse_access_log(read_access_lines(spark, data_dir)).select("client_ip", "timestamp"))
    return normalize_timestamp(pairs.distinct() if distinct else pairs)


# --- layered build -----------------------------------------------------------

def build_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every landed line into ``bronze.access_logs`` (skipped when the
    table exists) and return the table."""
    store = store_for(spark, data_dir)
    layers.build_bronze(store, read_access_lines(spark, data_dir), SKIP)
    return store.read(layers.BRONZE_TABLE)


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the collector's bronze-layout records into ``silver.access_logs``
    (skipped when the table exists) and return the table."""
    store = store_for(spark, data_dir, "request_records")
    layers.build_silver(store, read_request_records(spark, data_dir), SKIP)
    return store.read(layers.SILVER_TABLE)


def build_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, silver and the six gold tables from raw lines; existing tables
    are kept.  One row per table with its row count."""
    return layers.build_all(spark, read_access_lines(spark, data_dir), store_for(spark, data_dir))


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all eight tables from the current raw lines."""
    return layers.refresh_all(spark, read_access_lines(spark, data_dir), store_for(spark, data_dir))


def resume_build_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete a build that was stopped: whatever tables it left complete stay,
    the others are built from them.  One row per table with its row count."""
    return layers.resume_build_all(spark, read_access_lines(spark, data_dir), store_for(spark, data_dir))


REDIRECTED_URLS = """SELECT request_url, response_code, count(*) AS requests FROM silver.access_logs
WHERE response_code IN ('301', '302', '303', '307', '308') GROUP BY request_url, response_code"""


def save_sql_report(
    spark: SparkSession, data_dir: str, query: str = REDIRECTED_URLS, table: str = "spark_catalog.gold.redirected_urls"
) -> DataFrame:
    """Run a user's query over the saved tables and keep the result as a table,
    unless it exists.  By default: which URLs redirect, and how often."""
    store = store_for(spark, data_dir)
    layers.build_silver(store, parse_access_log(read_access_lines(spark, data_dir)), SKIP)
    store.read(layers.SILVER_TABLE)
    store.materialize_query(query, table)
    return store.read(table)


def build_from_logs(spark: SparkSession, folder: str, catalog: str = "spark_catalog", store: TableStore | None = None) -> DataFrame:
    """Build all tables, in databases of ``catalog``, from a folder of raw log
    files at any depth, plain or compressed.  One row per table with its row
    count."""
    return layers.build_all(spark, read_log_lines(spark, folder), store or TableStore(spark, namespace=folder, catalog=catalog))


# --- gold reports --------------------------------------------------------------

def _gold(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    store = store_for(spark, data_dir)
    name = layers.gold_table(report)
    rows = {
        "top_10_client_ips": lambda: request_times(spark, data_dir),
        "distinct_client_ips_count": lambda: request_times(spark, data_dir, distinct=False),
        "distinct_days_count": lambda: request_times(spark, data_dir, distinct=False),
    }.get(report, lambda: silver_of(spark, data_dir))
    store.write(GOLD_REPORTS[report](rows()), name, SKIP)
    return store.read(name)


def top_10_client_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest clients, saved as ``gold.top_10_client_ips``."""
    return _gold(spark, data_dir, "top_10_client_ips")


def top_6_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six most requested non-file URLs, saved as ``gold.top_6_endpoints``."""
    return _gold(spark, data_dir, "top_6_endpoints")


def distinct_client_ips_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of different clients, saved as a one-row gold table."""
    return _gold(spark, data_dir, "distinct_client_ips_count")


def distinct_days_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of UTC dates with traffic, saved as a one-row gold table."""
    return _gold(spark, data_dir, "distinct_days_count")


def response_size_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, largest, smallest and mean response size, saved as a gold table."""
    return _gold(spark, data_dir, "response_size_analysis")


def client_error_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client errors per UTC weekday, saved as a gold table."""
    return _gold(spark, data_dir, "client_error_by_day_of_week")


# --- the same results in SQL ---------------------------------------------------

_T = r"([^ \t\r\n\f\v]+)"
# The line grammar in RE2 syntax (the six ASCII whitespace characters end a token).
LINE_PATTERN_RE2 = "^" + _T + r" - - \[([^\]]*)\] " + '"' + _T + " " + _T + " " + _T + '" ' + _T + " " + _T

_FIELDS = ("client_ip", "timestamp", "request_method", "request_url", "http_version", "response_code", "response_size")


def bronze_select_sql(source: str, keep: str = "") -> str:
    """SQL: the bronze fields of the well-formed lines of ``source``."""
    cols = ",\n  ".join(
        f"regexp_extract(value, '{LINE_PATTERN_RE2}', {i + 1}) AS \"{c}\"" for i, c in enumerate(_FIELDS)
    )
    return f"SELECT {keep}\n  {cols}\nFROM {source}\nWHERE regexp_matches(value, '{LINE_PATTERN_RE2}')"


# Parsed instant of a time text, as a UTC timestamp; NULL unless the text has
# the exact log shape and is a real date.
INSTANT_SQL = (
    "CASE WHEN regexp_full_match(\"timestamp\", "
    "'[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}') "
    "THEN make_timestamp(epoch_us(try_strptime(\"timestamp\", '%d/%b/%Y:%H:%M:%S %z'))) END"
)

CATEGORY_SQL = (
    "CASE WHEN NOT regexp_full_match(coalesce(response_code, ''), '[0-9]+') THEN 'Other' "
    "WHEN try_cast(response_code AS BIGINT) BETWEEN 200 AND 299 THEN 'Success' "
    "WHEN try_cast(response_code AS BIGINT) BETWEEN 400 AND 499 THEN 'Client Error' "
    "WHEN try_cast(response_code AS BIGINT) BETWEEN 500 AND 599 THEN 'Server Error' "
    "ELSE 'Other' END"
)

COUNTED_SIZE_SQL = (
    "CASE WHEN regexp_full_match(response_size, '[0-9]+') THEN try_cast(response_size AS BIGINT) END"
)


def silver_ctes_sql(bronze_sql: str) -> str:
    """SQL CTEs ``bronze`` and ``silver`` (silver's rules over ``bronze_sql``)."""
    order = ", ".join(f'"{c}" ASC NULLS FIRST' for c in _FIELDS[2:])
    return f"""WITH bronze AS (
{bronze_sql}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY client_ip, "timestamp" ORDER BY {order}) AS rn
  FROM bronze WHERE client_ip IS NOT NULL AND "timestamp" IS NOT NULL
), silver AS (
  SELECT client_ip, "timestamp", request_method, request_url, http_version, response_code, response_size,
    {INSTANT_SQL} AS timestamp_normalized,
    {CATEGORY_SQL} AS response_category
  FROM ranked WHERE rn = 1
)
"""


# Silver rows of the raw lines, as CTEs ending in ``silver``.
SILVER_OF_LINES_SQL = silver_ctes_sql(bronze_select_sql("access_lines"))

BUILD_BRONZE_SQL = bronze_select_sql("access_lines")

BUILD_SILVER_SQL = silver_ctes_sql(
    "SELECT " + ", ".join(f'"{c}"' for c in _FIELDS) + " FROM request_records"
) + "SELECT * FROM silver"

TOP_10_CLIENT_IPS_SQL = SILVER_OF_LINES_SQL + """SELECT client_ip, count(*) AS access_count
FROM silver GROUP BY client_ip ORDER BY access_count DESC, client_ip ASC LIMIT 10"""

# Endpoint filter: a literal dot and a static-file extension end the URL.
STATIC_URL_RE2 = r"\.(jpg|png|css|js|gif|ico)$"

TOP_6_ENDPOINTS_SQL = SILVER_OF_LINES_SQL + f"""SELECT request_url, count(*) AS access_count
FROM silver WHERE request_url IS NOT NULL AND NOT regexp_matches(request_url, '{STATIC_URL_RE2}')
GROUP BY request_url ORDER BY access_count DESC, request_url ASC LIMIT 6"""

DISTINCT_CLIENT_IPS_COUNT_SQL = SILVER_OF_LINES_SQL + """SELECT count(DISTINCT client_ip) AS distinct_client_ips FROM silver"""

DISTINCT_DAYS_COUNT_SQL = SILVER_OF_LINES_SQL + """SELECT count(DISTINCT CAST(timestamp_normalized AS DATE)) AS distinct_days FROM silver"""

RESPONSE_SIZE_ANALYSIS_SQL = SILVER_OF_LINES_SQL + f"""SELECT CAST(sum(s) AS BIGINT) AS total_volume, max(s) AS max_volume,
  min(s) AS min_volume, CAST(avg(s) AS DOUBLE) AS avg_volume
FROM (SELECT {COUNTED_SIZE_SQL} AS s FROM silver)"""

CLIENT_ERROR_BY_DAY_OF_WEEK_SQL = SILVER_OF_LINES_SQL + """SELECT CAST(dayofweek(timestamp_normalized) + 1 AS INTEGER) AS day_of_week,
  count(*) AS error_count
FROM silver WHERE response_category = 'Client Error'
GROUP BY 1 ORDER BY error_count DESC, day_of_week ASC NULLS LAST"""

# Row counts of the eight tables a build writes from the raw lines.
BUILD_ALL_SQL = SILVER_OF_LINES_SQL + f"""SELECT 'bronze.access_logs' AS table_name, (SELECT count(*) FROM bronze) AS "rows"
UNION ALL SELECT 'silver.access_logs', (SELECT count(*) FROM silver)
UNION ALL SELECT 'gold.top_10_client_ips', (SELECT least(10, count(DISTINCT client_ip)) FROM silver)
UNION ALL SELECT 'gold.top_6_endpoints', (SELECT least(6, count(DISTINCT request_url)) FROM silver
  WHERE request_url IS NOT NULL AND NOT regexp_matches(request_url, '{STATIC_URL_RE2}'))
UNION ALL SELECT 'gold.distinct_client_ips_count', 1
UNION ALL SELECT 'gold.distinct_days_count', 1
UNION ALL SELECT 'gold.response_size_analysis', 1
UNION ALL SELECT 'gold.client_error_by_day_of_week', (SELECT count(DISTINCT coalesce(dayofweek(timestamp_normalized), -1))
  FROM silver WHERE response_category = 'Client Error')"""
