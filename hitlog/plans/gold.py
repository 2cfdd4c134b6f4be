"""The six gold reports over silver.

Each report is a DataFrame -> DataFrame function of silver; the optimizer
prunes silver to the one or two columns a report reads, aggregates partially
before the shuffle (which absorbs hot clients and URLs) and turns
``orderBy().limit(k)`` into a top-k without a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlog.functions.urls import STATIC_EXTENSIONS, is_endpoint
from hitlog.functions.values import CLIENT_ERROR, counted_size, utc_date, utc_weekday


def top_by_count(df: DataFrame, key: str, n: int, count_name: str = "access_count") -> DataFrame:
    """The ``n`` most frequent values of ``key``; ties by key ascending."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.col(count_name).desc(), F.col(key).asc_nulls_last())
        .limit(n)
    )


def top_client_ips(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` clients with the most silver rows."""
    return top_by_count(silver, "client_ip", n)


def endpoints(silver: DataFrame, extensions=STATIC_EXTENSIONS, require_dot: bool = True) -> DataFrame:
    """Silver rows whose URL is an endpoint, not a static file."""
    return silver.where(is_endpoint(F.col("request_url"), extensions, require_dot))


def top_endpoints(silver: DataFrame, n: int = 6, extensions=STATIC_EXTENSIONS, require_dot: bool = True) -> DataFrame:
    """The ``n`` most requested non-file URLs (exact text, any method/status).

    ``require_dot=False`` gives the filter as originally written, where any
    character may stand before the extension."""
    return top_by_count(endpoints(silver, extensions, require_dot), "request_url", n)


def distinct_client_ips(silver: DataFrame) -> DataFrame:
    """Exact number of different client texts."""
    return silver.agg(F.count_distinct("client_ip").alias("distinct_client_ips"))


def distinct_days(silver: DataFrame) -> DataFrame:
    """Number of UTC dates with at least one parsed request."""
    return silver.agg(
        F.count_distinct(utc_date(F.col("timestamp_normalized"))).alias("distinct_days")
    )


def response_size_stats(silver: DataFrame) -> DataFrame:
    """Total, largest, smallest and mean counted response size, in bytes.

    Sizes that are not plain digits (``-``, signs, decimals) are unknown, not
    zero; with no counted size the single row is all NULL."""
    size = counted_size(F.col("response_size"))
    return silver.agg(
        F.sum(size).alias("total_volume"),
        F.max(size).alias("max_volume"),
        F.min(size).alias("min_volume"),
        F.avg(size).cast("double").alias("avg_volume"),
    )


def response_size_text_extremes(silver: DataFrame) -> DataFrame:
    """Largest and smallest size compared as text, the report's original
    behaviour: the maximum over every non-NULL text, the minimum over
    digit-only texts of value at most 2147483647."""
    size = F.col("response_size")
    digits = F.regexp_replace(size, "^0+", "")
    fits_int = (F.length(digits) < 10) | ((F.length(digits) == 10) & (digits <= F.lit("2147483647")))
    small = F.when(size.rlike(r"^[0-9]+\z") & fits_int, size)
    return silver.agg(F.max(size).alias("max_volume"), F.min(small).alias("min_volume"))


def filter_category(silver: DataFrame, label: str = CLIENT_ERROR) -> DataFrame:
    """Silver rows of one response class (an equality the scan can push down
    when silver is stored as Parquet)."""
    return silver.where(F.col("response_category") == label)


def client_errors_by_weekday(silver: DataFrame) -> DataFrame:
    """Client-error rows per UTC weekday (1 = Sunday); unparsed times form a
    NULL group.  Most errors first, ties by weekday, NULL last."""
    return (
        filter_category(silver, CLIENT_ERROR)
        .groupBy(utc_weekday(F.col("timestamp_normalized")).alias("day_of_week"))
        .agg(F.count(F.lit(1)).alias("error_count"))
        .orderBy(F.col("error_count").desc(), F.col("day_of_week").asc_nulls_last())
    )


# Gold table name -> report over silver.
GOLD_REPORTS = {
    "top_10_client_ips": top_client_ips,
    "top_6_endpoints": top_endpoints,
    "distinct_client_ips_count": distinct_client_ips,
    "distinct_days_count": distinct_days,
    "response_size_analysis": response_size_stats,
    "client_error_by_day_of_week": client_errors_by_weekday,
}
