"""Traffic reports over silver rows.

All of them are grouped aggregations: Spark aggregates partially on the map
side before shuffling on the group key, so a client or URL that carries a
large share of the rows costs one partial row per map task, not a hot
reducer.  Per-group top-k uses ``row_number() <= k``, which Spark also
limits on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlog.functions.urls import STATIC_EXTENSIONS, needs_decoding, percent_decode, url_path
from hitlog.operators.clean import clean_requests
from hitlog.functions.values import (
    CLIENT_ERROR,
    SERVER_ERROR,
    counted_size,
    status_category,
    utc_date,
    utc_hour,
    utc_hour_start,
    utc_minute,
    utc_weekday,
)
from hitlog.plans.gold import client_errors_by_weekday, endpoints

def _ts():
    return F.col("timestamp_normalized")

# English weekday names, 1 = Sunday ... 7 = Saturday.
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _is(category: str) -> Column:
    return F.col("response_category") == category


def daily_requests(silver: DataFrame) -> DataFrame:
    """Per UTC date (NULL for unparsed times): requests, distinct clients,
    counted bytes, client and server errors."""
    return silver.groupBy(utc_date(_ts()).alias("event_date")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("client_ip").alias("distinct_clients"),
        F.sum(counted_size(F.col("response_size"))).alias("bytes"),
        _count_if(_is(CLIENT_ERROR)).alias("client_errors"),
        _count_if(_is(SERVER_ERROR)).alias("server_errors"),
    )


def hourly_traffic(silver: DataFrame) -> DataFrame:
    """Per UTC hour with traffic: requests, counted bytes, distinct clients."""
    return (
        silver.where(_ts().isNotNull())
        .groupBy(utc_hour_start(_ts()).alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum(counted_size(F.col("response_size"))).alias("bytes"),
            F.count_distinct("client_ip").alias("distinct_clients"),
        )
    )


def status_code_counts(silver: DataFrame) -> DataFrame:
    """Rows per exact status text, with the class it falls in."""
    return (
        silver.groupBy("response_code")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select("response_code", status_category(F.col("response_code")).alias("response_category"), "requests")
    )


def top_per_group(df: DataFrame, group: Column, key: str, n: int, count_name: str = "access_count") -> DataFrame:
    """Per value of ``group`` (aliased), the ``n`` most frequent ``key``
    values with their 1-based ``rank``; ties by key ascending."""
    counts = df.groupBy(group, F.col(key)).agg(F.count(F.lit(1)).alias(count_name))
    gcol = counts.columns[0]
    order = Window.partitionBy(gcol).orderBy(F.col(count_name).desc(), F.col(key).asc_nulls_last())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select(gcol, F.col("rank").cast("int"), key, count_name)
    )


def top_clients_per_day(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest clients of each UTC date."""
    dated = silver.where(_ts().isNotNull())
    return top_per_group(dated, utc_date(_ts()).alias("event_date"), "client_ip", n)


def top_endpoints_per_day(silver: DataFrame, n: int = 6, extensions=STATIC_EXTENSIONS) -> DataFrame:
    """The ``n`` most requested non-file URLs of each UTC date."""
    dated = endpoints(silver.where(_ts().isNotNull()), extensions)
    return top_per_group(dated, utc_date(_ts()).alias("event_date"), "request_url", n)


def endpoint_error_rates(silver: DataFrame, min_requests: int = 100) -> DataFrame:
    """Error share per URL among URLs with at least ``min_requests`` rows."""
    per_url = (
        silver.where(F.col("request_url").isNotNull())
        .groupBy("request_url")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            _count_if(_is(CLIENT_ERROR)).alias("client_errors"),
            _count_if(_is(SERVER_ERROR)).alias("server_errors"),
        )
        .where(F.col("requests") >= min_requests)
    )
    share = (F.col("client_errors") + F.col("server_errors")) / F.col("requests")
    return per_url.withColumn("error_share", share.cast("double"))


def not_found_urls(silver: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` URLs most often answered exactly ``404``."""
    return (
        silver.where(F.col("response_code") == "404")
        .groupBy("request_url")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("client_ip").alias("distinct_clients"))
        .orderBy(F.col("requests").desc(), F.col("request_url").asc_nulls_last())
        .limit(n)
    )


def server_error_minutes(silver: DataFrame) -> DataFrame:
    """UTC minutes with at least one server error and their error share."""
    return (
        silver.where(_ts().isNotNull())
        .groupBy(utc_minute(_ts()).alias("minute_start"))
        .agg(F.count(F.lit(1)).alias("requests"), _count_if(_is(SERVER_ERROR)).alias("server_errors"))
        .where(F.col("server_errors") > 0)
        .withColumn("error_share", (F.col("server_errors") / F.col("requests")).cast("double"))
    )


def method_version_counts(silver: DataFrame) -> DataFrame:
    """Rows per exact (method, protocol version) pair."""
    return silver.groupBy("request_method", "http_version").agg(F.count(F.lit(1)).alias("requests"))


def bytes_per_client(silver: DataFrame) -> DataFrame:
    """Per client: rows, rows with a known size, bytes and the largest size."""
    size = counted_size(F.col("response_size"))
    return silver.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(size).alias("sized"),
        F.sum(size).alias("bytes"),
        F.max(size).alias("max_size"),
    )


def size_stats_by_category(silver: DataFrame) -> DataFrame:
    """Response-size statistics per response class."""
    size = counted_size(F.col("response_size"))
    return silver.groupBy("response_category").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(size).alias("sized"),
        F.sum(size).alias("total_volume"),
        F.max(size).alias("max_volume"),
        F.min(size).alias("min_volume"),
        F.avg(size).cast("double").alias("avg_volume"),
    )


def weekday_hour_client_errors(silver: DataFrame) -> DataFrame:
    """Client errors per UTC (weekday, hour of day)."""
    return (
        silver.where(_is(CLIENT_ERROR) & _ts().isNotNull())
        .groupBy(utc_weekday(_ts()).alias("day_of_week"), utc_hour(_ts()).alias("hour"))
        .agg(F.count(F.lit(1)).alias("error_count"))
    )


def worst_client_error_weekday(silver: DataFrame) -> DataFrame:
    """The UTC weekday with the most client errors, by number and name."""
    names = F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.col("day_of_week"))
    return (
        client_errors_by_weekday(silver)
        .where(F.col("day_of_week").isNotNull())
        .orderBy(F.col("error_count").desc(), F.col("day_of_week").asc())
        .limit(1)
        .select("day_of_week", names.alias("day_name"), "error_count")
    )


def unparseable_timestamps(silver: DataFrame) -> DataFrame:
    """Time texts that do not parse, with how often each occurs."""
    return silver.where(_ts().isNull()).groupBy("timestamp").agg(F.count(F.lit(1)).alias("requests"))


def utc_offset_text(timestamp: Column) -> Column:
    """The text after the last space of a time text; NULL without a space."""
    return F.when(timestamp.contains(" "), F.substring_index(timestamp, " ", -1))


def utc_offset_counts(silver: DataFrame, by_file: DataFrame) -> DataFrame:
    """Per UTC offset text: rows, parsed rows, and the logged requests with it
    in files whose server declares another offset, with the number of these
    files.  ``by_file`` comes from :func:`hitlog.plans.lines.offsets_by_file`."""
    counts = silver.groupBy(utc_offset_text(F.col("timestamp")).alias("utc_offset")).agg(
        F.count(F.lit(1)).alias("requests"), F.count(_ts()).alias("parsed")
    )
    wrong = by_file.where("mismatched").groupBy(F.col("offset").alias("found")).agg(
        F.sum("requests").alias("mismatched_requests"), F.count(F.lit(1)).alias("mismatched_files")
    )
    return counts.join(wrong, F.col("utc_offset").eqNullSafe(F.col("found")), "left").drop("found").fillna(
        0, ["mismatched_requests", "mismatched_files"]
    )


def client_activity_span(silver: DataFrame) -> DataFrame:
    """Per client: rows, first and last parsed instant, active UTC dates."""
    return silver.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.min(_ts()).alias("first_seen"),
        F.max(_ts()).alias("last_seen"),
        F.count_distinct(utc_date(_ts())).alias("active_days"),
    )


def client_retention_per_day(silver: DataFrame) -> DataFrame:
    """Per UTC date: active clients, new ones (first seen that date) and
    returning ones.  Works on distinct (client, date) pairs, so a client's
    window holds at most one row per date however busy it is."""
    pairs = silver.where(_ts().isNotNull()).select("client_ip", utc_date(_ts()).alias("event_date")).distinct()
    first = F.min("event_date").over(Window.partitionBy("client_ip"))
    return (
        pairs.withColumn("first_date", first)
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("active_clients"),
            _count_if(F.col("event_date") == F.col("first_date")).alias("new_clients"),
        )
        .withColumn("returning_clients", F.col("active_clients") - F.col("new_clients"))
    )


def high_error_clients(silver: DataFrame, min_requests: int = 20, min_share: float = 0.5) -> DataFrame:
    """Clients with at least ``min_requests`` rows of which at least
    ``min_share`` are client errors."""
    ce = _is(CLIENT_ERROR)
    return (
        silver.groupBy("client_ip")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            _count_if(ce).alias("client_errors"),
            F.count_distinct(F.when(ce, F.col("request_url"))).alias("distinct_urls"),
        )
        .withColumn("error_share", (F.col("client_errors") / F.col("requests")).cast("double"))
        .where((F.col("requests") >= min_requests) & (F.col("error_share") >= min_share))
        .select("client_ip", "requests", "client_errors", "error_share", "distinct_urls")
    )


def sampled_status_mix(bronze: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Share of each response class in a sample of silver rows.

    Silver's key decides by its hash whether a row is in the sample, so the
    records are thinned out before they are cleaned and shuffled, and the result
    does not depend on partitioning."""
    parts = 1_000_000
    chance = F.pmod(F.xxhash64(F.lit(seed), "client_ip", "timestamp"), F.lit(parts))
    sample = clean_requests(bronze.where(chance < int(fraction * parts)))
    counts = sample.groupBy("response_category").agg(F.count(F.lit(1)).alias("sampled"))
    total = F.sum("sampled").over(Window.partitionBy())
    return counts.withColumn("est_share", (F.col("sampled") / total).cast("double"))


def decoded_endpoint_counts(silver: DataFrame) -> DataFrame:
    """Requests per path with the query string removed, percent-decoded and
    NFC-normalised, and how many raw spellings fold into each path.

    Rows are first counted per raw spelling, so the decoder (a vectorised
    Python function) sees each distinct spelling once, not each request;
    spellings without ``%`` or non-ASCII text keep their text as it is.
    """
    spellings = (
        silver.where(F.col("request_url").isNotNull())
        .groupBy(url_path(F.col("request_url")).alias("spelling"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    spelling = F.col("spelling")
    decoded = spellings.withColumn(
        "path", F.when(needs_decoding(spelling), percent_decode(spelling)).otherwise(spelling)
    )
    return decoded.groupBy("path").agg(
        F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("spellings")
    )


def with_event_date(silver: DataFrame) -> DataFrame:
    """Silver plus ``event_date``, the UTC date of its instant (NULL if none)."""
    return silver.withColumn("event_date", utc_date(_ts()))
