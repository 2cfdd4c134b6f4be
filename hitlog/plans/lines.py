"""Reports over landed lines: logged requests, files, copies and servers.

"Logged requests" are the well-formed lines counted once per landed line
position (``file_id``, ``line_no``), see
:func:`hitlog.operators.parse.logged_requests`.

Reports that need the file manifest (site, server) first aggregate the
lines per ``file_id`` and only then join the manifest.  The join input is
therefore at most one row per file and group, which removes skew from a hot
file; Spark's adaptive execution broadcasts the manifest side only when its
measured size is under the broadcast threshold and otherwise keeps a
sort-merge join, so the manifest may grow with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlog.functions.grammar import is_well_formed
from hitlog.operators.ranks import nearest_rank_by
from hitlog.functions.urls import referrer_host, referrer_path, url_path_no_fragment
from hitlog.plans.traffic import utc_offset_text
from hitlog.functions.values import (
    CLIENT_ERROR,
    SERVER_ERROR,
    parse_instant,
    seconds_between,
    status_category,
    truncate_seconds,
    utc_date,
    utc_minute,
)

_DAY = 86400


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def with_instant(logged: DataFrame) -> DataFrame:
    """Logged requests whose time parses, with the instant as ``ts``."""
    return logged.withColumn("ts", parse_instant(F.col("timestamp"))).where(F.col("ts").isNotNull())


# --- lines and files ---------------------------------------------------------

def rejected_lines(access_lines: DataFrame) -> DataFrame:
    """Every row whose line the grammar rejects, unchanged, repeats kept."""
    return access_lines.where(~is_well_formed(F.col("value"))).select(
        "file_id", "line_no", "value", "landed_at"
    )


def file_parse_summary(access_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """Per manifest file: lines landed (repeats included), kept and rejected.
    Files without lines get zeros; lines of unlisted files are left out."""
    per_file = access_lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        _count_if(is_well_formed(F.col("value"))).alias("kept"),
    )
    return (
        log_files.select("file_id", "path", "server")
        .join(per_file, "file_id", "left")
        .select(
            "file_id",
            "path",
            "server",
            F.coalesce("lines", F.lit(0)).alias("lines"),
            F.coalesce("kept", F.lit(0)).alias("kept"),
        )
        .withColumn("rejected", F.col("lines") - F.col("kept"))
    )


def duplicate_lines_report(access_lines: DataFrame) -> DataFrame:
    """Line positions that landed more than once, with their landings."""
    return (
        access_lines.groupBy("file_id", "line_no")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("landed_at").alias("distinct_landings"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .where(F.col("copies") > 1)
    )


def file_landing_delays(log_files: DataFrame) -> DataFrame:
    """Per server: files, files landing a day or more after rotation, the
    largest and the median (nearest-rank, lower middle) delay in seconds."""
    delays = log_files.select("server", seconds_between(F.col("landed_at"), F.col("rotated_at")).alias("delay"))
    stats = delays.groupBy("server").agg(
        F.count(F.lit(1)).alias("files"),
        _count_if(F.col("delay") >= _DAY).alias("late_files"),
        F.max("delay").alias("max_delay_seconds"),
    )
    median = nearest_rank_by(delays, ["server"], "delay", 0.5, "median_delay_seconds")
    return stats.join(median, "server", "left").select(
        "server", "files", "late_files", "max_delay_seconds", F.col("median_delay_seconds").cast("bigint")
    )


# --- logged requests -------------------------------------------------------------

def same_second_collisions(logged: DataFrame) -> DataFrame:
    """(client, time text) pairs shared by several logged requests."""
    return (
        logged.groupBy("client_ip", "timestamp")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("request_url").alias("distinct_urls"))
        .where(F.col("requests") > 1)
    )


def late_arrivals_per_day(logged: DataFrame) -> DataFrame:
    """Per UTC event date: requests, those landing more than a day after they
    happened, and the largest landing delay in seconds."""
    delay = seconds_between(F.col("landed_at"), F.col("ts"))
    return (
        with_instant(logged)
        .withColumn("delay", delay)
        .groupBy(utc_date(F.col("ts")).alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            _count_if(F.col("delay") > _DAY).alias("late_requests"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def client_minute_counts(logged: DataFrame) -> DataFrame:
    """Logged requests per (client, UTC minute)."""
    return (
        with_instant(logged)
        .groupBy("client_ip", utc_minute(F.col("ts")).alias("minute"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def peak_client_minute_rate(logged: DataFrame) -> DataFrame:
    """Per client: its busiest minute's count, the earliest such minute and
    the number of active minutes."""
    best = F.max(F.struct(F.col("n"), (-F.unix_seconds("minute")).alias("neg_minute")))
    return (
        client_minute_counts(logged)
        .groupBy("client_ip")
        .agg(best.alias("best"), F.count(F.lit(1)).alias("active_minutes"))
        .select(
            "client_ip",
            F.col("best.n").alias("peak_requests"),
            F.timestamp_seconds(-F.col("best.neg_minute")).alias("peak_minute"),
            "active_minutes",
        )
    )


def rate_limit_offenders(logged: DataFrame, limit: int = 20) -> DataFrame:
    """Clients with at least one minute above ``limit`` logged requests."""
    over = F.col("n") > limit
    return (
        client_minute_counts(logged)
        .groupBy("client_ip")
        .agg(
            _count_if(over).alias("offending_minutes"),
            F.max("n").alias("peak_requests"),
            F.min(F.when(over, F.col("minute"))).alias("first_offence"),
        )
        .where(F.col("offending_minutes") > 0)
    )


def user_agent_counts(logged: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` agents with the most logged requests, with distinct clients."""
    return (
        logged.where(F.col("user_agent").isNotNull())
        .groupBy("user_agent")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("client_ip").alias("distinct_clients"))
        .orderBy(F.col("requests").desc(), F.col("user_agent").asc())
        .limit(n)
    )


# Agents that call themselves automated contain one of these words (any case).
SELF_DECLARED_BOT_PATTERN = r"(?i)bot|crawler|spider"


def self_declared_bot_share(logged: DataFrame) -> DataFrame:
    """Per UTC date: requests, those from self-declared bots, and their share."""
    bot = F.coalesce(F.col("user_agent").rlike(SELF_DECLARED_BOT_PATTERN), F.lit(False))
    return (
        with_instant(logged)
        .groupBy(utc_date(F.col("ts")).alias("event_date"))
        .agg(F.count(F.lit(1)).alias("requests"), _count_if(bot).alias("bot_requests"))
        .withColumn("bot_share", (F.col("bot_requests") / F.col("requests")).cast("double"))
    )


def _files(log_files: DataFrame, *cols: str) -> DataFrame:
    return log_files.select("file_id", *cols)


def referrer_domains(logged: DataFrame, log_files: DataFrame) -> DataFrame:
    """Requests per (referring host, site), marked internal when equal."""
    ref = F.col("referrer")
    per_file = (
        logged.where(ref.isNotNull() & (ref != "-") & ref.contains("://"))
        .groupBy("file_id", referrer_host(ref).alias("referrer_host"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return (
        per_file.join(_files(log_files, "site"), "file_id")
        .groupBy("referrer_host", "site")
        .agg(F.sum("requests").alias("requests"))
        .select("referrer_host", "site", (F.col("referrer_host") == F.col("site")).alias("internal"), "requests")
    )


def site_traffic_summary(logged: DataFrame, log_files: DataFrame) -> DataFrame:
    """Per site: requests, distinct clients, client and server errors."""
    category = status_category(F.col("response_code"))
    per_file = logged.groupBy("file_id", "client_ip").agg(
        F.count(F.lit(1)).alias("requests"),
        _count_if(category == CLIENT_ERROR).alias("client_errors"),
        _count_if(category == SERVER_ERROR).alias("server_errors"),
    )
    return (
        per_file.join(_files(log_files, "site"), "file_id")
        .groupBy("site")
        .agg(
            F.sum("requests").alias("requests"),
            F.count_distinct("client_ip").alias("distinct_clients"),
            F.sum("client_errors").alias("client_errors"),
            F.sum("server_errors").alias("server_errors"),
        )
    )


def status_class_by_server_day(logged: DataFrame, log_files: DataFrame) -> DataFrame:
    """Requests per (server, UTC date, response class)."""
    per_file = (
        with_instant(logged)
        .groupBy(
            "file_id",
            utc_date(F.col("ts")).alias("event_date"),
            status_category(F.col("response_code")).alias("response_category"),
        )
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    return (
        per_file.join(_files(log_files, "server"), "file_id")
        .groupBy("server", "event_date", "response_category")
        .agg(F.sum("requests").alias("requests"))
    )


def error_rate_anomalies(
    logged: DataFrame, log_files: DataFrame, min_errors: int = 10, min_share: float = 0.2, window_seconds: int = 300
) -> DataFrame:
    """(server, five-minute window) pairs whose server-error count and share
    reach ``min_errors`` and ``min_share``."""
    server_error = status_category(F.col("response_code")) == SERVER_ERROR
    per_file = (
        with_instant(logged)
        .groupBy("file_id", truncate_seconds(F.col("ts"), window_seconds).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("requests"), _count_if(server_error).alias("server_errors"))
    )
    return (
        per_file.join(_files(log_files, "server"), "file_id")
        .groupBy("server", "window_start")
        .agg(F.sum("requests").alias("requests"), F.sum("server_errors").alias("server_errors"))
        .withColumn("error_share", (F.col("server_errors") / F.col("requests")).cast("double"))
        .where((F.col("server_errors") >= min_errors) & (F.col("error_share") >= min_share))
    )


# --- analyst labels ----------------------------------------------------------------

def label_in_force(client_flags: DataFrame) -> DataFrame:
    """One current label per client: the row with the latest ``flagged_at``.

    Clients whose latest time is shared by different rows are left out;
    exact repeats count once there.  ``rows`` counts every row of the
    client and ``changed`` tells whether it ever had both labels.  Built
    from grouped aggregations only, so a client with very many rows is
    combined on the map side rather than sent whole to one task."""
    per_client = client_flags.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct("label") > 1).alias("changed"),
        F.max("flagged_at").alias("flagged_at"),
    )
    at_latest = (
        client_flags.join(per_client.select("client_ip", "flagged_at"), ["client_ip", "flagged_at"], "left_semi")
        .groupBy("client_ip")
        .agg(
            F.count_distinct("label", "flagged_by").alias("versions"),
            F.min("label").alias("label"),
            F.min("flagged_by").alias("flagged_by"),
        )
        .where(F.col("versions") == 1)
    )
    return at_latest.join(per_client, "client_ip").select(
        "client_ip", "label", "flagged_by", "flagged_at", "rows", "changed"
    )


def referrer_edges(logged: DataFrame, log_files: DataFrame) -> DataFrame:
    """Navigation edges ``src`` -> ``dst`` with weight ``w``: from the
    referrer page (lower-cased host and path) to the requested page (the
    file's site, lower-cased, and the URL path), one unit per logged request.
    Requests are counted per file before the manifest join."""
    ref = F.col("referrer")
    src = F.concat(referrer_host(ref), referrer_path(ref))
    per_file = (
        logged.where(ref.isNotNull() & ref.contains("://"))
        .groupBy("file_id", src.alias("src"), url_path_no_fragment(F.col("request_url")).alias("target_path"))
        .agg(F.count(F.lit(1)).alias("w"))
    )
    return (
        per_file.join(_files(log_files, "site"), "file_id")
        .select("src", F.concat(F.lower("site"), F.col("target_path")).alias("dst"), "w")
        .groupBy("src", "dst")
        .agg(F.sum("w").alias("w"))
    )


def offset_mismatch_by_file(logged: DataFrame, log_files: DataFrame) -> DataFrame:
    """Per listed file with logged requests: the offset its server declares,
    its requests, and how many carry another offset text (the text after the
    last space of the time text; a time text without a space counts as
    another offset).  Counted per file first, then joined to the manifest."""
    offset = F.when(F.col("timestamp").contains(" "), F.substring_index(F.col("timestamp"), " ", -1))
    per_file = logged.groupBy("file_id", offset.alias("offset")).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.join(_files(log_files, "server", "utc_offset"), "file_id")
        .groupBy("file_id", "server", "utc_offset")
        .agg(
            F.sum("n").alias("requests"),
            F.sum(F.when(~F.col("offset").eqNullSafe(F.col("utc_offset")), F.col("n")).otherwise(0)).alias("mismatched"),
        )
    )


def offsets_by_file(logged: DataFrame, log_files: DataFrame) -> DataFrame:
    """Logged requests per listed file and offset text in their times:
    ``file_id``, ``declared`` (by the file's server), ``offset``, ``requests``
    and ``mismatched``, whether the two differ.  A file without requests has one
    row with none."""
    offset = utc_offset_text(F.col("timestamp")).alias("offset")
    counts = logged.groupBy("file_id", offset).agg(F.count(F.lit(1)).alias("requests"))
    files = log_files.select("file_id", F.col("utc_offset").alias("declared"))
    wrong = F.col("requests").isNotNull() & ~F.col("offset").eqNullSafe(F.col("declared"))
    return files.join(counts, "file_id", "left").withColumn("mismatched", wrong).fillna(0, ["requests"])


def offset_check(by_file: DataFrame) -> DataFrame:
    """Per listed file, its requests and how many mismatch the declared offset."""
    return by_file.groupBy("file_id", "declared").agg(
        F.sum("requests").alias("requests"), F.sum(F.when(F.col("mismatched"), F.col("requests")).otherwise(0)).alias("mismatched")
    )
