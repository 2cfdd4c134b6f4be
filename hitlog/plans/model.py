"""Silver as a star: a fact table with client, endpoint, status and date
dimensions.

A dimension's key is half the SHA-256 of its text, so tables are keyed without
numbering rows or joining silver with its own values, and stay valid when new
days are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlog.functions.values import counted_size, utc_date

DIMENSIONS = {
    "client": ("client_ip",),
    "endpoint": ("request_url",),
    "status": ("response_code", "response_category"),
    "date": ("event_date",),
}
LEVELS = {"event_date": "all_dates", "response_category": "all_categories", "request_method": "all_methods"}


def text_key(column: str) -> Column:
    """16 bytes for each different text; NULL has the empty key."""
    return F.coalesce(F.unhex(F.left(F.sha2(F.col(column).cast("string").cast("binary"), 256), F.lit(32))), F.lit(bytearray()))


def star_tables(silver: DataFrame) -> dict[str, DataFrame]:
    """The four dimensions and ``requests``, the facts, by table name."""
    rows = silver.withColumn("event_date", utc_date(F.col("timestamp_normalized")))
    rows = rows.withColumns({f"{name}_key": text_key(columns[0]) for name, columns in DIMENSIONS.items()})
    tables = {name: rows.select(f"{name}_key", *columns).distinct() for name, columns in DIMENSIONS.items()}
    in_dimensions = [column for columns in DIMENSIONS.values() for column in columns]
    return tables | {"requests": rows.drop(*in_dimensions)}


def traffic_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Requests, clients and bytes for every combination of date, response
    category and method, and for all of their subsets.  A column summed over is
    NULL with its ``all_…`` flag set."""
    rows = tables["requests"].join(tables["date"], "date_key").join(tables["status"], "status_key")
    # One row per client and combination first, so that the levels repeat little.
    size = F.sum(counted_size(F.col("response_size"))).alias("bytes")
    rows = rows.groupBy(*LEVELS, "client_key").agg(F.count(F.lit(1)).alias("requests"), size)
    return (
        rows.cube(*LEVELS)
        .agg(
            *(F.grouping(column).cast("boolean").alias(flag) for column, flag in LEVELS.items()),
            F.sum("requests").alias("total"),
            F.count_distinct("client_key").alias("distinct_clients"),
            F.sum("bytes").alias("total_bytes"),
        )
        .select(*LEVELS, *LEVELS.values(), F.col("total").alias("requests"), "distinct_clients", F.col("total_bytes").alias("bytes"))
    )
