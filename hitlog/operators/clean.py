"""From bronze records to silver: null keys, de-duplication, typed columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlog.functions.grammar import BRONZE_FIELDS
from hitlog.functions.values import parse_instant, status_category

# Silver's de-duplication key: one row per client and time text.
SILVER_KEY = ("client_ip", "timestamp")

SILVER_FIELDS = BRONZE_FIELDS + ("timestamp_normalized", "response_category")


def drop_null_keys(df: DataFrame, keys: Sequence[str] = SILVER_KEY) -> DataFrame:
    """Drop rows where any key column is NULL; empty strings stay."""
    return df.dropna(how="any", subset=list(keys))


def dedupe_requests(df: DataFrame, keys: Sequence[str] = SILVER_KEY) -> DataFrame:
    """Keep one row per ``keys``, compared as exact text.

    The survivor is the first row in ascending code-point order of the other
    bronze fields, in schema order, NULLs first, so the result does not
    depend on partitioning or arrival order.  Expressed as a windowed
    ``row_number() == 1``: one shuffle on the key, after which Spark keeps
    only the first row of each sorted group.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.dropDuplicates(keys)
    order = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in rest])
    return (
        df.withColumn("_survivor", F.row_number().over(order))
        .where(F.col("_survivor") == 1)
        .drop("_survivor")
    )


def normalize_timestamp(df: DataFrame, input_col: str = "timestamp", output_col: str = "timestamp_normalized") -> DataFrame:
    """Add the parsed instant of the time text; unparseable text gives NULL."""
    return df.withColumn(output_col, parse_instant(F.col(input_col)))


def categorize_status(df: DataFrame, input_col: str = "response_code", output_col: str = "response_category") -> DataFrame:
    """Add the response class (Success, Client Error, Server Error, Other)."""
    return df.withColumn(output_col, status_category(F.col(input_col)))


def clean_requests(bronze: DataFrame, keys: Sequence[str] = SILVER_KEY) -> DataFrame:
    """Silver rows from bronze-layout records.

    Null keys are dropped, one row is kept per key (see
    :func:`dedupe_requests`) and the parsed instant and response class are
    added.  The same instant written with two offsets stays two rows, since
    de-duplication compares the text.
    """
    bronze = bronze.select(*BRONZE_FIELDS)
    return (
        bronze.transform(drop_null_keys, keys)
        .transform(dedupe_requests, keys)
        .transform(normalize_timestamp)
        .transform(categorize_status)
        .select(*SILVER_FIELDS)
    )


def dedupe_exact_requests(bronze: DataFrame) -> DataFrame:
    """Silver with the key widened to all seven fields: rows with any NULL
    field are dropped and only exact repeats collapse."""
    return clean_requests(bronze, keys=BRONZE_FIELDS)
