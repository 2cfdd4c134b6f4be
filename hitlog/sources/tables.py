"""Readers for the landed inputs and for files of raw log text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Landed inputs, one Parquet dataset each under a data folder.
ACCESS_LINES = "access_lines"
LOG_FILES = "log_files"
REQUEST_RECORDS = "request_records"
CLIENT_FLAGS = "client_flags"
COLLECTOR_RECORDS = "collector_records"


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one landed Parquet dataset; filters and projections applied later
    are pushed into the scan by the optimizer."""
    return spark.read.parquet(dataset_path(data_dir, name))


def read_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log lines: ``file_id``, ``line_no``, ``value``, ``landed_at``."""
    return read_dataset(spark, data_dir, ACCESS_LINES)


def read_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest of landed files, one row per ``file_id``."""
    return read_dataset(spark, data_dir, LOG_FILES)


def read_request_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collector records already split into the seven bronze text fields."""
    return read_dataset(spark, data_dir, REQUEST_RECORDS)


def read_client_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyst labels on clients."""
    return read_dataset(spark, data_dir, CLIENT_FLAGS)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Distributed line scan of a log file or folder of log files.

    Compressed files (``.gz``, ``.bz2``) are decoded by extension; ``.bz2`` is
    splittable, so one large file still spreads over many tasks.  Returns
    ``value`` (the line without its break) and ``path`` (the file it came
    from, taken from the scan's file metadata).
    """
    return spark.read.option("recursiveFileLookup", "true").text(path).select("value", F.col("_metadata.file_path").alias("path"))
