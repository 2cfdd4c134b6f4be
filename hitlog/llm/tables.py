"""Helpers shared by the document operators: inputs, stored intermediates and
text columns as bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.sinks.scratch import stored
from hitlog.sources.tables import read_dataset

BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 512
SPLITS_KEY = "spark.sql.files.minPartitionNum"
LEAST_SPLITS = 32


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``."""
    return read_dataset(spark, data_dir, "documents")


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, with the session's Arrow batches held to a few hundred rows, so
    that a batch of long texts fits a Python worker."""
    conf = df.sparkSession.conf
    if int(conf.get(BATCH_ROWS_KEY)) > BATCH_ROWS:
        conf.set(BATCH_ROWS_KEY, str(BATCH_ROWS))
    return df


def utf8(column: str | Column) -> Column:
    """Text as UTF-8 bytes; a null text is an empty one."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("binary"), F.lit(bytearray()))


def crc_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of a column's text modulo ``divisor``, a stable way to set rows
    aside; a null counts as the empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor


def numbered(df: DataFrame) -> DataFrame:
    """``row_id``, unique even where keys are null or repeated, and ``row``, the
    whole row as a struct, so that no name of its columns can clash.

    ``df`` must be a plain scan of stored files (or local rows): then every
    evaluation numbers the rows alike, and results can be joined back.  Spark
    cuts small inputs by the number of cores it has at that moment, unless the
    session sets a number of splits.  It is set here, so that executors may come
    and go between two scans.
    """
    spark = df.sparkSession
    if spark.conf.get(SPLITS_KEY, None) is None:
        spark.conf.set(SPLITS_KEY, str(max(LEAST_SPLITS, spark.sparkContext.defaultParallelism)))
    return df.select(F.monotonically_increasing_id().alias("row_id"), F.struct("*").alias("row"))
