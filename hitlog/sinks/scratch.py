"""Intermediate results on the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hitlog.session import scratch_path


def stored(df: DataFrame, purpose: str, rows_at_once: int | None = None) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The copy cuts lineage and survives the loss of any executor.  It is
    removed when the application ends.

    Spark reads thousands of rows at once, but never beyond a row group of a
    file.  ``rows_at_once`` limits these groups, so that a task has room for large rows.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.options(**{"parquet.block.row.count.limit": rows_at_once} if rows_at_once else {}).parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)
