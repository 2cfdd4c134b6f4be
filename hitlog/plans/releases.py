"""Builds that are checked before anyone reads them.

A build goes to a store of its own.  Readers find the published one through a single
row that names it, so all eight tables change together or not at all, and a
stopped job changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.plans import layers
from hitlog.sinks.catalog import OVERWRITE, TableStore, version_name

RELEASE_TABLE = "releases.published"
MAX_SHARE = 0.05


def _releases(spark: SparkSession, name: str) -> TableStore:
    return TableStore(spark, namespace=f"{name}/releases", listed=False)


def published_tables(spark: SparkSession, name: str) -> TableStore:
    """The eight tables last published under ``name``.  A reader that keeps the
    store keeps that build, whatever is published meanwhile."""
    build = _releases(spark, name).read(RELEASE_TABLE).first().build
    return TableStore(spark, namespace=build, listed=False)


def check_build(lines: DataFrame, build: TableStore, max_share: float = MAX_SHARE) -> DataFrame:
    """``check_name``, ``checked``, ``failed``, ``share`` and ``passed`` of a build
    of ``lines``: lines outside the grammar, times that do not parse, and
    response codes other than three digits."""
    silver = build.read(layers.SILVER_TABLE)
    known = F.coalesce(F.col("response_code").rlike(r"\A[0-9]{3}\z"), F.lit(False))
    arrived = lines.agg(F.count("*").alias("checked"), F.lit(0).alias("kept"))
    kept = build.read(layers.BRONZE_TABLE).agg(F.lit(0), F.count("*"))
    of_lines = arrived.union(kept).selectExpr("'rejected_lines' AS check_name", "sum(checked) AS checked", "sum(checked) - sum(kept) AS failed")
    of_silver = silver.agg(
        F.count("*").alias("n"), F.count_if(F.col("timestamp_normalized").isNull()).alias("unparsed"), F.count_if(~known).alias("unknown")
    ).selectExpr("stack(2, 'unparsed_times', n, unparsed, 'unknown_status', n, unknown) AS (check_name, checked, failed)")
    share = F.when(F.col("checked") == 0, 0.0).otherwise(F.col("failed") / F.col("checked"))
    return of_lines.union(of_silver).withColumn("share", share).withColumn("passed", F.col("share") <= max_share)


def publish_checked(spark: SparkSession, lines: DataFrame, name: str, max_share: float = MAX_SHARE) -> DataFrame:
    """Build all tables of ``lines`` aside and publish them under ``name`` if
    no check fails more than ``max_share`` of its rows.

    Returns the checks with ``published``, the same in all rows.
    """
    namespace = f"{name}/{version_name()}"
    build = TableStore(spark, namespace=namespace, listed=False)
    layers.refresh_all(spark, lines, build)
    build.write(check_build(lines, build, max_share), "releases.checks", OVERWRITE)
    checks = build.read("releases.checks")
    passed = checks.where(~F.col("passed")).isEmpty()
    if passed:
        _releases(spark, name).write(spark.range(1).select(F.lit(namespace).alias("build")), RELEASE_TABLE, OVERWRITE)
    return checks.withColumn("published", F.lit(passed))
