"""Table store: skip, overwrite, stopped writes and new sessions."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from hitlog.sinks.catalog import OVERWRITE, SKIP, TableStore


def test_write_skip_overwrite(spark, scratch):
    store = TableStore(spark, root=scratch, namespace="t")
    first = spark.createDataFrame([(1,)], "x int")
    second = spark.createDataFrame([(2,), (3,)], "x int")
    assert store.write(first, "db.t", SKIP)
    assert not store.write(second, "db.t", SKIP)
    assert [r.x for r in store.read("db.t").collect()] == [1]
    assert store.write(second, "db.t", OVERWRITE)
    assert sorted(r.x for r in store.read("db.t").collect()) == [2, 3]
    assert sorted(r.x for r in spark.table("db.t").collect()) == [2, 3]


def test_uncommitted_files_are_invisible_and_commits_survive_sessions(spark, scratch):
    store = TableStore(spark, root=scratch, namespace="u")
    spark.createDataFrame([(9,)], "x int").write.parquet(os.path.join(store.location("db.u"), "v-stopped", "_temporary"))
    assert not store.exists("db.u")
    store.write(spark.createDataFrame([(1,)], "x int"), "db.u")
    fresh = TableStore(spark, root=scratch, namespace="u")
    assert fresh.exists("db.u")
    assert [r.x for r in fresh.read("db.u").collect()] == [1]


def test_stopped_writes_are_detected(spark, scratch):
    store = TableStore(spark, root=scratch, namespace="p")
    store.write(spark.createDataFrame([(1,)], "x int"), "db.p")
    assert store.partial_writes() == []

    def failing_rows():
        # Made up for the test: a frame whose write fails half-way.
        from pyspark.sql import functions as F

        return spark.range(10).select(F.when(F.col("id") < 5, F.col("id")).otherwise(
            F.raise_error(F.lit("stopped"))).alias("x"))

    try:
        store.write(failing_rows(), "db.q")
    except Exception:
        pass
    assert ["/db/q/v" in folder for folder in store.partial_writes()] == [True]
    assert not store.exists("db.q")


def test_tables_of_others_are_left_alone(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS others")
    spark.createDataFrame([(7,)], "x int").write.saveAsTable("others.made")
    store = TableStore(spark, root=scratch, namespace="o")
    assert not store.write(spark.createDataFrame([(1,)], "x int"), "others.made", SKIP)
    assert not store.materialize_query("SELECT 1 AS x", "spark_catalog.others.made")
    with pytest.raises(ValueError):
        store.write(spark.createDataFrame([(1,)], "x int"), "others.made", OVERWRITE)
    assert [r.x for r in store.read("others.made").collect()] == [7]


def test_queries_become_tables_under_full_names(spark, scratch):
    store = TableStore(spark, root=scratch, namespace="f")
    assert store.materialize_query("SELECT 5 AS x", "spark_catalog.reports.five")
    assert [r.x for r in spark.table("spark_catalog.reports.five").collect()] == [5]
    with pytest.raises(Exception):
        store.materialize_query("SELECT nothing", "reports.failing")
    assert not store.exists("reports.failing")


def test_jobs_that_start_together_all_succeed(spark, small_dir):
    from hitlog.jobs import core

    jobs = [core.top_10_client_ips, core.top_6_endpoints, core.distinct_client_ips_count, core.distinct_days_count,
            core.response_size_analysis, core.client_error_by_day_of_week, core.build_bronze, core.save_sql_report]
    with ThreadPoolExecutor(8) as pool:
        assert all(rows for rows in pool.map(lambda job: job(spark, small_dir).take(1), jobs))


def test_a_stopped_build_is_completed(spark, small_dir, scratch):
    from hitlog.plans import layers
    from hitlog.sources.tables import read_access_lines

    lines = read_access_lines(spark, small_dir)
    store = TableStore(spark, root=scratch, namespace="stopped")
    layers.build_bronze(store, lines.limit(100))
    kept = store.read(layers.BRONZE_TABLE).count()
    # The next write fails after it began.
    with pytest.raises(Exception):
        store.write(lines.select(F.raise_error(F.lit("stopped")).alias("client_ip")), layers.SILVER_TABLE)
    rows = {r.table_name: r.rows for r in layers.resume_build_all(spark, lines, store).collect()}
    assert len(rows) == 8 and rows[layers.BRONZE_TABLE] == kept and 0 < rows[layers.SILVER_TABLE] <= kept
