"""Jobs without a SQL statement: round trips, error bounds and held-out
accuracy on the landed folders."""

import math
import os

from pyspark.sql import functions as F

from hitlog.functions.values import counted_size, utc_date
from hitlog.jobs import estimates, models
from hitlog.jobs.core import silver_of
from tests.conftest import data_root


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_export_round_trip(spark, small_dir):
    silver = silver_of(spark, small_dir)
    expected = silver.withColumn("event_date", utc_date(F.col("timestamp_normalized")))
    assert _rows(estimates.export_silver_to_folder(spark, small_dir)) == _rows(expected)


def test_distinct_clients_per_day_within_bound(spark, mid_dir):
    silver = silver_of(spark, mid_dir).where(F.col("timestamp_normalized").isNotNull())
    exact = {r[0]: r[1] for r in silver.groupBy(utc_date(F.col("timestamp_normalized"))).agg(
        F.count_distinct("client_ip")).collect()}
    got = {r["event_date"]: r["approx_clients"] for r in estimates.approx_distinct_clients_per_day(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(1, 0.05 * n), day
    total = estimates.approx_distinct_clients(spark, mid_dir).collect()[0][0]
    n = silver_of(spark, mid_dir).select("client_ip").distinct().count()
    assert abs(total - n) <= max(1, 0.05 * n)


def test_size_quantiles_within_rank_bound(spark, mid_dir):
    sizes = sorted(r[0] for r in silver_of(spark, mid_dir).select(counted_size(F.col("response_size"))).collect()
                   if r[0] is not None)
    n = len(sizes)
    row = estimates.approx_size_quantiles(spark, mid_dir).collect()[0]
    assert row["counted"] == n
    for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        target = math.ceil(q * n)
        low = sizes.index(row[name]) + 1
        high = n - sizes[::-1].index(row[name])
        assert low - 0.01 * n <= target <= high + 0.01 * n, name


def test_sampled_mix_is_a_distribution(spark, mid_dir):
    rows = estimates.sampled_status_mix(spark, mid_dir).collect()
    assert abs(sum(r["est_share"] for r in rows) - 1) < 1e-9
    assert {r["response_category"] for r in rows} <= {"Success", "Client Error", "Server Error", "Other"}


def test_bot_classifier_held_out_agreement(spark):
    folder = os.path.join(data_root(), "sf0.1")
    scores, agreement = models.bot_scores(spark, folder)
    rows = agreement.collect()
    assert {r["label"] for r in rows} == {"bot", "human"}
    assert rows[0]["balanced"] >= 0.8
    bad = scores.where((F.col("bot_score") < 0) | (F.col("bot_score") > 1)
                       | (F.col("is_bot") != (F.col("bot_score") >= 0.5))).count()
    assert bad == 0
