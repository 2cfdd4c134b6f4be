"""Estimating jobs: sketches and samples for logs too large for exact answers,
and the export of silver to a date-partitioned folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.functions.values import counted_size
from hitlog.jobs.core import request_times, silver_of
from hitlog.operators.parse import parse_access_log
from hitlog.sources.tables import read_access_lines
from hitlog.operators.sketches import approx_distinct, approx_distinct_by, approx_quantiles, heavy_hitters
from hitlog.plans.gold import endpoints
from hitlog.plans.traffic import sampled_status_mix as _sampled_status_mix
from hitlog.plans.traffic import with_event_date
from hitlog.session import scratch_path

def _ts():
    return F.col("timestamp_normalized")



def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of different clients (HyperLogLog, one pass)."""
    return approx_distinct(request_times(spark, data_dir, distinct=False), "client_ip", "approx_distinct_clients")


def approx_distinct_clients_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct clients per UTC date; the per-date sketches merge
    across days and parts."""
    dated = with_event_date(request_times(spark, data_dir, distinct=False)).where(_ts().isNotNull())
    return approx_distinct_by(dated, "event_date", "client_ip", "approx_clients")


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, p90 and p99 of counted sizes (KLL sketch, one pass)."""
    sizes = silver_of(spark, data_dir).select(counted_size(F.col("response_size")).alias("size"))
    return approx_quantiles(sizes, "size", {"p50": 0.5, "p90": 0.9, "p99": 0.99})


def approx_top_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-file URLs with at least one percent of requests, found with
    bounded-memory heavy-hitter summaries."""
    urls = endpoints(silver_of(spark, data_dir)).select("request_url")
    return heavy_hitters(urls, "request_url", support=0.01)


def sampled_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each response class in a one-percent Bernoulli sample."""
    return _sampled_status_mix(parse_access_log(read_access_lines(spark, data_dir)))


FILES_PER_DATE = 16


def export_silver(silver: DataFrame, folder: str) -> DataFrame:
    """Write silver under ``folder`` partitioned by UTC ``event_date`` (NULL
    times in their own partition) and read the folder back.

    The folder must be new or empty: this function never deletes files it
    did not create, so replacing earlier content is left to the caller's
    choice of a fresh folder.
    """
    out = with_event_date(silver)
    # A few tasks share each date, so that a date gets a few files.
    share = F.pmod(F.xxhash64("client_ip", "timestamp"), F.lit(FILES_PER_DATE))
    out.repartition("event_date", share).write.mode("errorifexists").partitionBy("event_date").parquet(folder)
    return silver.sparkSession.read.schema(out.schema).parquet(folder).select(*out.columns)


def export_silver_to_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver exported to a fresh folder under the shared checkpoint root,
    read back."""
    return export_silver(silver_of(spark, data_dir), scratch_path(spark, "silver_export"))
