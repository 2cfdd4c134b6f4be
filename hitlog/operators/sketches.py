"""One-pass, bounded-memory estimates: distinct counts, quantiles, heavy hitters.

Distinct counts use HyperLogLog sketches and quantiles use KLL sketches,
both built into Spark: each task keeps a fixed-size sketch, sketches merge
across tasks (and across days or parts, since the binary sketch can be
stored and unioned later), so memory does not grow with the data.

Heavy hitters use mergeable Misra-Gries summaries: every task keeps at most
``k`` counters per URL while it streams Arrow batches, the per-task
summaries are summed by URL and reduced once more.  Each estimate is at
most ``n / (k + 1)`` below the true count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlog.session import checkpoint_root

# log2 of HLL buckets: relative standard error about 1.04 / sqrt(2**14) = 0.8%.
HLL_LG_K = 14
# KLL accuracy parameter: normalised rank error well under 0.5%.
KLL_K = 2000


def approx_distinct(df: DataFrame, col: str, name: str) -> DataFrame:
    """One row: estimated number of distinct non-NULL values of ``col``."""
    sketch = F.hll_sketch_agg(F.col(col), HLL_LG_K)
    return df.agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias(name))


def approx_distinct_by(df: DataFrame, group, col: str, name: str) -> DataFrame:
    """Per group: estimated number of distinct values of ``col``."""
    sketch = F.hll_sketch_agg(F.col(col), HLL_LG_K)
    return df.groupBy(group).agg(F.hll_sketch_estimate(sketch).alias(name))


def approx_quantiles(df: DataFrame, col: str, quantiles: dict[str, float]) -> DataFrame:
    """One row: ``counted`` (exact count of non-NULL values) and, per name, a
    value whose rank is close to ``ceil(q * counted)``; NULLs when empty."""
    sketch = F.kll_sketch_agg_bigint(F.col(col), KLL_K)
    agg = df.agg(F.count(F.col(col)).alias("counted"), sketch.alias("_kll"))
    return agg.select(
        "counted",
        *[
            F.when(F.col("counted") > 0, F.kll_sketch_get_quantile_bigint("_kll", F.lit(q))).alias(name)
            for name, q in quantiles.items()
        ],
    )


def _misra_gries(batches: Iterator[pd.DataFrame], col: str, k: int) -> Iterator[pd.DataFrame]:
    counters: dict[str, int] = {}
    rows = 0
    for batch in batches:
        values = batch[col]
        rows += len(values)
        for key, cnt in values.value_counts(sort=False).items():
            counters[key] = counters.get(key, 0) + int(cnt)
        if len(counters) > k:
            cut = sorted(counters.values(), reverse=True)[k]
            counters = {key: c - cut for key, c in counters.items() if c > cut}
    # The task's own row count travels as the row with a NULL key.
    yield pd.DataFrame({col: [None, *counters.keys()], "cnt": [rows, *counters.values()]})


def heavy_hitters(df: DataFrame, col: str, support: float, k: int = 2000) -> DataFrame:
    """Values of ``col`` (non-NULL) whose share of rows may reach ``support``.

    Returns ``col`` and ``approx_count``: every value with a true count of
    at least ``support * n`` is listed, none below ``support * n / 2`` is,
    and each estimate is within ``n / (k + 1)`` below the true count, where
    ``n`` is the number of rows.  Requires ``k + 1 >= 4 / support``.
    """
    if (k + 1) * support < 4:
        raise ValueError("k too small for the requested support")
    checkpoint_root(df.sparkSession)
    summaries = df.select(col).mapInPandas(
        lambda it: _misra_gries(it, col, k), f"{col} string, cnt long"
    )
    merged = summaries.groupBy(col).agg(F.sum("cnt").alias("cnt")).checkpoint()
    n = merged.where(F.col(col).isNull()).agg(F.sum("cnt")).collect()[0][0] or 0
    top = merged.where(F.col(col).isNotNull()).orderBy(F.col("cnt").desc()).limit(k + 1).collect()
    cut = top[k]["cnt"] if len(top) > k else 0
    threshold = 0.75 * support * n
    return (
        merged.where(F.col(col).isNotNull())
        .select(col, (F.col("cnt") - F.lit(cut)).alias("approx_count"))
        .where((F.col("approx_count") > 0) & (F.col("approx_count") >= F.lit(threshold)))
    )
