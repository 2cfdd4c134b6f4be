"""Exact nearest-rank percentiles without sorting or collecting all values.

Sorting every value into one task (or collecting them) does not scale, so
the selection runs in three distributed steps:

1. count rows per distinct value (partial aggregation absorbs repeats);
2. sum those counts per value bucket -- sixteen buckets per power of two,
   so at most about a thousand rows for 64-bit values -- and find, from this
   small histogram, the bucket holding each target rank;
3. cut the values of each of those buckets into a thousand ranges, go on with
   the one that holds the rank, and so on until it holds a single value.  (Per group,
   where buckets are small, a window over the bucket's distinct values does.)

The bucket function is monotone in the value, so cumulative bucket counts
follow value order.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from hitlog.session import checkpoint_root

_SUB_BUCKETS = 16
_RANGES = 1000


def _fraction(q: float) -> tuple[int, int]:
    frac = Fraction(str(q))
    return frac.numerator, frac.denominator


def _ceil_rank(q: float, n: int) -> int:
    """ceil(q * n) in exact arithmetic (q as written in decimal)."""
    num, den = _fraction(q)
    return -((-num * n) // den)


def _bucket(value):
    """Monotone bucket of a 64-bit value: sixteen per power of two, mirrored
    for negative values."""
    magnitude = F.floor(F.log2(F.abs(value.cast("double")) + F.lit(1.0)) * _SUB_BUCKETS).cast("int")
    return F.when(value < 0, -magnitude).otherwise(magnitude)


def nearest_rank_values(df: DataFrame, col: str, quantiles: dict[str, float]) -> DataFrame:
    """One row: ``counted`` (non-NULL values of ``col``), then
    per name the value at position ``ceil(q * counted)`` of the ascending
    values (repeats kept), and ``max_size`` = the largest value.  All but
    ``counted`` are NULL when there is no value."""
    spark: SparkSession = df.sparkSession
    values = F.col(col)
    # The value counts feed two jobs (histogram, then selection): keep them
    # in the checkpoint folder instead of recomputing the input twice.
    checkpoint_root(spark)
    counts = (
        df.where(values.isNotNull())
        .groupBy(values.alias("v"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .withColumn("bucket", _bucket(F.col("v")))
        .checkpoint()
    )
    hist = counts.groupBy("bucket").agg(F.sum("cnt").alias("cnt"), F.min("v").alias("vmin"), F.max("v").alias("vmax")).collect()
    hist.sort(key=lambda r: r["bucket"])
    n = sum(r["cnt"] for r in hist)
    names = list(quantiles)
    if n == 0:
        schema = "counted bigint, " + ", ".join(f"{name} bigint" for name in names) + ", max_size bigint"
        return spark.createDataFrame([(0, *([None] * (len(names) + 1)))], schema)

    found = {name: _narrow(hist, max(1, _ceil_rank(q, n))) for name, q in quantiles.items()}
    while open_ := {name: place for name, place in found.items() if place[0] < place[1]}:
        parts = {name: [] for name in open_}
        for row in counts.select(F.explode(_parts(open_)).alias("part"), "v", "cnt").groupBy("part").agg(
            F.sum("cnt").alias("cnt"), F.min("v").alias("vmin"), F.max("v").alias("vmax")
        ).collect():
            parts[row.part.name].append(row)
        found |= {name: _narrow(sorted(parts[name], key=lambda r: r.vmin), rank) for name, (_, _, rank) in open_.items()}
    schema = ", ".join(f"{name} bigint" for name in ("counted", *names, "max_size"))
    return spark.createDataFrame([(n, *(found[name][0] for name in names), hist[-1]["vmax"])], schema)


def _narrow(parts: list[Row], rank: int) -> tuple[int, int, int]:
    """Least and largest value of the part that holds a rank, and the rank's
    place in it.  Parts come in the order of their values."""
    for part in parts:
        if part["cnt"] >= rank:
            return part["vmin"], part["vmax"], rank
        rank -= part["cnt"]
    raise ValueError("rank beyond the number of values")


def _parts(ranges: dict[str, tuple[int, int, int]]) -> Column:
    """The ranges that a value ``v`` lies in, each with its thousandth."""
    found = []
    for name, (low, high, _) in ranges.items():
        nth = F.call_function("div", F.col("v") - F.lit(low).cast("bigint"), F.lit((high - low) // _RANGES + 1).cast("bigint"))
        found.append(F.when(F.col("v").between(low, high), F.struct(F.lit(name).alias("name"), nth.alias("nth"))))
    return F.array_compact(F.array(*found))


def nearest_rank_by(df: DataFrame, keys: list[str], col: str, q: float, name: str) -> DataFrame:
    """Per group of ``keys``: the value at position ``ceil(q * n)`` of the
    group's ascending non-NULL values of ``col`` (``n`` of them).

    The same three steps per group: counts per (group, value); a per-group
    bucket histogram (a few hundred rows per group at most) whose running
    sum locates the target bucket; a window over the distinct values of that
    one bucket.  No group is ever gathered whole into one task.
    """
    num, den = _fraction(q)
    counts = (
        df.where(F.col(col).isNotNull())
        .groupBy(*keys, F.col(col).alias("v"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .withColumn("bucket", _bucket(F.col("v")))
    )
    by_bucket = Window.partitionBy(*keys).orderBy("bucket")
    target = (
        counts.groupBy(*keys, "bucket")
        .agg(F.sum("cnt").alias("bucket_cnt"))
        .withColumn("upto", F.sum("bucket_cnt").over(by_bucket.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("n", F.sum("bucket_cnt").over(Window.partitionBy(*keys)))
        .withColumn("rank", F.greatest(F.lit(1), F.expr(f"({num} * n + {den} - 1) div {den}")))
        .where((F.col("upto") - F.col("bucket_cnt") < F.col("rank")) & (F.col("upto") >= F.col("rank")))
        .select(*keys, "bucket", (F.col("rank") - F.col("upto") + F.col("bucket_cnt")).alias("within"))
    )
    by_value = Window.partitionBy(*keys, "bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    return (
        counts.join(target, [*keys, "bucket"])
        .withColumn("to", F.sum("cnt").over(by_value))
        .where((F.col("to") - F.col("cnt") < F.col("within")) & (F.col("to") >= F.col("within")))
        .select(*keys, F.col("v").alias(name))
    )
