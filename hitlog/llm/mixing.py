"""Mixing sources to target weights, in DataFrame operations.

Each document gets a hash-random key.  Keys are split into ranges per source;
word counts are summed per range, the sums become offsets, and within a range
the sorted documents continue them.  That gives every document its place in the
source's random order without any task holding a whole source, and each source
is cut at its exact budget.  A budget beyond the source's size repeats it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hitlog.llm.tables import numbered, read_documents, stored

WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
RANGE_BITS = 12
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...], total_share: float, max_epochs: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words per source.

    Sources in code-point order, null last, take the weights in turn.  A target
    stops at ``max_epochs`` times the source; what is left goes to the others by
    weight.  Ordered by the share at which they fill up, the sources that do are
    the first ones, so running sums find the common level of the rest.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    nth = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weight = F.element_at(F.lit(list(map(float, weights))), ((nth - 1) % len(weights) + 1).cast("int"))
    sources = sources.withColumn("nth", nth).withColumn("weight", weight).withColumn("full", F.col("source_size") * float(max_epochs))
    order = Window.orderBy(F.col("full") / F.col("weight"), "nth")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everything) * total_share
    before = F.sum("full").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("full")
    level = (budget - before) / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    sources = sources.withColumn("level", level).withColumn("fills", F.col("full") <= F.col("level") * F.col("weight"))
    common = F.first(F.when(~F.col("fills"), F.col("level")), ignorenulls=True).over(everything)
    return sources.select(
        "source", "source_size", F.when(F.col("fills"), F.col("full")).otherwise(common * F.col("weight")).alias("target")
    )


def mix_sources(
    documents: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 1,
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    ``documents`` needs ``row_id``, ``doc_id``, ``text`` and ``source``.
    Returns ``row_id``, ``doc_id``, ``size`` (words; a null text has none),
    ``source_size``, ``target`` and ``taken``.  Each source's ``taken`` add up
    to its target, rounded down; one document per source may be cut.  The order
    depends on ``doc_id`` and ``seed`` alone, so reruns agree.
    """
    if total_share > max_epochs:
        raise ValueError("total_share can't exceed max_epochs")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(documents.select("row_id", "doc_id", "source", size.alias("size")), "mixing")
    key = F.xxhash64(F.lit(seed), "doc_id")
    keyed = sizes.withColumn("key", key).withColumn("range", F.shiftright("key", 64 - RANGE_BITS))
    in_order = Window.partitionBy("source").orderBy("range")
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("in_range"))
    ranges = ranges.withColumn("offset", F.sum("in_range").over(in_order) - F.col("in_range"))
    targets = source_targets(sizes, weights, total_share, max_epochs)
    ranges = ranges.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source")).selectExpr(
        "r.source AS r_source", "r.range AS r_range", "offset", "source_size", "target"
    )
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size", "row_id")
    before = F.col("offset") + F.sum("size").over(within) - F.col("size")
    rows = keyed.join(ranges, F.expr("source <=> r_source AND range = r_range"))
    rows = rows.withColumn("before", before).withColumn("budget", F.floor("target"))
    taken = """IF(source_size = 0, 0L, size * (budget DIV source_size)
                 + greatest(0L, least(size, budget % source_size - before)))"""
    return rows.select("row_id", "doc_id", "size", "source_size", "target", F.expr(taken).alias("taken"))


def mix_documents(documents: DataFrame) -> DataFrame:
    """The mixed corpus: each document once for every epoch that takes some of
    it, with ``epoch`` (from 1) and ``epoch_words``, how many of its words that
    epoch takes.  Documents without words are in no epoch.  Columns of these two
    names are replaced."""
    rows = numbered(documents)
    taken = mix_sources(rows.select("row_id", "row.doc_id", "row.text", "row.source")).where("taken > 0").select("row_id", "size", "taken")
    epochs = F.explode(F.expr("sequence(1, CAST(ceil(taken / size) AS INT))")).alias("epoch")
    rows = rows.join(taken, "row_id").select("row", "size", "taken", epochs)
    words = F.expr("least(size, taken - (epoch - 1) * size)")
    columns = [F.col("row").getField(name).alias(name) for name in documents.columns if name not in ("epoch", "epoch_words")]
    return rows.select(*columns, "epoch", words.alias("epoch_words"))


def mix_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all sources takes of every document."""
    return mix_sources(
        numbered(read_documents(spark, data_dir)).select("row_id", "row.doc_id", "row.text", "row.source")
    ).drop("row_id")
