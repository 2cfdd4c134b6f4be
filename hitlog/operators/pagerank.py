"""PageRank by power iteration over a weighted edge table.

Every iteration is a distributed join of the rank table with the edge table
(partitioned by source node, cached once) and an aggregation of the
contributions by target node.  The only values brought to the driver per
iteration are two numbers: the rank mass held by dangling nodes and the L1
change.  A page with very many links is split over several blocks, each joined with a
copy of its rank.  The rank table is written to the shared checkpoint folder every few
iterations, which cuts its lineage and lets the loop survive lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlog.session import checkpoint_root


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 1000,
    checkpoint_every: int = 3,
    block_links: int = 1 << 18,
) -> DataFrame:
    """Ranks of the nodes of ``edges`` (``src``, ``dst``, ``w`` > 0).

    rank(v) = (1 - d) / N + d * (sum over u->v of rank(u) * w(u,v) / out(u)
    + dangling / N), starting from 1 / N, until the L1 change is below
    ``tol``; an error is raised if they don't settle.  Returns ``node`` and ``rank``; ranks sum to 1.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    # Links, out-weights and nodes all derive from the summed edges: compute
    # them once into the checkpoint folder.
    weighted = edges.groupBy("src", "dst").agg(F.sum("w").alias("w")).checkpoint()
    out = weighted.groupBy("src").agg(F.sum("w").alias("out_w"), F.ceil(F.count("*") / block_links).alias("blocks"))
    links = (
        weighted.join(out, "src")
        .select("src", F.pmod(F.xxhash64("dst"), F.col("blocks")).alias("block"), "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .checkpoint()
    )
    nodes = (
        weighted.select(F.col("src").alias("node"))
        .union(weighted.select(F.col("dst").alias("node")))
        .distinct()
        .join(out.select(F.col("src").alias("node"), "blocks"), "node", "left")
        .select("node", F.col("blocks").isNotNull().alias("has_out"), "blocks")
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")

    nodes = nodes.checkpoint()
    ranks = nodes.select("node", "has_out", "blocks", F.lit(1.0 / n).alias("rank"))
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).collect()[0][0] or 0.0
    for i in range(1, max_iter + 1):
        base = (1.0 - damping) / n + damping * dangling / n
        contrib = (
            links.join(ranks.where("has_out").select(F.col("node").alias("src"), blocks, "rank"), ["src", "block"])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("contrib"))
        )
        # Each new rank table refers to the previous one once, so the plan
        # grows by one join per iteration until the next checkpoint.
        new = nodes.join(contrib, "node", "left").select(
            "node",
            "has_out",
            "blocks",
            (F.lit(base) + F.lit(damping) * F.coalesce("contrib", F.lit(0.0))).alias("rank"),
        )
        new = new.checkpoint() if i % checkpoint_every == 0 else new.cache()
        stats = (
            new.join(ranks.select("node", F.col("rank").alias("old")), "node")
            .agg(
                F.sum(F.abs(F.col("rank") - F.col("old"))).alias("change"),
                F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0)).alias("dangling"),
            )
            .collect()[0]
        )
        ranks.unpersist()
        ranks = new
        dangling = stats["dangling"] or 0.0
        if stats["change"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {stats['change']:.3g} after {max_iter} iterations")
    return ranks.select("node", "rank")
