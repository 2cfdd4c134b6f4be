"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlog.sinks.scratch import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the component's smallest node) for every
    node of ``edges`` (``a``, ``b``: numbers or texts; no nulls).

    Alternates two rewritings of the edges until nothing changes: every node
    links its larger neighbours, then its smaller ones, to the smallest
    neighbour.  Each keeps what is connected, never adds edges, and leaves one
    star per component after about log(n) rounds.  Neighbourhoods are only
    aggregated and joined, never gathered, so a hub is no burden to one task.
    """
    edges = stored(edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "components")
    before = None
    while (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = state
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").selectExpr("b AS a", "m AS b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = joined.selectExpr("b AS a", "m AS b").where("a <> b").union(joined.selectExpr("a", "m AS b"))
        edges = stored(small.distinct(), "components")
    return edges.selectExpr("a AS node", "b AS component").union(edges.selectExpr("b", "b").distinct())
