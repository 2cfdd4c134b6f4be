"""Groups of owners whose sets of items overlap, such as clients by the URLs
they ask for.

Two sets that overlap enough share one of their rarest items, so only owners that
meet in a rare item are compared; an item that everyone has brings nobody together.
Owners with equal sets count as one.  Where many similar sets share an item, they are
first compared with one of them only, and an item whose owners are then in one
group is done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlog.operators.components import connected_components
from hitlog.sinks.scratch import stored


def overlap_groups(items: DataFrame, least_items: int, least_overlap: float) -> DataFrame:
    """``owner``, ``group_id`` (the group's first owner), ``group_size`` and
    ``items`` (size of the owner's own set) of everyone in a group of two or more.

    ``items`` holds ``owner`` and ``item``, repeats allowed; rows with a null are
    left out, and so are owners of fewer than ``least_items``.  Two owners are linked
    if their common items make up ``least_overlap`` of all that either has;
    groups are what links connect.
    """
    items = stored(items.select("owner", "item").dropna().distinct(), "overlap-items")
    # Two independent hashes over all items tell sets apart.
    same_set = [F.count("*").alias("size"), F.bit_xor(F.xxhash64("item")).alias("h1"), F.bit_xor(F.xxhash64("item", F.lit(1))).alias("h2")]
    owners = items.groupBy("owner").agg(*same_set).where(F.col("size") >= least_items)
    first = owners.groupBy("size", "h1", "h2").agg(F.min("owner").alias("first"))
    owners = stored(owners.join(first, ["size", "h1", "h2"]).select("owner", "size", "first"), "overlap-owners")

    sets = items.join(owners.where("owner = first").select("owner", "size"), "owner")
    rarest = Window.partitionBy("owner").orderBy("n", "item")
    ranked = sets.join(sets.groupBy("item").agg(F.count("*").alias("n")), "item").withColumn("place", F.row_number().over(rarest))
    # A partner at least as large shares an item among the first; a smaller one,
    # among the first few more.
    among_equal = F.col("size") - F.ceil(F.col("size") * (2 * least_overlap / (1 + least_overlap)) - 1e-9) + 1
    among_any = F.col("size") - F.ceil(F.col("size") * least_overlap - 1e-9) + 1
    rare = ranked.where(F.col("place") <= among_any).select("item", "owner", "size", (F.col("place") <= among_equal).alias("leads"))
    rare = stored(rare, "overlap-rare")

    def linked(pairs: DataFrame) -> DataFrame:
        """Pairs ``a``, ``b`` whose sets overlap enough."""
        pairs = pairs.where(F.col("a_size") >= least_overlap * F.col("b_size") - 1e-9).distinct()
        common = pairs.join(sets.select(F.col("owner").alias("a"), "item"), "a").join(sets.select(F.col("owner").alias("b"), "item"), ["b", "item"])
        common = common.groupBy("a", "b", "a_size", "b_size").agg(F.count("*").alias("n"))
        return common.where(F.col("n") >= least_overlap * (F.col("a_size") + F.col("b_size") - F.col("n")) - 1e-9).select("a", "b")

    hubs = rare.where("leads").groupBy("item").agg(F.min(F.struct("size", "owner")).alias("hub"))
    pairs = rare.join(hubs, "item").where("owner <> hub.owner AND size >= hub.size")
    found = stored(linked(pairs.selectExpr("hub.owner AS a", "owner AS b", "hub.size AS a_size", "size AS b_size")), "overlap-links")
    groups = connected_components(found)
    rare = rare.join(groups.withColumnRenamed("node", "owner"), "owner", "left").withColumn("component", F.coalesce("component", "owner"))
    open_items = rare.groupBy("item").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    rare = rare.join(open_items, "item", "left_semi")
    a, b = rare.where("leads").alias("a"), rare.alias("b")
    apart = (F.col("a.item") == F.col("b.item")) & (F.col("a.component") != F.col("b.component")) & F.expr("(a.size, a.owner) < (b.size, b.owner)")
    pairs = a.join(b, apart).selectExpr("a.owner AS a", "b.owner AS b", "a.size AS a_size", "b.size AS b_size")

    equal = owners.where("owner <> first").selectExpr("owner AS a", "first AS b")
    groups = connected_components(found.union(linked(pairs)).union(equal))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "component").join(owners, groups.node == owners.owner).select(
        "owner", F.col("component").alias("group_id"), "group_size", F.col("size").alias("items")
    )
