"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints that differ in at most four bits differ in at most two
bits in one of their halves.  So each distinct fingerprint enters a table under
both halves and under every value one bit away (66 rows); two halves within two
bits meet under a common value, and each meeting is verified on the complete
fingerprints.  A value of 32 bits is shared by few fingerprints even among
billions.  Equal fingerprints are one entry, so exact copies cost nothing here.
Where many different fingerprints share a half, as those of near copies do, they
are linked through common neighbours instead of in pairs, so that the work for
each stays bounded however large the group is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.operators.components import connected_components
from hitlog.llm.tables import in_small_batches, read_documents, stored, utf8

SHINGLE_WORDS = 4
MAX_BITS = 4
CROWD = 200
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text: each bit is set if it is set in over half the
    shingles' XXH64 values.  Words are lower-cased (A-Z) and split at ASCII
    white space; fewer words than a shingle are one shingle; no words give 0."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined))
    starts = np.append(0, ends[:-1] + 1)[: max(1, len(words) - shingle_words + 1)]
    ends = ends[min(shingle_words, len(words)) - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        spans = zip(starts[at : at + HASHES_AT_ONCE].tolist(), ends[at : at + HASHES_AT_ONCE].tolist())
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], HASH_SEED) for a, b in spans])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed integer)."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [simhash(t, shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    rows = in_small_batches(documents).select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS, crowd: int = CROWD) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints within ``max_bits`` (at
    most 4) that connect all such pairs: the pairs themselves, or where over
    ``crowd`` fingerprints share a half, a few links per fingerprint."""
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must lie between 0 and 4")
    flip = "IF(flipped < 0, 0L, shiftleft(1L, greatest(flipped, 0)))"
    halves = distinct.selectExpr("fingerprint", "inline(array(struct(0 AS half), struct(1 AS half)))").selectExpr(
        "fingerprint", "half", "shiftrightunsigned(fingerprint, 32 * half) & 4294967295 AS bits"
    )
    value = f"explode(transform(sequence(-1, 31), flipped -> (bits ^ {flip}) * 2 + half)) AS value"
    crowded = stored(halves.groupBy("half", "bits").count().where(F.col("count") > crowd).selectExpr(value).distinct(), "crowded")
    table = halves.selectExpr("fingerprint", "half", "bits", "explode(sequence(-1, 31)) AS flipped").selectExpr(
        "fingerprint", "half", "CAST(flipped AS TINYINT) AS flipped", f"(bits ^ {flip}) * 2 + half AS value"
    )
    # Spark sizes this table by the fingerprints before they multiply, and would
    # collect all of it for a broadcast.
    table = table.hint("merge")
    if crowded.isEmpty():
        return _close_pairs(table, max_bits).distinct()
    pairs = _close_pairs(table.join(crowded, "value", "left_anti"), max_bits)
    return pairs.union(_links_in_crowds(table.join(crowded, "value", "left_semi"), max_bits)).distinct()


def _close_pairs(table: DataFrame, max_bits: int) -> DataFrame:
    """All close pairs ``a < b`` among the fingerprints that share a value."""
    # A hint reaches only the next join, and ``table`` may already be one's result.
    a, b = table.hint("merge").alias("a"), table.alias("b")
    # Halves two bits apart meet twice, equal halves 33 times; the order of the
    # flipped bits lets one meeting through.
    one_meeting = "(a.flipped < b.flipped OR (a.flipped = -1 AND b.flipped = -1))"
    close = f"a.value = b.value AND a.fingerprint < b.fingerprint AND {one_meeting} AND bit_count(a.fingerprint ^ b.fingerprint) <= {max_bits}"
    return a.join(b, F.expr(close)).selectExpr("a.fingerprint AS a", "b.fingerprint AS b")


def _links_in_crowds(table: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all close pairs among the fingerprints that share a value.

    First each fingerprint is compared with the smallest one under each of its
    values, which joins most of a crowd.  For the rest: two fingerprints are within
    2r bits exactly if some 64-bit number, a centre, lies within r bits of both.  So
    each enters under the centres around it, and those that are still apart at one
    centre are linked there.  For an odd distance one of the two may lie a bit
    further out.  A centre has at most 2,081 neighbours.
    """
    hubs = table.groupBy("value").agg(F.min("fingerprint").alias("hub"))
    near_hub = table.hint("merge").join(hubs, "value").where(f"hub <> fingerprint AND bit_count(hub ^ fingerprint) <= {max_bits}")
    found = stored(near_hub.selectExpr("hub AS a", "fingerprint AS b").distinct(), "simhash-hubs")
    groups = connected_components(found).withColumnRenamed("node", "fingerprint")

    flips = [0, *(1 << i for i in range(32)), *(1 << i | 1 << j for i in range(32) for j in range(i))]
    near, far = max_bits // 2, (max_bits + 1) // 2
    away = "bit_count(flips) + IF(flipped < 0, 0, 1)"
    centre = """fingerprint ^ shiftleft(flips, 32 * (1 - half))
                ^ IF(flipped < 0, 0L, shiftleft(1L, 32 * half + greatest(flipped, 0)))"""
    entries = (
        table.join(groups, "fingerprint", "left")
        .withColumn("flips", F.explode(F.lit(flips).cast("array<bigint>")))
        .where(f"{away} <= {far}")
        .selectExpr(f"{centre} AS centre", f"{away} <= {near} AS near", "struct(coalesce(component, fingerprint) AS component, fingerprint) AS entry")
    )
    first = entries.selectExpr("entry", "min(IF(near, entry, NULL)) OVER (PARTITION BY centre) AS first")
    return found.union(first.where("first.component <> entry.component").selectExpr("first.fingerprint", "entry.fingerprint"))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``: the smallest
    ``doc_id`` that can be reached over links between fingerprints at most
    ``max_bits`` apart.

    Null and empty texts have fingerprint 0 and link like any other.  A row
    without ``doc_id`` gets its group's smallest one, or null if there is none.
    """
    rows = stored(fingerprints(documents, shingle_words), "simhash")
    smallest = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    groups = connected_components(near_links(rows.select("fingerprint").distinct(), max_bits))
    # Fingerprints without a link are groups of their own.
    groups = smallest.join(groups, smallest.fingerprint == groups.node, "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component")
    )
    ids = groups.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return rows.join(groups.join(ids, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, with the fingerprint as 16
    hexadecimal digits."""
    return near_duplicates(read_documents(spark, data_dir)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
