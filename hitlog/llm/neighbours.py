"""Approximate nearest neighbours with a hierarchical k-means tree.

A tree of cluster centres is fitted on a bounded sample; every vector goes down
to one leaf.  A query visits leaves best bin first: a priority queue holds the
branches passed by, and the nearest one is opened next.  How many leaves it
visits is calibrated: for some probes the exact neighbours are found among all
rows, and visits widen until the wanted share of them lies in visited leaves.

Vectors of a leaf and queries that visit it meet in blocks of bounded size.
Of equal vectors only the first few by id can be among a query's nearest, so
large groups of copies shrink before the search, without loss.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hitlog.llm.tables import in_small_batches, stored
from hitlog.sources.tables import read_dataset

#: The tree is fitted on at most so many vectors, taken in hash order.  Raise it
#: with the corpus, so that leaves stay small.
SAMPLE_SIZE = 32768
BRANCHES, LEAF_SAMPLE = 8, 32
PROBES, WANTED_RECALL = 100, 0.97
BLOCK_VECTORS, BLOCK_QUERIES = 256, 256
#: Answers that a task gathers before it thins them out or passes them on.
KEPT_ANSWERS = 1 << 20


class KMeansTree:
    """The centre and the children of each node; a node without children is a leaf."""

    def __init__(self, centres: np.ndarray, children: list[np.ndarray]):
        self.centres, self.children = centres, children

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int = 1) -> KMeansTree:
        """Split the sample into ever smaller clusters."""
        all_centres = [sample.mean(axis=0) if len(sample) else np.zeros(0)]
        children = [np.empty(0, np.int64)]
        random = np.random.default_rng(seed)
        open_nodes = [(0, sample)]
        while open_nodes:
            node, rows = open_nodes.pop()
            if len(rows) <= LEAF_SAMPLE or (rows == rows[0]).all():
                continue
            centres = rows[random.choice(len(rows), BRANCHES, replace=False)]
            for _ in range(10):
                nearest = squared_distances(rows, centres).argmin(axis=1)
                centres = np.stack([rows[nearest == k].mean(axis=0) for k in np.unique(nearest)])
            nearest = squared_distances(rows, centres).argmin(axis=1)
            if (nearest == nearest[0]).all():
                continue
            children[node] = len(all_centres) + np.arange(len(centres))
            for k, centre in enumerate(centres):
                open_nodes.append((len(all_centres), rows[nearest == k]))
                all_centres.append(centre)
                children.append(np.empty(0, np.int64))
        return cls(np.array(all_centres), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, by the nearest centre at every branching."""
        leaves = np.zeros(len(vectors), np.int64)
        level = [(0, np.arange(len(vectors)))]
        while level:
            node, rows = level.pop()
            leaves[rows] = node
            if len(rows) and len(children := self.children[node]):
                nearest = squared_distances(vectors[rows], self.centres[children]).argmin(axis=1)
                level += [(child, rows[nearest == k]) for k, child in enumerate(children.tolist())]
        return leaves

    def best_bins(self, query: np.ndarray, visits: int | None = None) -> list[int]:
        """Leaves in the order a query visits them."""
        queue, found = [(0.0, 0)], []
        while queue and (visits is None or len(found) < visits):
            node = heapq.heappop(queue)[1]
            if len(children := self.children[node]):
                for entry in zip(((self.centres[children] - query) ** 2).sum(axis=1).tolist(), children.tolist()):
                    heapq.heappush(queue, entry)
            else:
                found.append(node)
        return found


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between all rows of two matrices, up to rounding."""
    return (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T


def nearest_in_block(query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact distances of the ``k`` nearest, ties to the smaller id."""
    distances = np.sqrt(((vectors - query) ** 2).sum(axis=1))
    first = np.lexsort((ids, distances))[:k]
    return ids[first], distances[first]


def nearest_between(queries: np.ndarray, points: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query, id and exact distance of at least the ``k`` nearest ``vectors`` of
    each query.  A matrix product chooses them, with room for its rounding, so
    that ties are decided on exact distances."""
    rough = squared_distances(points, vectors)
    limit = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
    room = 1e-9 * ((points**2).sum(axis=1) + (vectors**2).sum(axis=1).max())
    query, found = np.nonzero(rough <= (limit + room)[:, None])
    return queries[query], ids[found], np.sqrt(((vectors[found] - points[query]) ** 2).sum(axis=1))


def merge_nearest(parts: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` nearest of each query over several answers."""
    query, ids, distances = (np.concatenate(column) for column in zip(*parts))
    order = np.lexsort((ids, distances, query))
    query = query[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], ids[order][rank < k], distances[order][rank < k]


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as rows of doubles."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the vectors that take part: not
    null, empty or zero, all components finite, and of the most common length
    (the longest of equally common ones)."""
    vector = F.col("embedding").cast("array<double>")
    finite = "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(vector, x -> x <> 0)"
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where(finite)
    length = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vector") == (length.length if length else 0))


def best_of(rows: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of each query, with ``rank``."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def calibrate_visits(tree: KMeansTree, indexed: DataFrame, probes: np.ndarray, points: np.ndarray, k: int, recall: float) -> int:
    """Leaves to visit so that ``recall`` of the exact neighbours of ``points``, the
    vectors of the ids ``probes``, among all rows of ``indexed`` are in them."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors, leaves = batch.column("vec_id").to_numpy(), matrix(batch.column("vector")), batch.column("leaf").to_numpy()
            for n, point in enumerate(points):
                found, distances = nearest_in_block(point, np.arange(len(ids)), vectors, k + 1)
                columns = [pa.array(np.full(len(found), n)), pa.array(ids[found]), pa.array(leaves[found]), pa.array(distances)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "leaf", "score"])

    truth = best_of(indexed.mapInArrow(scan, "query_id long, vec_id long, leaf long, score double"), k + 1).collect()
    order = [{leaf: n for n, leaf in enumerate(tree.best_bins(point), start=1)} for point in points]
    needed = sorted(order[r.query_id][r.leaf] for r in truth if r.vec_id != probes[r.query_id])
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else 1


def search_neighbours(embeddings: DataFrame, queries: str, k: int = 10, sample_size: int = SAMPLE_SIZE) -> DataFrame:
    """The ``k`` nearest other rows of every row that the condition ``queries``
    holds for: ``query_id``, ``rank``, ``vec_id`` and ``score``, the Euclidean
    distance.  Ties go to the smaller ``vec_id``."""
    rows = in_small_batches(usable_vectors(embeddings))
    copies = Window.partitionBy("vector").orderBy("vec_id")
    useful = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_size).toArrow()
    sample_ids, sample_vectors = sample.column("vec_id").to_numpy(), matrix(sample.column("vector").combine_chunks())
    tree = KMeansTree.fit(sample_vectors)
    # Plain arrays, which workers can read without this package.
    shared = rows.sparkSession.sparkContext.broadcast((tree.centres, tree.children))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = KMeansTree(*shared.value).leaves_of(matrix(batch.column("vector"))) if batch.num_rows else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves)], ["vec_id", "vector", "leaf"])

    indexed = stored(useful.mapInArrow(assign, "vec_id long, vector array<double>, leaf long"), "neighbours")
    visits = calibrate_visits(tree, indexed, sample_ids[:PROBES], sample_vectors[:PROBES], k, WANTED_RECALL)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = KMeansTree(*shared.value)
        for batch in batches:
            bins = [tree.best_bins(q, visits) for q in matrix(batch.column("vector"))] if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bins, pa.list_(pa.int64()))], ["vec_id", "vector", "leaves"])

    # Equal query vectors are searched once, under their smallest id.
    asked = rows.where(queries)
    distinct = asked.groupBy("vector").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "vector")
    distinct = distinct.mapInArrow(visit, "vec_id long, vector array<double>, leaves array<long>")
    distinct = stored(distinct.select("vec_id", "vector", F.explode("leaves").alias("leaf")), "neighbour-queries")

    def blocks(df: DataFrame, name: str, size: int) -> DataFrame:
        leaves = df.groupBy("leaf").agg(F.ceil(F.count("*") / size).alias("blocks"))
        block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).alias("block")
        gathered = F.collect_list(F.struct("vec_id", "vector")).alias(name)
        return df.join(leaves, "leaf").select("leaf", "vec_id", "vector", block).groupBy("leaf", "block").agg(gathered).drop("block")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, size = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                asked, there = (batch.column(c).slice(i, 1).flatten() for c in ("asked", "there"))
                queries, ids = asked.field("vec_id").to_numpy(), there.field("vec_id").to_numpy()
                best.append(nearest_between(queries, matrix(asked.field("vector")), ids, matrix(there.field("vector")), k + 1))
                size += len(best[-1][0])
                if size > KEPT_ANSWERS:
                    merged = merge_nearest(best, k + 1)
                    best, size = [merged], len(merged[0])
                    if size > KEPT_ANSWERS // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in merged], ["query_id", "vec_id", "score"])
                        best, size = [], 0
        if best:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in merge_nearest(best, k + 1)], ["query_id", "vec_id", "score"])

    pairs = blocks(distinct, "asked", BLOCK_QUERIES).join(blocks(indexed, "there", BLOCK_VECTORS), "leaf").select("asked", "there")
    found = best_of(pairs.mapInArrow(compare, "query_id long, vec_id long, score double"), k + 1).drop("rank")
    # Every asking row gets the answer of its vector, without itself.
    first = distinct.groupBy("vec_id").agg(F.first("vector").alias("vector")).withColumnRenamed("vec_id", "first_id")
    asking = asked.join(first, "vector").select(F.col("vec_id").alias("asking_id"), "first_id")
    answers = asking.join(found, (F.col("first_id") == F.col("query_id")) & (F.col("asking_id") != F.col("vec_id")))
    return best_of(answers.select(F.col("asking_id").alias("query_id"), "vec_id", "score"), k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return search_neighbours(read_dataset(spark, data_dir, "embeddings"), "vec_id % 100 = 0")
