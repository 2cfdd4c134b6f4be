"""Importance resampling: draws documents so that the drawn ones resemble a target.

Each document is described by its words and, if wanted, runs of consecutive
words, hashed into a fixed number of buckets.  A bucket's gain is the logarithm of
how much more frequent it is in the target than in the corpus; a document's weight
is the mean gain of its features.  Gumbel noise, derived from the document's
id, turns the highest scores into a draw without replacement, in proportion to the
exponential of the weights.

A batch of texts is joined with separators and searched once for words.  Where runs of
words reach into the next text, they are masked by the texts' offsets.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitlog.llm.tables import in_small_batches, read_documents, stored, utf8
from hitlog.sources.tables import read_dataset

LONGEST_RUN = 1
BUCKETS = 10_000
PERCENT = 10
LEAST_WORDS = 20
SEED = 2024

#: Words of lower-cased text: digits, letters and everything beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SEPARATOR = b"\n"
WORDS_AT_ONCE = 1 << 18


def hashed_runs(texts: list[bytes], longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The features of a batch of texts, some at a time: the words in each run,
    the position of its text in the batch and its CRC-32."""
    joined = SEPARATOR.join(texts).lower()
    offsets = np.cumsum([len(t) + len(SEPARATOR) for t in texts])
    found, words, starts = WORD.finditer(joined), [], []
    while more := list(islice(found, WORDS_AT_ONCE)):
        held = len(words)
        words += [m[0] for m in more]
        text = np.searchsorted(offsets, np.array(starts + [m.start() for m in more]), side="right")
        starts += [m.start() for m in more]
        hashes = [0] * len(words)
        for size in range(1, longest + 1):
            if size > 1:
                hashes = [zlib.crc32(b" ", h) for h in hashes[: len(words) - size + 1]]
            hashes = list(map(zlib.crc32, words[size - 1 :], hashes))
            # Runs that end among the words held from before are done already.
            first = max(0, held - size + 1)
            inside = text[first : len(hashes)] == text[first + size - 1 :]
            yield size, text[first : len(hashes)][inside], np.array(hashes[first:], np.int64)[inside]
        kept = max(0, len(words) - longest + 1)
        words, starts = words[kept:], starts[kept:]


def bucket_counts(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``text``s fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, hashes in hashed_runs(batch.column("text").to_pylist(), longest):
                counts += np.bincount(hashes % buckets, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    rows = in_small_batches(texts).select(utf8("text").alias("text")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to
    that in the corpus, both smoothed by one."""
    buckets = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + buckets) / ((corpus + 1.0) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def importance_weights(documents: DataFrame, target: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (thousandths,
    rounded down) of every document.

    Both tables need a ``text``.  Null and empty texts have no features and weight 0.
    """
    gains = bucket_gains(bucket_counts(documents, longest, buckets), bucket_counts(target, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, total = np.zeros((3, len(batch)), np.int64)
            for size, text, hashes in hashed_runs(batch.column("text").to_pylist(), longest):
                n = np.bincount(text, minlength=len(batch))
                n_features += n
                n_words += n if size == 1 else 0
                total += np.bincount(text, gains[hashes % buckets], len(batch)).astype(np.int64)
            columns = [n_words, n_features, total // np.maximum(n_features, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"])

    rows = in_small_batches(documents).select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    return rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def draw(weights: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Adds ``score`` and ``rank`` to weighted documents.

    Of the documents with ``least_words`` or more, ``percent`` in a hundred
    (rounded down) are drawn and ranked from 1; ``rank`` is null for the rest.  Ties
    go to the smaller ``doc_id``, one without id last; repeated rows are
    documents of their own.  The noise depends on ``seed`` and ``doc_id`` only, so
    a rerun draws the same.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    rows = stored(weights.withColumn("score", F.col("weight") + noise).withColumn("open", F.col("n_words") >= least_words), "resampling")
    # Scores are whole thousandths of logarithms of 64-bit counts: whatever the
    # number of documents, there are fewer than 150,000 different ones.
    scores = rows.where("open").groupBy("score").agg(F.count("*").alias("n"))
    higher = F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1))
    places = scores.select("score", F.lit(True).alias("open"), F.coalesce(higher, F.lit(0)).alias("higher"))
    drawn = rows.where("open").count() * percent // 100
    among = F.row_number().over(Window.partitionBy("score", "open").orderBy(F.asc_nulls_last("doc_id")))
    ranked = rows.join(F.broadcast(places), ["score", "open"], "left").withColumn("place", F.col("higher") + among)
    return ranked.select(*weights.columns, "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def resample_towards_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents so that their words resemble the
    benchmark's."""
    weights = importance_weights(read_documents(spark, data_dir), read_dataset(spark, data_dir, "benchmark"))
    return draw(weights).select("doc_id", "n_features", "weight", "score", "rank")
