"""Spelling variants: words that differ by one character, grouped under the
most frequent spelling.

Two words one edit apart share the first half or the rest of either of them.  So
each word is searched from both ends: one half must match exactly, and across the
other one error is allowed.  The vocabulary is indexed by suffix ranks (an FM-index
of all words with a delimiter between them), once as written and once backwards.  With one
error and two halves, no search turns round, so each needs just one of the two.

The index is cut into blocks of words that are neighbours in alphabetical order.
A search goes to the blocks where words begin with its exact half: mostly one.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.llm.tables import in_small_batches, stored, utf8

WORD = re.compile("[a-zÀ-ÿ]+")
LEAST_LETTERS = 5
LEAST_USES = 3
#: A form is used at least so many times as often as its variant.
FORM_RATIO = 2
BLOCK_WORDS = 1 << 15
COUNTED_AT_ONCE = 1 << 17
#: Marks what was written forwards and backwards; no word holds it.
FORWARDS, BACKWARDS = "\x01", "\x02"
HIGHEST = "Ā"


def count_words(documents: DataFrame, least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES) -> DataFrame:
    """``word`` and ``n`` of the frequent long words of all ``text``s.  Words are
    runs of Latin letters (up to U+00FF), with only A-Z lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(w for w in WORD.findall(text.lower().decode()) if len(w) >= least_letters)
            if len(counts) > COUNTED_AT_ONCE:
                yield rows()
                counts.clear()
        yield rows()

    texts = in_small_batches(documents).select(utf8(F.make_valid_utf8("text")).alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_uses)


class SuffixRanks:
    """FM-index of ``words`` (distinct, sorted by their reversed text), read so
    that a search goes from a word's first character to its last."""

    def __init__(self, words: list[bytes]):
        data = np.frombuffer(b"".join(w[::-1] + b"\0" for w in words), np.uint8).astype(np.int64)
        ends = np.flatnonzero(data == 0)
        # Ranks of suffixes by their first character, then by twice as many each time;
        # delimiters rank by position, so no comparison goes beyond one.
        rank, step = data + len(words), 1
        rank[ends] = np.arange(len(words))
        while True:
            later = np.minimum(np.arange(len(data)) + step, len(data) - 1)
            both = rank * (len(data) + len(words) + 256) + rank[later]
            order = np.argsort(both)
            rank[order] = np.cumsum(np.append(0, np.diff(both[order]) != 0))
            if rank[order[-1]] == len(data) - 1:
                break
            step *= 2
        before = data[order - 1]
        self.size, self.stride = len(words), len(data) + 1
        self.symbols = np.unique(data)[1:]
        self.places = np.sort(before * self.stride + np.arange(len(data)))

    def extend(self, low: np.ndarray, high: np.ndarray, symbol: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """The ranks of what ``low`` to ``high`` stand for with one more symbol."""
        return np.searchsorted(self.places, symbol * self.stride + low), np.searchsorted(self.places, symbol * self.stride + high)


def _distinct(*columns: np.ndarray) -> list[np.ndarray]:
    order = np.lexsort(columns)
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return [c[new] for c in columns]


def one_error(index: SuffixRanks, queries: list[bytes], exact: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and an indexed word (both by position) that are one edit
    apart, where the word begins with the first ``exact`` characters of the query."""
    data = np.frombuffer(b"".join(queries), np.uint8).astype(np.int64)
    size, exact = np.array([len(q) for q in queries]), np.array(exact)
    start = np.cumsum(size) - size
    # Both states: query and ranks of what matches its first ``at`` characters.
    right = [np.arange(len(queries)), np.zeros(len(queries), np.int64), np.full(len(queries), index.size)]
    wrong, found = [np.empty(0, np.int64)] * 3, []

    def follow(state: list[np.ndarray], at: int) -> list[np.ndarray]:
        query, low, high = (c[size[state[0]] > at] for c in state)
        low, high = index.extend(low, high, data[start[query] + at])
        return [c[low < high] for c in (query, low, high)]

    at = 0
    while len(right[0]) or len(wrong[0]):
        query, low, high = (c[exact[right[0]] <= at] for c in right)
        symbols = np.tile(index.symbols, len(query))
        more = [np.repeat(c, len(index.symbols)) for c in (query, low, high)]
        more[1:] = index.extend(more[1], more[2], symbols)
        there = more[1] < more[2]
        more, symbols = [c[there] for c in more], symbols[there]
        # One character more than the query has.
        wrong = _distinct(*(np.append(a, b) for a, b in zip(wrong, more)))
        ended = size[wrong[0]] == at
        first, behind = index.extend(wrong[1][ended], wrong[2][ended], 0)
        found.append((wrong[0][ended][first < behind], first[first < behind]))
        # Another character than the query's, or one less.
        left = size[more[0]] > at
        other = np.flatnonzero(left)[data[start[more[0][left]] + at] != symbols[left]]
        left = size[query] > at
        parts = zip(follow(wrong, at), (c[other] for c in more), (c[left] for c in (query, low, high)))
        wrong, right = [np.concatenate(p) for p in parts], follow(right, at)
        at += 1
    return tuple(_distinct(*map(np.concatenate, zip(*found)))) if found else (np.empty(0, np.int64),) * 2


def _searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search each block's words for its queries, which follow them."""
    block, entries, index = None, [], None
    for batch in batches:
        rows, results = batch.to_pylist(), []
        blocks = np.array([(r["block"], r["exact"] > 0) for r in rows]).reshape(-1, 2)
        cuts = np.flatnonzero(np.any(blocks[1:] != blocks[:-1], axis=1)) + 1
        for part in filter(len, (rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)]))):
            if part[0]["block"] != block:
                block, entries, index = part[0]["block"], [], None
            if part[0]["exact"] == 0:
                entries += [(r["path"].encode("latin-1"), r["n"]) for r in part]
                continue
            if not entries:
                continue
            if index is None:
                entries.sort(key=lambda e: e[0][::-1])
                index = SuffixRanks([path for path, _ in entries])
            paths = [r["path"].encode("latin-1") for r in part]
            near = {}
            for query, entry in zip(*(c.tolist() for c in one_error(index, paths, [r["exact"] for r in part]))):
                (path, n), asked = entries[entry], paths[query]
                # What also ends like the query's other half was found forwards.
                if path[:1] == BACKWARDS.encode() and path.endswith(asked[part[query]["exact"] :]):
                    continue
                near.setdefault(query, []).append((-n, _word(path.decode("latin-1"))))
            results += [(_word(part[q]["path"]), len(found), *min(found)) for q, found in near.items()]
        columns = zip(*results) if results else [[]] * 4
        types = (pa.string(), pa.int64(), pa.int64(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["word", "n_near", "minus_n", "near"])


def _word(path: str) -> str:
    return path[1:] if path[0] == FORWARDS else path[:0:-1]


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """For each ``word`` (distinct, with its ``n``) that has near words: ``n_near``,
    their number, and the most frequent one as ``near`` with ``near_n``.

    Near words differ by one inserted, deleted or replaced character.  Among equally
    frequent ones the first in code-point order counts.  Words need four or more characters.
    """
    paths = words.select(F.explode(F.array(F.concat(F.lit(FORWARDS), "word"), F.concat(F.lit(BACKWARDS), F.reverse("word")))).alias("path"), "n")
    blocks = max(1, -(-2 * words.count() // block_words))
    ranges = paths.select("path").repartitionByRange(blocks, "path").groupBy(F.spark_partition_id()).agg(F.min("path").alias("first"))
    bounds = sorted(row.first for row in ranges.select(F.substring("first", 1, 64).alias("first")).collect())[1:]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, n in zip(batch.column("path").to_pylist(), batch.column("n").to_pylist()):
                rows.append((bisect_right(bounds, path), path, n, 0))
                half = (len(path) - 1) // 2
                exact = 1 + (half if path[0] == FORWARDS else len(path) - 1 - half)
                begin = path[:exact]
                rows += [(b, path, n, exact) for b in range(bisect_right(bounds, begin), bisect_right(bounds, begin + HIGHEST) + 1)]
            columns = zip(*rows) if rows else [[]] * 4
            types = (pa.int64(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["block", "path", "n", "exact"])

    routed = paths.mapInArrow(route, "block long, path string, n long, exact long")
    # Words come before the queries of their block, so only they are held.
    routed = routed.repartition(len(bounds) + 1, "block").sortWithinPartitions("block", F.col("exact") > 0)
    found = routed.mapInArrow(_searched, "word string, n_near long, minus_n long, near string").groupBy("word")
    found = found.agg(F.sum("n_near").alias("n_near"), F.min(F.struct("minus_n", "near")).alias("best"))
    return found.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.minus_n")).alias("near_n"))


def group_variants(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every
    ``word`` with its ``n``.

    The form is the most frequent near word, if used at least twice as
    often; the root is the last of the word, its form, that one's form and so on.
    """
    words = stored(words, "spelling-words")
    near = stored(near_words(words, block_words).join(words, "word"), "spelling-near")
    forms = near.where(F.col("near_n") >= FORM_RATIO * F.col("n")).select("word", F.col("near").alias("form"), F.col("near_n").alias("form_n"))
    # Each round doubles the steps that a root is ahead.  Counts double with
    # every step, so a few rounds do.
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while not (ahead := roots.join(roots.toDF("root", "next"), "root")).isEmpty():
        moved = ahead.select("word", F.col("next").alias("root"))
        roots = stored(moved.union(roots.join(moved.select("word"), "word", "left_anti")), "spelling-roots")
    return words.join(near.select("word", "n_near"), "word", "left").join(forms, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Variants among the frequent long words of all documents."""
    return group_variants(count_words(documents))
