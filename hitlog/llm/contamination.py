"""Benchmark decontamination with a distributed positional inverted index.

The index is a stored table of segments.  A segment covers a few thousand to
a few ten thousand words of consecutive documents and keeps, per term, the
sorted positions at which it occurs.  To find a phrase, the posting list of its
rarest term in the segment proposes starting positions, and the lists of the
other terms, shifted by their offsets in the phrase, are intersected with them
from rare to frequent.  With a tolerance the same intersection finds proximity
matches.

No term ever becomes a shuffle key, so frequent words are no burden to one
task, and the benchmark is searched in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.llm.tables import in_small_batches, read_documents, stored, utf8
from hitlog.sources.tables import read_dataset

WINDOW_WORDS = 10
SEGMENT_WORDS = 1 << 15
BENCHMARK_BLOCK_BYTES = 8 << 20
#: A segment takes some hundred kB; a task holds so many of them when it reads the index.
SEGMENTS_AT_ONCE = 32
CANDIDATES_AT_ONCE = 1 << 22
#: Free positions between documents; phrases and tolerances never bridge them.
GAP = 64

# Lower-cases A-Z and turns every other ASCII byte but digits and letters into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or b >= 97 and not 123 <= b <= 127 else 32 for b in range(256))

INDEX_SCHEMA = "segment long, doc_ids array<long>, doc_starts array<int>, doc_words array<int>, terms binary, counts binary, positions binary"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def split_texts(texts: list[bytes]) -> tuple[np.ndarray, pa.Array]:
    """Number of words of each text, and the words of all."""
    split = pc.ascii_split_whitespace(pa.array([t.translate(WORD_BYTES).strip() for t in texts], pa.string()))
    sizes, words = pc.list_value_length(split).to_numpy(), split.flatten()
    filled = pc.binary_length(words).to_numpy() > 0  # the empty text is split into one empty word
    return np.where(filled[np.minimum(np.cumsum(sizes) - 1, len(words) - 1)], sizes, 0), words.filter(pa.array(filled))


def index_segment(doc_ids: list[int | None], sizes: np.ndarray, words: pa.Array) -> dict:
    """The positional index of some documents, given by their numbers of words
    and all these words."""
    starts = GAP + np.cumsum(sizes + GAP) - (sizes + GAP)
    coded = words.dictionary_encode()
    terms = coded.indices.to_numpy()
    if len(coded.dictionary) <= 1 << 16:
        terms = terms.astype(np.uint16)  # sorts faster
    positions = np.arange(len(terms)) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
    return {
        "doc_ids": doc_ids,
        "doc_starts": starts.tolist(),
        "doc_words": sizes.tolist(),
        "terms": " ".join(coded.dictionary.to_pylist()).encode(),
        "counts": np.bincount(terms, minlength=len(coded.dictionary)).astype(np.int32).tobytes(),
        "positions": positions[np.argsort(terms, kind="stable")].astype(np.int32).tobytes(),
    }


def build_index(documents: DataFrame) -> DataFrame:
    """The stored positional index of ``doc_id`` and ``text``."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            sizes, words = split_texts(batch.column("text").to_pylist())
            before = np.cumsum(sizes) - sizes
            cuts = [*np.unique(before // SEGMENT_WORDS, return_index=True)[1].tolist(), len(ids)]
            for a, b in zip(cuts, cuts[1:]):
                part = index_segment(ids[a:b], sizes[a:b], words.slice(before[a], sizes[a:b].sum()))
                yield pa.RecordBatch.from_pylist([{"segment": number, **part}], schema=arrow_schema)
                number += 1

    arrow_schema = pa.schema([
        ("segment", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int32())),
        ("doc_words", pa.list_(pa.int32())), ("terms", pa.binary()), ("counts", pa.binary()), ("positions", pa.binary()),
    ])
    rows = in_small_batches(documents).select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    return stored(rows.mapInArrow(segments, INDEX_SCHEMA), "positional-index", SEGMENTS_AT_ONCE)


class PhraseBlock:
    """Some benchmark items as windows of term numbers.

    A window is any run of ``window_words`` consecutive words of an item; an
    item with fewer words, but not none, is one window, padded with -1.
    """

    def __init__(self, items: list[tuple[str | None, bytes]], window_words: int):
        self.names = [name for name, _ in items]
        self.terms: dict[bytes, int] = {}
        windows, owners = [np.empty((0, window_words), np.int32)], []
        for item, (_, text) in enumerate(items):
            ids = np.array([self.terms.setdefault(w, len(self.terms)) for w in words_of(text)], np.int32)
            if 0 < len(ids) < window_words:
                ids = np.pad(ids, (0, window_words - len(ids)), constant_values=-1)
            if len(ids):
                windows.append(np.lib.stride_tricks.sliding_window_view(ids, window_words))
                owners += [item] * len(windows[-1])
        self.windows, self.owners = np.concatenate(windows), np.array(owners, np.int32)

    def find(self, segment: dict, tolerance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Window, starting position, exactness and position of the rarest term
        of every match.  In a match each term lies within ``tolerance`` words of its place."""
        counts, positions = np.frombuffer(segment["counts"], np.int32), np.frombuffer(segment["positions"], np.int32)
        none = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool), np.empty(0, np.int64)
        if not len(positions) or not len(self.windows):
            return none
        # Number of each benchmark term in this segment: -1 if absent, -2 for padding.
        local = np.full(len(self.terms) + 1, -1)
        local[-1] = -2
        for i, term in enumerate(segment["terms"].split(b" ")):
            if (known := self.terms.get(term)) is not None:
                local[known] = i
        windows = local[self.windows]
        present = np.flatnonzero((windows != -1).all(axis=1))
        if not len(present):
            return none
        windows = windows[present]
        lengths = np.where(windows >= 0, counts[windows], np.iinfo(np.int32).max)
        rarest_first = np.argsort(lengths, axis=1, kind="stable")
        proposals = np.take_along_axis(lengths, rarest_first[:, :1], axis=1)[:, 0].astype(np.int64)
        first_posting = np.cumsum(counts) - counts
        span = int(positions.max()) + 2 * GAP
        postings = np.repeat(np.arange(len(counts)), counts) * span + positions
        found = []
        cuts = np.searchsorted(np.cumsum(proposals), np.arange(CANDIDATES_AT_ONCE, proposals.sum(), CANDIDATES_AT_ONCE))
        for part in np.split(np.arange(len(present)), np.unique(cuts)):
            if not len(part):
                continue
            n = proposals[part]
            window = np.repeat(part, n)
            nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            offset = rarest_first[window, 0]
            rarest = positions[first_posting[windows[window, offset]] + nth]
            start = rarest - offset
            exact = np.ones(len(start), bool)
            for k in range(1, windows.shape[1]):
                offset = rarest_first[window, k]
                term = windows[window, offset]
                target = term * span + start + offset
                at = np.minimum(np.searchsorted(postings, target - tolerance), len(postings) - 1)
                near = (np.abs(postings[at] - target) <= tolerance) | (term < 0)
                window, start, exact, rarest, target, at, term = (x[near] for x in (window, start, exact, rarest, target, at, term))
                if tolerance:
                    at = np.minimum(np.searchsorted(postings, target), len(postings) - 1)
                exact &= (postings[at] == target) | (term < 0)
            found.append((present[window], start, exact, rarest))
        return tuple(np.concatenate(x) for x in zip(*found))

    def matches(self, segment: dict, tolerance: int) -> list[dict]:
        """One row per document of the segment: covered word ranges, items
        that occur, and items that occur at least nearly."""
        window, start, exact, rarest = self.find(segment, tolerance)
        first = np.array(segment["doc_starts"])
        rows = [
            {"segment": segment["segment"], "nth": i, "doc_id": d, "n_words": n, "starts": [], "ends": [], "items": [], "near": []}
            for i, (d, n) in enumerate(zip(segment["doc_ids"], segment["doc_words"]))
        ]
        # A near match may seem to start before the document it lies in.
        document = np.searchsorted(first, rarest, side="right") - 1
        for names, of in (("items", exact), ("near", ~exact)):
            for i, item in np.unique(np.stack([document[of], self.owners[window[of]]]), axis=1).T.tolist():
                rows[i][names].append(self.names[item])
        start, window, document = start[exact], window[exact], document[exact]
        length = (self.windows[window] >= 0).sum(axis=1)
        if len(start):
            edge = np.zeros(int((start + length).max()) + 2, np.int64)
            np.add.at(edge, start, 1)
            np.add.at(edge, start + length, -1)
            turns = np.flatnonzero(np.diff(np.cumsum(edge) > 0, prepend=False))
            for a, b in turns.reshape(-1, 2).tolist():
                i = int(np.searchsorted(first, a, side="right")) - 1
                rows[i]["starts"].append(a - int(first[i]))
                rows[i]["ends"].append(b - int(first[i]))
        return rows


def search_phrases(index: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, tolerance: int = 2) -> DataFrame:
    """Search the texts of ``items`` (``item_id``, ``text``) in an index.

    Returns one row per indexed document: ``doc_id``, ``n_words``, ``spans``
    (array of word ranges ``start``, ``end`` that exact matches cover; they may
    overlap), ``items`` and ``near_items`` (distinct ids, as text, of items with
    exact matches and of those with proximity matches).  Texts without words
    match nothing; items without an id count as one without a name.
    """
    if not 0 <= tolerance < GAP // 2 or window_words >= GAP // 2:
        raise ValueError(f"tolerance and window_words must be less than {GAP // 2}")
    items = items.select(F.col("item_id").cast("string").alias("item_id"), utf8("text").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, math.ceil(size / BENCHMARK_BLOCK_BYTES))
    arrow_schema = pa.schema([
        ("segment", pa.int64()), ("nth", pa.int32()), ("doc_id", pa.int64()), ("n_words", pa.int64()),
        ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("items", pa.list_(pa.string())), ("near", pa.list_(pa.string())),
    ])

    def search(block_of_items: list[tuple[str | None, bytes]]) -> DataFrame:
        block = PhraseBlock(block_of_items, window_words)

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(batch.num_rows):
                    rows = block.matches(batch.slice(i, 1).to_pylist()[0], tolerance)
                    yield pa.RecordBatch.from_pylist(rows, schema=arrow_schema)

        schema = "segment long, nth int, doc_id long, n_words long, starts array<int>, ends array<int>, items array<string>, near array<string>"
        return in_small_batches(index).mapInArrow(find, schema)

    found = None
    for n in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == n).collect()
        part = search([(r.item_id, bytes(r.text)) for r in rows])
        found = part if found is None else found.union(part)
    return (
        found.withColumn("spans", F.expr("arrays_zip(starts, ends)"))
        .groupBy("segment", "nth", "doc_id", "n_words")
        .agg(*(F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items", "near")))
        .select(
            "doc_id",
            "n_words",
            F.expr("transform(spans, s -> named_struct('start', s.starts, 'end', s.ends))").alias("spans"),
            F.array_sort(F.array_distinct("items")).alias("items"),
            F.array_sort(F.array_distinct("near")).alias("near_items"),
        )
    )


# Words covered by at least one range.
COVERED_WORDS = """aggregate(array_sort(spans), named_struct('upto', 0, 'n', 0L),
    (a, s) -> named_struct('upto', greatest(a.upto, s.end), 'n', a.n + greatest(0, s.end - greatest(a.upto, s.start))), a -> a.n)"""


def find_contamination(documents: DataFrame, items: DataFrame) -> DataFrame:
    """``search_phrases`` with its spans counted: ``n_hit`` words of a document
    lie in a copied window."""
    return search_phrases(build_index(documents), items).withColumn("n_hit", F.expr(COVERED_WORDS))


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat benchmark passages, how many of their words, and
    a digest of the item ids."""
    return find_contamination(read_documents(spark, data_dir), read_dataset(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
