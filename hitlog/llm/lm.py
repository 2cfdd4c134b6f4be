"""Language-model scores by prediction by partial matching (PPM).

The model holds every byte context up to five bytes long, counted over all
training documents.  A byte is predicted from the longest known context; if it
was never seen there, an escape (method C: as likely as the context has different
successors) leads to the next shorter context, where symbols of the longer one
are excluded.  The counts stay in stored tables, however large.  Frequent grams (a
context with its next byte) are scored from a small table, the rest of each
text's grams by joins.

Beside it stands a word-unigram score with add-one smoothing.  Frequent words
are scored from a small dictionary; the rest is joined with the word counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hitlog.llm.tables import crc_remainder, in_small_batches, read_documents, stored, utf8

#: Longest context in bytes; a context and its next byte must fit 56 bits.
ORDER = 5
#: About so many of the most frequent grams are scored without a join.
MAX_GRAMS = 1 << 20
#: A word is frequent if it makes up this share of all: at most so many are.
MAX_FREQUENT = 1 << 19
# Bytes that no UTF-8 text holds mark what stands before a text and its end.
BEFORE, END = b"\xfe" * ORDER, b"\xff"
#: Symbols that can follow a context: all bytes but the mark before a text.
SYMBOLS = 255
#: The end of a text among the word counts; no word holds a space.
END_TOKEN = b" "
BYTES_AT_ONCE = 1 << 21
GRAMS_AT_ONCE = 1 << 20
#: Slots for frequent grams, and an odd number that spreads grams over them.
SLOT_BITS = 21
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def add_up(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted table of grams and counts from several."""
    if len(parts) == 1:
        return parts[0]
    grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)


def each_gram(texts: list[bytes]) -> Iterator[np.ndarray]:
    """The longest context of each byte with the byte itself as one number, in
    parts of bounded size."""
    data = np.frombuffer(b"".join(BEFORE + t + END for t in texts), np.uint8)
    for at in range(0, len(data) - ORDER, BYTES_AT_ONCE):
        part = data[at : at + BYTES_AT_ONCE + ORDER]
        size = len(part) - ORDER
        grams = part[:size].astype(np.int64)
        for i in range(1, ORDER + 1):
            grams <<= 8
            grams |= part[i : i + size]
        yield grams[part[ORDER:] != BEFORE[0]] if len(texts) > 1 else grams


def grams_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of some texts, and how often each occurs."""
    return add_up([np.unique(grams, return_counts=True) for grams in each_gram(texts)])


def count_corpus(documents: DataFrame) -> DataFrame:
    """``n`` of each ``word`` and of each ``gram`` (the other is null) over all
    ``text``s."""

    def rows(words: list[bytes], grams: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        columns = [
            pa.array(words + [None] * len(grams), pa.binary()),
            pa.concat_arrays([pa.nulls(len(words), pa.int64()), pa.array(grams, pa.int64())]),
            pa.array(n, pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["word", "gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none, parts = np.empty(0, np.int64), []
        for batch in batches:
            texts = batch.column("text").to_pylist()
            if not texts:
                continue
            words = Counter({END_TOKEN: len(texts)})
            for text in texts:
                words.update(text.lower().split())
            yield rows(list(words), none, np.fromiter(words.values(), np.int64, len(words)))
            parts.append(grams_of(texts))
            if sum(len(g) for g, _ in parts) > GRAMS_AT_ONCE:
                parts = [add_up(parts)]
                if len(parts[0][0]) > GRAMS_AT_ONCE // 2:
                    yield rows([], *parts.pop())
        if parts:
            yield rows([], *add_up(parts))

    counted = in_small_batches(documents).select(utf8("text").alias("text")).mapInArrow(count, "word binary, gram long, n long")
    return stored(counted.groupBy("word", "gram").agg(F.sum("n").alias("n")), "language-model")


def ending(gram: str, size: str) -> str:
    """SQL for the last ``size`` bytes of a gram, below a bit that tells strings
    of different length apart."""
    return f"(({gram}) & (shiftleft(1L, 8 * ({size})) - 1) | shiftleft(1L, 8 * ({size})))"


def fit_grams(counts: DataFrame) -> DataFrame:
    """``gram``, ``n`` and ``chance`` (log10) of every gram seen in training."""
    same_context = Window.partitionBy(F.shiftright("gram", 8))
    total = F.sum("n").over(same_context) + F.count("*").over(same_context)
    grams = counts.where("gram IS NOT NULL").select("gram", "n", F.log10(F.col("n") / total).alias("chance"))
    return stored(grams, "language-model-grams")


def escape_chances(asked: DataFrame, grams: DataFrame) -> DataFrame:
    """``gram`` and ``chance`` of grams that were never seen in training, by way
    of the shorter contexts."""
    # Every string of up to ORDER + 1 bytes, as a symbol after its context.
    sizes = f"sequence(1, {ORDER + 1})"
    nodes = grams.selectExpr(f"inline(transform({sizes}, k -> named_struct('size', k, 'node', {ending('gram', 'k')})))", "n")
    nodes = stored(nodes.groupBy("size", "node").agg(F.sum("n").alias("n")), "language-model-nodes")
    # What a symbol counts in the next shorter context is the sum over all that can stand before it.
    shorter = Window.partitionBy("size", F.expr(ending("node", "size - 1")))
    contexts = nodes.withColumn("covered", F.sum("n").over(shorter)).groupBy(
        (F.col("size") - 1).alias("size"), F.shiftright("node", 8).alias("context")
    )
    contexts = contexts.agg(F.sum("n").alias("total"), F.count("*").alias("different"), F.sum("covered").alias("covered"))
    contexts = stored(contexts, "language-model-contexts")
    # Left in the next shorter context once the symbols of this one are excluded.
    outer = contexts.selectExpr("context AS outer_context", "total AS outer_total", "different AS outer_different")
    contexts = contexts.join(outer, F.expr(f"size > 0 AND outer_context = {ending('context', 'size - 1')}"), "left").selectExpr(
        "context", "total + different AS whole", "different",
        "outer_different - different AS left_different", "outer_total - covered + outer_different - different AS left_whole",
    )
    steps = asked.selectExpr(
        "gram",
        f"""inline(transform(sequence(0, {ORDER}), k -> named_struct('size', k,
              'context', {ending('shiftright(gram, 8)', 'k')}, 'node', {ending('gram', 'k')})))""",
    )
    steps = steps.join(contexts, "context", "left").join(nodes.where(F.col("size") <= ORDER).select("node", "n"), "node", "left")
    known, seen = F.col("whole").isNotNull(), F.col("n").isNotNull()
    steps = steps.groupBy("gram").agg(
        F.max(F.when(known, F.struct("size", "whole", "different"))).alias("longest"),
        F.max(F.when(seen, F.struct("size", "n", "left_whole"))).alias("found"),
        F.sum(F.when(~seen & (F.col("left_different") > 0), F.log10(F.col("left_different") / F.col("left_whole")))).alias("escapes"),
        F.max(F.when(F.col("size") == 0, F.col("different"))).alias("symbols"),
    )
    return steps.selectExpr(
        "gram",
        f"""CASE WHEN found.size > longest.size THEN log10(found.n / longest.whole)
            ELSE coalesce(log10(longest.different / longest.whole), 0) + coalesce(escapes, 0)
                 + coalesce(log10(found.n / found.left_whole), -log10(greatest(1, {SYMBOLS} - coalesce(symbols, 0)))) END AS chance""",
    )


def gram_chances(asked: DataFrame, grams: DataFrame) -> DataFrame:
    """``gram`` and ``chance`` of all ``asked`` grams, seen in training or not."""
    asked = asked.select("gram").distinct()
    seen = grams.select("gram", "chance")
    return seen.join(asked, "gram", "left_semi").union(escape_chances(asked.join(seen, "gram", "left_anti"), grams))


def frequent_grams(grams: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent grams, from rare to frequent, and their chances."""
    distinct = grams.count()
    least = 0
    if distinct > MAX_GRAMS:
        least = grams.agg(F.percentile_approx("n", 1 - MAX_GRAMS / distinct, 100_000)).first()[0]
    table = grams.where(F.col("n") > least).select("gram", "chance", "n").toArrow()
    keys, chances, n = (table.column(c).to_numpy() for c in ("gram", "chance", "n"))
    order = np.argsort(n)
    return keys[order], chances[order]


class GramTable:
    """Chances of frequent grams.

    Each gram has a slot, which the most frequent one among those that share it
    takes.  Nearly all bytes of a text are scored from the slots, without sorting;
    the other grams are looked up in the sorted table of all.
    """

    def __init__(self, keys: np.ndarray, chances: np.ndarray):
        self.slot_keys, self.slot_chances = np.full(1 << SLOT_BITS, -1), np.zeros(1 << SLOT_BITS)
        slots = self._slots(keys)
        # The last one stays, and ``keys`` go from rare to frequent.
        self.slot_keys[slots], self.slot_chances[slots] = keys, chances
        order = np.argsort(keys)
        self.keys, self.chances = keys[order], chances[order]

    def _slots(self, grams: np.ndarray) -> np.ndarray:
        return (grams.view(np.uint64) * SPREAD >> np.uint64(64 - SLOT_BITS)).view(np.int64)

    def look_up(self, text: bytes) -> tuple[float, np.ndarray, np.ndarray]:
        """log10 of the probability of a text's frequent grams, the other grams
        and how often each of these occurs."""
        score, parts = 0.0, []
        for grams in each_gram([text]):
            slots = self._slots(grams)
            hit = self.slot_keys.take(slots, mode="clip") == grams
            score += float(self.slot_chances.take(slots, mode="clip") @ hit)
            parts.append(np.unique(grams[~hit], return_counts=True))
        grams, n = add_up(parts)
        if not len(self.keys):
            return score, grams, n
        at = np.minimum(np.searchsorted(self.keys, grams), len(self.keys) - 1)
        hit = self.keys[at] == grams
        return score + float(self.chances[at[hit]] @ n[hit]), grams[~hit], n[~hit]


def score_texts(documents: DataFrame, counts: DataFrame) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``
    and ``score`` for every text, under a model of ``counts``.

    Tokens are the lower-cased (A-Z) words and one end; a null text is empty
    and has just the end.  Without training documents, the score is that of
    bytes drawn at random.
    """
    words = counts.where("word IS NOT NULL").select("word", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    is_frequent = F.col("n") * MAX_FREQUENT >= total
    frequent = {bytes(word): float(np.log10(n + 1)) for word, n in words.where(is_frequent).collect()}
    grams = fit_grams(counts)
    keys, chances = frequent_grams(grams)
    model = documents.sparkSession.sparkContext.broadcast((keys, chances, frequent))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, chances, frequent = model.value
        table = GramTable(keys, chances)
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                tokens = [*text.lower().split(), END_TOKEN]
                known, rare = list(map(frequent.get, tokens)), []
                if None in known:
                    rare = [t for t, log in zip(tokens, known) if log is None]
                    known = [log for log in known if log is not None]
                rows.append((number, len(tokens), len(known), sum(known), rare, *table.look_up(text)))
                number += 1
            columns = zip(*rows) if rows else [[]] * 8
            types = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.binary()), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            names = ["doc_id", "row", "n_tokens", "known", "logs", "rare", "score", "grams", "times"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names)

    schema = "doc_id long, row long, n_tokens long, known long, logs double, rare array<binary>, score double, grams array<long>, times array<long>"
    rows = in_small_batches(documents).select(F.col("doc_id").cast("long").alias("doc_id"), utf8("text").alias("text"))
    rows = stored(rows.mapInArrow(score, schema), "language-model-scores")
    # No word or gram left is frequent, so none weighs on one task.
    rare = rows.select("row", F.explode("rare").alias("word")).join(words.where(~is_frequent), "word")
    rare = rare.select("row", F.lit(1).alias("more"), F.log10(F.col("n") + 1).alias("more_logs"), F.lit(0.0).alias("more_score"))
    left = rows.select("row", F.explode(F.arrays_zip("grams", "times")).alias("left")).select("row", "left.times", F.col("left.grams").alias("gram"))
    left = left.join(gram_chances(left, grams), "gram")
    left = left.select("row", F.lit(0), F.lit(0.0), F.col("times") * F.col("chance"))
    more = rare.union(left).groupBy("row").agg(*(F.sum(c).alias(c) for c in ("more", "more_logs", "more_score")))
    logs = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    return rows.drop("rare", "grams", "times").join(more, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents under a model of six sevenths of them;
    ``held_out`` marks the others."""
    documents = read_documents(spark, data_dir)
    held_out = crc_remainder("doc_id", 7) == 2
    scores = score_texts(documents, count_corpus(documents.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
