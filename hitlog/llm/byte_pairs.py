"""Byte-level BPE: texts to token ids and back.

A text is first split into pre-tokens, each of which is merged into tokens on its own.
Long texts are cut into overlapping chunks that are split side by side.  A chunk may
begin inside a pre-token; as a split only depends on what follows, two chunks agree
from their first common boundary on, and there they are stitched.  Where one
pre-token outlasts the overlap, the text after it is split again until
the boundaries meet.  The pieces are then encoded; decoding joins the tokens' bytes.
"""

from __future__ import annotations

import base64
import codecs
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.llm.tables import in_small_batches, numbered, read_documents, utf8

#: How a text is split before merging, as published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_BYTES = 1 << 16
OVERLAP_BYTES = 1 << 10
#: A pre-token's end can depend on the two characters behind it.
LOOKAHEAD_BYTES = 8
CACHED_PIECES = 1 << 17
CACHED_BYTES = 64

TOKENIZER_DIR = "TOKENIZER_DIR"
RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a tiktoken file in the order of their ids."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def piece_encoder(tokens: list[bytes]) -> Callable[[bytes], list[int]]:
    """Merges one pre-token; frequent ones are remembered."""
    ranks = {token: i for i, token in enumerate(tokens)}
    # A split pattern that takes all leaves just the merging.
    merging = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    merge = lambda piece: merging.encode_ordinary(piece.decode())
    remembered = lru_cache(CACHED_PIECES)(merge)
    return lambda piece: (remembered if len(piece) <= CACHED_BYTES else merge)(piece)


def split_lengths(text: bytes, last: bool) -> np.ndarray:
    """Bytes of each pre-token from the start of ``text``.  Unless this is the
    ``last`` of a text, pre-tokens that more text could change are left out."""
    decoded = codecs.getincrementaldecoder("utf-8")().decode(text, last)
    lengths = np.fromiter(map(len, map(str.encode, regex.findall(SPLIT, decoded))), np.int32)
    return lengths if last else lengths[np.cumsum(lengths) <= len(text) - LOOKAHEAD_BYTES]


def first_character(text: bytes) -> int:
    """Where the first whole character begins, after a cut at any byte."""
    return next((i for i, byte in enumerate(text[:4]) if byte & 0xC0 != 0x80), len(text))


class Stitcher:
    """Puts the chunks of one text together, in their order."""

    def __init__(self) -> None:
        self.done = 0  # All up to this byte has been returned as pieces.
        self.rest = b""  # What the chunks so far hold beyond it.

    def pieces(self, start: int, text: bytes, lengths: np.ndarray, last: bool) -> list[bytes]:
        """The next pre-tokens, given a chunk, its first byte's position in the
        whole text and its own split."""
        ends = start + first_character(text) + np.append(0, np.cumsum(lengths, dtype=np.int64))
        rest, found = self.rest + text[self.done + len(self.rest) - start :], []
        at = np.searchsorted(ends, self.done)
        if at == len(ends) or ends[at] != self.done:
            taken = 0
            for length in split_lengths(rest, last).tolist():
                found.append(rest[taken : taken + length])
                taken += length
                at = np.searchsorted(ends, self.done + taken)
                if at < len(ends) and ends[at] == self.done + taken:
                    break
            else:
                at = len(ends)
            self.done += taken
        cuts = (ends[at:] - start).tolist()
        found += [text[a:b] for a, b in zip(cuts, cuts[1:])]
        self.done = max(self.done, int(ends[-1])) if cuts else self.done
        self.rest = text[self.done - start :] if self.done >= start else rest[len(rest) - (start + len(text) - self.done) :]
        return found


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, lasts = batch.column("text").to_pylist(), batch.column("last").to_pylist()
        lengths = [split_lengths(text[first_character(text) :], last) for text, last in zip(texts, lasts)]
        yield batch.append_column("lengths", pa.array(lengths, pa.list_(pa.int32())))


def _encoded(batches: Iterator[pa.RecordBatch], encode: Callable[[bytes], list[int]]) -> Iterator[pa.RecordBatch]:
    ids, stitcher = [], Stitcher()
    for batch in batches:
        done = []
        columns = [batch.column(c) for c in ("doc_id", "start", "text", "lengths", "last")]
        for doc_id, start, text, lengths, last in zip(*(c if c.type == pa.list_(pa.int32()) else c.to_pylist() for c in columns)):
            pieces = stitcher.pieces(start, text, lengths.values.to_numpy(), last)
            ids.append(np.fromiter(chain.from_iterable(map(encode, pieces)), np.int32))
            if last:
                done.append((doc_id, np.concatenate(ids)))
                ids, stitcher = [], Stitcher()
        yield pa.RecordBatch.from_arrays(
            [pa.array([i for i, _ in done], pa.int64()), pa.array([i for _, i in done], pa.list_(pa.int32()))], ["doc_id", "ids"]
        )


def encode_texts(documents: DataFrame, tokens: list[bytes], chunk_bytes: int = CHUNK_BYTES, overlap_bytes: int = OVERLAP_BYTES) -> DataFrame:
    """``doc_id`` and ``ids`` (the token ids) of every text.

    ``documents`` must be a scan of stored files or local rows.  Null and empty
    texts have no ids; bytes that are not UTF-8 count as U+FFFD; repeated rows are
    encoded each.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(tokens)
    encode = lambda batches: _encoded(batches, piece_encoder(vocabulary.value))
    rows = numbered(in_small_batches(documents)).select(
        "row_id", F.col("row.doc_id").cast("long").alias("doc_id"), utf8(F.make_valid_utf8("row.text")).alias("text")
    )
    size = F.octet_length("text")
    short = rows.where(size <= chunk_bytes).select("doc_id", F.lit(0).cast("long").alias("start"), "text", F.lit(True).alias("last"))
    short = short.mapInArrow(lambda batches: encode(_split(batches)), "doc_id long, ids array<int>")
    starts = F.explode(F.sequence(F.lit(0).cast("long"), size - 1, F.lit(chunk_bytes).cast("long")))
    chunks = rows.where(size > chunk_bytes).select("row_id", "doc_id", "text", starts.alias("start")).select(
        "row_id",
        "doc_id",
        "start",
        F.substring("text", F.col("start").cast("int") + 1, F.lit(chunk_bytes + overlap_bytes)).alias("text"),
        (F.col("start") + chunk_bytes >= size).alias("last"),
    )
    schema = "row_id long, doc_id long, start long, text binary, last boolean, lengths array<int>"
    chunks = chunks.repartition("row_id", "start").mapInArrow(_split, schema)
    long = chunks.repartition("row_id").sortWithinPartitions("row_id", "start").mapInArrow(encode, "doc_id long, ids array<int>")
    return short.union(long)


def decode_tokens(ids: str | Column, tokens: list[bytes]) -> Column:
    """The bytes that an array of token ids stands for."""
    vocabulary = SparkSession.active().sparkContext.broadcast(tokens)

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        token = vocabulary.value.__getitem__
        return ids.map(lambda text: b"".join(map(token, text.tolist())))

    return decode(ids)


def encode_and_decode(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of what they decode to.  The
    vocabulary lies in the folder that TOKENIZER_DIR names, unless a path is given."""
    tokens = read_ranks(ranks_path or os.path.join(os.environ[TOKENIZER_DIR], RANKS_FILE))
    return encode_texts(read_documents(spark, data_dir), tokens).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode_tokens("ids", tokens), 256).alias("decoded_sha256"),
    )
