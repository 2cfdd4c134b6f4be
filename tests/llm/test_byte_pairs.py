import hashlib
import os
import random

import pytest
import tiktoken

from hitlog.llm.byte_pairs import RANKS_FILE, SPLIT, Stitcher, decode_tokens, encode_and_decode, encode_texts, first_character, read_ranks, split_lengths


@pytest.fixture(scope="module")
def tokens():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


@pytest.fixture(scope="module")
def library(tokens):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})


def some_text(rng, size):
    parts = ["'", "'ll", "'s", "'re", "l", "é", "漢字", "🙂", " ", "  ", "\n", "\t ", " ", "12", "٣", "!?", "word", "A", "\x1c", "<|endoftext|>", "x" * 40, "'" * 30, " " * 30]
    return "".join(rng.choice(parts) for _ in range(size))


def test_chunks_of_any_size_stitch_to_the_whole_split():
    rng = random.Random(6)
    for _ in range(1500):
        text = some_text(rng, rng.randrange(1, 60)).encode()
        chunk, overlap = rng.randrange(1, 60), rng.randrange(1, 40)
        stitcher, pieces = Stitcher(), []
        for start in range(0, len(text), chunk):
            part, last = text[start : start + chunk + overlap], start + chunk >= len(text)
            pieces += stitcher.pieces(start, part, split_lengths(part[first_character(part) :], last), last)
        whole = split_lengths(text, True).tolist()
        assert b"".join(pieces) == text and [len(p) for p in pieces] == whole


def test_ids_equal_the_library_and_decode_to_the_text(documents, odd_rows, tokens, library):
    rng = random.Random(7)
    rows = odd_rows + [(100 + i, some_text(rng, rng.randrange(400))) for i in range(60)]
    for sizes in ({}, {"chunk_bytes": 300, "overlap_bytes": 20}):
        got = encode_texts(documents(rows), tokens, **sizes).select("doc_id", "ids", decode_tokens("ids", tokens).alias("text")).collect()
        want = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows]
        assert sorted(((r.doc_id, r.ids, bytes(r.text)) for r in got), key=repr) == sorted(want, key=repr)
    assert encode_texts(documents([]), tokens).collect() == []


def test_report_over_the_tables(spark, small_dir, library):
    want = {}
    for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect():
        ids = library.encode_ordinary(row.text or "")
        want[row.doc_id] = (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((row.text or "").encode()).hexdigest())
    assert {r.doc_id: tuple(r)[1:] for r in encode_and_decode(spark, small_dir).collect()} == want
