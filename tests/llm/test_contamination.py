import random
import re

import pyarrow.parquet as pq
import pytest

from hitlog.llm import contamination
from hitlog.llm.contamination import build_index, find_contamination, search_phrases

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    result = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            for i in range(max(1, len(v) - 9)) if v else ():
                window = v[i : i + 10]
                for at in range(len(w) - len(window) + 1):
                    if w[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item_id))
        result.append((doc_id, len(w), len(hit), sorted(found)))
    return sorted(result, key=str)


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_matches_brute_force(spark, documents, odd_rows, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BENCHMARK_BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(contamination, "SEGMENT_WORDS", 200)
    monkeypatch.setattr(contamination, "CANDIDATES_AT_ONCE", 50)
    rng = random.Random(2)
    items = [(i, " ".join(rng.choice("ab") for _ in range(rng.randrange(1, 16)))) for i in range(20)]
    items += [(30, "Word, word! WORD word word word word word word word word"), (31, ""), (32, None), (33, "漢字"), (3, "absent words only")]
    docs = [(i, " ".join(rng.choice("ab,") for _ in range(rng.randrange(60)))) for i in range(100, 150)]
    docs += [(200, f"before {items[0][1].upper()}... after"), *odd_rows]
    got = find_contamination(documents(docs), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=str) == brute_force(docs, items)


def test_proximity(spark, documents):
    item = "one two three four five six seven eight nine ten"
    docs = documents([(1, "x " + item), (2, item.replace("five", "five and")), (3, item.replace("five", "")), (4, " ".join(reversed(item.split())))])
    items = spark.createDataFrame([("p", item)], "item_id string, text string")
    got = {r.doc_id: (r["items"], r.near_items) for r in search_phrases(build_index(docs), items, tolerance=2).collect()}
    assert got == {1: (["p"], []), 2: ([], ["p"]), 3: ([], []), 4: ([], [])}


def test_near_match_at_the_start_counts_for_its_own_document(spark, documents):
    item = "one two three four five six seven eight nine ten"
    # All words but "two" are frequent, so the match is proposed from there.
    docs = documents([(1, item.replace("two ", "") * 3), (2, item.replace("one two", "two one"))])
    items = spark.createDataFrame([("p", item)], "item_id string, text string")
    got = {r.doc_id: r.near_items for r in search_phrases(build_index(docs), items, tolerance=2).collect()}
    assert got == {1: [], 2: ["p"]}


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in find_contamination(documents([(1, "a b")]), items).collect()] == [0]
    assert find_contamination(documents([(1, "a")]).limit(0), items).collect() == []


def test_few_segments_are_read_at_once(documents, monkeypatch):
    """Spark reads a row group of the index into memory as a whole."""
    monkeypatch.setattr(contamination, "SEGMENT_WORDS", 1)
    index = contamination.build_index(documents([(i, "some words") for i in range(400)]).coalesce(1))
    groups = [pq.ParquetFile(f.removeprefix("file:")).metadata for f in index.inputFiles()]
    assert index.count() == 400 and max(m.row_group(i).num_rows for m in groups for i in range(m.num_row_groups)) <= 32
