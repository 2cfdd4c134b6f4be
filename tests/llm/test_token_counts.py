import base64

import pyspark.sql.functions as F
import pytest

from hitlog.llm import token_counts
from hitlog.llm.token_counts import BUILT_IN, TokenTotals, count_tokens, vocabulary_tokens


def read(totals):
    return {(r.source, r.lang, r.tokenizer): (r.documents, r.tokens) for r in totals.read().collect()}


def test_signed_batches_and_repeated_commits(spark, documents, scratch, odd_rows):
    totals = TokenTotals(spark, scratch + "/totals", {"words-1": BUILT_IN["words-1"]})
    assert read(totals) == {}
    first = documents([(1, "a b c", "x"), (2, "d", "x"), (3, None, None)])
    assert totals.commit(1, first.withColumn("sign", F.lit(1)))
    assert not totals.commit(1, first.withColumn("sign", F.lit(1)))
    assert read(totals) == {("x", "en", "words-1"): (2, 4), (None, "en", "words-1"): (1, 0)}
    # Document 1 is revised, 3 deleted.
    old, new = documents([(1, "a b c", "x"), (3, None, None)]), documents([(1, "a b c d e", "y")])
    assert totals.commit(2, old.withColumn("sign", F.lit(-1)).union(new.withColumn("sign", F.lit(1))))
    assert read(totals) == {("x", "en", "words-1"): (1, 1), ("y", "en", "words-1"): (1, 5)}
    assert totals.commit(3, first.limit(0).withColumn("sign", F.lit(1)))
    assert totals.commit(4, documents(odd_rows).withColumn("sign", F.lit(None).cast("int")))
    assert read(totals) == {("x", "en", "words-1"): (1, 1), ("y", "en", "words-1"): (1, 5)}


def test_a_stopped_commit_is_done_again(spark, documents, scratch):
    totals = TokenTotals(spark, scratch + "/totals", {"words-1": BUILT_IN["words-1"]})
    rows = documents([(1, "a b c", "x")]).withColumn("sign", F.lit(1))
    # What a writer leaves that was stopped before it finished.
    rows.write.parquet(scratch + "/totals/batch=1/attempt=stopped/_temporary")
    assert read(totals) == {}
    assert totals.commit(1, rows) and read(totals) == {("x", "en", "words-1"): (1, 3)}


def test_updates_commit_differences(spark, documents, scratch, odd_rows, monkeypatch):
    monkeypatch.setattr(token_counts, "COMMITS_APART", 3)
    words = {"words-1": BUILT_IN["words-1"]}
    totals = TokenTotals(spark, scratch + "/totals", words)
    tables = [
        odd_rows,
        odd_rows[:-1],  # one deleted
        [*odd_rows[:-2], (6, "now three words")],  # one of two copies revised
        [*odd_rows, *odd_rows],
        [(1, "a b", "x"), (1, None, "x"), (1, "", "x"), (1, "a b", None)],
        [],
        [(1, "a b", "x")],
    ]
    for rows in tables:
        assert totals.update(documents(rows))
        assert not totals.update(documents(rows))
        want = {}
        for _, text, source in [(*row, "s")[:3] for row in rows]:
            n, tokens = want.get((source, "en", "words-1"), (0, 0))
            want[source, "en", "words-1"] = (n + 1, tokens + len((text or "").encode().split()))
        assert read(totals) == want
    assert totals._complete("upto") and len(totals._current()) <= 4
    assert not totals.commit(1, documents([(1, "a")]).withColumn("sign", F.lit(1)))
    with pytest.raises(ValueError):
        totals.commit(0, documents([(1, "a")]).withColumn("sign", F.lit(1)))
    # A new tokenizer counts all documents, one that is gone none.
    assert TokenTotals(spark, scratch + "/totals", {"pieces-1": BUILT_IN["pieces-1"]}).update(documents([(1, "a b", "x")]))
    assert read(totals) == {("x", "en", "pieces-1"): (1, 2)}


def test_calls_see_deleted_and_revised_documents(spark, documents, scratch):
    def words():
        return {r.source: (r.documents, r.tokens) for r in count_tokens(spark, scratch).collect() if r.tokenizer == "words-1"}

    path = scratch + "/documents.parquet"
    documents([(1, "a b c", "x"), (2, "d", "x"), (3, "e f", "y")]).write.parquet(path)
    assert words() == {"x": (2, 4), "y": (1, 2)}
    documents([(1, "a b c d", "x"), (2, "d", "x")]).write.mode("overwrite").parquet(path)
    assert words() == words() == {"x": (2, 5)}


def test_vocabulary_of_bytes(spark, documents):
    single = b"\n".join(base64.b64encode(bytes([b])) + b" %d" % b for b in range(256))
    got = documents([(1, "abc é"), (2, "")]).select("doc_id", vocabulary_tokens(single)("text").alias("n")).collect()
    assert {r.doc_id: r.n for r in got} == {1: 6, 2: 0}
