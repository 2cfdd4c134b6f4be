"""The reports over a data folder, column by column, against plain Python."""

import hashlib
import re
import zlib

import pytest
import xxhash

from hitlog.llm.contamination import report_contamination
from hitlog.llm.credentials import scan_secrets
from hitlog.llm.licences import scan_licences
from hitlog.llm.lm import score_language_model
from hitlog.llm.mixing import mix_corpus
from hitlog.llm.neighbours import nearest_embeddings
from hitlog.llm.pii import scan_personal_data
from hitlog.llm.quality import score_quality
from hitlog.llm.simhash import group_near_duplicates
from hitlog.llm.token_counts import count_tokens
from tests.llm.test_contamination import words
from tests.llm.test_pii import plain


@pytest.fixture(scope="module")
def read(spark, small_dir):
    found = {}
    return lambda name: found.get(name) or found.setdefault(name, spark.read.parquet(f"{small_dir}/{name}.parquet").collect())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def held_out(doc_id, of, remainder):
    return zlib.crc32(str(doc_id).encode()) % of == remainder


@pytest.mark.parametrize("report, names, find", [
    (scan_personal_data, ("email", "ip", "card", "phone"), plain),
])
def test_spans(spark, small_dir, read, report, names, find):
    got = {r.doc_id: r for r in report(spark, small_dir).collect()}
    assert len(got) == len(read("documents"))
    for row in read("documents"):
        found = find(row.text or "")
        places = [f"{names[kind]}:{start}:{end}" for start, kind, end in found]
        have = got[row.doc_id]
        assert [have[f"n_{name}"] for name in names] == [sum(kind == i for _, kind, _ in found) for i in range(len(names))]
        assert have.base_sha256 == sha256(",".join(places))
        assert [p for p in have.spans.split(",") if p.split(":")[0] in names] == places


def test_contamination(spark, small_dir, read):
    windows = {}
    for item in read("benchmark"):
        own = words(item.text)
        for i in range(max(1, len(own) - 9)) if own else ():
            windows.setdefault(tuple(own[i : i + 10]), set()).add(str(item.item_id))
    got = {r.doc_id: tuple(r)[1:] for r in report_contamination(spark, small_dir).collect()}
    want = {}
    for row in read("documents"):
        own, hit, found = words(row.text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if items := windows.get(tuple(own[at : at + size])):
                    hit |= set(range(at, at + size))
                    found |= items
        want[row.doc_id] = (len(own), len(hit), len(found), sha256(",".join(sorted(found))), bool(hit))
    assert {i: row[:5] for i, row in got.items()} == want and any(row[4] for row in want.values())


def test_near_duplicates(spark, small_dir, read):
    prints = {}
    for row in read("documents"):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[row.doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[a] < group[b] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[b], changed = group[a], True
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in group_near_duplicates(spark, small_dir).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}


def test_scores(spark, small_dir, read):
    quality = {r.doc_id: r for r in score_quality(spark, small_dir).collect()}
    model = {r.doc_id: r for r in score_language_model(spark, small_dir).collect()}
    ids = {r.doc_id for r in read("documents")}
    assert set(quality) == set(model) == ids
    for i in ids:
        assert quality[i].held_out == held_out(i, 3, 1) and quality[i].predicted == (quality[i].score >= 0.5) and 0 <= quality[i].score <= 1
        assert model[i].held_out == held_out(i, 7, 2) and model[i].n_known <= model[i].n_tokens and model[i].score < 0


def test_mix(spark, small_dir, read):
    size = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in read("documents")}
    source = {r.doc_id: r.source for r in read("documents")}
    got = {r.doc_id: r for r in mix_corpus(spark, small_dir).collect()}
    assert {i: r["size"] for i, r in got.items()} == size and all(r.taken <= 2 * size[i] for i, r in got.items())
    for name in set(source.values()):
        own = [got[i] for i in got if source[i] == name]
        assert {r.source_size for r in own} == {sum(r["size"] for r in own)}
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)


def test_nearest_and_totals_and_licences(spark, small_dir, read):
    vectors = {r.vec_id: r for r in read("embeddings")}
    got = nearest_embeddings(spark, small_dir).collect()
    column = next(c for c in read("embeddings")[0].asDict() if c != "vec_id" and isinstance(read("embeddings")[0][c], list))
    for r in got:
        a, b = vectors[r.query_id][column], vectors[r.vec_id][column]
        assert r.query_id % 100 == 0 and abs(r.score - sum((x - y) ** 2 for x, y in zip(a, b)) ** 0.5) < 1e-9
    words = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in read("documents"))
    totals = [r for r in count_tokens(spark, small_dir).collect() if r.tokenizer == "words-1"]
    assert (sum(r.tokens for r in totals), sum(r.documents for r in totals)) == (words, len(read("documents")))
    assert scan_licences(spark, small_dir).count() == len(read("documents"))
