import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from hitlog.llm import resampling
from hitlog.llm.resampling import draw, hashed_runs, importance_weights, resample_towards_benchmark


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def features(text, longest=1):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
    runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) for r in runs]


def by_hand(documents, target, longest=1, buckets=10_000):
    """Every column by the definition, one document at a time."""
    found = [(i, *features(t, longest)) for i, t in documents]
    s = Counter(h % buckets for _, _, hashes in found for h in hashes)
    t = Counter(h % buckets for text in target for h in features(text, longest)[1])
    total, aim = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total + buckets) / ((s[b] + 1) * (aim + buckets))))
    rows = {}
    for i, n_words, hashes in found:
        weight = sum(gain(h % buckets) for h in hashes) // len(hashes) if hashes else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [n_words, len(hashes), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i in rows if rows[i][0] >= 20), key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(able[: len(able) * 10 // 100], 1):
        rows[i][4] = rank
    return rows


def some_text(rng, words):
    return rng.choice(" .\n").join(rng.choice(["Alpha", "beta", "Gämma", "x1", "ÉTÉ", "漢字", "it's"]) + str(rng.randrange(9)) for _ in range(words))


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_and_draw_match_the_definition(documents, monkeypatch, longest):
    monkeypatch.setattr(resampling, "WORDS_AT_ONCE", 7)
    rng = random.Random(4)
    rows = [(i, some_text(rng, rng.randrange(60))) for i in range(150)] + [(900, None), (901, ""), (902, "-"), (903, "w " * 30_000)]
    target = [(1, some_text(rng, 80)), (2, None), (3, "beta1 beta1")]
    got = draw(importance_weights(documents(rows), documents(target), longest)).collect()
    want = by_hand(rows, [t for _, t in target], longest)
    assert {r.doc_id: [r.n_words, r.n_features, r.weight, r.score, r.rank] for r in got} == want
    assert sum(r.rank is not None for r in got) > 5


def test_runs_never_cross_texts():
    texts = [b"a b", b"", b"c", b"d e f"]
    found = [(size, int(t), int(h)) for size, text, hashes in hashed_runs(texts, 2) for t, h in zip(text, hashes)]
    assert sorted(h for size, t, h in found if size == 2) == sorted(map(zlib.crc32, (b"a b", b"d e", b"e f")))


def test_odd_and_no_rows(documents, odd_rows):
    got = draw(importance_weights(documents(odd_rows), documents([])), percent=100, least_words=0).collect()
    assert len(got) == len(odd_rows) and sorted(r.rank for r in got) == list(range(1, len(got) + 1))
    assert draw(importance_weights(documents([]), documents(odd_rows))).collect() == []


def test_report_over_the_tables(spark, small_dir):
    read = lambda name: spark.read.parquet(f"{small_dir}/{name}.parquet").collect()
    want = by_hand([(r.doc_id, r.text) for r in read("documents")], [r.text for r in read("benchmark")])
    got = resample_towards_benchmark(spark, small_dir).collect()
    assert {r.doc_id: list(r)[1:] for r in got} == {i: row[1:] for i, row in want.items()}
