import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hitlog.llm import lm
from hitlog.llm.lm import BEFORE, ORDER, count_corpus, fit_grams, gram_chances, score_texts

TRAIN = ["the cat sat on the mat", "The cat ate", "", None, "a a a b é", "dog\tdog\ndog"]
TEST = ["the cat sat", "unseen wörds", "", None, "a b", "The dog dog"]


def naive_ppm(train):
    """Chances of the next byte by following the escapes one at a time."""
    counts = defaultdict(Counter)
    for text in train:
        data = BEFORE + (text or "").encode() + b"\xff"
        for i in range(ORDER, len(data)):
            for k in range(ORDER + 1):
                counts[data[i - k : i]][data[i]] += 1

    def chance(context, symbol):
        excluded, p = set(), 1.0
        for k in range(ORDER, -1, -1):
            seen = counts.get(context[ORDER - k :])
            left = {s: n for s, n in (seen or {}).items() if s not in excluded}
            if left:
                total = sum(left.values()) + len(left)
                if symbol in left:
                    return p * left[symbol] / total
                p *= len(left) / total
            excluded |= set(seen or ())
        return p / (255 - len(excluded))

    return chance


@pytest.mark.parametrize("max_grams", [1 << 20, 20, 1])
def test_scores_match_step_by_step_prediction(spark, documents, monkeypatch, max_grams):
    monkeypatch.setattr(lm, "MAX_GRAMS", max_grams)
    monkeypatch.setattr(lm, "MAX_FREQUENT", 12)
    counts = count_corpus(documents(list(enumerate(TRAIN))))
    got = {r.doc_id: r for r in score_texts(documents(list(enumerate(TEST))), counts).collect()}
    chance = naive_ppm(TRAIN)
    tokens = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [" "]
    words = Counter(w for t in TRAIN for w in tokens(t))
    total, distinct = sum(words.values()), len(words)
    for i, text in enumerate(TEST):
        data = BEFORE + (text or "").encode() + b"\xff"
        assert got[i].score == pytest.approx(sum(math.log10(chance(data[k - ORDER : k], data[k])) for k in range(ORDER, len(data))), rel=1e-5)
        own = tokens(text)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(w in words for w in own), total)
        assert got[i].base_score == pytest.approx(sum(math.log10((words[w] + 1) / (total + distinct + 1)) for w in own))


def test_grams_that_share_a_slot_keep_their_chances(monkeypatch):
    monkeypatch.setattr(lm, "SLOT_BITS", 3)
    grams, n = lm.grams_of([b"the cat sat on the mat"])
    known = np.argsort(n)[3:]
    table = lm.GramTable(grams[known], -np.arange(1.0, len(known) + 1))
    score, left, times = table.look_up(b"the cat sat on the mat")
    assert score == -float(np.arange(1, len(known) + 1) @ n[known])
    assert left.tolist() == sorted(set(grams.tolist()) - set(grams[known].tolist())) and times.sum() == n.sum() - n[known].sum()


def test_chances_add_up_in_every_context(spark, documents):
    grams = fit_grams(count_corpus(documents(list(enumerate(TRAIN)))))
    contexts = {r[0] for r in grams.selectExpr("shiftright(gram, 8)").collect()}
    contexts |= {int.from_bytes(c) for c in (b"x cat", b"zzzzz", b"zz at", b"zzzz ")}
    asked = spark.createDataFrame([(c << 8 | s,) for c in contexts for s in range(256) if s != 0xFE], "gram long")
    sums = defaultdict(float)
    for gram, chance in gram_chances(asked, grams).collect():
        sums[gram >> 8] += 10**chance
    assert set(sums) == contexts and list(sums.values()) == pytest.approx([1] * len(sums))


def test_rare_contexts_keep_their_own_predictions(spark, documents):
    common, rare = "the cat sat on the mat " * 5000, "qu'elle était quelquefois"
    counts = count_corpus(documents([(1, common), (2, rare)]))
    got = {r.doc_id: r.score for r in score_texts(documents([(2, rare)]), counts).collect()}
    chance, data = naive_ppm([common, rare]), BEFORE + rare.encode() + b"\xff"
    assert got[2] == pytest.approx(sum(math.log10(chance(data[k - ORDER : k], data[k])) for k in range(ORDER, len(data))))


def test_nothing_to_learn_from(spark, documents, odd_rows):
    docs = documents(odd_rows)
    got = score_texts(docs, count_corpus(docs.limit(0))).collect()
    assert len(got) == len(odd_rows) and {(r.n_known, r.train_tokens) for r in got} == {(0, 0)}
    assert score_texts(docs.limit(0), count_corpus(docs)).collect() == []
    by_id = {r.doc_id: r for r in got}
    assert by_id[2].score == by_id[1].score == pytest.approx(-math.log10(255), rel=1e-5)
