import math
import random

import pytest

from hitlog.llm.mixing import mix_documents, mix_sources
from hitlog.llm.tables import numbered


def targets_by_resharing(sizes, weights=(5, 2, 1), share=1.5, epochs=2):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, budget = {}, share * sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        level = (budget - sum(full.values())) / max(1, sum(weight[s] for s in free))
        over = [s for s in free if level * weight[s] > epochs * sizes[s]]
        if not over:
            return full | {s: level * weight[s] for s in free}
        full |= {s: epochs * sizes[s] for s in over}


def test_budgets_are_met_exactly(documents, odd_rows):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randrange(60), rng.choice(["a", "b", "Z", "é", None] + ["hot"] * 5)) for i in range(100, 700)]
    rows += [(900, None, "empty"), (901, "", "empty"), *odd_rows]
    docs = numbered(documents(rows)).select("row_id", "row.doc_id", "row.text", "row.source")
    got = [r for r in mix_sources(docs).join(docs.select("row_id", "source"), "row_id").collect()]
    assert len(got) == len(rows)
    sizes = {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    want = targets_by_resharing(sizes)
    for source in sizes:
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert own[0].target == pytest.approx(want[source])
        assert sum(r.taken for r in own) == math.floor(own[0].target)
        assert all(0 <= r.taken <= 2 * r.size for r in own)
        # At most one document is cut.
        assert sum(r.taken % r.size > 0 for r in own if r.size) <= 1
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted((r.doc_id or -1, r.size, r.taken) for r in again) == sorted((r.doc_id or -1, r.size, r.taken) for r in got)


def test_mixed_documents_repeat_by_epoch(documents):
    docs = documents([(1, "a b c", "x"), (2, "", "x"), (3, "d e f g h i", "y")])
    got = sorted((r.doc_id, r.epoch, r.epoch_words) for r in mix_documents(docs).collect())
    # 13.5 words: source x stops at 6, y takes the other 7.
    assert got == [(1, 1, 3), (1, 2, 3), (3, 1, 6), (3, 2, 1)]
    assert mix_documents(docs.limit(0)).collect() == []
    assert mix_documents(documents([(1, None), (2, "")])).collect() == []
