import numpy as np

from hitlog.llm.neighbours import search_neighbours

SCHEMA = "vec_id long, embedding array<float>, leaf int, score int"


def brute_force(rows, asked, k=10):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], np.float32).astype(float)
    found = {}
    for i in np.flatnonzero([asked(i) for i in ids]):
        d = np.sqrt(((vectors - vectors[i]) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((ids, d)) if j != i][:k]
        found[int(ids[i])] = [(int(ids[j]), d[j]) for j in order]
    return found


def test_recall_scores_and_ties(spark):
    random = np.random.default_rng(7)
    centres = random.normal(size=(40, 16))
    vectors = (centres[random.integers(40, size=4000)] + 0.3 * random.normal(size=(4000, 16))).tolist()
    # A third of all rows are copies of one vector.
    vectors[::3] = [vectors[0]] * len(vectors[::3])
    rows = list(enumerate(vectors))
    odd = [(9000, None), (9100, []), (9200, [0.0] * 16), (9300, [float("nan")] * 16), (9400, [None] * 16), (9500, [float("inf")] * 16), (9600, [1.0])]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows + odd], SCHEMA)
    got = {}
    for r in search_neighbours(table, "vec_id % 100 = 0", sample_size=2000).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(got[r.query_id])
    want = brute_force(rows, lambda i: i % 100 == 0)
    assert got.keys() == want.keys() and all(len(v) == 10 for v in got.values())
    hits = sum(len(set(dict(got[q])) & set(dict(want[q]))) for q in want)
    assert hits / (10 * len(want)) >= 0.9
    exact = {(q, i): s for q in want for i, s in want[q]}
    assert all(s == exact.get((q, i), s) for q in got for i, s in got[q])
    assert got[0] == want[0]  # copies tie; the smallest ids win


def test_few_or_no_rows(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0], 1, 2), (1, [1.0, 3.0], 1, 2)], SCHEMA)
    assert [tuple(r) for r in search_neighbours(few, "vec_id = 0").collect()] == [(0, 1, 1, 1.0)]
    assert search_neighbours(few.limit(0), "vec_id = 0").collect() == []
    assert search_neighbours(few.limit(1), "vec_id = 0").collect() == []
