import numpy as np

from hitlog.llm.quality import N_STATISTICS, fit_on_labels, fit_quality, quality_score, text_statistics


def prose(i):
    return f"The {i} old bridges cross the river near town number {i * 7}. People walk there, mostly on Sundays, and watch boats number {i}."


def junk(i):
    return f"BUY NOW!! $$$ {i} $$$ " * (3 + i % 5)


def test_held_out_accuracy(spark, documents, odd_rows):
    # Made-up prose and advertisements stand for good and bad documents.
    rows = [(i, prose(i) if i % 3 else junk(i)) for i in range(10, 310)]
    docs = documents(rows + odd_rows)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i, _ in rows] + [(None, 1), (1, None), (999_999, 0)], "doc_id long, quality int")
    model = fit_on_labels(docs, labels)
    got = docs.select("doc_id", quality_score(model, "text").alias("score")).collect()
    assert len(got) == len(rows) + len(odd_rows) and all(0 <= r.score <= 1 for r in got)
    right = [(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in got if (r.doc_id or 0) >= 10]
    assert np.mean(right) > 0.97


def test_score_is_the_gaussian_posterior(spark):
    random = np.random.default_rng(0)
    x = random.normal(size=(400, N_STATISTICS)) * np.arange(1, N_STATISTICS + 1)
    y = (x[:, 0] > 0).astype(int)
    model = fit_quality(spark.createDataFrame([(row.tolist(), int(k)) for row, k in zip(x, y)], "x array<double>, y int"))
    logs = []
    for mean, factor, k in zip(model.means, model.factors, (0, 1)):
        assert np.allclose(mean, x[y == k].mean(axis=0))
        covariance = np.linalg.inv(factor.T @ factor)
        d = x - mean
        logs.append(np.log((y == k).mean()) - 0.5 * np.linalg.slogdet(covariance)[1] - 0.5 * np.einsum("ni,ij,nj->n", d, np.linalg.inv(covariance), d))
    assert np.allclose(model.score(x), 1 / (1 + np.exp(logs[0] - logs[1])))


def test_missing_classes(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = documents([(i, prose(i)) for i in range(9)])
    assert {r[0] for r in docs.select(quality_score(fit_on_labels(docs, none), "text")).collect()} == {0.5}
    good = spark.createDataFrame([(i, 1) for i in range(9)], "doc_id long, quality int")
    assert {r[0] for r in docs.select(quality_score(fit_on_labels(docs, good), "text")).collect()} == {1.0}
    assert docs.limit(0).select(quality_score(fit_on_labels(docs.limit(0), none), "text")).collect() == []


def test_statistics_of_any_text_are_finite():
    assert all(np.isfinite(text_statistics(t)).all() for t in (b"", b" ", b"a", b"\xff" * 9, b"\n" * 9))
