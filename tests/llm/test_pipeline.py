import random

import corpus_pipeline


def test_each_stage_keeps_its_promise(spark, documents, odd_rows, scratch):
    # Made-up documents: prose, advertisements, copies, a benchmark passage, a password.
    def prose(seed):
        rng = random.Random(seed)
        word = lambda: "".join(rng.choice("aeioumnrstlk") for _ in range(rng.randrange(2, 9)))
        return " ".join(f"The {word()} {word()}s of {word()} {word()}, and {word()} {word()} there." for _ in range(9))

    passage = "one small step leads over the garden wall into the wide open field"
    rows = [(i, prose(i)) for i in range(100, 160)] + [(i, "BUY NOW!! $$$ " * (5 + i % 7)) for i in range(200, 240)]
    rows += [(300, prose(100)), (301, prose(999) + " " + passage), (302, prose(888) + " password: hunter22"), *odd_rows]
    spark.createDataFrame([(i, int(i < 160)) for i, _ in rows[:100]], "doc_id long, quality int").write.parquet(scratch + "/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    docs = documents(rows)
    columns, kept = docs.columns, {}
    for n, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{n}")
        docs = spark.read.parquet(f"{scratch}/{n}")
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
        if n < 4:
            assert docs.columns == columns
    good = set(range(100, 160)) | {300, 301, 302}
    first, second, third, fourth, _ = kept.values()
    assert good <= set(first) and not set(first) & set(range(200, 240))
    assert len({100, 300} & set(second)) == 1 and good - {100, 300} <= set(second)
    assert set(second) - set(third) == {301}
    assert fourth[302].endswith(" [secret]") and set(fourth) == set(third)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(rows).limit(0), scratch).collect() == []
