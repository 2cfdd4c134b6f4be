from hitlog.llm.tables import SPLITS_KEY, numbered


def test_numbers_do_not_depend_on_the_cores_at_hand(spark, scratch):
    spark.range(0, 400_000, 1, 3).selectExpr("id", "uuid() AS filler").write.parquet(scratch + "/rows")
    rows = spark.read.parquet(scratch + "/rows")
    before = numbered(rows).select("row_id", "row.id").collect()
    # Other settings for leaf nodes are what another number of cores amounts to.
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    try:
        assert spark.conf.get(SPLITS_KEY)
        assert sorted(numbered(rows).select("row_id", "row.id").collect()) == sorted(before)
        splits = spark.conf.get(SPLITS_KEY)
        spark.conf.unset(SPLITS_KEY)
        # Without the setting they would change.
        assert sorted(rows.selectExpr("monotonically_increasing_id()", "id").collect()) != sorted(before)
        spark.conf.set(SPLITS_KEY, splits)
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
