import datetime as dt

from pyspark.sql import functions as F

from hitlog.operators.clean import SILVER_FIELDS, clean_requests
from hitlog.plans.changes import silver_changes
from hitlog.sources.tables import COLLECTOR_RECORDS, read_dataset


def test_changes_lead_from_one_moment_to_the_next(spark, small_dir):
    records = read_dataset(spark, small_dir, COLLECTOR_RECORDS).cache()
    landings = sorted(r[0] for r in records.select(F.unix_micros("landed_at")).distinct().collect())
    moments = [landings[0] - 1, landings[len(landings) // 3], landings[2 * len(landings) // 3], landings[-1]]
    stamp = lambda micros: F.timestamp_micros(F.lit(micros))
    silver = {}
    for since, until in zip(moments, moments[1:]):
        for r in silver_changes(records, stamp(since), stamp(until)).collect():
            key = r.client_ip, r.timestamp
            assert (key in silver) == (r.change != "insert")
            row = tuple(r[c] for c in SILVER_FIELDS)
            if r.change == "delete":
                del silver[key]
            else:
                assert silver.get(key) != row
                silver[key] = row
        counting = records.where(F.col("landed_at") <= stamp(until)).groupBy("delivery_id", "position").agg(F.max_by(F.struct("*"), "landed_at").alias("r"))
        want = clean_requests(counting.select("r.*")).collect()
        assert sorted(silver.values(), key=repr) == sorted(map(tuple, want), key=repr)
    assert silver_changes(records, stamp(moments[1]), stamp(moments[1])).count() == 0
    assert silver_changes(records.limit(0), F.lit(dt.datetime(2026, 5, 1)), F.lit(dt.datetime(2026, 5, 2))).count() == 0
    records.unpersist()
