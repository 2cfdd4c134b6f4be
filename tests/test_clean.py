"""Silver cleaning: null keys, the survivor of each key, typed columns."""

import datetime as dt

from hitlog.operators.clean import clean_requests, dedupe_exact_requests, dedupe_requests, drop_null_keys
from hitlog.operators.clean import categorize_status, normalize_timestamp

# Records in these tests are made up for the test.
BRONZE = ("client_ip string, timestamp string, request_method string, request_url string, "
          "http_version string, response_code string, response_size string")


def test_typed_columns_of_integer_statuses(spark):
    rows = [("host-a", "01/Feb/2026:23:30:00 -0100", 301), ("host-b", "29/Feb/2026:00:00:00 +0000", 599), ("host-c", None, 404)]
    df = spark.createDataFrame(rows, "client_ip string, timestamp string, response_code bigint")
    assert drop_null_keys(df).count() == 2 and dedupe_requests(df.union(df)).count() == 3
    typed = {r["client_ip"]: r for r in categorize_status(normalize_timestamp(df)).collect()}
    assert typed["host-a"]["timestamp_normalized"] == dt.datetime(2026, 2, 2, 0, 30)
    assert typed["host-b"]["timestamp_normalized"] is None
    assert [typed[f"host-{c}"]["response_category"] for c in "abc"] == ["Other", "Server Error", "Client Error"]


def test_survivor_is_first_in_field_order(spark):
    rows = [("c", "t", "GET", "/b", "HTTP/1.1", "200", "1"),
            ("c", "t", "GET", "/a", "HTTP/1.1", "200", "1"),
            ("c", "t", "GET", None, "HTTP/1.1", "200", "1"),
            ("c", "t", "POST", None, None, None, None)]
    out = clean_requests(spark.createDataFrame(rows, BRONZE)).collect()
    assert len(out) == 1 and out[0]["request_url"] is None and out[0]["request_method"] == "GET"


def test_keys_compare_exact_text(spark):
    rows = [("c", "02/Mar/2024:23:30:00 -0700", "GET", "/a", "HTTP/1.1", "200", "1"),
            ("c", "03/Mar/2024:06:30:00 +0000", "GET", "/a", "HTTP/1.1", "200", "1"),
            ("C", "03/Mar/2024:06:30:00 +0000", "GET", "/a", "HTTP/1.1", "200", "1"),
            ("", "03/Mar/2024:06:30:00 +0000", "GET", "/a", "HTTP/1.1", "200", "1"),
            (None, "03/Mar/2024:06:30:00 +0000", "GET", "/a", "HTTP/1.1", "200", "1"),
            ("c", None, "GET", "/a", "HTTP/1.1", "200", "1")]
    out = clean_requests(spark.createDataFrame(rows, BRONZE))
    assert out.count() == 4
    assert out.select("timestamp_normalized").distinct().count() == 1


def test_dedupe_is_idempotent_and_partition_independent(spark, mid_dir):
    from hitlog.sources.tables import read_request_records

    records = read_request_records(spark, mid_dir)
    once = clean_requests(records)
    again = clean_requests(once.select(*records.columns))
    spread = clean_requests(records.repartition(7))
    a, b, c = (sorted(map(tuple, d.collect()), key=repr) for d in (once, again, spread))
    assert a == b == c


def test_exact_dedupe_keeps_same_second_requests(spark):
    rows = [("c", "t", "GET", "/a", "HTTP/1.1", "200", "1"),
            ("c", "t", "GET", "/b", "HTTP/1.1", "200", "1"),
            ("c", "t", "GET", "/b", "HTTP/1.1", "200", "1"),
            ("c", "t", "GET", "/c", "HTTP/1.1", "200", None)]
    out = dedupe_exact_requests(spark.createDataFrame(rows, BRONZE))
    assert sorted(r["request_url"] for r in out.collect()) == ["/a", "/b"]


def test_results_do_not_depend_on_ansi_mode(spark, small_dir):
    from hitlog.plans.gold import GOLD_REPORTS
    from hitlog.plans.layers import silver_from_lines
    from hitlog.sources.tables import read_dataset

    def run():
        silver = silver_from_lines(read_dataset(spark, small_dir, "access_lines"))
        out = {"silver": sorted(map(tuple, silver.collect()), key=repr)}
        for name, report in GOLD_REPORTS.items():
            out[name] = sorted(map(tuple, report(silver).collect()), key=repr)
        return out

    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = run()
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = run()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert strict == lenient
