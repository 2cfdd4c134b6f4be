"""Derived tables against rows worked out by hand.  All log lines, users and
records here are made up for the tests."""

import datetime as dt
import os

import pytest

from hitlog.functions.pseudonyms import pseudonym
from hitlog.jobs import derived
from hitlog.plans.recovery import recover_requests
from hitlog.streaming.ingest import RECORD_SCHEMA, RecordMerge

TIME = "04/May/2026:10:00:00 +0000"


def at(minute, second=0):
    return dt.datetime(2026, 5, 4, 10, minute, second, tzinfo=dt.timezone.utc)


def test_recovered_fields(spark):
    cases = {
        f'10.0.0.1 - ann [{TIME}] "GET /a b  c HTTP/1.1" 200 17 "-" "x"': ("10.0.0.1", "ann", TIME, "GET", "/a b  c", "HTTP/1.1", "200", "17"),
        f' 10.0.0.1 - - [{TIME}] "GET /a" 404 "-"': ("10.0.0.1", None, TIME, "GET", "/a", None, "404", None),
        f'h i j [] "-" 400': ("h", "j", "", None, None, None, "400", None),
        f'h - - [{TIME}] "HTTP/1.1" 400\t5': ("h", None, TIME, "HTTP/1.1", None, None, "400", None),
        f'h - - [{TIME}] "GET HTTP/1.1" 400 -\r': ("h", None, TIME, "GET", None, "HTTP/1.1", "400", "-"),
        f'h - - [{TIME}] "GET /" 4000 1': None,
        "junk": None,
        None: None,
    }
    rows = [(1, n, line, at(0)) for n, line in enumerate(cases)]
    # A position that also has a line within the grammar needs no recovery.
    rows += [(2, 1, f'h - u [{TIME}] "GET /" 200 1', at(0)), (2, 1, f'h - - [{TIME}] "GET / HTTP/1.0" 200 1', at(1))]
    lines = spark.createDataFrame(rows, "file_id long, line_no long, value string, landed_at timestamp")
    got = {r.line_no: tuple(r)[2:] for r in recover_requests(lines).collect()}
    assert got == {n: want for n, want in enumerate(cases.values()) if want}


def test_pseudonyms_follow_the_key(spark, small_dir):
    clients = spark.createDataFrame([("a",), ("A",), (None,), ("a",)], "c string")
    first, second = ([r[0] for r in clients.select(pseudonym(clients.c, key)).collect()] for key in ("one", "two"))
    assert first[0] == first[3] != first[1] and first[2] is None
    assert not set(first) & set(second) - {None}
    assert "one" not in clients.select(pseudonym(clients.c, "one"))._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        pseudonym(clients.c, "")
    shared = derived.pseudonymize_silver(spark, small_dir)
    assert shared.count() == derived.silver_of(spark, small_dir).count() == shared.select("client_token", "timestamp").distinct().count()
    assert shared.where("request_url LIKE '%?%'").isEmpty()


def test_corrections_take_back_what_they_correct(spark, scratch):
    record = lambda delivery, landed, client, url: (delivery, 1, at(landed), client, TIME, "GET", url, "HTTP/1.1", "200", "1")
    merge = RecordMerge(spark, scratch)
    run = lambda *rows: sorted((r.client_ip, r.request_url) for r in merge.run_once(spark.createDataFrame(rows, RECORD_SCHEMA)).collect())
    first = [record(1, 5, "a", "/1"), record(2, 5, "a", "/2"), record(1, 5, "a", "/1")]
    assert run() == []
    assert run(*first) == [("a", "/1")]
    # The correction moves the record to no client, and the one that lost to it is back.
    assert run(*first, record(1, 6, None, "/1")) == [("a", "/2")]
    before = sorted(os.listdir(scratch + "/silver/parts"))
    # An earlier delivery that turns up late changes nothing, and neither does a rerun.
    assert run(*first, record(1, 6, None, "/1")) == [("a", "/2")]
    assert sorted(os.listdir(scratch + "/silver/parts")) == before
    assert run(record(1, 4, "b", "/0")) == [("a", "/2")]


def test_a_correction_rewrites_only_the_dates_it_touches(spark, scratch):
    # Made-up records on three days; one moves from the first to the second.
    record = lambda delivery, landed, day: (delivery, 1, at(landed), "a", f"0{day}/May/2026:10:00:00 +0000", "GET", "/", "HTTP/1.1", "200", "1")
    merge = RecordMerge(spark, scratch)
    merge.run_once(spark.createDataFrame([record(n, 5, n) for n in (1, 2, 3)], RECORD_SCHEMA))
    before = merge.table.parts()
    rows = merge.run_once(spark.createDataFrame([record(1, 6, 2)], RECORD_SCHEMA)).collect()
    after = merge.table.parts()
    assert sorted(r.timestamp[:2] for r in rows) == ["02", "03"]
    assert set(before) - set(after) == {"2026-05-01"} and after["2026-05-03"] == before["2026-05-03"] and after["2026-05-02"] != before["2026-05-02"]
