import pytest

from hitlog.plans import layers, releases

LINE = '10.0.0.{} - - [10/Oct/2024:13:55:36 +0000] "GET /a HTTP/1.1" {} 12'


def lines(spark, values):
    return spark.createDataFrame([("f", n, v) for n, v in enumerate(values)], "file_id string, line_no long, value string")


def clients(store):
    return {r.client_ip for r in store.read(layers.SILVER_TABLE).collect()}


def test_only_builds_that_pass_are_published_and_readers_keep_theirs(spark, monkeypatch):
    name = "checked"
    good = lines(spark, [LINE.format(n, 200) for n in range(3)])
    checks = {r.check_name: r for r in releases.publish_checked(spark, good, name).collect()}
    assert {(c, r.checked, r.failed, r.published) for c, r in checks.items()} == {
        ("rejected_lines", 3, 0, True), ("unparsed_times", 3, 0, True), ("unknown_status", 3, 0, True)
    }
    reader = releases.published_tables(spark, name)
    assert clients(reader) == {"10.0.0.0", "10.0.0.1", "10.0.0.2"}

    # A made-up broken load: half of its lines are cut short.
    broken = lines(spark, [LINE.format(7, 200), LINE.format(8, 200)[:20]])
    checks = {r.check_name: r for r in releases.publish_checked(spark, broken, name).collect()}
    assert (checks["rejected_lines"].share, checks["rejected_lines"].passed, checks["unparsed_times"].passed) == (0.5, False, True)
    assert not any(r.published for r in checks.values())
    assert clients(releases.published_tables(spark, name)) == clients(reader)

    with monkeypatch.context() as patch:
        patch.setattr(layers, "build_gold", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            releases.publish_checked(spark, lines(spark, [LINE.format(9, 200)]), name)
    assert clients(releases.published_tables(spark, name)) == clients(reader)

    releases.publish_checked(spark, broken, name, max_share=0.5)
    latest = releases.published_tables(spark, name)
    assert clients(latest) == {"10.0.0.7"} and len(clients(reader)) == 3
    assert latest.read("gold.distinct_client_ips_count").first()[0] == 1


def test_odd_status_codes_and_empty_loads(spark):
    rows = lines(spark, [LINE.format(1, "20x"), LINE.format(2, 2000), LINE.format(3, 404), LINE.format(4, "٢٠٠")])
    checks = {r.check_name: r for r in releases.publish_checked(spark, rows, "odd").collect()}
    kept = checks["unknown_status"].checked
    assert checks["unknown_status"].failed == kept - 1 and not checks["unknown_status"].published
    checks = releases.publish_checked(spark, rows.limit(0), "none").collect()
    assert [(r.checked, r.failed, r.share, r.published) for r in checks] == [(0, 0, 0.0, True)] * 3
