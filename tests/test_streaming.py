"""Incremental and streaming intake: many slices and restarts give the same
result as one pass, repeats change nothing, and a slice touches only its own parts."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from hitlog.plans.layers import silver_from_lines
from hitlog.sources.tables import read_access_lines
from hitlog.streaming.ingest import LINE_SCHEMA, BronzeIngest, DatedSilver, ErrorAlerts, LateLines, MinuteCounts, SessionState, SilverMerge

#: Each kind of tables with the results it offers.
VIEWS = {
    BronzeIngest: ("bronze", "quarantine"),
    MinuteCounts: ("read",),
    ErrorAlerts: ("windows",),
    LateLines: ("late",),
    SilverMerge: ("read",),
    SessionState: ("read",),
    DatedSilver: ("read",),
}


def _rows(df):
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=repr)


def _results(tables):
    return [_rows(getattr(tables, view)()) for view in VIEWS[type(tables)]]


def _open(kind, spark, root):
    """Tables below a folder; the small data has no window with 20 errors."""
    return kind(spark, root, threshold=2) if kind is ErrorAlerts else kind(spark, root)


def _made(spark, rows):
    """Made-up lines of (file, line, text, day of May on which it landed)."""
    df = spark.createDataFrame(rows, "file_id long, line_no long, value string, day int")
    return df.select("file_id", "line_no", "value", F.make_timestamp(F.lit(2026), F.lit(5), "day", F.lit(0), F.lit(0), F.lit(0)).alias("landed_at"))


@pytest.fixture(scope="module")
def lines(spark, small_dir):
    lines = read_access_lines(spark, small_dir).cache()
    yield lines
    lines.unpersist()


@pytest.fixture(scope="module")
def cuts(lines):
    landings = sorted(r[0] for r in lines.select("landed_at").distinct().collect())
    third = len(landings) // 3
    return landings[third], landings[2 * third]


@pytest.fixture(scope="module")
def one_pass(spark, lines):
    """The results of each kind of tables after a single run over all lines."""
    found = {}

    def results(kind):
        if kind not in found:
            tables = _open(kind, spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
            assert tables.run_once(lines)
            found[kind] = _results(tables)
        return found[kind]

    return results


@pytest.mark.parametrize("kind", VIEWS, ids=lambda k: k.__name__)
def test_stream_with_restart_equals_one_pass(spark, lines, cuts, one_pass, scratch, kind):
    landing, checkpoint = os.path.join(scratch, "landing"), os.path.join(scratch, "checkpoint")
    tables = _open(kind, spark, os.path.join(scratch, "out"))
    first, second = cuts
    chunks = [lines.where(F.col("landed_at") <= first),
              lines.where((F.col("landed_at") > first) & (F.col("landed_at") <= second)),
              lines.where(F.col("landed_at") > second)]
    chunks[0].coalesce(1).write.mode("append").parquet(landing)
    tables.start_stream(landing, checkpoint).awaitTermination()
    assert any(map(len, _results(tables)))
    for chunk in chunks[1:]:
        chunk.coalesce(1).write.mode("append").parquet(landing)
    tables.start_stream(landing, checkpoint, files_per_batch=1).awaitTermination()
    assert _results(tables) == one_pass(kind)

    # A micro-batch replayed after a restart is recognised and changes nothing.
    assert not tables.process(chunks[0], 0)
    assert _results(tables) == one_pass(kind)


@pytest.mark.parametrize("kind", VIEWS, ids=lambda k: k.__name__)
def test_lines_landing_at_old_times_are_not_lost(spark, lines, one_pass, scratch, kind):
    """Half of each landing is there at first; the rest follows with equal and
    earlier landing times, and later copies of some lines come first."""
    tables = _open(kind, spark, scratch)
    assert tables.run_once(lines.where(F.pmod(F.xxhash64("file_id", "line_no", "landed_at"), F.lit(2)) == 0))
    # An attempt stopped before its commit leaves files that are never read.
    for name in tables.progress:
        spark.range(3).write.parquet(os.path.join(scratch, name, "number=1", "attempt=stopped", "_temporary"))
    assert tables.run_once(lines)
    assert _results(tables) == one_pass(kind)
    assert not tables.run_once(lines)


@pytest.mark.parametrize("kind", VIEWS, ids=lambda k: k.__name__)
def test_a_line_delivered_again_with_other_content(spark, scratch, kind):
    """A line lands cut short and later whole; another one's first copy, with
    another status and time, comes last."""
    line = '198.51.100.7 - - [{:02d}/May/2026:{:02d}:00:{:02d} +0000] "GET /x{} HTTP/1.1" {} 10'
    whole = [(1, i, line.format(6, 10, i, i, 404), 7) for i in range(30)]
    early = (1, 3, line.format(5, 9, 3, 3, 200), 6)
    slices = [[(1, 1, whole[1][2][:40], 6), *whole[2:]], whole, [early]]
    apart, together = _open(kind, spark, scratch + "/apart"), _open(kind, spark, scratch + "/together")
    for rows in slices:
        apart.run_once(_made(spark, rows))
    together.run_once(_made(spark, sum(slices, [])))
    assert _results(apart) == _results(together) and any(map(len, _results(apart) + [[1]] * (kind is LateLines)))
    if kind is BronzeIngest:
        assert apart.bronze().count() == 30 and apart.bronze().where("line_no = 1").count() == 1


def test_alerts_are_in_the_sink_after_their_slice_and_only_once(spark, scratch):
    # Made-up lines: one client errs 30 times in one window, in three slices.
    line = '198.51.100.7 - - [04/May/2026:10:00:{:02d} +0000] "GET /x HTTP/1.1" 404 10'
    slices = [_made(spark, [(1, i, line.format(i), 5) for i in range(a, a + 10)]) for a in (0, 10, 20)]
    for n, rows in enumerate(slices):
        ErrorAlerts(spark, scratch).process(rows, n)
        ErrorAlerts(spark, scratch).process(rows, n)
        assert [(r.client_errors, r.batch_id) for r in ErrorAlerts(spark, scratch).alerts().collect()] == [(20, 1)][: n]
    assert [(r.client_errors, r.distinct_urls) for r in ErrorAlerts(spark, scratch).windows().collect()] == [(30, 1)]


def test_tables_left_behind_by_a_stopped_slice_catch_up(spark, lines, one_pass, scratch):
    for kind in (MinuteCounts, ErrorAlerts, LateLines):
        root = os.path.join(scratch, kind.__name__)
        BronzeIngest(spark, root).process(lines, 0)
        _open(kind, spark, root).process(lines, 0)
        assert _results(_open(kind, spark, root)) == one_pass(kind)


def test_late_lines_are_quarantined_and_all_others_reach_silver(spark, scratch):
    line = '198.51.100.7 - - [{:02d}/May/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 10'
    tables = LateLines(spark, scratch)
    tables.process(_made(spark, [(1, 1, line.format(6), 7), (1, 2, line.format(5), 7)]), 0)
    tables.process(_made(spark, [(2, 1, line.format(4), 8), (2, 2, line.format(7), 8)]), 1)
    assert [(r.file_id, r.line_no, r.lag_seconds) for r in tables.late().collect()] == [(2, 1, 46 * 3600)]
    assert sorted(r.timestamp[:2] for r in tables.silver.read().collect()) == ["05", "06", "07"]


def test_a_slice_is_stored_in_one_file_per_bucket_however_many_tasks_hold_it(spark, lines, scratch):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        LateLines(spark, scratch).process(lines, 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for kind in ("bronze", "quarantine"):
        buckets = glob.glob(f"{scratch}/{kind}/number=0/attempt=*/bucket=*")
        assert buckets and all(len(glob.glob(bucket + "/*.parquet")) == 1 for bucket in buckets)


@pytest.mark.parametrize("kind", [DatedSilver, SilverMerge, SessionState], ids=lambda k: k.__name__)
def test_a_slice_replaces_only_touched_dates(spark, scratch, kind):
    # Made-up lines on three days; the second run adds to one of them.
    line = '198.51.100.7 - - [{d:02d}/May/2026:10:00:{s:02d} +0000] "GET / HTTP/1.1" 200 10'
    rows = [(1, i, line.format(d=1 + i % 3, s=i), 5) for i in range(9)] + [(1, 50, line.format(d=2, s=50), 5)]
    rows.append((1, 51, line.format(d=2, s=51).replace("2026", "+12026"), 5))
    tables = kind(spark, scratch)
    parts = lambda: {part.partition(".")[0]: folder for part, folder in (tables.visits if kind is SessionState else tables.table).parts().items()}
    tables.run_once(_made(spark, rows[:9]))
    before = parts()
    tables.run_once(_made(spark, rows))
    changed = {part for part, folder in parts().items() if before.get(part) != folder}
    assert changed == {"2026-05-02"} | ({"undated"} if kind is not SessionState else set())


def test_alert_log_matches_final_alerts(spark, mid_dir):
    from hitlog.jobs import streams

    log = {(r["client_ip"], r["window_start"]) for r in streams.stream_alert_log(spark, mid_dir).collect()}
    final = {(r["client_ip"], r["window_start"]) for r in streams.stream_client_error_alerts(spark, mid_dir).collect()}
    assert log == final and len(log) > 0
