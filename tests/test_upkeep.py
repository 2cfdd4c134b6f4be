import datetime as dt

import pytest
from pyspark.sql import functions as F

from hitlog.sinks.slices import PartTable, date_part
from hitlog.sinks.upkeep import maintain


@pytest.fixture
def table(spark, scratch):
    """Ten days and rows without a date, each in several files."""
    table = PartTable(spark, scratch, "n long, event_date date")
    rows = spark.range(2200).select("id", F.when(F.col("id") % 11 < 10, F.date_add(F.lit("2026-05-01"), (F.col("id") % 11).cast("int"))).alias("event_date"))
    table.replace(rows.toDF("n", "event_date").withColumn("part", date_part("event_date")).repartition(5), 0, arranged=True)
    return table


def test_old_days_go_and_small_files_are_merged_once(table):
    before = {tuple(r) for r in table.read().collect()}
    got = {r.event_date: (r.rows, r.files) for r in maintain(table, dt.date(2026, 5, 10), keep_days=4).collect()}
    assert got == {d: (200, 1) for d in [None, *(dt.date(2026, 5, day) for day in range(6, 11))]}
    assert sorted(map(tuple, table.read().collect())) == sorted(r for r in before if r[1] is None or r[1].day >= 6)
    parts = table.parts()
    maintain(table, dt.date(2026, 5, 10), keep_days=4)
    assert table.parts() == parts


def test_large_parts_keep_several_files(table):
    rows = maintain(table, dt.date(2026, 5, 1), file_bytes=1000).collect()
    assert all(1 < r.files <= 5 and r.rows == 200 for r in rows) and len(rows) == 11
    parts = table.parts()
    maintain(table, dt.date(2026, 5, 1), file_bytes=1000)
    assert table.parts() == parts


def test_a_stopped_run_loses_nothing(table, monkeypatch):
    rows = sorted(map(tuple, table.read().collect()), key=repr)
    write = table._write
    # The new files are written, but the run ends before the list of parts.
    monkeypatch.setattr(table, "_write", lambda df, kind, *rest: write(df, kind, *rest) if kind == "rows" else 1 / 0)
    with pytest.raises(ZeroDivisionError):
        maintain(table, dt.date(2026, 5, 10), keep_days=2)
    assert sorted(map(tuple, table.read().collect()), key=repr) == rows
    monkeypatch.undo()
    assert {r.files for r in maintain(table, dt.date(2026, 5, 10), keep_days=2).collect()} == {1}
