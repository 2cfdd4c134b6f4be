"""The command-line runner lists and runs jobs."""

import os

from hitlog.__main__ import jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = set(jobs())
    assert {"build_all", "top_10_client_ips", "stream_sessions", "bot_classifier"} <= names
    assert "client_error_windows" not in names
    assert "top_10_client_ips" in capsys.readouterr().out


def test_runs_a_job_to_a_new_folder(spark, small_dir, scratch):
    out = os.path.join(scratch, "daily")
    assert main(["daily_requests", small_dir, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
