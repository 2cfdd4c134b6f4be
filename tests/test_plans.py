"""Plan shapes that matter at scale."""

import contextlib
import io

from hitlog.operators.parse import parse_access_log
from hitlog.plans.gold import top_client_ips
from hitlog.plans.layers import silver_from_lines
from hitlog.sources.tables import read_dataset


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_parse_has_no_shuffle_and_no_python(spark, small_dir):
    plan = _plan(parse_access_log(read_dataset(spark, small_dir, "access_lines")))
    assert "Exchange" not in plan and "Python" not in plan and "ArrowEval" not in plan


def test_silver_is_one_shuffle_without_python(spark, small_dir):
    plan = _plan(silver_from_lines(read_dataset(spark, small_dir, "access_lines")))
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_top_k_without_global_sort(spark, small_dir):
    plan = _plan(top_client_ips(silver_from_lines(read_dataset(spark, small_dir, "access_lines"))))
    assert "TakeOrderedAndProject" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(top_client_ips(silver_from_lines(read_dataset(spark, small_dir, "access_lines"))))
    assert "ReadSchema: struct<value:string>" in plan
