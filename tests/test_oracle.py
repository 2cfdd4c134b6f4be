"""Every job that has a SQL statement of its result agrees with it on DuckDB."""

import datetime as dt
import math
import os

import duckdb
import pytest

from hitlog.jobs import core, derived, reports, streams
from tests.conftest import data_root

VIEWS = ("access_lines", "log_files", "request_records", "client_flags", "collector_records")

CASES = {
    "build_bronze": (core.build_bronze, core.BUILD_BRONZE_SQL),
    "build_silver": (core.build_silver, core.BUILD_SILVER_SQL),
    "build_all": (core.build_all, core.BUILD_ALL_SQL),
    "top_10_client_ips": (core.top_10_client_ips, core.TOP_10_CLIENT_IPS_SQL),
    "top_6_endpoints": (core.top_6_endpoints, core.TOP_6_ENDPOINTS_SQL),
    "distinct_client_ips_count": (core.distinct_client_ips_count, core.DISTINCT_CLIENT_IPS_COUNT_SQL),
    "distinct_days_count": (core.distinct_days_count, core.DISTINCT_DAYS_COUNT_SQL),
    "response_size_analysis": (core.response_size_analysis, core.RESPONSE_SIZE_ANALYSIS_SQL),
    "client_error_by_day_of_week": (core.client_error_by_day_of_week, core.CLIENT_ERROR_BY_DAY_OF_WEEK_SQL),
}
for _module in (reports, streams, derived):
    for _name in [n for n in dir(_module) if n.endswith("_SQL") and not n.startswith("_")]:
        _job = _name[: -len("_SQL")].lower()
        if getattr(getattr(_module, _job, None), "__module__", "") == _module.__name__:
            CASES[_job] = (getattr(_module, _job), getattr(_module, _name))
CASES["stream_sessions"] = (streams.stream_sessions, reports.CLIENT_SESSIONS_SQL)


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def _folders():
    out = [os.path.join(data_root(), "sf0.001")]
    odd = os.path.join(data_root(), "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def duck():
    cons = {}
    for folder in _folders():
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in VIEWS:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("folder", _folders(), ids=os.path.basename)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, duck, folder, name):
    job, sql = CASES[name]
    got = _rows(job(spark, folder).collect())
    want = _rows(duck[folder].sql(sql).fetchall())
    assert got == want
