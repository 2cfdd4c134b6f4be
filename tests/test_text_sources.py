"""Raw log files on disk: plain and gzip text, CRLF endings, through the
whole layered build (the lines are made up for the test)."""

import gzip
import os

from hitlog.plans.layers import ALL_TABLES, build_all, refresh_all
from hitlog.sinks.catalog import TableStore
from hitlog.sources.tables import read_log_lines

LINES = [
    '192.0.2.1 - - [02/Mar/2024:23:30:00 -0700] "GET /a HTTP/1.1" 200 512',
    '192.0.2.1 - - [02/Mar/2024:23:30:00 -0700] "GET /b HTTP/1.1" 404 10 "-" "made-up agent"',
    '192.0.2.2 - - [03/Mar/2024:01:00:00 +0000] "get /app.js HTTP/1.1" 200 -',
    'not a log line',
    '',
]


def test_plain_and_gzip_files_build_all_tables(spark, scratch):
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.log"), "w", newline="") as out:
        out.write("\r\n".join(LINES[:3]) + "\r\n")
    with gzip.open(os.path.join(folder, "b.log.gz"), "wt") as out:
        out.write("\n".join(LINES[2:]) + "\n")
    lines = read_log_lines(spark, folder)
    assert lines.count() == 6
    assert lines.where(lines.value.endswith("\r")).count() == 0

    store = TableStore(spark, root=scratch, namespace="text")
    counts = dict(map(tuple, build_all(spark, lines, store).collect()))
    assert counts["bronze.access_logs"] == 4
    assert counts["silver.access_logs"] == 2
    assert counts["gold.top_10_client_ips"] == 2
    assert counts["gold.distinct_days_count"] == 1
    assert set(counts) == set(ALL_TABLES)

    # A second build changes nothing; a refresh from fewer lines replaces all.
    assert dict(map(tuple, build_all(spark, lines, store).collect())) == counts
    fewer = lines.where(lines.value.contains("192.0.2.2"))
    refreshed = dict(map(tuple, refresh_all(spark, fewer, store).collect()))
    assert refreshed["bronze.access_logs"] == 2 and refreshed["silver.access_logs"] == 1
