"""The layered build: raw lines -> bronze -> silver -> six gold tables.

Each step reads only what the previous step saved, so a step runs only when
its inputs exist, and each table is written through :class:`TableStore`
(atomic, restart-safe).  Three ways to run it:

* :func:`build_all` -- write every table that does not exist yet; tables
  already present are left exactly as they are and later steps read them.
* :func:`refresh_all` -- rebuild every table from the current lines.
* :func:`resume_build_all` -- after a stopped build, complete the missing
  tables.  Since partial writes are never committed, resuming is the same
  operation as :func:`build_all`; it also reports what it found.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from hitlog.operators.clean import clean_requests
from hitlog.operators.parse import parse_access_log
from hitlog.plans.gold import GOLD_REPORTS
from hitlog.sinks.catalog import OVERWRITE, SKIP, TableStore, table_rows

log = logging.getLogger(__name__)

BRONZE_TABLE = "bronze.access_logs"
SILVER_TABLE = "silver.access_logs"
GOLD_DATABASE = "gold"


def gold_table(report: str) -> str:
    return f"{GOLD_DATABASE}.{report}"


ALL_TABLES = (BRONZE_TABLE, SILVER_TABLE, *(gold_table(r) for r in GOLD_REPORTS))


def silver_from_lines(access_lines: DataFrame) -> DataFrame:
    """Silver rows of raw lines: the bronze grammar, then silver's rules."""
    return clean_requests(parse_access_log(access_lines))


def build_bronze(store: TableStore, lines: DataFrame, mode: str = SKIP) -> bool:
    """Parse every raw line into ``bronze.access_logs``; lines outside the
    grammar are dropped.  Shuffle-free: one scan, parse and write per split."""
    return store.write(parse_access_log(lines), BRONZE_TABLE, mode)


def build_silver(store: TableStore, bronze: DataFrame, mode: str = SKIP) -> bool:
    """Clean bronze-layout records into ``silver.access_logs``."""
    return store.write(clean_requests(bronze), SILVER_TABLE, mode)


def build_gold(store: TableStore, silver: DataFrame, mode: str = SKIP) -> dict[str, bool]:
    """Write the six gold reports of ``silver``.  The reports depend only on
    silver, so one failing does not stop the others; the first error is
    raised once all have been tried."""
    written, errors = {}, []
    for report, fn in GOLD_REPORTS.items():
        try:
            written[report] = store.write(fn(silver), gold_table(report), mode)
        except Exception as exc:
            errors.append(exc)
    if errors:
        raise errors[0]
    return written


def _run(spark: SparkSession, lines: DataFrame, store: TableStore | None, mode: str) -> DataFrame:
    store = store or TableStore(spark)
    for db in ("bronze", "silver", GOLD_DATABASE):
        store.ensure_database(db)
    build_bronze(store, lines, mode)
    build_silver(store, store.read(BRONZE_TABLE), mode)
    build_gold(store, store.read(SILVER_TABLE), mode)
    return table_rows(store, ALL_TABLES)


def build_all(spark: SparkSession, lines: DataFrame, store: TableStore | None = None) -> DataFrame:
    """Build the eight tables, skipping every table that already exists.

    Returns ``table_name`` and ``rows`` per table; a second run on the same
    input changes nothing and returns the same rows."""
    return _run(spark, lines, store, SKIP)


def refresh_all(spark: SparkSession, lines: DataFrame, store: TableStore | None = None) -> DataFrame:
    """Rebuild the eight tables from ``lines``, replacing what each held."""
    return _run(spark, lines, store, OVERWRITE)


def table_status(store: TableStore) -> dict[str, bool]:
    """Which of the eight tables have a committed version."""
    return {name: store.exists(name) for name in ALL_TABLES}


def resume_build_all(spark: SparkSession, lines: DataFrame, store: TableStore | None = None) -> DataFrame:
    """Complete a stopped build: committed tables are kept unchanged, missing
    ones are built in dependency order from the tables as they stand.
    Output of a stopped write has no completion marker, so none of its rows
    survive; it is reported and left unread."""
    store = store or TableStore(spark)
    status = table_status(store)
    log.info("complete tables: %s", sorted(n for n, done in status.items() if done))
    for folder in store.partial_writes():
        log.info("discarding stopped write at %s", folder)
    return _run(spark, lines, store, SKIP)
