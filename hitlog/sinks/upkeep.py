"""Upkeep of tables that are kept by date: retention and file sizes."""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlog.sinks.catalog import matching_paths
from hitlog.sinks.slices import PartTable

KEEP_DAYS = 10
FILE_BYTES = 128 << 20


def maintain(table: PartTable, as_of: dt.date, keep_days: int = KEEP_DAYS, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Drop dates more than ``keep_days`` before ``as_of`` and merge small files.

    Parts must be named by date; the one without a date stays.  Parts with no more
    files than their size asks for are left alone, so a second run changes
    nothing.  A run may be stopped anywhere: the table is the old or the new one.  Files
    that the table no longer uses stay on storage for its owner to remove.

    Returns ``event_date``, ``rows`` and ``files`` of what remains.
    """
    oldest = (as_of - dt.timedelta(days=keep_days)).isoformat()
    while True:
        parts = table.parts()
        expired = [part for part in parts if part < oldest]
        files = {part: matching_paths(table.spark, folder + "/*.parquet") for part, folder in parts.items() if part not in expired}
        wanted = {part: max(1, -(-sum(sizes.values()) // file_bytes)) for part, sizes in files.items()}
        wanted = {part: n for part, n in wanted.items() if len(files[part]) > n}
        if not wanted and not expired:
            break
        # Merged files compress better and may then be too small: look again.
        table.replace(_arranged(table, wanted) if wanted else None, table.version() + 1, expired, arranged=True)
    counted = table.spark.createDataFrame([(part, len(sizes)) for part, sizes in files.items()], "part string, files bigint")
    rows = table.read(named=True).groupBy("part").agg(F.count("*").alias("rows")).join(counted, "part")
    date = F.substring("part", 1, 10).try_cast("date").alias("event_date")
    return rows.groupBy(date).agg(F.sum("rows").alias("rows"), F.sum("files").alias("files"))


def _arranged(table: PartTable, wanted: dict[str, int]) -> DataFrame:
    """Rows of some parts, with one task for each file to be written."""
    rows = table.read(wanted, named=True)
    starts = [0, *accumulate(wanted.values())]
    place = lambda numbers: F.element_at(F.create_map(*(F.lit(x) for pair in zip(wanted, numbers) for x in pair)), F.col("part"))
    file = place(starts) + F.pmod(F.xxhash64(*rows.columns), place(wanted.values()))
    return rows.repartitionById(starts[-1], file.cast("int"))
