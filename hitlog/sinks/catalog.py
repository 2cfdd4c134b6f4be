"""Catalog tables with atomic, restart-safe writes.

Every write goes to a fresh version folder under the store's root (by default
below the session's ``spark.sql.warehouse.dir``).  Spark puts a ``_SUCCESS``
marker into the folder when the whole write has committed, and only folders with
the marker count.  Consequences:

* a table exists only once complete: a job stopped mid-write leaves a folder
  without marker that no reader ever sees;
* an overwrite moves the catalog entry to the new version, so readers see the
  old or the new rows, never a mix;
* jobs that write at the same time share no folder;
* nothing is ever deleted, and tables that others made are left as they are.

A store may carry a ``namespace`` so that builds of different inputs keep
separate tables under one warehouse.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.session import require_shared

SKIP = "skip"
OVERWRITE = "overwrite"

# Version of the rules that produced the tables; raised when they change, so a
# new release never mistakes tables written under older rules for complete ones.
LAYOUT_VERSION = 2


def split_name(name: str) -> tuple[str, str]:
    """Database (with its catalog, if given) and table of a full name."""
    db, _, table = name.rpartition(".")
    if not db or db.count(".") > 1 or not all(name.split(".")):
        raise ValueError(f"table name must be [catalog.]database.table: {name!r}")
    return db, table


def quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def matching_paths(spark: SparkSession, pattern: str) -> dict[str, int]:
    """Files and folders that match ``pattern``, oldest name first, and their
    length in bytes."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or ()
    return dict(sorted((status.getPath().toString(), status.getLen()) for status in found))


def write_folders(spark: SparkSession, pattern: str) -> dict[str, bool]:
    """Folders that match ``pattern``, oldest name first, and whether a write
    into them was completed."""
    done = {marker.rpartition("/")[0] for marker in matching_paths(spark, pattern + "/_SUCCESS")}
    return {folder: folder in done for folder in matching_paths(spark, pattern)}


def version_name() -> str:
    """Names a new folder so that later ones sort behind it."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Named tables (``[catalog.]database.table``) stored as version folders."""

    def __init__(self, spark: SparkSession, root: str | None = None, namespace: str = "default", fmt: str = "parquet", catalog: str | None = None, listed: bool = True):
        """``catalog`` goes before table names that have none.  The tables of a store
        that is not ``listed`` stay out of the catalog."""
        self.spark = spark
        self.catalog = catalog
        self.listed = listed
        base = (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")
        require_shared(spark, base)
        self.base = f"{base}/hitlog_store"
        self.root = f"{self.base}/v{LAYOUT_VERSION}/{re.sub(r'[^A-Za-z0-9_.-]', '_', namespace)}"
        self.fmt = fmt

    def location(self, name: str) -> str:
        db, table = split_name(name)
        return f"{self.root}/{db.rpartition('.')[2]}/{table}"

    def _full(self, name: str) -> str:
        """A table's name with its catalog."""
        return f"{self.catalog}.{name}" if self.catalog and name.count(".") == 1 else name

    def _latest(self, name: str) -> str | None:
        """Folder of the latest complete version."""
        complete = [f for f, done in write_folders(self.spark, self.location(name) + "/v*").items() if done]
        return complete[-1] if complete else None

    def partial_writes(self) -> list[str]:
        """Folders of writes that were stopped; no reader ever sees them."""
        return [f for f, done in write_folders(self.spark, self.root + "/*/*/v*").items() if not done]

    def _catalog_location(self, name: str) -> str | None:
        """Where the catalog's table of this name lies; None without one."""
        try:
            rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(self._full(name))}").where("col_name IN ('Location', 'Type')").collect()
        except AnalysisException as error:
            if "NOT_FOUND" in (error.getCondition() or ""):
                return None
            raise
        return {r.col_name: r.data_type for r in rows}.get("Location", "")

    def is_foreign(self, name: str) -> bool:
        """True for a table of this name that no store made."""
        location = self._catalog_location(name) if self.listed else None
        return location is not None and "/hitlog_store/v" not in location

    def exists(self, name: str) -> bool:
        """True when the table is complete here or was made by others."""
        return self._latest(name) is not None or self.is_foreign(name)

    def ensure_database(self, db: str) -> None:
        if not self.listed:
            return
        db = f"{self.catalog}.{db}" if self.catalog and "." not in db else db
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(db)}")

    def _register(self, name: str, path: str) -> None:
        """Point the catalog at a version.  An entry with other columns is
        replaced, any other one just moved, so it is never missing."""
        if not self.listed:
            return
        name = self._full(name)
        location = self._catalog_location(name)
        if location is not None and location.removeprefix("file:").rstrip("/") == path.removeprefix("file:").rstrip("/"):
            return
        rows = self.spark.read.format(self.fmt).load(path)
        self.ensure_database(split_name(name)[0])
        if location is not None and self.spark.table(name).dtypes != rows.dtypes:
            self.spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")
        columns = ", ".join(f"`{c}` {t}" for c, t in rows.dtypes)
        place = path.replace("'", "\\'")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted(name)} ({columns}) USING {self.fmt} LOCATION '{place}'")
        self.spark.sql(f"ALTER TABLE {quoted(name)} SET LOCATION '{place}'")

    def read(self, name: str) -> DataFrame:
        """The complete rows of ``name``; the catalog entry is pointed at them."""
        if self.is_foreign(name):
            return self.spark.table(self._full(name))
        path = self._latest(name)
        if path is None:
            raise LookupError(f"table {name} has no complete version in {self.root}")
        self._register(name, path)
        return self.spark.read.format(self.fmt).load(path)

    def write(self, df: DataFrame, name: str, mode: str = SKIP) -> bool:
        """Write ``df`` as table ``name``; True when a new version was written.

        ``mode="skip"`` leaves an existing table untouched and computes nothing;
        ``mode="overwrite"`` replaces it, unless others made it: that is an error.
        """
        if mode not in (SKIP, OVERWRITE):
            raise ValueError(f"unknown mode {mode!r}")
        if mode == SKIP and self.exists(name):
            return False
        if self.is_foreign(name):
            raise ValueError(f"table {name} was not made by this library and is not replaced")
        path = f"{self.location(name)}/{version_name()}"
        df.write.format(self.fmt).mode("errorifexists").save(path)
        self._register(name, path)
        return True

    def materialize_query(self, query: str, name: str, mode: str = SKIP) -> bool:
        """Run a SQL query and save its result as ``name`` (how a user adds a
        report of their own)."""
        if mode == SKIP and self.exists(name):
            return False
        return self.write(self.spark.sql(query), name, mode)


def table_rows(store: TableStore, names: Sequence[str]) -> DataFrame:
    """One row per table: ``table_name`` and ``rows`` (its committed row count)."""
    counts = [
        store.read(n)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(n).alias("table_name"), "rows")
        for n in names
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
