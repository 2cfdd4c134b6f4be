"""Tables that grow or change slice by slice.

A slice is the outcome of one batch.  Each write goes to a folder of its own that
counts once Spark has marked it complete, so a slice that was stopped half-way is never
read, and one that is repeated after a restart is recognised by its number.
Nothing is ever deleted.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlog.sinks.catalog import matching_paths, version_name, write_folders


class SliceStore:
    """Numbered slices of several kinds of rows below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _complete(self, kind: str) -> dict[int, str]:
        """Folder of each complete write of ``kind``, by its number."""
        folders = write_folders(self.spark, f"{self.root}/{kind}/number=*/attempt=*")
        return {int(f.split("/number=")[1].split("/")[0]): f for f, done in folders.items() if done}

    def _read(self, kind: str, folders: Collection[str], schema: str) -> DataFrame:
        schema += ", number bigint, attempt string"
        if not folders:
            # The condition tells Spark that there are no rows, so it drops joins with them.
            return self.spark.createDataFrame([], schema).where("false")
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/{kind}").parquet(*folders)

    def _write(self, rows: DataFrame, kind: str, number: int, *partitions: str) -> str:
        folder = f"{self.root}/{kind}/number={number}/attempt={version_name()}"
        rows.write.partitionBy(*partitions).parquet(folder)
        return folder


class PartTable(SliceStore):
    """A table whose parts are replaced one by one.

    Every change writes the new parts and then a list of where each part of
    the table lies.  The latest complete list is the table: readers see a
    change as a whole or not at all.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str):
        super().__init__(spark, root)
        self.schema = schema

    def version(self) -> int:
        """Number of the last change, -1 before the first."""
        return max(self._complete("parts"), default=-1)

    def parts(self) -> dict[str, str]:
        """Folder of each part."""
        lists = self._complete("parts")
        latest = [lists[max(lists)]] if lists else []
        return {row.part: row.folder for row in self._read("parts", latest, "part string, folder string").collect()}

    def read(self, only: Collection[str] | None = None, named: bool = False) -> DataFrame:
        """All rows, or just those of some parts; others are not opened.  If
        ``named``, each comes with its ``part``."""
        folders = [f for part, f in self.parts().items() if only is None or part in only]
        if not folders:
            return self.spark.createDataFrame([], self.schema + (", part string" if named else ""))
        rows = self.spark.read.schema(self.schema).parquet(*folders)
        return rows.withColumn("part", F.regexp_extract("_metadata.file_path", "/part=([^/]*)/", 1)) if named else rows

    def replace(self, rows: DataFrame | None, number: int, drop: Collection[str] = (), arranged: bool = False) -> None:
        """Put ``rows`` in place of all parts named in their ``part`` column,
        and leave out the parts to ``drop``.  Each task writes a file for each part
        it holds; unless rows are ``arranged`` for that, they are shuffled."""
        parts = {part: folder for part, folder in self.parts().items() if part not in drop}
        if rows is not None:
            rows = rows if arranged else rows.hint("rebalance", F.col("part"))
            written = matching_paths(self.spark, self._write(rows, "rows", number, "part") + "/part=*")
            parts |= {folder.rpartition("=")[2]: folder for folder in written}
        listed = self.spark.createDataFrame(list(parts.items()), "part string, folder string")
        self._write(listed.coalesce(1), "parts", number)


def part_names(rows: DataFrame) -> list[str]:
    """The parts that ``rows`` fall into."""
    return [row.part for row in rows.select("part").distinct().collect()]


def date_part(date: str, *more: str) -> Column:
    """Name of the part for a date column and further ones; rows without a
    date share one."""
    return F.concat_ws(".", F.coalesce(F.col(date).cast("string"), F.lit("undated")), *more)
