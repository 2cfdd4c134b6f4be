"""From raw lines to bronze records.

Parsing is a narrow, shuffle-free filter and projection over the line table,
so it scales linearly with the number of input partitions.  Counting each
landed line position once (:func:`first_landing`) is the only step here
that shuffles, on the line position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlog.functions.grammar import BRONZE_FIELDS, bronze_fields, combined_trailers, is_well_formed

BRONZE_SCHEMA = ", ".join(f"{name} string" for name in BRONZE_FIELDS)


def keep_well_formed(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Rows whose line satisfies the grammar; everything else is dropped."""
    return lines.where(is_well_formed(F.col(line_col)))


def reject_malformed(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Rows whose line does not satisfy the grammar, unchanged (the quarantine)."""
    return lines.where(~is_well_formed(F.col(line_col)))


def parse_access_log(lines: DataFrame, line_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze records: one row per well-formed line, repeats included.

    ``keep`` names input columns to carry along (e.g. ``file_id``, ``line_no``)
    before the seven text fields.  An input without any well-formed line gives
    an empty frame with the bronze schema.
    """
    line = F.col(line_col)
    return keep_well_formed(lines, line_col).select(*keep, *bronze_fields(line))


def parse_combined_fields(lines: DataFrame, line_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze fields plus the combined format's ``referrer`` and ``user_agent``
    (NULL when a line carries no such trailer)."""
    line = F.col(line_col)
    return keep_well_formed(lines, line_col).select(
        *keep, *bronze_fields(line), *combined_trailers(line)
    )


def first_landing(rows: DataFrame) -> DataFrame:
    """One row per landed line position (``file_id``, ``line_no``).

    Repeated rows and later redeliveries of a file collapse into the copy
    with the earliest ``landed_at`` (copies landed together are identical).
    One shuffle on the line position; downstream column pruning still
    applies, so only the fields a report needs cross the network.
    """
    order = Window.partitionBy("file_id", "line_no").orderBy("landed_at")
    return (
        rows.withColumn("_copy", F.row_number().over(order))
        .where(F.col("_copy") == 1)
        .drop("_copy")
    )


def logged_requests(access_lines: DataFrame, combined: bool = False) -> DataFrame:
    """Well-formed lines counted once per (``file_id``, ``line_no``), parsed.

    Columns: ``file_id``, ``line_no``, ``landed_at`` (earliest landing) and the
    seven bronze fields, plus ``referrer`` and ``user_agent`` when ``combined``.
    """
    parse = parse_combined_fields if combined else parse_access_log
    parsed = parse(access_lines, keep=("file_id", "line_no", "landed_at"))
    return first_landing(parsed)
