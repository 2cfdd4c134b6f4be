"""What changed in silver between two moments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlog.functions.grammar import BRONZE_FIELDS
from hitlog.operators.clean import SILVER_FIELDS, SILVER_KEY, clean_requests


def silver_changes(records: DataFrame, since: Column, until: Column) -> DataFrame:
    """Silver rows that differ between the moments ``since`` and ``until``, with
    ``change``: insert, update or delete.  A deleted row keeps only its key.

    ``records`` are collector records with their deliveries; at each moment the latest
    one landed by then counts.  Only silver keys whose records changed in between
    are worked out, once for either moment.
    """
    row = F.struct(*BRONZE_FIELDS)
    at = lambda moment: F.max_by(row, F.when(F.col("landed_at") <= moment, F.col("landed_at")))
    counting = records.groupBy("delivery_id", "position").agg(at(since).alias("old"), at(until).alias("new"))
    changed = counting.where(~F.col("old").eqNullSafe(F.col("new")))
    keys = changed.select("old.client_ip", "old.timestamp").union(changed.select("new.client_ip", "new.timestamp")).distinct()

    def silver(side: str) -> DataFrame:
        rows = counting.where(F.col(side).isNotNull()).select(f"{side}.*")
        rows = clean_requests(rows.join(keys, list(SILVER_KEY), "left_semi"))
        return rows.select(*SILVER_KEY, F.struct(*(c for c in SILVER_FIELDS if c not in SILVER_KEY)).alias(side))

    both = silver("old").join(silver("new"), list(SILVER_KEY), "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    return both.select(change.alias("change"), *SILVER_KEY, "new.*")
