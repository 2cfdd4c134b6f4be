"""Keyed pseudonyms."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudonym(text: Column, key: str) -> Column:
    """HMAC-SHA-256 of a text as 64 hexadecimal digits; NULL stays NULL.

    A Pandas UDF keeps the key out of query plans, and so out of the event log,
    which would show the arguments of built-in functions.
    """
    secret = key.encode()
    if not secret:
        raise ValueError("the key must not be empty")

    @F.pandas_udf("string")
    def token(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: hmac.digest(secret, t.encode(), "sha256").hex(), na_action="ignore")

    return token(text)
