"""Requests in lines that the bronze grammar rejects: with user names, spaces in
the URL, no protocol version or no size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitlog.operators.parse import first_landing, keep_well_formed, reject_malformed

# client ident user [time] "request" status, then perhaps a size that is no quoted text.
LOOSE_PATTERN = r'^\s*(\S+) \S+ (\S+) \[([^\]]*)\] "([^"]*)" ([0-9]{3})(?=\s|\z)(?: ([^\s"]\S*))?'


def _given(text: Column) -> Column:
    """The text, or NULL if it is empty."""
    return F.when(text != "", text)


def recover_requests(lines: DataFrame) -> DataFrame:
    """One row per line position that holds a request although the grammar keeps
    no copy of it: ``file_id``, ``line_no``, ``client_ip``, ``user_name`` and the
    other bronze fields, NULL where the line lacks them."""
    found = first_landing(reject_malformed(lines).where(F.col("value").rlike(LOOSE_PATTERN)))
    found = found.join(keep_well_formed(lines).select("file_id", "line_no"), ["file_id", "line_no"], "left_anti")
    client, user, time, request, status, size = (F.regexp_extract("value", LOOSE_PATTERN, i) for i in range(1, 7))
    request = F.regexp_replace(request, r"^\s+|\s+\z", "")
    request = F.when(request != "-", request)
    method = F.regexp_extract(request, r"^\S+", 0)
    after = F.substring(request, F.length(method) + 1, F.length(request))
    url = F.regexp_replace(F.regexp_replace(after, r"\sHTTP/\S*\z", ""), r"^\s+|\s+\z", "")
    return found.select(
        "file_id",
        "line_no",
        client.alias("client_ip"),
        F.when(user != "-", user).alias("user_name"),
        time.alias("timestamp"),
        _given(method).alias("request_method"),
        _given(url).alias("request_url"),
        _given(F.regexp_extract(after, r"\s(HTTP/\S*)\z", 1)).alias("http_version"),
        status.alias("response_code"),
        _given(size).alias("response_size"),
    )
