"""Typed values derived from the text fields, as JVM-side column expressions.

Every function here is NULL-safe and never raises under ANSI mode: malformed
text becomes NULL (or the ``Other`` class) instead of failing the job.

Calendar parts (date, hour, minute, weekday) are computed from epoch seconds,
so they are UTC whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time text as logs write it: 04/May/2026:06:25:36 +0000.  Month names are
# matched case-insensitively and impossible dates are rejected (strict mode).
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Response classes; every status outside the three ranges is OTHER.
SUCCESS = "Success"
CLIENT_ERROR = "Client Error"
SERVER_ERROR = "Server Error"
OTHER = "Other"

_TIME_SHAPE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}\z"
_DIGITS_ONLY = r"^[0-9]+\z"
_SECONDS_PER_DAY = 86400


def parse_instant(text: Column) -> Column:
    """Instant of a log time text honouring its UTC offset; NULL if unparseable.
    The shape is checked first, as the pattern alone takes years of five digits."""
    return F.when(text.rlike(_TIME_SHAPE), F.try_to_timestamp(text, F.lit(TIME_FORMAT)))


def digits_value(text: Column) -> Column:
    """Value of a text made of ASCII digits only that fits a signed 64-bit
    integer; NULL for anything else (``-``, empty, signs, decimals, overflow).
    Leading zeros do not change the value."""
    return F.when(text.rlike(_DIGITS_ONLY), text.try_cast("bigint"))


def status_category(code: Column) -> Column:
    """Success / Client Error / Server Error for digit-only codes in 200-299,
    400-499 and 500-599; Other for everything else, NULL included."""
    value = digits_value(code)
    return (
        F.when(value.between(200, 299), F.lit(SUCCESS))
        .when(value.between(400, 499), F.lit(CLIENT_ERROR))
        .when(value.between(500, 599), F.lit(SERVER_ERROR))
        .otherwise(F.lit(OTHER))
    )


def counted_size(size: Column) -> Column:
    """Response bytes when known; ``-`` and every other non-number are NULL."""
    return digits_value(size)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _SECONDS_PER_DAY).cast("int"))


def utc_weekday(ts: Column) -> Column:
    """UTC weekday, 1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(utc_date(ts))


def utc_hour(ts: Column) -> Column:
    """UTC hour of day, 0-23."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(_SECONDS_PER_DAY)) / 3600).cast("int")


def truncate_seconds(ts: Column, seconds: int) -> Column:
    """Instant floored to a multiple of ``seconds`` since the epoch (UTC-aligned)."""
    s = F.unix_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def utc_minute(ts: Column) -> Column:
    return truncate_seconds(ts, 60)


def utc_hour_start(ts: Column) -> Column:
    return truncate_seconds(ts, 3600)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (may be negative)."""
    return F.unix_seconds(later) - F.unix_seconds(earlier)
