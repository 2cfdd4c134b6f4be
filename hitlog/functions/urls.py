"""URL helpers: static-file filter, paths, referrer hosts, percent-decoding."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# File extensions the endpoint reports treat as static files, not endpoints.
STATIC_EXTENSIONS = ("jpg", "png", "css", "js", "gif", "ico")


def static_file_pattern(extensions=STATIC_EXTENSIONS, require_dot: bool = True) -> str:
    """Regex for a URL whose whole text ends in one of ``extensions``.

    With ``require_dot`` the extension must follow a literal dot; without it,
    any single character may stand before it (the filter as originally
    written, which also drops ``/docs/nodejs``).  The match is case-sensitive.
    """
    alternatives = "|".join(re.escape(e) for e in extensions)
    lead = r"\." if require_dot else "."
    return "(?s)" + lead + "(" + alternatives + r")\z"


def is_endpoint(url: Column, extensions=STATIC_EXTENSIONS, require_dot: bool = True) -> Column:
    """True for a non-NULL URL that is not a static file."""
    return url.isNotNull() & ~url.rlike(static_file_pattern(extensions, require_dot))


def url_path(url: Column) -> Column:
    """The URL up to its first ``?`` (the query string removed)."""
    return F.substring_index(url, "?", 1)


def url_path_no_fragment(url: Column) -> Column:
    """The URL up to its first ``?`` or ``#``."""
    return F.regexp_extract(url, r"^([^?#]*)", 1)


_REFERRER = r"://([^/?#:]*)(?::[^/?#]*)?([^?#]*)"


def referrer_host(referrer: Column) -> Column:
    """Lower-cased host after the first ``://``; NULL when there is none."""
    return F.when(
        referrer.contains("://"), F.lower(F.regexp_extract(referrer, _REFERRER, 1))
    )


def referrer_path(referrer: Column) -> Column:
    """Path of a referrer URL (after host and port, before ``?`` or ``#``)."""
    return F.when(referrer.contains("://"), F.regexp_extract(referrer, _REFERRER, 2))


_PERCENT_RUN = re.compile(r"(?:%[0-9A-Fa-f]{2})+")


def _decode_run(run: str) -> str:
    texts = [run[i : i + 3] for i in range(0, len(run), 3)]
    raw = bytes(int(t[1:], 16) for t in texts)
    # surrogateescape turns each byte that is not valid UTF-8 into one lone
    # surrogate, in order; walk the result to put the original %XX text back.
    out, pos = [], 0
    for ch in raw.decode("utf-8", errors="surrogateescape"):
        if "\udc80" <= ch <= "\udcff":
            out.append(texts[pos])
            pos += 1
        else:
            out.append(ch)
            pos += len(ch.encode("utf-8"))
    return "".join(out)


def percent_decode_text(text: str | None) -> str | None:
    """Decode every ``%XX`` run as UTF-8 bytes (invalid bytes keep their
    ``%XX`` text), then normalise to Unicode NFC."""
    if text is None:
        return None
    decoded = _PERCENT_RUN.sub(lambda m: _decode_run(m.group(0)), text)
    return unicodedata.normalize("NFC", decoded)


@F.pandas_udf(T.StringType())
def percent_decode(paths: pd.Series) -> pd.Series:
    """Vectorised :func:`percent_decode_text` over a batch of paths."""
    return paths.map(percent_decode_text)


def needs_decoding(path: Column) -> Column:
    """True when a path holds ``%`` or non-ASCII text and so may change when
    decoded and normalised; other paths are already in final form."""
    return path.rlike(r"[%]|[^\x00-\x7F]")
