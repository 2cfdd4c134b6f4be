"""The access-log line grammar as Spark column expressions.

A line is accepted when it *begins* with the common log format:

    client - - [time text] "method url version" status size

separated by single spaces.  A token is a maximal non-empty run of characters
other than the six ASCII whitespace characters (space, tab, CR, LF, FF, VT);
the time text is everything up to the first ``]``.  Whatever follows the size
(the combined format's referrer and agent, a stray CR) is ignored.  Nothing
inside a field is validated: bad dates, status ``xxx`` and size ``-`` pass.

Java's ``\\S`` is exactly "not one of those six characters", so the pattern is
evaluated by the JVM regex engine inside whole-stage codegen; no Python runs
per line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the seven bronze fields, in capture-group order.
BRONZE_FIELDS = (
    "client_ip",
    "timestamp",
    "request_method",
    "request_url",
    "http_version",
    "response_code",
    "response_size",
)

_TOKEN = r"(\S+)"

# Anchored at the start only: a trailing referrer/agent is allowed.
LINE_PATTERN = (
    r"^" + _TOKEN + r" - - \[([^\]]*)\] \"" + _TOKEN + " " + _TOKEN + " " + _TOKEN
    + r"\" " + _TOKEN + " " + _TOKEN
)


def is_well_formed(line: Column) -> Column:
    """True when ``line`` satisfies the grammar (NULL lines are not)."""
    return F.coalesce(line.rlike(LINE_PATTERN), F.lit(False))


def _ascii_whitespace_to_space(text: Column) -> Column:
    return F.translate(text, "\t\r\n\f\x0b", "     ")


def _pieces(line: Column) -> dict[str, Column]:
    head = F.substring_index(line, '] "', 1)
    client = F.substring_index(head, " ", 1)
    rest = F.lit(1 << 30)
    parts = F.split(F.substring(line, F.length(head) + 4, rest), " ", 5)
    version_quote = F.get(parts, 2)
    after_status = F.get(parts, 4)
    # Cut at the first space before the others are replaced: the rest of a line is long.
    size = F.substring_index(_ascii_whitespace_to_space(F.substring_index(after_status, " ", 1)), " ", 1)
    return {
        "client_ip": client,
        "timestamp": F.substring(head, F.length(client) + 7, rest),
        "request_method": F.get(parts, 0),
        "request_url": F.get(parts, 1),
        "http_version": F.substring(version_quote, F.lit(1), F.length(version_quote) - 1),
        "response_code": F.get(parts, 3),
        "response_size": size,
        "_after_size": F.substring(after_status, F.length(size) + 1, rest),
    }


def bronze_fields(line: Column) -> list[Column]:
    """The seven bronze columns of a well-formed line, aliased by name.

    Only meaningful on lines for which :func:`is_well_formed` holds.  The
    grammar fixes where each field ends, so after the one validating regex
    the fields are cut out with plain string functions:

    * the first ``'] "'`` of the line closes the time text (a token holds no
      space and the time text holds no ``]``);
    * method, URL, version-plus-quote and status are tokens separated by
      single spaces, so one ``split`` with a limit yields them and the rest;
    * the size runs to the first ASCII whitespace character or the end.
    """
    pieces = _pieces(line)
    return [pieces[name].alias(name) for name in BRONZE_FIELDS]


_TRAILERS = r'^ "([^"]*)" "([^"]*)"'


def combined_trailers(line: Column) -> list[Column]:
    """``referrer`` and ``user_agent`` of the combined format, NULL when the
    text right after the size is not two quoted fields.  Only meaningful on
    well-formed lines; the regex runs on the short remainder after the size."""
    after = _pieces(line)["_after_size"]
    has = after.rlike(_TRAILERS)
    return [
        F.when(has, F.regexp_extract(after, _TRAILERS, 1)).alias("referrer"),
        F.when(has, F.regexp_extract(after, _TRAILERS, 2)).alias("user_agent"),
    ]


def render_line(
    client_ip: str,
    timestamp: str,
    request_method: str,
    request_url: str,
    http_version: str,
    response_code: str,
    response_size: str,
) -> str:
    """Render seven bronze fields back into a log line (the inverse of parsing)."""
    return (
        f'{client_ip} - - [{timestamp}] "{request_method} {request_url} '
        f'{http_version}" {response_code} {response_size}'
    )
