"""Line grammar: which lines are kept, and the seven fields they give."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hitlog.functions.grammar import BRONZE_FIELDS, render_line
from hitlog.operators.parse import parse_access_log, parse_combined_fields, reject_malformed

# Log lines below are made up for the test (documentation addresses).
BASE = '192.0.2.1 - - [02/Mar/2024:23:30:00 -0700] "GET /a HTTP/1.1" 200 512'
FIELDS = ("192.0.2.1", "02/Mar/2024:23:30:00 -0700", "GET", "/a", "HTTP/1.1", "200", "512")

KEPT = {
    BASE: FIELDS,
    BASE + ' "-" "agent/1.0"': FIELDS,
    BASE + "\r": FIELDS,
    BASE.replace("192.0.2.1", "host.example.net"): ("host.example.net",) + FIELDS[1:],
    BASE.replace("192.0.2.1", "2001:db8::1"): ("2001:db8::1",) + FIELDS[1:],
    BASE.replace(" 512", " -"): FIELDS[:6] + ("-",),
    BASE.replace(" 200 ", " xxx "): FIELDS[:5] + ("xxx", "512"),
    BASE.replace("02/Mar/2024:23:30:00 -0700", "bad-time"): (FIELDS[0], "bad-time") + FIELDS[2:],
    # A non-breaking space is not ASCII whitespace, so it stays inside a token.
    BASE.replace("/a", "/a b"): FIELDS[:3] + ("/a b",) + FIELDS[4:],
}

DROPPED = [
    BASE.replace("- -", "frank -", 1),
    BASE.replace("- -", "- frank", 1),
    BASE.replace('"GET /a HTTP/1.1"', '"-"'),
    BASE.replace('"GET /a HTTP/1.1"', '"GET /a"'),
    BASE.replace('"GET /a HTTP/1.1"', '"GET /a b HTTP/1.1"'),
    " " + BASE,
    "extra " + BASE,
    BASE.replace(" 512", ""),
    "",
    "\x16\x03\x01 junk",
]


def test_kept_lines_give_seven_fields(spark):
    lines = spark.createDataFrame([(v,) for v in KEPT], "value string")
    got = {tuple(r) for r in parse_access_log(lines).collect()}
    assert got == set(KEPT.values())


@pytest.mark.parametrize("line", DROPPED)
def test_dropped_lines(spark, line):
    lines = spark.createDataFrame([(line,)], "value string")
    assert parse_access_log(lines).count() == 0
    assert reject_malformed(lines).count() == 1


def test_no_kept_line_gives_empty_bronze(spark):
    lines = spark.createDataFrame([("junk",)], "value string")
    out = parse_access_log(lines)
    assert out.columns == list(BRONZE_FIELDS)
    assert out.count() == 0


def test_repeated_lines_stay_repeated(spark):
    lines = spark.createDataFrame([(BASE,), (BASE,)], "value string")
    assert parse_access_log(lines).count() == 2


def test_combined_trailers(spark):
    rows = [(BASE + ' "https://ref.example/x" "agent 1"',), (BASE + ' "-" "-"',), (BASE,), (BASE + ' "a"',)]
    got = [tuple(r)[-2:] for r in parse_combined_fields(spark.createDataFrame(rows, "value string")).collect()]
    assert got == [("https://ref.example/x", "agent 1"), ("-", "-"), (None, None), (None, None)]


_token = st.text(alphabet=st.characters(blacklist_characters=' \t\r\n\x0b\x0c"]', blacklist_categories=("Cs",)), min_size=1, max_size=8)


@settings(max_examples=30, deadline=None)
@given(st.tuples(_token, _token, _token, _token, _token, _token, _token))
def test_render_then_parse_round_trips(spark, fields):
    line = render_line(*fields)
    out = parse_access_log(spark.createDataFrame([(line,)], "value string")).collect()
    assert [tuple(r) for r in out] == [fields]
