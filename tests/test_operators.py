"""Operators without a SQL statement, checked against brute force on small
rows the tests build (all made up for the tests)."""

import datetime as dt
import math
import random

import numpy as np

from hitlog.functions.urls import percent_decode_text
from hitlog.operators.pagerank import pagerank
from hitlog.operators.ranks import nearest_rank_values
from hitlog.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from hitlog.plans.traffic import decoded_endpoint_counts


def test_nearest_rank_values(spark):
    rnd = random.Random(7)
    values = [rnd.choice([0, 1, 5, 5, 5, 49, 1000, 2**33 + 1]) for _ in range(999)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "size bigint")
    row = nearest_rank_values(df, "size", {"p50": 0.5, "p90": 0.9, "p99": 0.99}).collect()[0]
    data = sorted(v for v in values if v is not None)
    for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        assert row[name] == data[math.ceil(q * len(data)) - 1]
    assert row["counted"] == len(data) and row["max_size"] == max(data)
    empty = nearest_rank_values(spark.createDataFrame([(None,)], "size bigint"), "size", {"p50": 0.5}).collect()[0]
    assert empty["counted"] == 0 and empty["p50"] is None


def test_sketch_estimates(spark):
    rnd = random.Random(3)
    urls = [f"/u{int(rnd.paretovariate(1.2))}" for _ in range(20000)]
    df = spark.createDataFrame([(u,) for u in urls], "request_url string").repartition(4)
    n = len(urls)
    exact = {u: urls.count(u) for u in set(urls)}
    got = {r["request_url"]: r["approx_count"] for r in heavy_hitters(df, "request_url", 0.01).collect()}
    for u, c in exact.items():
        if c >= 0.01 * n:
            assert u in got and abs(got[u] - c) <= 0.001 * n
        if c < 0.005 * n:
            assert u not in got
    distinct = approx_distinct(df, "request_url", "d").collect()[0]["d"]
    assert abs(distinct - len(exact)) <= max(1, 0.05 * len(exact))
    sizes = spark.createDataFrame([(int(rnd.expovariate(1e-4)),) for _ in range(5000)], "size bigint")
    q = approx_quantiles(sizes, "size", {"p50": 0.5}).collect()[0]
    data = sorted(r[0] for r in sizes.collect())
    rank = data.index(q["p50"]) + 1
    assert abs(rank - math.ceil(0.5 * len(data))) <= 0.01 * len(data) + data.count(q["p50"])


def test_percent_decoding():
    assert percent_decode_text("/category/caf%C3%A9") == "/category/café"
    assert percent_decode_text("/category/café") == "/category/café"
    assert percent_decode_text("/a%zz%2") == "/a%zz%2"
    assert percent_decode_text("/x%c3%a9%FF%41") == "/xé%FFA"
    assert percent_decode_text("/%E2%82") == "/%E2%82"


def test_decoded_endpoints_fold_spellings(spark):
    rows = [("/category/caf%C3%A9?x=1",), ("/category/café",), ("/category/caf%c3%a9",), ("/Products/1",),
            ("/products/1",), (None,)]
    df = spark.createDataFrame(rows, "request_url string")
    got = {r["path"]: (r["requests"], r["spellings"]) for r in decoded_endpoint_counts(df).collect()}
    assert got == {"/category/café": (3, 3), "/Products/1": (1, 1), "/products/1": (1, 1)}


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 1), ("a", "c", 2), ("b", "c", 1), ("c", "a", 1), ("c", "c", 1), ("d", "a", 3), ("b", "e", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, w long")
    # Blocks of one link split every page with more.
    got = {r["node"]: r["rank"] for r in pagerank(df, block_links=1).collect()}
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for s, _, w in edges:
        out[idx[s]] += w
    r = np.full(n, 1 / n)
    while True:
        new = np.zeros(n)
        for s, d, w in edges:
            new[idx[d]] += r[idx[s]] * w / out[idx[s]]
        new = 0.15 / n + 0.85 * (new + r[out == 0].sum() / n)
        done = np.abs(new - r).sum() < 1e-10
        r = new
        if done:
            break
    assert abs(sum(got.values()) - 1) < 1e-9
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) < 1e-9


def test_nearest_rank_by_group(spark):
    from hitlog.operators.ranks import nearest_rank_by

    rnd = random.Random(11)
    rows = [("hot", rnd.randint(-5000, 90000)) for _ in range(3000)]
    rows += [("one", 7), ("two", -3), ("two", 5), ("odd", 1), ("odd", 1), ("odd", 2)]
    df = spark.createDataFrame(rows, "server string, delay bigint")
    got = {r["server"]: r["m"] for r in nearest_rank_by(df, ["server"], "delay", 0.5, "m").collect()}
    for server in {r[0] for r in rows}:
        values = sorted(v for s, v in rows if s == server)
        assert got[server] == values[math.ceil(len(values) / 2) - 1], server


def test_percentiles_of_many_different_values(spark):
    """One power of two holds nearly all values; others lie at both ends."""
    rnd = random.Random(12)
    values = [rnd.randint(1 << 40, (1 << 40) + (1 << 36)) for _ in range(5000)] + [-(1 << 62), -5, 0, 0, (1 << 63) - 1]
    quantiles = {"p1": 0.0001, "p50": 0.5, "p95": 0.95, "p100": 1.0}
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "size bigint")
    got = nearest_rank_values(df, "size", quantiles).first().asDict()
    want = {name: sorted(values)[math.ceil(q * len(values)) - 1] for name, q in quantiles.items()}
    assert got == {"counted": len(values), **want, "max_size": max(values)}
