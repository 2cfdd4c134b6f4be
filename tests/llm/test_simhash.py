import random
import re

import pytest
import xxhash

from hitlog.operators.components import connected_components
from hitlog.llm.simhash import near_duplicates, near_links, simhash


def components(nodes, edges):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def naive_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_match_the_definition():
    for text in ("", " ", "one", "one two three", "A b c d e", "a a a a a a", "é ß   漢 x " * 9):
        assert simhash(text.encode()) % (1 << 64) == naive_simhash(text.lower() if text.isascii() else text)


def test_all_close_pairs_are_found(spark):
    rng = random.Random(3)
    prints = {0, -1, 1 << 62}
    for _ in range(60):
        seed = rng.getrandbits(64)
        for bits in range(7):
            flipped = seed
            for b in rng.sample(range(64), bits):
                flipped ^= 1 << b
            prints.add(flipped - (1 << 64) if flipped >> 63 else flipped)
    want = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4}
    got = near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    assert len(got) == len(want) > 100 and set(map(tuple, got)) == want


def test_multiplied_fingerprints_are_not_broadcast(spark):
    """Few distinct fingerprints become 66 times as many rows, which no size
    estimate foresees."""
    links = near_links(spark.range(50).selectExpr("xxhash64(id) AS fingerprint").distinct())
    links.collect()
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_pairs_beside_a_crowd_are_not_broadcast(spark):
    rows = spark.range(50).selectExpr("IF(id < 30, id << 32, xxhash64(id)) AS fingerprint")
    plan = near_links(rows, crowd=20)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and not [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "bit_count" in line]


@pytest.mark.parametrize("max_bits", [2, 3, 4])
def test_crowded_halves_connect_the_same_fingerprints_with_fewer_links(spark, max_bits):
    rng = random.Random(max_bits)
    # All fingerprints within two bits of one, and a loose group.
    prints = {0x0123456789ABCDEF ^ (1 << i | 1 << j) for i in range(64) for j in range(i + 1)} | {0x0123456789ABCDEF}
    for _ in range(60):
        flipped = 0x8123456700000001 - (1 << 64)
        for b in rng.sample(range(63), rng.randrange(5)):
            flipped ^= 1 << b
        prints.add(flipped)
    prints = {p - (1 << 64) if p >> 63 == 1 else p for p in prints}
    pairs = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= max_bits]
    rows = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    got = [tuple(r) for r in near_links(rows, max_bits, crowd=20).collect()]
    assert all(((a ^ b) % (1 << 64)).bit_count() <= max_bits for a, b in got)
    assert components(prints, got) == components(prints, pairs)
    assert len(got) == len(set(got)) and (max_bits < 4 or len(got) < len(pairs) / 10)


def test_groups_match_brute_force(spark, documents, odd_rows):
    rng = random.Random(5)
    rows = list(odd_rows)
    for i in range(20):
        words = [str(rng.random()) for _ in range(150)]
        for copy in range(4):
            words[rng.randrange(150)] = "changed"
            rows.append((100 + 10 * i + copy, " ".join(words)))
    got = near_duplicates(documents(rows)).collect()
    prints = {r.fingerprint for r in got}
    links = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4]
    group = components(prints, links)
    least = {}
    for r in got:
        if r.doc_id is not None:
            least[group[r.fingerprint]] = min(r.doc_id, least.get(group[r.fingerprint], r.doc_id))
    assert len(got) == len(rows)
    assert all(r.component_id == least.get(group[r.fingerprint]) for r in got)
    assert near_duplicates(documents(rows).limit(0)).collect() == []


def test_components_of_paths_stars_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (3, 2), (2, 3), (-5, 9)]
    edges += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(110)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    edges = [(a, b) for a, b in edges if a != b]
    assert got == components({n for e in edges for n in e}, edges)
