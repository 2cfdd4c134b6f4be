import random

from hitlog.operators.overlap import overlap_groups


def by_hand(sets, least_items, least_overlap):
    sets = {o: s for o, s in sets.items() if len(s) >= least_items}
    group = {o: o for o in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if group[a] < group[b] and len(sets[a] & sets[b]) >= least_overlap * len(sets[a] | sets[b]):
                    group[b] = group[a]
                    changed = True
    members = list(group.values())
    return {(o, group[o], members.count(group[o]), len(sets[o])) for o in sets if members.count(group[o]) > 1}


def test_groups_match_brute_force(spark):
    rng = random.Random(2)
    sets = {}
    for i in range(250):
        # Made-up probes: items of very different frequency, some sets alike.
        base = rng.choice(list(sets.values())) if sets and rng.random() < 0.5 else set()
        sets[f"c{i}"] = base if base and rng.random() < 0.2 else set(sorted(base)[: rng.randrange(1, 9)]) | {f"u{int(300 * rng.random() ** 3)}" for _ in range(rng.randrange(1, 9))}
    rows = [(o, u) for o, s in sets.items() for u in s] * 2 + [(None, "u1"), ("c1", None)]
    items = spark.createDataFrame(rows, "owner string, item string")
    for least_items, least_overlap in ((3, 0.5), (1, 0.6), (2, 1.0)):
        want = by_hand(sets, least_items, least_overlap)
        assert set(map(tuple, overlap_groups(items, least_items, least_overlap).collect())) == want and len(want) > 5
    assert overlap_groups(items.limit(0), 3, 0.5).collect() == []


def test_items_that_all_have_do_not_compare_all(spark):
    """Made-up probes: 3,000 owners that differ in one of three items are one
    group, and as many that share one of three are none."""
    alike = spark.range(3000).selectExpr("concat('a', id) AS owner", "explode(array('x', 'y', concat('u', id))) AS item")
    apart = spark.range(3000).selectExpr("concat('b', id) AS owner", "explode(array('x', concat('v', id), concat('w', id))) AS item")
    groups = overlap_groups(alike.union(apart), 3, 0.5).groupBy("group_id", "group_size").count().collect()
    assert [tuple(g) for g in groups] == [("a0", 3000, 3000)]
