"""Reviewer-network operators against brute force on small built tables."""

from __future__ import annotations

import itertools
from collections import defaultdict

import pytest

from aspectlens.operators import graph
from tests.conftest import data_dir

# Made-up reviewer links: four busy reviewers (h1..h4) cover most businesses,
# a few ordinary reviewers add single links, and some rows are odd on purpose.
LINKS = [
    *[(f"h{u}", f"b{b}") for u in (1, 2, 3, 4) for b in range(1, 9) if (u + b) % 5 != 0],
    ("u1", "b1"), ("u1", "b2"), ("u2", "b1"), ("u2", "b2"), ("u3", "b2"), ("u3", "b9"),
    ("u4", "b9"), ("u4", "b10"), ("u5", "b11"),
    ("u1", "b1"),            # repeated row
    (None, "b1"), (None, "b2"),  # reviewer unknown
    ("u6", "gone"),          # business absent from the business table
]
BUSINESSES = [f"b{i}" for i in range(1, 13)]


def _edges(spark):
    reviews = spark.createDataFrame(LINKS, "user_id string, business_id string")
    business = spark.createDataFrame([(b,) for b in BUSINESSES], "business_id string")
    return graph.reviewer_edges(reviews, business)


def _brute_pairs(min_shared):
    users = defaultdict(set)
    for u, b in LINKS:
        if u is not None and b in BUSINESSES:
            users[b].add(u)
    out = []
    for x, y in itertools.combinations(sorted(users), 2):
        n = len(users[x] & users[y])
        if n >= min_shared:
            out.append((x, y, n))
    return sorted(out)


@pytest.mark.parametrize("heavy_degree", [1, 2, 3, 5, 1000])
@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_shared_pairs_equal_brute_force(spark, heavy_degree, min_shared):
    got = graph.shared_reviewer_pairs(_edges(spark), min_shared, heavy_degree)
    assert sorted(tuple(r) for r in got.collect()) == _brute_pairs(min_shared)


def test_shared_counts_of_several_blocks_equal_brute_force(spark):
    from aspectlens.operators.overlap import shared_counts
    # Made-up links: 60 items with letters beyond ASCII, members of 1 to 50 items.
    links = {(f"m{m}", f"{'aZ\u00e9\U0001f600'[i % 4]}{i}") for m in range(40) for i in range(60) if (i * 7 + m * m) % 50 < m + 1}
    members = defaultdict(set)
    for m, i in links:
        members[i].add(m)
    expected = {(a, b): n for a, b in itertools.combinations(sorted(members), 2) if (n := len(members[a] & members[b])) >= 2}
    df = spark.createDataFrame(sorted(links), "member string, item string")
    for heavy_degree in (0, 20, 100):
        got = shared_counts(df, 2, heavy_degree, block_items=16).collect()
        assert len(got) == len(expected) and {(r[0], r[1]): r[2] for r in got} == expected


def test_pairs_of_busy_reviewers_are_not_shuffled(spark):
    # Made-up reviewers: 3 of 900 businesses each. 404,550 pairs are results and leave their task once.
    df = spark.createDataFrame([(f"u{u}", f"b{b}") for u in range(3) for b in range(900)], "user_id string, business_id string")
    pairs = graph.shared_reviewer_pairs(df)
    assert pairs.count() == 900 * 899 // 2
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert "Join Inner, (user_id" not in plan and "Aggregate [business_a" not in plan


def test_components_equal_union_find(spark):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_user = defaultdict(set)
    for u, b in LINKS:
        if u is not None and b in BUSINESSES:
            by_user[u].add(b)
    for bs in by_user.values():
        first, *rest = sorted(bs)
        find(first)
        for b in rest:
            ra, rb = find(first), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    label = {b: find(b) for b in parent}
    size = defaultdict(int)
    for v in label.values():
        size[v] += 1
    expected = sorted((b, label[b], size[label[b]]) for b in label)
    got = graph.connected_components(_edges(spark))
    assert sorted(tuple(r) for r in got.collect()) == expected


def test_nearest_neighbours_with_crowds_equal_brute_force(spark):
    import math

    from aspectlens.operators.geo import nearest_neighbours
    # Made-up locations: a crowd of six at one address, a pair sharing another,
    # equal distances in several directions and a far-away outlier.
    pts = ([(f"c{i}", 43.65, -79.38) for i in range(6)]
           + [("p1", 43.66, -79.38), ("p2", 43.66, -79.38), ("e1", 43.65, -79.37),
              ("e2", 43.65, -79.39), ("e3", 43.64, -79.38), ("far", 45.0, -75.0)])
    df = spark.createDataFrame(pts, "business_id string, latitude double, longitude double")
    for k in (1, 3, 5, 8):
        expected = []
        for b, la, lo in pts:
            others = sorted((math.sqrt((la2 - la) ** 2 + (lo2 - lo) ** 2), b2)
                            for b2, la2, lo2 in pts if b2 != b)
            expected += [(b, r + 1, n, d) for r, (d, n) in enumerate(others[:k])]
        got = sorted(tuple(r) for r in nearest_neighbours(df, k=k).collect())
        assert [g[:3] for g in got] == [e[:3] for e in sorted(expected)]
        assert all(abs(g[3] - e[3]) < 1e-12 for g, e in zip(got, sorted(expected)))


def test_nearest_neighbours_in_a_dense_district_equal_brute_force(spark):
    import numpy as np

    from aspectlens.operators.geo import nearest_neighbours
    # Made-up locations: 20,000 businesses in one hundredth of a degree, and a few far apart.
    rng = np.random.default_rng(4)
    spots = np.vstack([rng.random((20_000, 2)) * 0.009 + [43.651, -79.389], rng.random((40, 2)) * 3 + [42, -80]])
    ids = [f"b{i:05d}" for i in range(len(spots))]
    df = spark.createDataFrame([(b, float(x), float(y)) for b, (x, y) in zip(ids, spots)],
                               "business_id string, latitude double, longitude double")
    got = {}
    for r in nearest_neighbours(df, k=3).collect():
        got.setdefault(r["business_id"], {})[r["rank"]] = r["neighbour_id"]
    for i, b in enumerate(ids):
        apart = ((spots - spots[i]) ** 2).sum(axis=1)
        apart[i] = np.inf
        near = np.argpartition(apart, 3)[:3]
        assert [got[b][rank] for rank in (1, 2, 3)] == [ids[j] for j in near[np.argsort(apart[near])]]
