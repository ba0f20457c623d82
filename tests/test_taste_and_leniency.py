"""Recommendations and leniency-adjusted stars against brute force on built reviews."""

from __future__ import annotations

import random
from collections import defaultdict
from math import sqrt

import numpy as np
import pytest

from aspectlens.operators.leniency import adjusted_stars
from aspectlens.operators.recommend import recommend, score_factors

SCHEMA = "review_id string, user_id string, business_id string, stars double"


def _reviews(seed, n, users, businesses):
    rng = random.Random(seed)
    return [(str(i), rng.choice([None, *[f"u{rng.randrange(users)}"] * 30]), f"b{int(businesses * rng.random() ** 2)}",
             rng.choice([None, 1.0, 2.0, 3.0, 4.0, 5.0, 5.0, 5.0])) for i in range(n)]


def _recommended(rows, k=10):
    stars = defaultdict(list)
    for _, user, business, value in rows:
        if user is not None:
            stars[user, business] += [] if value is None else [value]
    likes, likers = defaultdict(set), defaultdict(set)
    for (user, business), values in stars.items():
        if values and sum(values) / len(values) >= 4:
            likes[user].add(business)
            likers[business].add(user)
    both = defaultdict(lambda: defaultdict(int))
    for own in likes.values():
        for a in own:
            for b in own - {a}:
                both[a][b] += 1
    out = {}
    for user, own in likes.items():
        scores = defaultdict(float)
        for a in own:
            for b, n in both[a].items():
                if (user, b) not in stars:
                    scores[b] += n / sqrt(len(likers[a]) * len(likers[b]))
        best = sorted(scores, key=lambda b: (-round(scores[b], 9), b))[:k]
        out |= {(user, rank): (b, pytest.approx(scores[b])) for rank, b in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("block", [4, 128])
def test_recommendations_equal_brute_force(spark, block):
    rows = _reviews(4, 1_500, 90, 60) + [(f"h{i}", "heavy", f"b{i}", 5.0) for i in range(400)]
    got = recommend(spark.createDataFrame(rows, SCHEMA), block=block).collect()
    assert {(r["user_id"], r["rank"]): (r["business_id"], r["score"]) for r in got} == _recommended(rows)
    assert recommend(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("tile_most", [300, 2_000_000])
@pytest.mark.parametrize(("users", "businesses"), [(600, 25), (25, 600)])
def test_recommendations_of_many_reviewers_or_businesses(spark, users, businesses, tile_most):
    rows = _reviews(6, 1_200, users, businesses)
    got = recommend(spark.createDataFrame(rows, SCHEMA), k=4, tile_most=tile_most).collect()
    assert {(r["user_id"], r["rank"]): (r["business_id"], r["score"]) for r in got} == _recommended(rows, k=4)


def test_reviewers_of_everything_make_no_pairs_of_all_businesses(spark):
    likes = spark.createDataFrame([(u, b) for u in range(6) for b in range(u, 400)], "user_id long, business_id long")
    left, _, right, _ = score_factors(likes)
    assert (left.count(), right.count()) == (6 * 5, likes.count())


def test_recommendations_shuffle_numbers_not_ids(spark):
    plan = recommend(spark.createDataFrame(_reviews(5, 200, 20, 20), SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert "user_id_number" in plan and "business_id_number" in plan


def test_adjusted_stars_equal_dense_solution(spark):
    rows = _reviews(8, 3_000, 150, 80) + [(f"h{i}", f"u{i % 150}", "hot", float(1 + i % 5)) for i in range(1_500)]
    rows += [(f"g{i}", "generous", f"b{i % 80}", 5.0) for i in range(300)] + [("o", "only", "alone", 1.0)]
    used = [r for r in rows if r[1] is not None and r[3] is not None]
    names = {key: at for at, key in enumerate(dict.fromkeys([("b", r[2]) for r in used] + [("u", r[1]) for r in used]))}
    design = np.zeros((len(used), len(names)))
    for at, (_, user, business, _) in enumerate(used):
        design[at, names["b", business]] = design[at, names["u", user]] = 1
    stars = np.array([r[3] for r in used])
    effects = np.linalg.solve(design.T @ design + 5 * np.eye(len(names)), design.T @ (stars - stars.mean()))
    got = adjusted_stars(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["business_id"] for r in got} == {r[2] for r in used}
    for row in got:
        own = [r[3] for r in used if r[2] == row["business_id"]]
        assert (row["n_reviews"], row["mean_stars"]) == (len(own), pytest.approx(sum(own) / len(own)))
        assert row["adjusted_stars"] == pytest.approx(stars.mean() + effects[names["b", row["business_id"]]], abs=1e-3)
    assert adjusted_stars(spark.createDataFrame([("1", None, "b", 3.0)], SCHEMA)).collect() == []
