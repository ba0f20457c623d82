"""Coordinated reviewers, rating confidence, telling sentences and search on built rows."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from aspectlens.operators import models
from aspectlens.operators.confidence import chance_right
from aspectlens.operators.coordination import coordinated_groups
from aspectlens.operators.evidence import sentences, telling_sentences
from aspectlens.operators.geo import overlap_pairs
from aspectlens.plans import insights
from tests.conftest import assert_same_rows, data_dir, rows_of_spark


def _groups(rows, min_shared=3):
    visits = defaultdict(list)
    for _, user, business, stars, date in rows:
        if user is not None and stars is not None:
            visits[business, stars].append((user, date))
    shared = defaultdict(set)
    for (business, _), those in visits.items():
        for (a, at), (b, bt) in combinations(those, 2):
            if a != b and abs(at - bt) <= timedelta(days=7):
                shared[min(a, b), max(a, b)].add(business)
    shared = {pair: found for pair, found in shared.items() if len(found) >= min_shared}
    group = {user: user for pair in shared for user in pair}
    for _ in group:
        for a, b in shared:
            group[a] = group[b] = min(group[a], group[b])
    return sorted((user, name, list(group.values()).count(name), sum(user in pair for pair in shared),
                   len(set().union(*[found for pair, found in shared.items() if user in pair]))) for user, name in group.items())


@pytest.mark.parametrize("seed", [1, 2])
def test_coordinated_reviewers_equal_brute_force(spark, seed):
    # Made-up reviews: one business holds a third of them, and dates lie on the edge of a week.
    rng = random.Random(seed)
    start = datetime(2019, 12, 28)
    rows = [(str(i), rng.choice([None, *[f"u{rng.randrange(30):02d}"] * 20]), "b0" if rng.random() < 0.3 else f"b{rng.randrange(25)}",
             rng.choice([None, 1.0, 5.0, 5.0]), start + timedelta(days=rng.randrange(0, 90, 1), seconds=rng.choice([0, 0, 1])))
            for i in range(420)]
    rows += rows[:20]
    reviews = spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars double, date timestamp")
    got = coordinated_groups(reviews).select("user_id", "group_id", "group_size", "n_partners", "n_businesses")
    expected = _groups(rows)
    assert expected and sorted(tuple(r) for r in got.collect()) == expected


def test_chance_right_is_the_best_rising_fit(spark):
    rng = random.Random(3)
    scores = [("s", aspect, str(i), f"r{i}", rng.choice([1, 2, 3]), float(rng.randrange(30, 100)), True)
              for aspect in ("food", "price") for i in range(60)]
    rows = [(s, a, i, r, k, *[p if k == c else 0.0 for c in (1, 2, 3)], ok) for s, a, i, r, k, p, ok in scores]
    parsed = spark.createDataFrame(rows, "shard string, aspect string, row_index string, review_id string, rating int, "
                                         "prob_pos double, prob_neu double, prob_neg double, scored boolean")
    truth = {f"r{i}": rng.choice([1, 2, 3]) for i in range(0, 60, 2)}
    labels = spark.createDataFrame([(r, "food", label) for r, label in truth.items()], "review_id string, aspect string, label int")
    got = {(r["aspect"], r["row_index"]): r["chance_right"] for r in chance_right(parsed, labels).collect()}
    assert len(got) == 120 and all(got["price", str(i)] is None for i in range(60))
    right = defaultdict(list)
    for _, aspect, _, r, k, p, _ in scores:
        if aspect == "food" and r in truth:
            right[p].append(float(truth[r] == k))
    steps = sorted(right)

    def mean(low, high):
        inside = [x for p in steps[low:high + 1] for x in right[p]]
        return sum(inside) / len(inside)

    # The best rising fit at a point is the largest, over starts, of the smallest mean over ends.
    fit = {p: max(min(mean(a, b) for b in range(i, len(steps))) for a in range(i + 1)) for i, p in enumerate(steps)}
    for _, aspect, i, _, _, p, _ in scores:
        if aspect == "food":
            below, above = max([x for x in steps if x <= p], default=steps[0]), min([x for x in steps if x >= p], default=steps[-1])
            share = 0 if above <= below else (p - below) / (above - below)
            want = fit[above] if p < steps[0] else fit[below] + share * (fit[above] - fit[below])
            assert got[aspect, i] == pytest.approx(want, abs=1e-9)


@pytest.mark.parametrize("setting", [{"kind": "naive_bayes"}, {"kind": "logistic", "max_iter": 20}])
def test_telling_sentence_equals_leaving_each_out(spark, setting):
    # Made-up training texts and reviews.
    train = spark.createDataFrame([(1, "great tasty soup"), (1, "great warm bread"), (2, "plain soup"), (2, "plain bread okay"),
                                   (3, "cold awful soup"), (3, "awful bread cold")], "label int, text string")
    fitted = {"food": models.fit_aspect_model(train, "food", ["the"], setting)}
    texts = {"a": "The soup was cold. It was awful!  Great bread\nplain room", "b": "great", "c": "...! 12 3", "d": "soup. soup. bread",
             "e": "", "f": "Été. cold; cold? okay"}
    reviews = spark.createDataFrame(list(texts.items()), "review_id string, text string")
    got = {r["review_id"]: r for r in telling_sentences(reviews, fitted).collect()}
    assert set(got) == {"a", "b", "d", "f"}
    parts = {r["review_id"]: r["s"] for r in reviews.select("review_id", sentences(F.col("text")).alias("s")).collect()}
    assert parts["a"] == ["The soup was cold", "It was awful", "Great bread", "plain room"] and parts["f"] == ["Été", "cold; cold", "okay"]
    cut = [(key, i, ". ".join(s for j, s in enumerate(parts[key]) if j != i)) for key in got for i in range(-1, len(parts[key]))]
    scored = models.aspect_outputs(fitted["food"].transform(spark.createDataFrame(cut, "review_id string, i int, text string")), "food")
    percent = {(r["review_id"], r["i"]): r for r in scored.collect()}
    for key, row in got.items():
        column = ("food_pos", "food_neu", "food_neg")[percent[key, -1]["food_rating"] - 1]
        left = [percent[key, i][column] for i in range(len(parts[key]))]
        assert row["rating"] == percent[key, -1]["food_rating"]
        assert left[row["position"] - 1] == pytest.approx(min(left), abs=1e-9)
        assert row["sentence"] == parts[key][row["position"] - 1]
        assert row["drop"] == pytest.approx(percent[key, -1][column] - min(left), abs=1e-9)
    assert got["d"]["position"] in (1, 3) and got["b"]["position"] == 1


def test_search_ignores_case_punctuation_and_order(spark):
    folder = data_dir("sf0.001")
    plain = rows_of_spark(insights.search_reviews(spark, folder, ("cold food",)).drop("question"))
    assert plain and plain == rows_of_spark(insights.search_reviews(spark, folder, ("FOOD, cold?!",)).drop("question"))
    assert insights.search_reviews(spark, folder, ("", "zzzz")).isEmpty()


def test_star_history_ends_at_the_current_reviews(spark):
    from aspectlens.plans import jobs
    folder = data_dir("odd")
    history = insights.star_history(spark, folder)
    latest = history.groupBy("business_id").agg(F.max_by(F.struct("n_reviews", "mean_stars"), "month").alias("x")).select(
        "business_id", "x.*").where("n_reviews > 0")
    now = jobs.edited_review_table(spark, folder).groupBy("business_id").agg(F.count(F.lit(1)), F.avg("stars"))
    assert_same_rows(rows_of_spark(latest), rows_of_spark(now))


def test_competitors_of_several_shared_categories_need_no_grouping(spark):
    rows = [("a", "A", 43.0, -79.0, "Restaurants, Pizza, Bars, Pizza"), ("b", "B", 43.01, -79.0, "Bars, Food, Pizza, Sushi Bars"),
            ("c", "C", 43.02, -79.0, "Sushi Bars"), ("d", "A", 43.0, -79.0, "Pizza"), ("e", "E", 44.0, -79.0, "Pizza"), ("f", "F", 43.0, -79.0, None)]
    pairs = overlap_pairs(spark.createDataFrame(rows, "business_id string, name string, latitude double, longitude double, categories string"))
    got = sorted((r["target_id"], r["competitor_id"], r["competitor_name"], r["n_shared"]) for r in pairs.collect())
    assert got == [("a", "b", "B", 2), ("b", "a", "A", 2), ("b", "c", "C", 1), ("b", "d", "A", 1), ("c", "b", "B", 1), ("d", "b", "B", 1)]
    assert "Aggregate" not in pairs._jdf.queryExecution().optimizedPlan().toString()
