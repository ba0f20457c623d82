"""Trained models and what is made from them: choices, topics and the scorecard of raw reviews."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors

from aspectlens.operators import models as model_ops
from aspectlens.operators import topics, words
from aspectlens.plans import jobs, relational, text
from tests.conftest import data_dir

FOLDER = data_dir("sf0.01")


def test_an_aspect_without_every_label_is_refused(spark):
    train = spark.createDataFrame([(1, "good food"), (3, "bad food")], "label int, text string")
    with pytest.raises(ValueError, match=r"'food'.*\[2\]"):
        model_ops.fit_aspect_model(train, "food", [])


def test_scorecard_of_raw_reviews(spark):
    corpus = Counter(r["business_id"] for r in relational.review_corpus(spark, FOLDER).collect())
    composites = defaultdict(list)
    for r in text.review_polarity_scores(spark, FOLDER).collect():
        composites[r["id"]].append(r["composite"])
    assert {b: len(found) for b, found in composites.items()} == corpus
    card = jobs.raw_review_scorecard(spark, FOLDER).collect()
    assert {r["business_id"] for r in card} == set(corpus) and len(card) == len(corpus)
    for r in card:
        for aspect in "fps":
            assert sum(r[f"{aspect}_{c}"] for c in ("positive", "neutral", "negative")) == corpus[r["business_id"]]
        found = composites[r["business_id"]]
        assert r["v_composite"] == pytest.approx(sum(found) / len(found), abs=0.00501)


def test_corpus_and_polarity_of_one_language(spark):
    found = {r["review_id"]: r["language"] for r in text.detect_review_language(spark, FOLDER).collect()}
    everything = {r["review_id"] for r in relational.review_corpus(spark, FOLDER).collect()}
    french = {i for i in everything if found[i] == "fr"}
    assert french and french != everything
    assert {r["review_id"] for r in relational.review_corpus(spark, FOLDER, "fr").collect()} == french
    assert {r["review_id"] for r in text.lexicon_polarity(spark, FOLDER, "fr").collect()} == french


def test_scorecard_without_unscored_reviews(spark):
    full = {r["business_id"]: r for r in relational.business_scorecard(spark, FOLDER).collect()}
    scored = {r["business_id"]: r for r in relational.business_scorecard(spark, FOLDER, include_unscored=False).collect()}
    left_out = Counter(r["business_id"] for r in relational.import_aspect_scores(spark, FOLDER)
                       .where("not scored and aspect = 'food' and rating = 2").collect())
    assert scored and set(scored) <= set(full)
    for business, r in scored.items():
        assert r["f_neutral"] == full[business]["f_neutral"] - left_out[business]
        assert (r["f_positive"], r["v_composite"]) == (full[business]["f_positive"], full[business]["v_composite"])


def test_negations_can_stay_in_what_classifiers_read(spark):
    # Made-up word list and reviews.
    word_list = spark.createDataFrame([("stop", "en", "the", None), ("stop", "en", "not", None), ("negator", "en", "not", None),
                                       ("negator", "en", "never", None)], "kind string, lang string, word string, weight double")
    assert words.stop_words(word_list) == ["not", "the"]
    assert words.stop_words(word_list, keep_negations=True) == ["the"]
    reviews = spark.createDataFrame([("a", "Not the best")], "review_id string, text string")
    read = [words.with_tokens(reviews, word_list, keep_negations=keep).first()["tokens"] for keep in (False, True)]
    assert read == [["best"], ["not", "best"]]


def test_topics_part_two_vocabularies(spark):
    # Made-up texts: each is about food or about parking, and one has no words.
    rng = np.random.default_rng(3)
    rows = [(i, Vectors.sparse(40, {int(j) + 20 * (i % 2): 1.0 + int(j) % 3 for j in rng.choice(20, 8, replace=False)})) for i in range(600)]
    texts = spark.createDataFrame([*rows, (600, Vectors.sparse(40, {}))], ["id", "tf"]).repartition(3)
    found, prior = topics.fit_topics(texts, 40, 2, 10, seed=1)
    assert found.shape == (2, 40) and {int(x) for x in found[:, :20].sum(axis=1) > found[:, 20:].sum(axis=1)} == {0, 1}
    mixtures = {r["id"]: r["topic_mixture"] for r in topics.topic_mixtures(texts, found, prior).collect()}
    first = mixtures[0].index(max(mixtures[0]))
    assert len(mixtures) == 601 and mixtures.pop(600) == [0, 0]
    assert all(m[(first + i) % 2] > 0.8 for i, m in mixtures.items())


def test_mixtures_settle_where_a_plain_step_leaves_them():
    rng = np.random.default_rng(4)
    sizes, prior = rng.integers(1, 60, 300), np.full(4, 0.25)
    weights, counts = 1 + 0.1 * rng.random((4, sizes.sum())), rng.integers(1, 9, sizes.sum()).astype(float)
    found = topics._infer(weights, counts, sizes, prior)
    assert found.sum(axis=0) == pytest.approx(1 + np.add.reduceat(counts, np.cumsum(sizes) - sizes))
    theta = np.exp(topics._digamma(found))
    share = counts / (weights * np.repeat(theta, sizes, axis=1)).sum(axis=0)
    again = prior[:, None] + theta * np.add.reduceat(weights * share, np.cumsum(sizes) - sizes, axis=1)
    assert np.abs(again - found).mean(axis=0).max() <= 2 * topics.SETTLED
