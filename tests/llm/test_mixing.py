"""Raking to margins and drawing documents by the fitted chances."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aspectlens.llm.mixing import fit_chances, rake, sample_mix


def test_raked_margins_match_and_keep_odds():
    tokens = np.random.default_rng(2).uniform(1, 9, (4, 3, 2))
    targets = [np.array([0.4, 0.3, 0.2, 0.1]), np.array([0.5, 0.25, 0.25]), np.array([0.7, 0.3])]
    weights, gap = rake(tokens, targets)
    assert gap < 1e-6
    for axis, target in enumerate(targets):
        assert weights.sum(axis=tuple({0, 1, 2} - {axis})) == pytest.approx(target, abs=1e-6)
    odds = lambda x: x[0, 0, 0] * x[1, 1, 0] / x[0, 1, 0] / x[1, 0, 0]
    assert odds(weights) == pytest.approx(odds(tokens))


def test_impossible_targets_end_with_a_gap():
    weights, gap = rake(np.array([[[1.0]], [[0.0]]]), [np.array([0.5, 0.5]), np.ones(1), np.ones(1)])
    assert weights.sum() == pytest.approx(1) and gap == pytest.approx(0.5)


def _docs(spark, n=6_000):
    word = F.concat(F.lit("w"), (F.xxhash64("id") % 50).cast("string"))
    return spark.range(n).select(F.col("id").alias("doc_id"), F.repeat(F.concat(word, F.lit(" ")), 20).alias("text"),
                                 F.when(F.col("id") % 10 < 8, "big").otherwise("small").alias("source"),
                                 F.when(F.col("id") % 7 < 5, "en").otherwise("fr").alias("lang"))


def test_drawn_tokens_have_the_target_shares(spark):
    docs = _docs(spark)
    drawn = sample_mix(docs, {"source": {"big": 0.6, "small": 0.4}, "lang": {"en": 0.5, "fr": 0.5}}).toPandas()
    tokens = drawn["text"].str.len()
    assert tokens[drawn["source"] == "big"].sum() / tokens.sum() == pytest.approx(0.6, abs=0.04)
    assert tokens[drawn["lang"] == "en"].sum() / tokens.sum() == pytest.approx(0.5, abs=0.04)
    again = sample_mix(docs, {"source": {"big": 0.6, "small": 0.4}, "lang": {"en": 0.5, "fr": 0.5}}).toPandas()
    assert set(again["doc_id"]) == set(drawn["doc_id"])


def test_rare_source_reaches_its_share(spark):
    docs = _docs(spark, 60_000).withColumn("source", F.when(F.col("doc_id") % 100 == 0, "rare").otherwise("big"))
    drawn = sample_mix(docs, {"source": {"big": 0.5, "rare": 0.5}}).toPandas()
    tokens = drawn["text"].str.len()
    assert tokens[drawn["source"] == "rare"].sum() / tokens.sum() == pytest.approx(0.5, abs=0.06)


def test_very_rare_source_reaches_a_small_share():
    cells = pd.DataFrame({"source": ["rare", "big"], "lang": "en", "topic": "0", "tokens": [1.0, 9_999.0]})
    chance = fit_chances(cells, {"source": {"rare": 0.001, "big": 0.999}}).set_index("source")["chance"]
    assert chance["rare"] * 1 / (chance["rare"] * 1 + chance["big"] * 9_999) == pytest.approx(0.001, rel=0.1)


def test_columns_named_like_helpers_stay(spark):
    docs = _docs(spark, 500).withColumns({name: F.lit("own") for name in ("_lang", "_source", "_topic", "_chance", "_b0")})
    drawn = sample_mix(docs)
    assert drawn.columns == [*docs.columns, "chance"]
    assert {tuple(r) for r in drawn.select("_lang", "_source", "_topic", "_chance", "_b0").collect()} == {("own",) * 5}


def test_each_of_many_sources_has_its_own_target(spark):
    small = F.concat(F.lit("s"), (F.col("doc_id") % 299).cast("string"))
    docs = _docs(spark, 30_000).withColumn("source", F.when(F.col("doc_id") % 50 == 0, "wanted").otherwise(small))
    docs = docs.where("source != 'wanted' or doc_id % 1000 = 0")
    drawn = sample_mix(docs, {"source": {"s1": 0.5, "wanted": 0.5}}).toPandas()
    assert set(drawn["source"]) == {"s1", "wanted"}


def test_odd_rows(spark):
    rows = [(1, None, None, None, 5, "x"), (2, "", "s", "en", 5, "x"), (None, "a few words", None, "en", None, None),
            (4, "a few words", "s", None, 5, "x"), (4, "a few words", "s", None, 5, "x"), (5, "word " * 30_000, "s", "en", 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, chance int, topic string")
    got = sample_mix(docs)
    assert got.columns == docs.columns
    assert {1, 2} <= {r["doc_id"] for r in got.collect()}
    assert sample_mix(docs.limit(0)).collect() == []
