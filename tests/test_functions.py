"""Column expressions and small operators on built rows, including odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aspectlens.functions.numbers import argmax_class, mean_hundredths, parse_probability, ten_thousandths
from aspectlens.functions.text import ascii_words, city_key, clean_text
from aspectlens.operators.cohort import select_cohort
from aspectlens.operators.geo import lookup_by_name, specific_category_list
from aspectlens.operators.language import with_language


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text, expected", [
    ("tensor(87.1234)", 87.1234), ("tensor(1.2000e-05)", 1.2e-05), ("87.25", 87.25),
    ("0", 0.0), ("100.", 100.0), (".5", 0.5), ("", None), (None, None), ("n/a", None),
])
def test_parse_probability(spark, text, expected):
    got = _one(spark, parse_probability, text, "string")
    assert got == expected if expected is None else abs(got - expected) < 1e-12


@pytest.mark.parametrize("scores, expected", [
    ([0.285], 0.29), ([-0.285], -0.29), ([0.284, 0.285], 0.28), ([0.005], 0.01),
    ([-0.0049], 0.0), ([None, 0.5], 0.25), ([None, None], None), ([1.0, 1.0, 1.0], 1.0),
])
def test_mean_rounds_half_away_on_exact_decimals(spark, scores, expected):
    df = spark.createDataFrame([(s,) for s in scores], "s double")
    row = df.agg(F.sum(ten_thousandths(F.col("s"))).alias("u"), F.count(F.lit(1)).alias("n")) \
        .select(mean_hundredths(F.col("u"), F.col("n")).alias("m")).first()
    assert row["m"] == expected


def test_argmax_first_wins_ties(spark):
    df = spark.createDataFrame([(50.0, 50.0, 0.0), (10.0, 45.0, 45.0), (0.0, 0.0, 100.0)], "a double, b double, c double")
    got = [r[0] for r in df.select(argmax_class(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == [1, 2, 3]


def test_cohort_substring_and_token_modes(spark):
    # Made-up businesses covering each position of the category and city variants.
    rows = [
        ("first", "Toronto", "Restaurants, Pizza"), ("middle", "Toronto", "Pizza, Restaurants, Bars"),
        ("last", "Toronto", "Pizza, Restaurants"), ("alone", "Toronto", "Restaurants"),
        ("lower", "Toronto", "restaurants, Pizza"), ("north", "North Toronto", "Restaurants, Cafes"),
        ("spaced", "Toronto ", "Restaurants, Cafes"), ("lowcity", "toronto", "Restaurants, Cafes"),
        ("nullcat", "Toronto", None), ("nullcity", None, "Restaurants, Cafes"), ("empty", "Toronto", ""),
    ]
    df = spark.createDataFrame(rows, "business_id string, city string, categories string")
    substring = {r[0] for r in select_cohort(df).collect()}
    token = {r[0] for r in select_cohort(df, match="token").collect()}
    assert substring == {"first", "middle", "north", "spaced"}
    assert token == {"first", "middle", "last", "alone", "north", "spaced"}


def test_clean_text_removes_only_the_rare_sequence(spark):
    # A made-up review holding the four-character sequence once and ordinary punctuation.
    text = "Great food!\n'ok then. Don't miss it, REALLY.\n'X stays"
    got = _one(spark, clean_text, text, "string")
    assert got == "great foodk then. don't miss it, really.\n'x stays"
    assert _one(spark, clean_text, None, "string") is None


def test_ascii_words_and_city_key(spark):
    assert _one(spark, ascii_words, "Café au-lait, 10/10!! NICE", "string") == \
        ["caf", "au", "lait", "nice"]
    assert _one(spark, ascii_words, None, "string") == []
    assert _one(spark, city_key, "  North   York ", "string") == "north york"


def test_specific_categories_drop_only_exact_generic_entries(spark):
    got = _one(spark, specific_category_list, "Food, Restaurants, Food Trucks, Restaurants, , Pizza", "string")
    assert got == ["Food Trucks", "Pizza"]


def test_lookup_binds_names_with_quotes(spark):
    # Made-up scorecard rows whose names would break SQL built by concatenation.
    cols = ("business_id string, name string, stars double, review_count bigint, v_composite double, "
            "f_positive bigint, f_neutral bigint, f_negative bigint, p_positive bigint, p_neutral bigint, "
            "p_negative bigint, s_positive bigint, s_neutral bigint, s_negative bigint")
    rows = [("b2", "Joe's \"Diner\"", 4.0, 10, -0.049, 1, 1, 1, 2, 3, 4, 1, 1, 1),
            ("b1", "Joe's \"Diner\"", 3.5, 5, 0.1, 1, 1, 1, 1, 1, 1, 1, 1, 1),
            ("b3", "' OR 1=1 --", 3.0, 1, None, 1, 1, 1, 1, 1, 1, 1, 1, 1)]
    card = spark.createDataFrame(rows, cols)
    hit = lookup_by_name(card, "Joe's \"Diner\"").collect()
    assert [(r["business_id"], r["overall_sentiment"], r["reviews_analysed"]) for r in hit] == [("b1", "0.10", 3)]
    assert lookup_by_name(card, "' OR 1=1 --").first()["overall_sentiment"] is None
    assert lookup_by_name(card, "joe's \"diner\"").count() == 0


def test_spread_only_repartitions_narrow_inputs(spark):
    from aspectlens.sources.tables import spread
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(100).coalesce(1)
    wide = spark.range(0, 100, 1, cores * 2)
    assert spread(narrow).rdd.getNumPartitions() == cores
    assert spread(wide) is wide
    assert sorted(r[0] for r in spread(narrow).collect()) == list(range(100))


WORDS = [("the", "en"), ("was", "en"), ("the", "en"), ("la", "fr"), ("était", "fr"), ("la", "es"), (None, "es")]


def _detected(spark, texts, words=WORDS):
    word_list = spark.createDataFrame([(word, "stop", lang, None) for word, lang in words], "word string, kind string, lang string, weight double")
    return with_language(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), word_list)


def test_language_of_odd_texts(spark):
    texts = ["The soup was THE best", "la la soupe", "Était-ce la soupe, the soup", "the la", "soup", "", None, "12 !"]
    got = _detected(spark, texts)
    assert got.columns == ["id", "text", "n_en", "n_fr", "n_es", "n_de", "language"]
    assert [tuple(r)[2:] for r in got.orderBy("id").collect()] == [
        (2, 0, 0, 0, "en"), (0, 1, 1, 0, "fr"), (1, 2, 1, 0, "fr"), (1, 1, 1, 0, "en"), *[(0, 0, 0, 0, "und")] * 4]
    assert {r["language"] for r in _detected(spark, texts, []).collect()} == {"und"}


def test_filter_on_language_splits_each_text_once(spark):
    english = _detected(spark, ["the soup", "la soupe"]).where(F.col("language") == "en").select("id")
    assert english._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
    assert [r["id"] for r in english.collect()] == [0]
