"""Prediction files: shard names, splitting of large shards, and pairing without review ids."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectlens.operators.scores import keyless_review_detail
from aspectlens.plans import jobs
from aspectlens.session import scratch_path
from tests.conftest import data_dir


def _predictions(spark, n, shard):
    return spark.range(n, numPartitions=16).select(
        F.col("id").cast("string").alias("row_index"), F.lit("b").alias("business_id"), F.sha2(F.col("id").cast("string"), 512).alias("text"),
        F.lit(1).alias("rating"), *[F.lit("1").alias(f"prob_{x}") for x in ("pos", "neu", "neg")],
        F.lit("r").alias("review_id"), F.lit("food").alias("aspect"), F.lit(shard).cast("string").alias("shard"))


def test_large_shard_becomes_several_files(spark):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        paths = jobs.write_prediction_files(_predictions(spark, 20_000, "one"), scratch_path(spark, "files"), ["food"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(spark.read.text(paths["food"]).inputFiles()) > 4
    assert jobs.read_prediction_files(spark, paths).count() == 20_000


def test_shard_names_stay_text(spark):
    rows = _predictions(spark, 3, "007").unionByName(_predictions(spark, 2, "0010"))
    back = jobs.read_prediction_files(spark, jobs.write_prediction_files(rows, scratch_path(spark, "files"), ["food"]))
    assert Counter(r["shard"] for r in back.collect()) == {"007": 3, "0010": 2}


def test_shard_folders_are_listed_once(spark, monkeypatch):
    names = ["007", "10", "a b:1%2F/é=.json", None]
    rows = reduce(DataFrame.unionByName, [_predictions(spark, n, name) for n, name in enumerate(names, 1)])
    paths = jobs.write_prediction_files(rows, scratch_path(spark, "files"), ["food"])
    listed, read = [], jobs.read_csv
    monkeypatch.setattr(jobs, "read_csv", lambda spark, path, *args, **more: listed.append(path) or read(spark, path, *args, **more))
    assert Counter(r["shard"] for r in jobs.read_prediction_files(spark, paths).collect()) == {name: n for n, name in enumerate(names, 1)}
    assert listed == [paths["food"]]


def test_keyless_detail_pairs_copies_one_to_one(spark):
    got = jobs.keyless_review_detail(spark, data_dir("sf0.01")).collect()
    rows = jobs.prediction_file_exchange(spark, data_dir("sf0.01")).where("text != ''").collect()
    cohort = {r[0] for r in spark.read.parquet(f"{data_dir('sf0.01')}/business.parquet")
              .where("contains(categories, 'Restaurants,') and contains(city, 'Toronto')").select("business_id").collect()}
    texts = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r["business_id"] in cohort:
            texts[r["business_id"], r["text"]][r["aspect"]].append((r["shard"], r["row_index"], r["rating"], r["prob_pos"], r["scored"]))
    expected = {}
    for key, aspects in texts.items():
        for number, (food, price, service) in enumerate(zip(*[sorted(aspects[a], key=lambda x: x[:2]) for a in ("food", "price", "service")]), 1):
            if service[4]:
                expected[*key, number] = (food[2:4], price[2:4], service[2:4])
    assert expected and len(got) == len(expected)
    assert {(r["business_id"], r["text"], r["occurrence"]): ((r["food_rating"], r["f_prob_pos"]), (r["price_rating"], r["p_prob_pos"]),
                                                            (r["service_rating"], r["s_prob_pos"])) for r in got} == expected


def test_repeated_texts_give_one_row_per_copy(spark):
    score = lambda aspect, shard, row, text, rating, scored=True: (aspect, shard, str(row), "b", text, rating, 90.0, 5.0, 5.0, scored)
    rows = [score(aspect, "s", n, "good food", 1 + n) for aspect in ("food", "price", "service") for n in range(3)]
    rows += [score("food", "r", 9, "good food", 3)]  # a fourth copy in one aspect only, first in order
    rows += [score(aspect, "s", 10, text, 1) for aspect, text in (("food", "tasty"), ("price", "cheap"), ("service", "quick"))]
    rows += [score(aspect, "s", 11, "", 1) for aspect in ("food", "price", "service")]
    rows += [score(aspect, "s", 12, "unscored", 2, False) for aspect in ("food", "price", "service")]
    scores = spark.createDataFrame(rows, "aspect string, shard string, row_index string, business_id string, text string, "
                                         "rating int, prob_pos double, prob_neu double, prob_neg double, scored boolean")
    cohort = spark.createDataFrame([("b", 1.0, 2.0, "Name")], "business_id string, longitude double, latitude double, name string")
    got = keyless_review_detail(cohort, scores).orderBy("occurrence").collect()
    assert [(r["text"], r["occurrence"], r["food_rating"], r["price_rating"], r["service_rating"]) for r in got] == [
        ("good food", 1, 3, 1, 1), ("good food", 2, 1, 2, 2), ("good food", 3, 2, 3, 3)]


def test_only_one_aspect_carries_the_text(spark):
    scores = spark.createDataFrame([(aspect, "s", "1", "b", "good food", 1, 90.0, 5.0, 5.0, True) for aspect in ("food", "price", "service")],
                                   "aspect string, shard string, row_index string, business_id string, text string, "
                                   "rating int, prob_pos double, prob_neu double, prob_neg double, scored boolean")
    cohort = spark.createDataFrame([("b", 1.0, 2.0, "Name")], "business_id string, longitude double, latitude double, name string")
    detail = keyless_review_detail(cohort, scores)
    assert [r["text"] for r in detail.collect()] == ["good food"]
    assert "= service) THEN text" in detail._jdf.queryExecution().optimizedPlan().toString()


def test_words_are_read_once_for_all_aspects(spark, monkeypatch):
    written, write = [], jobs.write_prediction_files
    monkeypatch.setattr(jobs, "write_prediction_files", lambda rows, *args, **more: written.append(rows) or write(rows, *args, **more))
    jobs.prediction_file_exchange(spark, data_dir("sf0.001"))
    jobs.keyless_review_detail(spark, data_dir("sf0.001"))
    for rows in written:
        assert "regexp_extract_all" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert len(written) == 2
