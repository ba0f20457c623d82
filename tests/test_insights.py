"""Review histories, erasure, exchanged files and star analyses against direct computations."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from aspectlens.operators import drivers, history
from aspectlens.operators import scores as score_ops
from aspectlens.plans import insights, jobs, quality, relational
from aspectlens.session import scratch_path
from aspectlens.sources.tables import Tables
from tests.conftest import assert_same_rows, data_dir, rows_of_spark

ODD = data_dir("odd")


def _time(day):
    return dt.datetime(2020, 1, 1) + dt.timedelta(days=day)


def test_versions_follow_edits_until_the_first_deletion(spark):
    # The edits are made up for the test.
    reviews = spark.createDataFrame([("a", _time(5), 3.0, "old"), ("b", _time(5), None, "b")],
                                    "review_id string, date timestamp, stars double, text string")
    edits = spark.createDataFrame([
        (1, "a", _time(2), "update", 4.0, None), (2, "a", _time(9), "UPDATE ", None, "new"), (3, "a", _time(12), " Delete", None, None),
        (4, "a", _time(20), "update", 1.0, "late"), (5, "x", _time(9), "update", 1.0, "unknown")],
        "edit_id long, review_id string, edited_at timestamp, action string, stars double, text string")
    got = {(r["review_id"], r["version"]): tuple(r)[2:] for r in history.review_versions(reviews, edits).collect()}
    assert got == {("a", 1): (_time(5), _time(5), 3.0, "old", None), ("a", 2): (_time(5), _time(9), 4.0, "old", 1),
                   ("a", 3): (_time(9), _time(12), 4.0, "new", 2), ("b", 1): (_time(5), None, None, "b", None)}


def test_current_versions_are_the_edited_reviews(spark):
    versions = insights.review_version_history(spark, ODD)
    current = versions.where("valid_to is null").select("review_id", "stars", "text")
    assert_same_rows(rows_of_spark(current), rows_of_spark(quality.apply_review_edits(spark, ODD).select("review_id", "stars", "text")))


def test_extending_a_history_twice_changes_nothing(spark):
    t, path = Tables(spark, ODD), scratch_path(spark, f"history-test-{uuid.uuid4().hex[:6]}")
    reviews = t.reviews.select("review_id", "date", "stars", "text")
    once = rows_of_spark(insights.extend_review_history(spark, path, reviews, t.review_edit))
    assert rows_of_spark(insights.extend_review_history(spark, path, reviews, t.review_edit)) == once


def test_turning_points(spark):
    rows = [("b", _time(31 * i), float(s)) for i, s in enumerate([5, 5, 4, 5, 1, 2, 1, 1, 3, 1])] + [("one", _time(0), 1.0)]
    table = spark.createDataFrame(rows, "business_id string, date timestamp, stars double")
    row = history.star_turning_points(table, min_side=2).collect()
    assert [tuple(r) for r in row] == [("b", _time(31 * 4).date().replace(day=1), 4, 6, 4.75, 1.5)]
    flat = spark.createDataFrame([("b", _time(31 * i), 3.0) for i in range(6)], table.schema)
    assert history.star_turning_points(flat, min_side=2).first()["month"] == _time(62).date().replace(day=1)


def test_erasing_a_reviewer(spark):
    first = {r["table_name"]: r for r in insights.erase_reviewer_data(spark, ODD).collect()}
    t = Tables(spark, ODD)
    assert all(r["rows_removed"] + r["rows_kept"] == t.raw(name).count() for name, r in first.items())
    assert len(first) == 5 and first["review"]["rows_removed"] > 0
    nobody = insights.erase_reviewer_data(spark, ODD, "nobody").collect()
    assert not any(r["rows_removed"] for r in nobody)


def test_prediction_files_give_back_the_imported_rows(spark):
    files = jobs.prediction_file_exchange(spark, ODD)
    assert files.where("text is null").isEmpty()
    assert_same_rows(rows_of_spark(files.drop("text")), rows_of_spark(relational.import_aspect_scores(spark, ODD).select(
        files.drop("text").columns)))


def test_published_tables_hold_the_current_rows(spark):
    for _ in range(2):
        got = {r["table_name"]: (r["n_rows"], r["n_keys"]) for r in
               jobs.publish_result_tables(spark, ODD, "card_test", "detail_test", "json").collect()}
        card, detail = relational.business_scorecard(spark, ODD).count(), relational.review_detail_table(spark, ODD).count()
        assert got == {"card_test": (card, card), "detail_test": (detail, detail)}


def test_lookup_matches_the_detail_table(spark):
    name = "Lakeshore Noodle Hall"
    assert_same_rows(rows_of_spark(jobs.restaurant_review_lookup(spark, ODD, name)),
                     rows_of_spark(relational.review_detail_table(spark, ODD).where(F.col("name") == name)))
    assert jobs.restaurant_review_lookup(spark, ODD, "O'%").collect() == []


def test_corrected_counts_keep_their_sum(spark):
    rows = insights.error_corrected_scorecard(spark, ODD).collect()
    assert rows
    for r in rows:
        assert r["est_positive"] + r["est_neutral"] + r["est_negative"] == pytest.approx(r["n_scored"])
    scores = spark.createDataFrame([("b", "food", 1)] * 4 + [("b", "food", 2)], "business_id string, aspect string, rating int")
    rates = spark.createDataFrame([("food", 1, a, x) for a, x in ((1, 0.5), (2, 0.25), (3, 0.25))]
                                  + [("food", 2, a, None) for a in (1, 2, 3)], "aspect string, predicted int, actual int, rate double")
    assert [tuple(r) for r in drivers.corrected_counts(scores, rates).collect()] == [("b", "food", 5, 2.0, 2.0, 1.0)]


def test_star_effects_equal_least_squares(spark):
    t = Tables(spark, ODD)
    detail = relational.review_detail_table(spark, ODD).join(t.reviews.select("review_id", "stars"), "review_id").where(
        "stars is not null and food_rating in (1,2,3) and price_rating in (1,2,3) and service_rating in (1,2,3)").collect()
    x = np.array([[1, 2 - r["food_rating"], 2 - r["price_rating"], 2 - r["service_rating"]] for r in detail], dtype=float)
    y = np.array([r["stars"] for r in detail])
    fitted = np.linalg.lstsq(x, y, rcond=None)[0]
    rows = {r["category"]: r for r in insights.star_drivers(spark, ODD).collect()}
    assert tuple(rows[""])[1:6] == pytest.approx((len(y), *fitted), abs=2e-6)
    assert rows[""]["r_squared"] == pytest.approx(1 - ((y - x @ fitted) ** 2).sum() / ((y - y.mean()) ** 2).sum(), abs=2e-6)


def test_telling_phrases(spark):
    tokens = {"a": ["great", "food", "great", "food"], "b": ["great", "food"], "c": ["cold", "food"], "d": ["food"], "e": []}
    ratings = [("a", "food", 1), ("b", "food", 1), ("c", "food", 3), ("d", "food", 3), ("e", "food", 2), ("a", "price", 2)]
    got = drivers.telling_phrases(spark.createDataFrame(ratings, "review_id string, aspect string, rating int"),
                                  spark.createDataFrame(list(tokens.items()), "review_id string, tokens array<string>"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("food", "complaint", 1, "cold food", 0, 1, 0.5), ("food", "praise", 1, "great food", 2, 0, 1.0),
        ("food", "praise", 2, "food great", 1, 0, 0.5)]


def test_next_labels_are_the_least_sure_unlabelled_reviews(spark):
    t = Tables(spark, ODD)
    texts = {r["review_id"]: r["text"] for r in t.reviews.collect() if r["text"] is not None}
    done = {(r["aspect"], r["review_id"]) for r in quality.import_aspect_labels(spark, ODD).collect()}
    best = defaultdict(dict)
    rows = score_ops.parse_aspect_scores(t.aspect_scores).where("scored and review_id is not null").collect()
    for r in sorted(rows, key=lambda r: (r["shard"], r["row_index"])):
        p = [r["prob_pos"], r["prob_neu"], r["prob_neg"]]
        if None not in p and r["review_id"] in texts and (r["aspect"], r["review_id"]) not in done:
            low, high = sorted(p)[1:]
            best[r["aspect"]].setdefault(r["review_id"], high - low)
    expected = []
    for aspect, found in best.items():
        seen, rank = set(), 0
        for margin, review in sorted((m, i) for i, m in found.items()):
            if texts[review] not in seen and rank < 30:
                seen.add(texts[review])
                rank += 1
                expected.append((aspect, rank, review, margin))
    got = insights.next_reviews_to_label(spark, ODD, k=30).drop("text")
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)


def test_chains_of_businesses_form_one_component(spark):
    from aspectlens.operators.graph import connected_components
    links = [(f"u{i}", f"b{i + j:04d}") for i in range(150) for j in (0, 1)]
    got = connected_components(spark.createDataFrame(links, "user_id string, business_id string")).collect()
    assert {(r["component_id"], r["component_size"]) for r in got} == {("b0000", 151)} and len(got) == 151


def test_split_keeps_every_label_of_a_large_set(spark):
    from aspectlens.operators.labels import stratified_split
    n = 100_000
    labels = spark.range(n).select(F.col("id").alias("label_id"), F.element_at(F.array(F.lit("food"), F.lit("price")),
                                   (F.col("id") % 2 + 1).cast("int")).alias("aspect"), (F.col("id") % 3 + 1).cast("int").alias("label"),
                                   F.repeat(F.col("id").cast("string"), 60).alias("text"))
    counts = stratified_split(labels).groupBy("aspect", "label").agg(
        F.count("*").alias("n"), F.count_if(F.col("split") == "validation").alias("held"), F.countDistinct("label_id").alias("ids"))
    rows = counts.collect()
    assert sum(r["n"] for r in rows) == n == sum(r["ids"] for r in rows)
    assert all(r["held"] == round(0.2 * r["n"]) for r in rows)


def test_log_loss_leaves_out_missing_probabilities(spark):
    from aspectlens.operators.evaluation import validation_metrics
    pairs = spark.createDataFrame([("food", 1, 1, 50.0), ("food", 1, 1, None)], "aspect string, predicted int, actual int, p_actual double")
    assert validation_metrics(pairs).first()["log_loss"] == pytest.approx(np.log(2))


def test_months_are_utc_in_any_session(spark):
    from aspectlens.operators.trends import month_of
    table = spark.createDataFrame([(1_577_836_800_000_000 - 1,), (1_577_836_800_000_000,)], "t long").select(
        F.timestamp_micros("t").alias("date"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
        assert [r[0] for r in table.select(month_of()).collect()] == [dt.date(2019, 12, 1), dt.date(2020, 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_merged_edits_and_upserts_keep_what_they_do_not_change(spark):
    from aspectlens.sources.files import publish_table
    t, path = Tables(spark, ODD), scratch_path(spark, f"merge-test-{uuid.uuid4().hex[:6]}")
    t.reviews.write.parquet(path)
    merged = rows_of_spark(jobs.merge_review_edits(spark, path, t.review_edit).select("review_id", "useful", "funny", "cool"))
    deleted = t.review_edit.where("lower(trim(action)) = 'delete'").select("review_id")
    assert merged == rows_of_spark(t.reviews.join(deleted, "review_id", "left_anti").select("review_id", "useful", "funny", "cool"))
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    publish_table(rows, f"{path}-json", ["k"], format="json")
    assert rows_of_spark(publish_table(rows.where("k = 'b'").withColumn("v", F.lit(3)), f"{path}-json", ["k"], format="json")) == [
        ("a", 1), ("b", 3)]


