"""Quality scores and language identification on held-out documents and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from aspectlens.llm import queries
from aspectlens.llm.compression_quality import fit_quality, score_quality
from aspectlens.llm.language_id import fit_language_model, identify_language
from tests.conftest import data_dir


def test_quality_of_held_out_documents(spark):
    scored = queries.document_quality(spark, data_dir("sf0.1"))
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").select("quality", "predicted").collect()
    good = [r["predicted"] for r in rows if r["quality"] == 1]
    bad = [r["predicted"] for r in rows if r["quality"] == 0]
    assert sum(good) / len(good) > 0.98
    assert sum(bad) / len(bad) < 0.15


def test_quality_of_odd_rows(spark):
    # The texts and labels are made up for the test.
    good = [(i, f"The {x} sat on the mat and looked at the {y} in the garden.", 1)
            for i, (x, y) in enumerate((x, y) for x in ("cat", "dog", "owl", "fox") for y in ("rain", "sun", "moon"))]
    bad = [(100 + i, "$$$ WIN!!! %%% " * (i + 3), 0) for i in range(12)]
    rows = good + bad + [(200, None, 1), (201, "", 0), (None, "no id", 1), (202, "odd label", 7), (203, "no label", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    scored = score_quality(docs.withColumn("score", F.lit("old")), model, score_col="score").collect()
    assert len(scored) == len(rows) and all(0 <= r["score"] <= 1 for r in scored)
    assert len({r["score"] for r in scored if not r["text"]}) == 1
    mean = lambda own: sum(r["score"] for r in scored if r["doc_id"] in own) / len(own)
    assert mean({r[0] for r in good}) > mean({r[0] for r in bad}) + 0.3


def test_empty_texts_score_as_they_were_labelled(spark):
    texts = [(i, f"words of text {i} " * 5, i % 2) for i in range(20)]
    docs = lambda label: spark.createDataFrame(texts + [(100 + i, None if i % 2 else "", label) for i in range(20)],
                                               "doc_id long, text string, quality int")
    for label in (0, 1):
        rows = score_quality(docs(label), fit_quality(docs(label), docs(label))).where("doc_id >= 100").collect()
        assert len(rows) == 20 and all(abs(r["quality_score"] - label) < 0.05 for r in rows)


def test_quality_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert 0 < score_quality(docs, fit_quality(docs, none)).first()["quality_score"] < 1
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0), none)).collect() == []


def test_language_of_held_out_documents(spark):
    found = queries.document_language(spark, data_dir("sf0.1"))
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").select("doc_id", "lang")
    rows = found.where("held_out").join(docs, "doc_id").where("lang is not null and lang_pred != 'und'").collect()
    right = [r["lang"] == r["lang_pred"] for r in rows]
    assert sum(right) / len(right) > 0.99
    assert abs(sum(r["score"] for r in rows) / len(rows) - sum(right) / len(right)) < 0.05


def test_language_of_odd_rows(spark):
    texts = {"en": "the cat and the dog are in the house with the other cats", "de": "der Hund und die Katze sind nicht in dem Haus"}
    rows = [(i, texts[lang] + f" {i}", lang) for i, lang in enumerate(["en", "de"] * 10)]
    rows += [(50, None, "en"), (51, "", "de"), (52, "12 + 3 = !", "en"), (53, "und die", None), (None, "the and", "en"),
             (54, texts["en"] * 2_000, None), (55, "½ ² ① 12", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r for r in identify_language(docs.withColumn("lang_pred", F.lit(1)), fit_language_model(docs)).collect()}
    assert all(got[i]["lang_pred"] == rows[i][2] for i in range(20)) and got[54]["lang_pred"] == "en"
    assert [got[i]["lang_pred"] for i in (50, 51, 52, 55)] == ["und"] * 4 and got[50]["lang_score"] == 0


def test_language_without_examples(spark):
    docs = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    assert identify_language(docs, fit_language_model(docs)).first()["lang_pred"] == "und"
    assert identify_language(docs.limit(0), fit_language_model(docs.limit(0))).collect() == []
