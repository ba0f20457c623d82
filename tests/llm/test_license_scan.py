"""License phrases against a search of the word list, and notices with changed words."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from aspectlens.llm.license_scan import license_labels, license_spans
from aspectlens.llm.license_texts import NOTICES, PHRASES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _expected(text):
    """(n_words, n_phrases, first_word, last_word, phrase_labels) by comparing word lists."""
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(at, label) for label, phrase in PHRASES for at in range(len(words))
             if words[at:at + len(phrase.split())] == phrase.split()]
    starts = [at for at, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def test_phrases_equal_word_search(spark):
    rng = random.Random(3)
    pieces = ["under the MIT License", "Apache License, Version 2", "CC BY-NC", "cc by", "the", "License", "é", "(c)K", "\n", "1.0"]
    texts = [" ".join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(300)]
    texts += [None, "", "...", "cc-by-nc " * 3_000, "under the mit", "CC BY-NC"]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(None, "cc by nc", "x"), (5, texts[5], "x"), (5, "cc by nc!", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    got = license_labels(docs.withColumn("license", F.lit("old")))
    assert got.columns == ["doc_id", "text", "found", "license"] and got.count() == len(rows)
    for row in got.collect():
        assert tuple(row["license"])[:5] == _expected(row["text"]), row["text"]
        assert set(filter(None, row["license"]["phrase_labels"].split(","))) <= set(row["license"]["labels"].split(","))
    assert license_labels(docs.limit(0)).collect() == []


def test_each_notice_gives_its_own_label(spark):
    rows = [(n, f"Some text before. {notice} And some after it.") for n, (_, notice) in enumerate(NOTICES)]
    got = {r["doc_id"]: r["license"] for r in license_labels(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[n]["labels"] for n in range(len(NOTICES))] == [label for label, _ in NOTICES]
    assert all(got[n]["score"] == 1 for n in range(len(NOTICES)))


def test_notice_with_added_dropped_and_changed_words(spark):
    words = NOTICES[0][1].split()
    changed = words[:20] + ["really", "and", "truly"] + words[20:50] + words[53:80] + ["other"] + words[81:]
    other = "the software and the use of it are free of charge to any person " * 5
    docs = spark.createDataFrame([(1, "Intro words. " + " ".join(changed) + " " + other), (2, other)], "doc_id long, text string")
    span, = license_spans(docs).collect()
    assert (span["id"], span["label"], span["phrase"], span["first_word"]) == (1, "mit", False, 2)
    assert abs(span["end_word"] - 2 - len(WORD.findall(" ".join(changed)))) <= 1 and 0.8 <= span["score"] < 1


def test_scan_runs_without_python_workers(spark):
    docs = spark.createDataFrame([(1, "cc by nc")], "doc_id long, text string")
    plan = license_labels(docs)._jdf.queryExecution().toString()
    assert "EvalPython" not in plan and "InPandas" not in plan and "CartesianProduct" not in plan
