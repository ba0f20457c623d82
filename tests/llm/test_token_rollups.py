"""Token totals after signed changes equal a recount, however often batches are sent."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from aspectlens.llm import token_rollups as rollups
from aspectlens.session import scratch_path

SCHEMA = "doc_id long, text string, source string, lang string, sign int"


@pytest.fixture
def folder(spark):
    return scratch_path(spark, f"rollup-test-{uuid.uuid4().hex[:6]}")


def _totals(spark, folder):
    return {(r["source"], r["lang"]): (r["n_docs"], r["n_tokens"]) for r in rollups.token_totals(spark, folder).collect()}


def test_inserts_deletes_and_revisions(spark, folder):
    ranks = rollups.tokenizer_file()
    docs = spark.createDataFrame([(1, "one two three", "a", "en", 1), (2, "four", "a", "en", 1), (3, None, None, None, 1),
                                  (4, "", "b", "en", 1), (5, "no sign", "b", "en", None), (6, "x " * 40_000, "b", "fr", 1)], SCHEMA)
    assert rollups.commit_batch(docs, folder, "load", ranks)
    changes = spark.createDataFrame([(2, "four", "a", "en", -1), (1, "one two three", "a", "en", -1),
                                     (1, "one two three four five", "b", "en", 1), (3, None, None, None, -1)], SCHEMA)
    assert rollups.commit_batch(changes, folder, "edit", ranks)
    assert not rollups.commit_batch(changes, folder, "edit", ranks)
    left = spark.createDataFrame([(1, "one two three four five", "b", "en", 1), (4, "", "b", "en", 1),
                                  (6, "x " * 40_000, "b", "fr", 1)], SCHEMA)
    recount = {(r["source"], r["lang"]): (r["n_docs"], r["n_tokens"]) for r in rollups.signed_totals(left, ranks).collect()}
    assert _totals(spark, folder) == recount
    assert recount["b", "en"] == (2, 5)


def test_unfinished_and_doubled_attempts_do_not_count(spark, folder):
    ranks = rollups.tokenizer_file()
    docs = spark.createDataFrame([(1, "one two", "a", "en", 1), (2, "three", "b", "en", 1)], SCHEMA)
    rollups.commit_batch(docs, folder, "load", ranks)
    expected = _totals(spark, folder)
    rows = spark.read.schema(rollups.SCHEMA).parquet(folder)
    doubled = rows.withColumn("attempt", F.lit("zz")).collect()
    torn = rows.withColumns({"batch": F.lit("next"), "attempt": F.lit("aa")}).limit(1).collect()
    spark.createDataFrame(doubled + torn, rollups.SCHEMA).write.mode("append").parquet(folder)
    assert _totals(spark, folder) == expected
    assert rollups.commit_batch(docs, folder, "next", ranks)


def test_empty_batches_and_rollups(spark, folder):
    assert _totals(spark, folder) == {}
    empty = spark.createDataFrame([], SCHEMA)
    assert rollups.commit_batch(empty, folder, "nothing", rollups.tokenizer_file())
    assert not rollups.commit_batch(empty, folder, "nothing", rollups.tokenizer_file())
    assert _totals(spark, folder) == {}
