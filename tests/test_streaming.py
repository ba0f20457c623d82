"""Streaming jobs: results after draining equal the batch results, across
restarts, re-delivered files and late rows."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from aspectlens.operators.cohort import select_cohort
from aspectlens.plans import relational, streams
from aspectlens.sources import schemas
from aspectlens.sources.tables import Tables
from aspectlens.streaming import complaints
from aspectlens.streaming import reviews as review_streams
from aspectlens.streaming import scorecard as scorecard_stream
from aspectlens.streaming.sinks import compact, read_latest, upsert_state, write_changes
from aspectlens.streaming.sources import read_stream
from tests.conftest import data_dir


def _split_files(df, n, folder):
    """Write ``df`` as ``n`` Parquet files and return their paths in a fixed order."""
    df.repartition(n, F.xxhash64(*df.columns)).write.parquet(folder)
    return sorted(glob.glob(f"{folder}/part-*.parquet"))


def _deliver(files, target, prefix):
    os.makedirs(target, exist_ok=True)
    for i, path in enumerate(files):
        shutil.copy(path, f"{target}/{prefix}-{i:03d}.parquet")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="stream-test-")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_ingest_survives_restarts_and_redelivery(spark, work, folder):
    t = Tables(spark, data_dir(folder))
    files = _split_files(t.review, 4, f"{work}/staging")
    source, target, ckpt = f"{work}/in", f"{work}/out", f"{work}/ckpt"
    _deliver(files[:2], source, "a")
    for batch in (files[2:], files[:1]):  # the second delivery repeats a file already read
        stream = read_stream(spark, source, schemas.REVIEW, max_files_per_trigger=1)
        review_streams.start_review_ingest(stream, target, ckpt).awaitTermination()
        _deliver(batch, source, f"b{len(os.listdir(source))}")
    stream = read_stream(spark, source, schemas.REVIEW, max_files_per_trigger=1)
    review_streams.start_review_ingest(stream, target, ckpt).awaitTermination()
    got = spark.read.schema(schemas.REVIEW).parquet(target)
    assert got.count() == got.select("review_id").distinct().count()
    assert _rows(got) == _rows(t.reviews)


def test_daily_counts_resume_without_double_counting(spark, work):
    t = Tables(spark, data_dir("odd"))
    files = _split_files(t.review, 3, f"{work}/staging")
    source, table, ckpt = f"{work}/in", f"{work}/counts", f"{work}/ckpt"
    _deliver(files[:1], source, "a")
    for batch in (files[1:], files):
        stream = read_stream(spark, source, schemas.REVIEW, max_files_per_trigger=1)
        review_streams.start_daily_review_counts(stream, table, ckpt).awaitTermination()
        _deliver(batch, source, f"b{len(os.listdir(source))}")
    stream = read_stream(spark, source, schemas.REVIEW, max_files_per_trigger=1)
    review_streams.start_daily_review_counts(stream, table, ckpt).awaitTermination()
    got = read_latest(spark, table, ["business_id", "day"])
    expected = (t.reviews.groupBy("business_id", F.to_date("date").alias("day"))
                .agg(F.count(F.lit(1)).alias("n_reviews")))
    assert _rows(got.select("business_id", "day", "n_reviews")) == _rows(expected)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stream_scorecard_equals_batch_scorecard(spark, work, folder):
    t = Tables(spark, data_dir(folder))
    scores = _split_files(t.aspect_score, 3, f"{work}/scores_staging")
    lexicon = _split_files(t.polarity_score, 2, f"{work}/lexicon_staging")
    s_in, p_in, table, ckpt = f"{work}/scores", f"{work}/lexicon", f"{work}/card", f"{work}/ckpt"
    _deliver(scores[:1], s_in, "a")
    _deliver(lexicon[:1], p_in, "a")
    cohort = select_cohort(t.business)
    deliveries = [(scores[1:], lexicon[1:]), (scores[:1], lexicon)]  # then everything again
    for more_scores, more_lexicon in deliveries:
        query = scorecard_stream.start_scorecard_stream(
            cohort, read_stream(spark, s_in, schemas.ASPECT_SCORE, 1),
            read_stream(spark, p_in, schemas.POLARITY_SCORE, 1), table, ckpt)
        query.awaitTermination()
        _deliver(more_scores, s_in, f"b{len(os.listdir(s_in))}")
        _deliver(more_lexicon, p_in, f"b{len(os.listdir(p_in))}")
    query = scorecard_stream.start_scorecard_stream(
        cohort, read_stream(spark, s_in, schemas.ASPECT_SCORE, 1),
        read_stream(spark, p_in, schemas.POLARITY_SCORE, 1), table, ckpt)
    query.awaitTermination()
    got = read_latest(spark, table, ["business_id"]).select(*streams.STREAM_SCORECARD.names)
    expected = relational.business_scorecard(spark, data_dir(folder)).select(
        *streams.STREAM_SCORECARD.names)
    assert _rows(got) == _rows(expected)


def test_stream_queries_over_stored_tables(spark):
    folder = data_dir("odd")
    t = Tables(spark, folder)
    assert _rows(streams.incremental_review_ingest(spark, folder)) == _rows(t.reviews)
    card = streams.stream_business_scorecard(spark, folder)
    expected = relational.business_scorecard(spark, folder).select(*streams.STREAM_SCORECARD.names)
    assert _rows(card) == _rows(expected)
    counts = streams.stream_daily_review_counts(spark, folder)
    assert counts.agg(F.sum("n_reviews")).first()[0] == t.reviews.count()


def test_change_log_keeps_latest_row_per_key_and_replays_idempotently(spark, work):
    path = f"{work}/log"
    first = spark.createDataFrame([("a", 1), ("b", 1)], "k string, v int")
    second = spark.createDataFrame([("b", 2), ("c", 2)], "k string, v int")
    write_changes(first, 0, path)
    write_changes(second, 1, path)
    write_changes(second, 1, path)  # a replayed batch rewrites its own folder
    latest = [("a", 1), ("b", 2), ("c", 2)]
    assert _rows(read_latest(spark, path, ["k"])) == latest
    assert _rows(compact(spark, path, ["k"], f"{work}/snapshot")) == latest


@pytest.mark.parametrize("seed", [1, 2])
def test_complaint_waves_in_any_order_and_after_restarts(spark, work, seed):
    t = Tables(spark, data_dir("sf0.01"))
    files = _split_files(t.review, 6, f"{work}/staging")[::(-1) ** seed]
    source, target, ckpt = f"{work}/in", f"{work}/out", f"{work}/ckpt"
    for number, batch in enumerate((files[:2], files[2:5], files[5:] + files[:1])):  # the last one repeats a file
        _deliver(batch, source, f"{number}")
        stream = read_stream(spark, source, schemas.REVIEW, max_files_per_trigger=2)
        complaints.start_complaint_waves(stream, target, ckpt, snapshot_every=2).awaitTermination()
    expected = complaints.waves(complaints.complaint_periods(t.review))
    assert _rows(complaints.read_waves(spark, target)) == _rows(expected) != []


def test_late_review_joins_two_waves(spark, work):
    day = lambda n, user: (f"r{n}", user, "b", 1.0, 0, 0, 0, "bad", datetime(2020, 1, 1) + timedelta(days=n))
    early = [day(n, "u") for n in (0, 1, 2, 50, 51, 52)]
    counts = []
    for number, rows in enumerate((early, [day(26, None)], [day(82, "v"), day(81, "v")])):
        spark.createDataFrame(rows, schemas.REVIEW).coalesce(1).write.parquet(f"{work}/in{number}")
        _deliver(glob.glob(f"{work}/in{number}/part-*.parquet"), f"{work}/in", f"{number}")
        complaints.start_complaint_waves(read_stream(spark, f"{work}/in", schemas.REVIEW), f"{work}/out", f"{work}/ckpt").awaitTermination()
        counts.append(sorted((r["n_reviews"], r["n_reviewers"]) for r in complaints.read_waves(spark, f"{work}/out").collect()))
    assert counts == [[(3, 1), (3, 1)], [(7, 1)], [(9, 2)]]


def test_state_reads_only_what_came_after_the_last_snapshot(spark, work):
    path, expected = f"{work}/state", {}
    for batch_id in range(8):
        rows = [(k, batch_id) for k in (batch_id % 3, 10 + batch_id)]
        expected.update(rows)
        for _ in range(2):  # the second time stands for a replay after a failure
            current = upsert_state(spark.createDataFrame(rows, "k int, v int"), batch_id, path, ["k"], snapshot_every=3)
        assert dict(tuple(r) for r in current.select("k", "v").collect()) == expected
    assert dict(tuple(r) for r in read_latest(spark, path, ["k"]).select("k", "v").collect()) == expected
    write_changes(spark.createDataFrame([(99, 2)], "k int, v int"), 2, path)  # seen only if an old folder is read
    current = upsert_state(spark.createDataFrame([(0, 8)], "k int, v int"), 8, path, ["k"], snapshot_every=3)
    assert dict(tuple(r) for r in current.select("k", "v").collect()) == expected | {0: 8}
