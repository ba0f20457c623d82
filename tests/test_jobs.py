"""Jobs with file outputs: JSON Lines inputs with declared schemas, sinks that
round-trip, keyed publishing and idempotent merges."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from aspectlens.operators import cohort as cohort_ops
from aspectlens.operators import scores as score_ops
from aspectlens.plans import jobs
from aspectlens.sources import schemas
from aspectlens.sources.files import publish_table, read_csv, read_json, write_csv, write_json
from aspectlens.sources.tables import Tables, distinct_reviews
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _as_json_lines(spark, folder, names, out):
    t = Tables(spark, folder)
    for name in names:
        write_json(t.raw(name), f"{out}/{name}")
    return out


def test_corpus_job_reads_json_and_writes_every_format(spark):
    folder = data_dir("odd")
    work = tempfile.mkdtemp(prefix="corpus-job-")
    raw = _as_json_lines(spark, folder, ["business", "review"], f"{work}/raw")
    n = jobs.review_corpus_job(spark, f"{raw}/business", f"{raw}/review", f"{work}/out")
    t = Tables(spark, folder)
    expected = cohort_ops.review_corpus(cohort_ops.select_cohort(t.business), t.reviews)
    assert n == expected.count()
    assert _rows(read_csv(spark, f"{work}/out/corpus_csv", schemas.CORPUS)) == _rows(expected)
    assert _rows(read_json(spark, f"{work}/out/corpus_json", schemas.CORPUS)) == _rows(expected)
    lines = spark.read.text(f"{work}/out/corpus_text")
    assert lines.count() == n


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up texts with separators, quotes, line breaks, blanks and NULLs.
    rows = [("b1", "r1", 'a, "quoted" word'), ("b1", "r2", "line one\nline two\r\nthree"),
            ("b2", "r3", "\ttab and trailing  "), ("b2", "r4", ""), ("b3", "r5", None),
            ("b3", "r6", "café ’curly’ &amp; emoji \U0001f600")]
    df = spark.createDataFrame(rows, schemas.CORPUS)
    out = tempfile.mkdtemp(prefix="csv-")
    write_csv(df, f"{out}/a", header=True, mode="overwrite")
    assert _rows(read_csv(spark, f"{out}/a", schemas.CORPUS, header=True)) == _rows(df)
    write_json(df, f"{out}/b", mode="overwrite")
    assert _rows(read_json(spark, f"{out}/b", schemas.CORPUS)) == _rows(df)


def test_scorecard_job_writes_json_and_upserts_the_published_table(spark):
    folder = data_dir("odd")
    t = Tables(spark, folder)
    work = tempfile.mkdtemp(prefix="scorecard-job-")
    published = f"{work}/published"
    # An earlier row of another business stays; an earlier row of a scored business is replaced.
    card = score_ops.business_scorecard(cohort_ops.select_cohort(t.business), t.aspect_scores, t.polarity)
    first_id = card.orderBy("business_id").first()["business_id"]
    stale = card.where(F.col("business_id") == first_id).withColumn("f_positive", F.lit(-1).cast("long"))
    other = card.where(F.col("business_id") == first_id).withColumn("business_id", F.lit("zz-kept"))
    stale.unionByName(other).write.parquet(published)
    out = jobs.business_scorecard_job(spark, t.business, t.aspect_score, t.polarity_score,
                                      f"{work}/out", published)
    published_rows = _rows(out)
    assert published_rows == _rows(card.unionByName(other))
    assert _rows(read_json(spark, f"{work}/out/scorecard_json", schemas.SCORECARD)) == _rows(card)
    again = jobs.business_scorecard_job(spark, t.business, t.aspect_score, t.polarity_score,
                                        f"{work}/out_again", published)
    assert _rows(again) == published_rows


def test_publish_sync_removes_keys_no_longer_present(spark):
    work = tempfile.mkdtemp(prefix="publish-")
    path = f"{work}/t"
    a = spark.createDataFrame([("k1", 1), ("k2", 2)], "k string, v int")
    publish_table(a, path, ["k"], mode="overwrite")
    b = spark.createDataFrame([("k2", 20), ("k3", 3)], "k string, v int")
    assert _rows(publish_table(b, path, ["k"], mode="upsert")) == [("k1", 1), ("k2", 20), ("k3", 3)]
    assert _rows(publish_table(b, path, ["k"], mode="sync")) == [("k2", 20), ("k3", 3)]


def test_merging_the_same_edits_twice_is_a_no_op(spark):
    folder = data_dir("odd")
    t = Tables(spark, folder)
    work = tempfile.mkdtemp(prefix="edits-")
    table = f"{work}/reviews"
    distinct_reviews(t.review).select(*schemas.REVIEW.names).write.parquet(table)
    once = _rows(jobs.merge_review_edits(spark, table, t.review_edit))
    twice = _rows(jobs.merge_review_edits(spark, table, t.review_edit))
    assert once == twice
    deleted = (t.review_edit.where(F.lower(F.trim("action")) == "delete")
               .select("review_id").distinct().collect())
    remaining = {r[0] for r in once}
    assert not ({r["review_id"] for r in deleted} & remaining)


def test_ingest_jobs_quarantine_with_reasons(spark):
    folder = data_dir("odd")
    work = tempfile.mkdtemp(prefix="ingest-")
    raw = _as_json_lines(spark, folder, ["business", "review"], f"{work}/raw")
    flags = jobs.ingest_reviews_job(spark, f"{raw}/review", f"{raw}/business", f"{work}/reviews")
    clean = spark.read.parquet(f"{work}/reviews/clean")
    bad = spark.read.parquet(f"{work}/reviews/quarantine")
    assert clean.count() + bad.count() == flags.count() == Tables(spark, folder).reviews.count()
    assert bad.where(F.col("reason").isNull()).count() == 0
    bflags = jobs.ingest_business_job(spark, f"{raw}/business", f"{work}/business")
    assert bflags.where(~F.col("valid") & F.col("reason").isNull()).count() == 0


def test_labelled_sets_scorecard_and_shards_read_back(spark):
    from aspectlens.operators import labels as label_ops
    from aspectlens.sources.files import read_labels, read_scorecard, read_shards
    folder = data_dir("odd")
    t = Tables(spark, folder)
    work = tempfile.mkdtemp(prefix="readers-")
    dropped = jobs.import_labels_job(spark, t.aspect_label, work)
    assert dropped.count() >= 0
    cleaned = label_ops.clean_labels(t.aspect_label)
    for aspect in ("food", "price", "service"):
        got = read_labels(spark, f"{work}/labels/{aspect}")
        want = cleaned.where(F.col("aspect") == aspect).select("label", "text")
        assert _rows(got) == _rows(want)
    card = score_ops.business_scorecard(cohort_ops.select_cohort(t.business), t.aspect_scores, t.polarity)
    write_json(card, f"{work}/card")
    assert _rows(read_scorecard(spark, f"{work}/card")) == _rows(card)
    corpus = cohort_ops.review_corpus(cohort_ops.select_cohort(t.business), t.review)
    corpus.repartition(3, "review_id").write.json(f"{work}/shards")
    back = read_shards(spark, f"{work}/shards", schemas.CORPUS, "part-*.json")
    assert _rows(back.drop("shard")) == _rows(corpus)
    assert back.select("shard").distinct().count() == 3


def test_bucketed_upsert_rewrites_only_touched_buckets(spark):
    import glob
    import os
    work = tempfile.mkdtemp(prefix="publish-buckets-")
    path = f"{work}/t"
    base = spark.createDataFrame([(f"k{i}", i) for i in range(200)], "k string, v int")
    publish_table(base, path, ["k"], mode="upsert", buckets=8)
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/key_bucket=*/*.parquet")}
    change = spark.createDataFrame([("k7", -7), ("new", 1)], "k string, v int")
    got = publish_table(change, path, ["k"], mode="upsert", buckets=8)
    expected = sorted([(f"k{i}", i) for i in range(200) if i != 7] + [("k7", -7), ("new", 1)])
    assert _rows(got) == expected
    after = set(glob.glob(f"{path}/key_bucket=*/*.parquet"))
    kept = [f for f in before if f in after]
    assert kept, "untouched buckets keep their files"
    assert all(os.path.getmtime(f) == before[f] for f in kept)
    assert _rows(publish_table(change, path, ["k"], mode="upsert", buckets=8)) == expected
    synced = publish_table(change, path, ["k"], mode="sync", buckets=8)
    assert _rows(synced) == [("k7", -7), ("new", 1)]
