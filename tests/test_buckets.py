"""Changes to stored tables rewrite only the folders that hold changed rows."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from aspectlens.plans import insights, jobs
from aspectlens.sources.buckets import write_buckets
from aspectlens.sources.tables import Tables
from tests.conftest import data_dir, rows_of_spark


def _files(path):
    return {p.relative_to(path) for p in Path(path).rglob("*.parquet")}


def _stored(spark, t):
    out = tempfile.mkdtemp(prefix="buckets-")
    for name, keys in insights.ERASABLE.items():
        write_buckets(t.raw(name), f"{out}/{name}", keys)
    return {name: f"{out}/{name}" for name in insights.ERASABLE}


def test_erasing_a_reviewer_leaves_other_folders_alone(spark):
    t = Tables(spark, data_dir("sf0.001"))
    tables = _stored(spark, t)
    user = t.reviews.where("user_id is not null").groupBy("user_id").count().orderBy("count", "user_id").first()["user_id"]
    theirs = {r[0] for r in t.review.where(F.col("user_id") == user).select("review_id").collect()}
    before = {name: _files(path) for name, path in tables.items()}
    removed = {r["table_name"]: r["rows_removed"] for r in insights.erase_reviewer(spark, tables, user).collect()}
    assert removed["review"] == t.review.where(F.col("user_id") == user).count()
    for name, path in tables.items():
        left = spark.read.parquet(path)
        assert left.count() == t.raw(name).count() - removed[name]
        assert left.where(F.col("review_id").isin(list(theirs))).isEmpty()
        touched = {f.parent for f in before[name] - _files(path)}
        assert len(touched) <= max(1, removed[name]) and (removed[name] > 0 or not touched)
        assert len(touched) < len({f.parent for f in before[name]})
    again = insights.erase_reviewer(spark, tables, user).collect()
    assert not any(r["rows_removed"] for r in again)


def test_a_folder_left_without_rows_is_emptied(spark):
    out = tempfile.mkdtemp(prefix="emptied-")
    t = Tables(spark, data_dir("sf0.001"))
    one = t.reviews.where("user_id is not null").orderBy("review_id").limit(1)
    tables = _stored(spark, t) | {"review": f"{out}/review"}
    write_buckets(one, tables["review"], ["user_id"])
    insights.erase_reviewer(spark, tables, one.first()["user_id"])
    assert spark.read.parquet(tables["review"]).count() == 0


def test_one_edit_rewrites_one_folder(spark):
    t, path = Tables(spark, data_dir("sf0.001")), f"{tempfile.mkdtemp(prefix='edit-')}/review"
    write_buckets(t.reviews.withColumn("last_edited_at", F.lit(None).cast("timestamp")), path, ["review_id"])
    known = t.review_edit.join(t.reviews.select("review_id"), "review_id", "left_semi")
    edit = known.where(F.col("edit_id") == known.agg(F.min("edit_id")).first()[0])
    before = _files(path)
    merged = jobs.merge_review_edits(spark, path, edit)
    assert len({f.parent for f in before - _files(path)}) == 1
    plain = f"{tempfile.mkdtemp(prefix='edit-')}/review"
    t.reviews.write.parquet(plain)
    whole = jobs.merge_review_edits(spark, plain, edit)
    assert rows_of_spark(merged.select(whole.columns)) == rows_of_spark(whole)
