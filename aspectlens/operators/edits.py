"""Later edits and deletions of reviews merged into the review table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def edit_summary(edits: DataFrame) -> DataFrame:
    """Per review_id: deleted flag, last non-NULL edited stars and text, last edit time.

    Edits are ordered by (edited_at, edit_id), whatever their time relative to
    the review; ``max_by`` picks the last one among rows carrying a value.
    """
    action = F.lower(F.trim(F.col("action")))
    order = F.struct("edited_at", "edit_id")
    return edits.groupBy("review_id").agg(
        F.max((action == "delete").cast("int")).alias("_deleted"),
        F.max_by(F.col("stars"), F.when(F.col("stars").isNotNull(), order)).alias("_stars"),
        F.max_by(F.col("text"), F.when(F.col("text").isNotNull(), order)).alias("_text"),
        F.max("edited_at").alias("last_edited_at"))


def merge_edits(reviews: DataFrame, edits: DataFrame) -> DataFrame:
    """``reviews`` with edited stars and texts and without deleted reviews.

    All columns stay, and ``last_edited_at`` is added or moved on. ``reviews``
    must have repeated rows collapsed. Edits naming unknown reviews fall away in
    the left join; applying the same edits again changes nothing.
    """
    merged = reviews.join(edit_summary(edits).withColumnRenamed("last_edited_at", "_edited"), "review_id", "left")
    edited = F.greatest("last_edited_at", "_edited") if "last_edited_at" in reviews.columns else F.col("_edited")
    return (merged.where(F.coalesce(F.col("_deleted"), F.lit(0)) == 0)
            .withColumns({"stars": F.coalesce("_stars", "stars"), "text": F.coalesce("_text", "text"),
                          "last_edited_at": edited})
            .drop("_deleted", "_stars", "_text", "_edited"))


def apply_review_edits(reviews: DataFrame, edits: DataFrame) -> DataFrame:
    """Current state of every review that has not been deleted."""
    return merge_edits(reviews, edits).select("review_id", "business_id", "user_id", "stars", "text",
                                              "date", "last_edited_at")


def drop_deleted_review_rows(rows: DataFrame, current_reviews: DataFrame) -> DataFrame:
    """Keep rows whose review_id is NULL or names a current review.

    Rows without an id never enter the join, where they would share one task.
    """
    named = rows.where(F.col("review_id").isNotNull())
    return (named.join(current_reviews.select("review_id"), "review_id", "left_semi").select(rows.columns)
            .unionByName(rows.where(F.col("review_id").isNull())))


def edited_texts(reviews: DataFrame, edits: DataFrame) -> DataFrame:
    """Reviews whose text was changed by an edit and that were not deleted:
    review_id, business_id, stars before and after, text before and after.

    The edit summary is one aggregate per review id; ``reviews`` (raw rows) are
    narrowed to the edited ids before their copies are collapsed.
    """
    changed = (edit_summary(edits)
               .where(F.col("_text").isNotNull() & (F.coalesce(F.col("_deleted"), F.lit(0)) == 0)))
    ids = changed.select("review_id")
    current = (reviews.join(ids, "review_id", "left_semi").dropDuplicates(["review_id"])
               .select("review_id", "business_id", "stars", "text"))
    return current.join(changed, "review_id").select(
        "review_id", "business_id", F.col("stars").alias("old_stars"),
        F.coalesce("_stars", "stars").alias("new_stars"),
        F.col("text").alias("old_text"), F.col("_text").alias("new_text"))
