"""Audits, label handling, prediction quality, trends and edit queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectlens.functions.text import clean_text, text_length
from aspectlens.operators import audits, edits, evaluation, labels, trends
from aspectlens.operators import cohort as cohort_ops
from aspectlens.operators import scores as score_ops
from aspectlens.sources.tables import Tables, distinct_aspect_scores, distinct_polarity, distinct_reviews


def review_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claimed review count against the distinct reviews present."""
    t = Tables(spark, data_dir)
    return audits.review_count_audit(t.business, t.reviews)


def business_star_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed stars against review stars rounded to the nearest half star."""
    t = Tables(spark, data_dir)
    return audits.business_star_audit(t.business, t.reviews)


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews naming a business absent from the business table."""
    t = Tables(spark, data_dir)
    return audits.orphan_reviews(t.business, t.reviews)


def repeated_review_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review ids occurring more than once in the raw dump."""
    t = Tables(spark, data_dir)
    return audits.repeated_review_rows(t.review)


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: reviews, businesses, mean stars, first and last date."""
    t = Tables(spark, data_dir)
    return audits.reviewer_activity(t.reviews)


def reviewer_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer: how far their stars sit from the businesses' mean stars."""
    t = Tables(spark, data_dir)
    return audits.reviewer_bias(distinct_reviews(t.review.select("review_id", "user_id",
                                                                  "business_id", "stars")))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Businesses and reviews per category."""
    t = Tables(spark, data_dir)
    return audits.category_counts(t.business, t.reviews)


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw city spellings grouped by a case- and space-insensitive key."""
    t = Tables(spark, data_dir)
    return audits.city_name_variants(t.business)


def specific_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category lists without the generic entries Food and Restaurants."""
    t = Tables(spark, data_dir)
    from aspectlens.operators.geo import specific_category_list
    cats = specific_category_list(F.col("categories"))
    return (t.business.where(F.col("categories").isNotNull())
            .select("business_id", cats.alias("categories"), F.size(cats).alias("n_specific")))


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus cleaning rule applied to every review."""
    t = Tables(spark, data_dir)
    return t.reviews.select("review_id", clean_text(F.col("text")).alias("clean_text"))


def review_text_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text length of each review in code points."""
    t = Tables(spark, data_dir)
    return distinct_reviews(
        t.review.select("review_id", text_length(F.col("text")).cast("int").alias("n_chars")))


def import_aspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned hand labels: normalised aspect, valid labels, conflicts resolved."""
    t = Tables(spark, data_dir)
    return labels.clean_labels(t.aspect_label)


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews labelled more than once for an aspect, and whether labels agree."""
    t = Tables(spark, data_dir)
    return labels.label_conflicts(t.aspect_label)


def label_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned labels per aspect and class with shares and the majority class."""
    t = Tables(spark, data_dir)
    return labels.label_class_balance(labels.clean_labels(t.aspect_label))


def stratified_label_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split of cleaned labels per aspect and label, seed 2."""
    t = Tables(spark, data_dir)
    split = labels.stratified_split(labels.clean_labels(t.aspect_label), fraction=0.2, seed=2)
    return split.select("label_id", "aspect", "label", "split")


def _pairs(t: Tables) -> DataFrame:
    return evaluation.label_prediction_pairs(labels.clean_labels(t.aspect_label),
                                             score_ops.parse_aspect_scores(t.aspect_scores))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imported predictions against hand labels: rows predicted, columns actual."""
    return evaluation.confusion_matrix(_pairs(Tables(spark, data_dir)))


def confusion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts over their predicted row totals."""
    return evaluation.confusion_rates(confusion_matrix(spark, data_dir))


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, log loss and majority rate of imported predictions per aspect."""
    return evaluation.validation_metrics(_pairs(Tables(spark, data_dir)))


def rating_argmax_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored predictions whose rating is not the most probable class."""
    t = Tables(spark, data_dir)
    return evaluation.rating_argmax_check(score_ops.parse_aspect_scores(t.aspect_scores))


def aspect_rating_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly positive share of predictions beside the labels' positive share."""
    t = Tables(spark, data_dir)
    return evaluation.aspect_rating_model_drift(
        score_ops.parse_aspect_scores(t.aspect_scores), t.reviews, labels.clean_labels(t.aspect_label))


def _review_dates(t: Tables) -> DataFrame:
    """The date of every review; score rows may name reviews of any business."""
    return distinct_reviews(t.review.select("review_id", "date"))


def aspect_sentiment_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rating counts per aspect over Toronto restaurants."""
    t = Tables(spark, data_dir)
    cohort = cohort_ops.select_cohort(t.business)
    scores = distinct_aspect_scores(cohort_ops.cohort_rows(t.aspect_score, cohort))
    return trends.aspect_sentiment_by_month(scores, _review_dates(t), cohort)


def monthly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean composite per restaurant and month with a three-month rolling mean."""
    t = Tables(spark, data_dir)
    cohort = cohort_ops.select_cohort(t.business)
    polarity = distinct_polarity(cohort_ops.cohort_rows(t.polarity_score, cohort, "id"))
    return trends.monthly_sentiment_trend(polarity, _review_dates(t), cohort)


def stars_vs_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean imported composite per star rating."""
    t = Tables(spark, data_dir)
    return trends.stars_vs_sentiment(t.polarity, t.reviews)


def top_businesses_by_aspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten scorecard restaurants with the highest positive share per aspect."""
    from aspectlens.plans.relational import business_scorecard
    return trends.top_businesses_by_aspect(business_scorecard(spark, data_dir), k=10, min_ratings=20)


def aspect_share_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scorecard restaurant and aspect: positive share with a Wilson interval."""
    from aspectlens.plans.relational import business_scorecard
    return score_ops.positive_share_intervals(business_scorecard(spark, data_dir))


def apply_review_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every review after edits and deletions."""
    t = Tables(spark, data_dir)
    return edits.apply_review_edits(t.reviews, t.review_edit)


def edited_review_sentiment_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review whose text was edited: lexicon compound score before and after."""
    from aspectlens.operators import lexicon
    t = Tables(spark, data_dir)
    pairs = edits.edited_texts(t.review, t.review_edit)
    before = (lexicon.polarity_scores(pairs, t.word_list, text_col="old_text")
              .withColumnRenamed("composite", "old_composite")
              .drop("negative", "neutral", "positive"))
    after = (lexicon.polarity_scores(before, t.word_list, text_col="new_text")
             .withColumnRenamed("composite", "new_composite"))
    return after.select("review_id", "business_id", "old_stars", "new_stars", "old_composite",
                        "new_composite",
                        F.round(F.col("new_composite") - F.col("old_composite"), 4)
                        .alias("composite_shift"))


def business_lookup(spark: SparkSession, data_dir: str, name: str = "Lakeshore Noodle Hall") -> DataFrame:
    """Dashboard figures of one scorecard business found by exact name."""
    from aspectlens.operators.geo import lookup_by_name
    from aspectlens.plans.relational import business_scorecard
    return lookup_by_name(business_scorecard(spark, data_dir, name), name)
