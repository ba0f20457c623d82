"""Cohort, corpus, imported scores, scorecard and detail queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectlens.operators import cohort as cohort_ops
from aspectlens.operators import scores as score_ops
from aspectlens.sources.tables import Tables, distinct_aspect_scores, distinct_polarity


def select_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toronto restaurants by the substring rules ('Restaurants,' and 'Toronto')."""
    t = Tables(spark, data_dir)
    return cohort_ops.select_cohort(t.business).select("business_id", "name", "city", "categories")


def select_cohort_token_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toronto restaurants with categories read as a list, so a last or lone
    'Restaurants' entry also qualifies."""
    t = Tables(spark, data_dir)
    return (cohort_ops.select_cohort(t.business, match="token")
            .select("business_id", "name", "city", "categories"))


def reviewed_cohort_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort businesses named by at least one review row, once each."""
    t = Tables(spark, data_dir)
    cohort = cohort_ops.select_cohort(t.business)
    return (cohort_ops.reviewed_businesses(cohort, t.review)
            .select("business_id", "name", "latitude", "longitude"))


def business_reviews(spark: SparkSession, data_dir: str, business_id: str | None = None) -> DataFrame:
    """All distinct reviews of one business, by default the most reviewed one."""
    t = Tables(spark, data_dir)
    reviews = cohort_ops.reviews_of_business(t.review, business_id)
    return (reviews.dropDuplicates(["review_id"])
            .select("review_id", "user_id", "stars", "text", "date"))


def review_corpus(spark: SparkSession, data_dir: str, language: str | None = None) -> DataFrame:
    """Cleaned reviews of Toronto restaurants, in one ``language`` or all: business_id, review_id, text."""
    t = Tables(spark, data_dir)
    return cohort_ops.review_corpus(cohort_ops.select_cohort(t.business), t.review, language,
                                    t.word_list if language else None)


def review_preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` corpus reviews by review_id (byte order): a repeatable sample."""
    corpus = review_corpus(spark, data_dir)
    return corpus.orderBy("review_id").limit(n).select("review_id", "business_id", "text")


def import_aspect_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier output in one typed long table with parsed probabilities."""
    t = Tables(spark, data_dir)
    return score_ops.parse_aspect_scores(t.aspect_scores)


def scored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions the classifier produced; neutral fallback rows are dropped."""
    parsed = import_aspect_scores(spark, data_dir)
    return parsed.where("scored").drop("scored")


def aspect_rating_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings as three 0/1 indicator columns."""
    t = Tables(spark, data_dir)
    return score_ops.rating_indicators(t.aspect_scores)


def aspect_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive, neutral and negative counts per business and aspect."""
    t = Tables(spark, data_dir)
    return score_ops.aspect_counts(t.aspect_scores)


def mean_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lexicon scores per business with exact half-away rounding."""
    t = Tables(spark, data_dir)
    return score_ops.mean_polarity(t.polarity)


def cohort_score_rows(t: Tables, cohort: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Classifier and lexicon rows of cohort businesses, repeated rows collapsed
    after the narrowing so only cohort rows are shuffled."""
    scores = distinct_aspect_scores(cohort_ops.cohort_rows(t.aspect_score, cohort))
    polarity = distinct_polarity(cohort_ops.cohort_rows(t.polarity_score, cohort, "id"))
    return scores, polarity


def business_scorecard(spark: SparkSession, data_dir: str, name: str | None = None,
                       include_unscored: bool = True) -> DataFrame:
    """Per Toronto restaurant: aspect rating counts and mean lexicon sentiment.

    With a ``name`` only restaurants of exactly that name are computed. Reviews that the
    classifier could not read count as neutral, unless ``include_unscored`` is false.
    """
    t = Tables(spark, data_dir)
    cohort = cohort_ops.select_cohort(t.business)
    if name is not None:
        cohort = cohort.where(F.col("name") == F.lit(name))
    scores, polarity = cohort_score_rows(t, cohort)
    if not include_unscored:
        scores = score_ops.parse_aspect_scores(scores).where("scored")
    return score_ops.business_scorecard(cohort, scores, polarity)


def aspect_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard counts summed over all businesses, one row per aspect."""
    return score_ops.aspect_totals(business_scorecard(spark, data_dir))


def corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit counts of one run: cohort, corpus, reviewed businesses, scorecard."""
    t = Tables(spark, data_dir)
    cohort = cohort_ops.select_cohort(t.business)
    parts = {
        "cohort_businesses": cohort,
        "corpus_reviews": cohort_ops.review_corpus(cohort, t.review),
        "reviewed_businesses": cohort_ops.reviewed_businesses(cohort, t.review),
        "scorecard_businesses": score_ops.business_scorecard(cohort, *cohort_score_rows(t, cohort)),
    }
    counted = None
    for name, df in parts.items():
        one = df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("metric"), "n")
        counted = one if counted is None else counted.unionByName(one)
    return counted.agg(*[F.max(F.when(F.col("metric") == name, F.col("n"))).alias(name)
                         for name in parts])


def align_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Food, price and service ratings of each review side by side, by review_id."""
    t = Tables(spark, data_dir)
    return score_ops.align_aspects(t.aspect_scores)


def align_keyless_aspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aspect files paired by (shard, row_index) when review ids are missing."""
    t = Tables(spark, data_dir)
    return score_ops.align_keyless_aspects(t.aspect_scores)


def review_detail_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored cohort reviews with location, name, text and per-aspect results."""
    t = Tables(spark, data_dir)
    cohort = cohort_ops.select_cohort(t.business)
    scores, _ = cohort_score_rows(t, cohort)
    return score_ops.review_detail(cohort, cohort_ops.cohort_reviews(cohort, t.review),
                                   score_ops.parse_aspect_scores(scores))
