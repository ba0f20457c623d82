"""Token, language, lexicon and vocabulary queries over reviews and the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectlens.functions.text import text_length
from aspectlens.operators import cohort as cohort_ops
from aspectlens.operators import language, lexicon, vocabulary, words
from aspectlens.operators import labels as label_ops
from aspectlens.operators import scores as score_ops
from aspectlens.sources.tables import Tables, distinct_reviews, spread


def corpus_documents(t: Tables) -> DataFrame:
    """Corpus reviews with classifier tokens of their review text."""
    cohort = cohort_ops.select_cohort(t.business)
    docs = cohort_ops.cohort_reviews(cohort, t.review)
    return words.with_tokens(docs.select("review_id", "business_id", "text"), t.word_list)


def normalize_review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review as the lower-case ASCII word string the classifiers read."""
    t = Tables(spark, data_dir)
    return words.normalized_tokens(t.reviews, t.word_list)


def detect_review_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each review from the stop words it contains."""
    t = Tables(spark, data_dir)
    return review_languages(t)


def review_languages(t: Tables) -> DataFrame:
    """review_id, language and stop-word counts, one row per distinct review.

    Detection runs on the raw rows and copies are collapsed afterwards (a copy
    gives the same result), so the de-duplication shuffle carries a few small
    columns instead of the review text.
    """
    return distinct_reviews(language.with_language(spread(t.review), t.word_list)
                            .select("review_id", "language", "n_en", "n_fr", "n_es", "n_de"))


def english_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews detected as English."""
    t = Tables(spark, data_dir)
    return (language.with_language(t.reviews, t.word_list).where(F.col("language") == "en")
            .select("review_id", "business_id", "text"))


def neutral_fallback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imported predictions that break the neutral fallback rule."""
    t = Tables(spark, data_dir)
    expected = distinct_reviews(language.with_language(spread(t.review), t.word_list)
                                .select("review_id", language.expected_scored().alias("expected")))
    return language.neutral_fallback_audit(score_ops.parse_aspect_scores(t.aspect_scores), expected)


def lexicon_polarity(spark: SparkSession, data_dir: str, language: str | None = None) -> DataFrame:
    """Lexicon sentiment of every corpus review, or of those in one ``language``."""
    t = Tables(spark, data_dir)
    corpus = cohort_ops.review_corpus(cohort_ops.select_cohort(t.business), t.review, language, t.word_list)
    return (lexicon.polarity_scores(corpus, t.word_list)
            .select("review_id", "business_id", "negative", "neutral", "positive", "composite"))


def review_polarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon scores of corpus reviews in the polarity file layout (``id`` is the
    business id), ready to feed the scorecard."""
    return lexicon_polarity(spark, data_dir).select(
        F.col("business_id").alias("id"), "review_id", "negative", "neutral", "positive", "composite")


def build_vocabulary(spark: SparkSession, data_dir: str, min_df: int = 2, size: int = 10000) -> DataFrame:
    """Corpus vocabulary with document frequencies and a stable index."""
    return vocabulary.build_vocabulary(corpus_documents(Tables(spark, data_dir)), min_df, size)


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverse document frequency of each vocabulary token over the corpus."""
    docs = corpus_documents(Tables(spark, data_dir))
    vocab = vocabulary.build_vocabulary(docs, 2, 10000)
    return vocabulary.idf_weights(vocab, docs.count())


def top_terms_per_business(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest tf-idf words of each cohort restaurant's reviews."""
    docs = corpus_documents(Tables(spark, data_dir))
    idf = vocabulary.idf_weights(vocabulary.build_vocabulary(docs, 2, 10000), docs.count())
    return vocabulary.top_terms(docs, idf, "business_id", k)


def naive_bayes_word_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes priors and smoothed token log-probabilities per aspect."""
    t = Tables(spark, data_dir)
    labelled = words.with_tokens(label_ops.clean_labels(t.aspect_label), t.word_list)
    return vocabulary.naive_bayes_weights(labelled)


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of review length per language."""
    t = Tables(spark, data_dir)
    rows = distinct_reviews(language.with_language(spread(t.review), t.word_list).select(
        "review_id", "language", text_length(F.col("text")).alias("n")))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], 10000)
    return (rows.where(F.col("n").isNotNull()).groupBy("language")
            .agg(F.count(F.lit(1)).alias("n_reviews"), q.alias("q"))
            .select("language", "n_reviews", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))
