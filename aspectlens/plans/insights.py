"""Analyses on top of the scorecard, and the life of a review: versions, labels, erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectlens.functions.text import clean_text
from aspectlens.operators import cohort as cohort_ops
from aspectlens.operators import confidence, coordination, drivers, history, labels, leniency, recommend, search, words
from aspectlens.operators import scores as score_ops
from aspectlens.operators.scores import ASPECTS
from aspectlens.session import checkpointed, scratch_path
from aspectlens.sources.buckets import BUCKETS, changed_buckets, rewrite_buckets, write_buckets
from aspectlens.sources.files import publish_table, write_csv
from aspectlens.sources.tables import Tables, distinct_aspect_scores, distinct_reviews


def extend_review_history(spark: SparkSession, path: str, reviews: DataFrame, edits: DataFrame) -> DataFrame:
    """Bring the history stored at ``path`` up to date with ``edits``, all edits known by now.

    Only reviews with an edit get new rows; their earlier versions are closed, and only the
    folders that hold them are rewritten. The same edits again change nothing.
    """
    named = reviews.join(edits.select("review_id").distinct(), "review_id", "left_semi")
    return publish_table(history.review_versions(named, edits), path, ["review_id"], mode="upsert", buckets=BUCKETS)


def review_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each review with the period in which it was current."""
    t, path = Tables(spark, data_dir), f"{scratch_path(spark, 'review_history')}/versions"
    reviews = t.reviews.select("review_id", "date", "stars", "text")
    publish_table(history.review_versions(reviews, t.review_edit.limit(0)), path, ["review_id"], mode="overwrite",
                  buckets=BUCKETS)
    return extend_review_history(spark, path, reviews, t.review_edit)


# What the tables that hold a reviewer's data are cut into folders by. One reviewer's reviews
# share a folder, and so do the score rows of one file position.
ERASABLE = {"review": ["user_id"], "aspect_label": ["review_id"], "aspect_score": ["shard", "row_index"],
            "polarity_score": ["review_id"], "review_edit": ["review_id"]}


def erase_reviewer(spark: SparkSession, tables: dict[str, str], user_id: str) -> DataFrame:
    """Remove all that was made from one reviewer from the stored ``tables`` (name to path).

    The tables are stored by ``write_buckets``; only folders that hold such rows are rewritten.
    Returns table_name, rows_removed and rows_kept. Score rows without a review id go when
    another aspect's row of the same file position goes, because both describe one review.
    """
    held = {name: spark.read.parquet(path) for name, path in tables.items()}
    theirs = (held["review"].where(F.col("user_id") == F.lit(user_id)).select("review_id").distinct()
              .transform(checkpointed))
    spots = (held["aspect_score"].join(theirs, "review_id", "left_semi").select("shard", "row_index").distinct()
             .transform(checkpointed))

    def parted(name: str, rows: DataFrame, how: str) -> DataFrame:
        """Their rows (``left_semi``) or all others (``left_anti``)."""
        if name == "review":
            own = F.col("user_id").eqNullSafe(F.lit(user_id))
            return rows.where(own if how == "left_semi" else ~own)
        named = rows.where(F.col("review_id").isNotNull()).join(theirs, "review_id", how).select(rows.columns)
        unnamed = rows.where(F.col("review_id").isNull())
        if name == "aspect_score":
            return named.unionByName(unnamed.join(spots, ["shard", "row_index"], how).select(rows.columns))
        return named if how == "left_semi" else named.unionByName(unnamed)

    counts = []
    for name, rows in held.items():
        total, gone = rows.count(), changed_buckets(parted(name, rows, "left_semi"))
        rewrite_buckets(spark, tables[name], gone, lambda part: parted(name, part, "left_anti"))
        counts.append((name, sum(gone.values()), total - sum(gone.values())))
    return spark.createDataFrame(counts, "table_name string, rows_removed long, rows_kept long")


def erase_reviewer_data(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """Erase one reviewer, by default the most active one, from copies of the five tables."""
    t, out = Tables(spark, data_dir), scratch_path(spark, "erase_reviewer")
    for name, keys in ERASABLE.items():
        write_buckets(t.raw(name), f"{out}/{name}", keys)
    if user_id is None:
        busiest = (t.review.where(F.col("user_id").isNotNull()).groupBy("user_id")
                   .agg(F.countDistinct("review_id").alias("n")).orderBy(F.desc("n"), "user_id").first())
        user_id = busiest["user_id"] if busiest else ""
    return erase_reviewer(spark, {name: f"{out}/{name}" for name in ERASABLE}, user_id)


def rating_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month from which each Toronto restaurant's stars changed most."""
    t = Tables(spark, data_dir)
    rows = cohort_ops.cohort_rows(t.review, cohort_ops.select_cohort(t.business))
    return history.star_turning_points(distinct_reviews(rows.select("review_id", "business_id", "stars", "date")))


def _cohort_predictions(t: Tables) -> tuple[DataFrame, DataFrame]:
    cohort = cohort_ops.select_cohort(t.business)
    return cohort, score_ops.parse_aspect_scores(distinct_aspect_scores(cohort_ops.cohort_rows(t.aspect_score, cohort)))


def error_corrected_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aspect counts per restaurant, corrected for the classifier's measured mistakes."""
    from aspectlens.plans import quality, relational
    t = Tables(spark, data_dir)
    card = relational.business_scorecard(spark, data_dir).select("business_id")
    _, scores = _cohort_predictions(t)
    scores = scores.where(F.col("scored") & F.col("rating").isin(1, 2, 3) & F.col("aspect").isin(*ASPECTS))
    return drivers.corrected_counts(scores.join(card, "business_id", "left_semi"), quality.confusion_rates(spark, data_dir))


def _detail(spark: SparkSession, data_dir: str) -> DataFrame:
    from aspectlens.plans import relational
    return relational.review_detail_table(spark, data_dir)


def _detail_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """(review_id, aspect, rating) of the detail table."""
    return _detail(spark, data_dir).select("review_id", F.inline(F.array(*[
        F.struct(F.lit(a).alias("aspect"), F.col(f"{a}_rating").alias("rating")) for a in ASPECTS])))


def star_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly food, price and service ratings move the stars, per kind of restaurant."""
    t = Tables(spark, data_dir)
    rated = _detail(spark, data_dir).select("review_id", "business_id", *[F.col(f"{a}_rating").alias(a) for a in ASPECTS])
    for aspect in ASPECTS:
        rated = rated.where(F.col(aspect).isin(1, 2, 3))
    stars = distinct_reviews(t.review.where(F.col("stars").isNotNull()).select("review_id", "stars"))
    return drivers.star_effects(rated.join(stars, "review_id"), t.business.select("business_id", "categories"))


def praise_and_complaint_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-word phrases that mark praise and complaints about each aspect."""
    t, ratings = Tables(spark, data_dir), _detail_ratings(spark, data_dir)
    reviews = cohort_ops.cohort_rows(t.review, cohort_ops.select_cohort(t.business))
    tokens = words.with_tokens(distinct_reviews(reviews.select("review_id", "text")), t.word_list)
    return drivers.telling_phrases(ratings, tokens.where(F.col("tokens").isNotNull()))


def next_reviews_to_label(spark: SparkSession, data_dir: str, k: int = 1122) -> DataFrame:
    """The reviews to label next per aspect, also written as one file each with room for labels."""
    t, out = Tables(spark, data_dir), scratch_path(spark, "next_labels")
    chosen = drivers.least_sure_reviews(
        score_ops.parse_aspect_scores(t.aspect_scores),
        distinct_reviews(t.review.select("review_id", "text")), labels.clean_labels(t.aspect_label), k)
    chosen.write.parquet(f"{out}/chosen")
    chosen = spark.read.schema(chosen.schema).parquet(f"{out}/chosen")
    for aspect in ASPECTS:
        write_csv(chosen.where(F.col("aspect") == aspect).select("review_id", F.lit(None).cast("int").alias("label"), "text"),
                  f"{out}/{aspect}", header=True)
    return chosen


def restaurant_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Toronto restaurants new to each reviewer and liked by people who share their taste."""
    t = Tables(spark, data_dir)
    reviews = t.review.select("review_id", "user_id", "business_id", "stars")
    return recommend.recommend(cohort_ops.cohort_reviews(cohort_ops.select_cohort(t.business), reviews), k)


def leniency_adjusted_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stars each business would have if all its reviewers were equally generous."""
    reviews = Tables(spark, data_dir).review.select("review_id", "user_id", "business_id", "stars")
    return leniency.adjusted_stars(distinct_reviews(reviews))


def star_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's number of reviews and mean stars as they stood month by month."""
    t = Tables(spark, data_dir)
    reviews = t.reviews.select("review_id", "business_id", "date", "stars", "text")
    return history.star_history(history.review_versions(reviews, t.review_edit), reviews)


def guest_return_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often guests came back after praising or criticising food, price or service."""
    return history.guest_returns(_detail_ratings(spark, data_dir), Tables(spark, data_dir).review)


def coordinated_reviewers(spark: SparkSession, data_dir: str, min_shared: int = 3) -> DataFrame:
    """Groups of reviewers who repeatedly rate the same businesses alike within days."""
    return coordination.coordinated_groups(Tables(spark, data_dir).review, min_shared)


def rating_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each imported rating is to be right, as checked against the hand labels."""
    t = Tables(spark, data_dir)
    return confidence.chance_right(score_ops.parse_aspect_scores(t.aspect_scores), labels.clean_labels(t.aspect_label))


# Searched for when no questions are given.
QUESTIONS = ("cold food", "rude staff", "great value for the money")


def search_reviews(spark: SparkSession, data_dir: str, questions: tuple[str, ...] = QUESTIONS, k: int = 20) -> DataFrame:
    """The Toronto restaurant reviews that best match each question, with their text."""
    t = Tables(spark, data_dir)
    reviews = cohort_ops.cohort_reviews(cohort_ops.select_cohort(t.business), t.review.select("review_id", "business_id", "text"))
    asked = words.with_tokens(spark.createDataFrame([(q,) for q in questions], "question string"), t.word_list, "question")
    best = search.best_matches(words.with_tokens(reviews, t.word_list), asked, k)
    return best.join(reviews, "review_id").select("question", "rank", "review_id", "business_id", "score",
                                                  clean_text(F.col("text")).alias("text"))
