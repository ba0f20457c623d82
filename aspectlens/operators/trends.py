"""Sentiment over time and against star ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aspectlens.operators.scores import ASPECT_PREFIX, ASPECTS, RATING_CLASSES


def month_of(ts_col: str = "date"):
    """First day of the month in UTC, whatever the session's time zone."""
    days = F.floor(F.unix_micros(F.col(ts_col)) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def with_review_dates(rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """Attach each row's review date by review_id; rows of unknown reviews drop out."""
    return rows.join(reviews.select("review_id", "date"), "review_id")


def aspect_sentiment_by_month(scores: DataFrame, reviews: DataFrame, cohort: DataFrame) -> DataFrame:
    """Rating counts per month and aspect over cohort businesses."""
    rows = (scores.where(F.col("review_id").isNotNull() & F.col("rating").isin(1, 2, 3))
            .join(cohort.select("business_id"), "business_id", "left_semi"))
    r = F.col("rating")
    return (with_review_dates(rows, reviews).groupBy(month_of().alias("month"), "aspect")
            .agg(F.count_if(r == 1).alias("n_positive"), F.count_if(r == 2).alias("n_neutral"),
                 F.count_if(r == 3).alias("n_negative")))


def monthly_sentiment_trend(polarity: DataFrame, reviews: DataFrame, cohort: DataFrame) -> DataFrame:
    """Mean composite per business and month, with a three-calendar-month rolling mean.

    The rolling frame is a range over a month number, so missing months are
    respected; each window partition is one business's months, which stays
    small however many reviews the business has.
    """
    rows = (polarity.where(F.col("review_id").isNotNull() & F.col("composite").isNotNull())
            .join(cohort.select(F.col("business_id").alias("id")), "id", "left_semi"))
    monthly = (with_review_dates(rows, reviews)
               .groupBy(F.col("id").alias("business_id"), month_of().alias("month"))
               .agg(F.count(F.lit(1)).alias("n_reviews"), F.sum("composite").alias("total")))
    month_no = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("business_id").orderBy(month_no).rangeBetween(-2, 0)
    return monthly.select(
        "business_id", "month", "n_reviews",
        (F.col("total") / F.col("n_reviews")).alias("mean_composite"),
        (F.sum("total").over(w) / F.sum("n_reviews").over(w)).alias("rolling_mean_3m"))


def stars_vs_sentiment(polarity: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean imported composite score per review star rating."""
    rows = polarity.where(F.col("review_id").isNotNull() & F.col("composite").isNotNull())
    stars = reviews.where(F.col("stars").isNotNull()).select("review_id", "stars")
    return (rows.join(stars, "review_id").groupBy("stars")
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("composite").alias("mean_composite")))


def top_businesses_by_aspect(scorecard: DataFrame, k: int = 10, min_ratings: int = 20,
                             aspects=ASPECTS) -> DataFrame:
    """The ``k`` businesses with the highest positive share per aspect.

    ``row_number() <= k`` lets Spark keep at most ``k`` rows per aspect inside
    each task before the shuffle, so the sort never sees the whole scorecard.
    """
    names = list(RATING_CLASSES.values())
    entries = []
    for aspect in aspects:
        p = ASPECT_PREFIX.get(aspect, aspect[:1])
        n = sum((F.col(f"{p}_{c}") for c in names), F.lit(0))
        entries.append(F.struct(F.lit(aspect).alias("aspect"),
                                F.col(f"{p}_positive").alias("pos"), n.alias("n_ratings")))
    long = scorecard.select("business_id", "name", F.inline(F.array(*entries)))
    long = long.where(F.col("n_ratings") >= min_ratings).withColumn(
        "positive_share", F.col("pos") / F.col("n_ratings"))
    w = Window.partitionBy("aspect").orderBy(F.col("positive_share").desc(), F.col("business_id"))
    return (long.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("aspect", "rank", "business_id", "name", "positive_share",
                    F.col("n_ratings").cast("long")))
