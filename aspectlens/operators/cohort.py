"""Cohort selection and the review corpus built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectlens.functions.text import clean_text
from aspectlens.operators.language import with_language
from aspectlens.sources.tables import distinct_reviews

DEFAULT_CITY = "Toronto"
DEFAULT_CATEGORY = "Restaurants"


def select_cohort(business: DataFrame, city: str = DEFAULT_CITY,
                  category: str = DEFAULT_CATEGORY, match: str = "substring") -> DataFrame:
    """Businesses of one city and category.

    ``match="substring"`` keeps rows whose categories contain ``category`` followed
    by a comma, so a business listing the category last or alone is left out.
    ``match="token"`` splits the list on commas, trims spaces from each item and
    looks for an exact item. The city is a case-sensitive substring test either
    way, so 'North Toronto' and 'Toronto ' qualify. NULL values never qualify.
    """
    if match == "substring":
        in_category = F.col("categories").contains(category + ",")
    elif match == "token":
        in_category = F.exists(F.split(F.col("categories"), ","),
                               lambda item: F.trim(item) == F.lit(category))
    else:
        raise ValueError(f"unknown category match mode: {match!r}")
    return business.where(in_category & F.col("city").contains(city))


def cohort_rows(rows: DataFrame, cohort: DataFrame, key: str = "business_id") -> DataFrame:
    """Rows whose ``key`` names a cohort business.

    The cohort side of the semi-join is only business ids; adaptive execution
    broadcasts it when its measured size allows and falls back to a shuffled
    join otherwise. Narrowing a large table this way before any
    de-duplication means only cohort rows are ever shuffled.
    """
    return rows.join(cohort.select(F.col("business_id").alias(key)), key, "left_semi")


def cohort_reviews(cohort: DataFrame, reviews: DataFrame) -> DataFrame:
    """Distinct reviews of cohort businesses (raw rows in, copies collapsed after
    the narrowing; equal review ids are exact copies, so the order is free)."""
    return distinct_reviews(cohort_rows(reviews, cohort))


def review_corpus(cohort: DataFrame, reviews: DataFrame, language: str | None = None,
                  word_list: DataFrame | None = None) -> DataFrame:
    """Cleaned reviews of cohort businesses: business_id, review_id, text.

    ``reviews`` may hold repeated rows; they are collapsed after the cohort
    semi-join. With a ``language`` only reviews written in it stay, as the stop
    words of ``word_list`` tell from the original text.
    """
    found = cohort_reviews(cohort, reviews)
    if language is not None:
        found = with_language(found, word_list).where(F.col("language") == language)
    return found.select("business_id", "review_id", clean_text(F.col("text")).alias("text"))


def reviewed_businesses(cohort: DataFrame, review: DataFrame) -> DataFrame:
    """Cohort businesses named by at least one review, each once.

    The review side is reduced to distinct business ids before the join (the
    partial aggregate runs inside each scan task), so the join never sees the
    review rows themselves, however skewed they are.
    """
    named = review.select("business_id").where(F.col("business_id").isNotNull()).distinct()
    return cohort.join(named, "business_id", "left_semi")


def reviews_of_business(reviews: DataFrame, business_id: str | None = None) -> DataFrame:
    """All reviews of one business; by default the business with the most review rows.

    The default is found with one aggregate over business ids (ties go to the
    lowest id); only that single id reaches the driver.
    """
    if business_id is None:
        top = (reviews.groupBy("business_id").count()
               .orderBy(F.col("count").desc(), F.col("business_id").asc())
               .limit(1).collect())
        if not top:
            return reviews.limit(0)
        business_id = top[0]["business_id"]
    return reviews.where(F.col("business_id") == F.lit(business_id))
