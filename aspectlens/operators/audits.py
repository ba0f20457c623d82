"""Data-quality audits and profiles of the raw business and review tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectlens.functions.numbers import half_star
from aspectlens.functions.text import city_key, is_blank


def present_reviews(reviews: DataFrame) -> DataFrame:
    """Distinct reviews per business id (``reviews`` already deduplicated)."""
    return reviews.groupBy("business_id").agg(F.count(F.lit(1)).alias("present"))


def review_count_audit(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Claimed review count against distinct reviews present, per business."""
    present = present_reviews(reviews)
    return (business.select("business_id", F.col("review_count").alias("claimed"))
            .join(present, "business_id", "left")
            .select("business_id", "claimed",
                    F.coalesce("present", F.lit(0)).alias("present"),
                    (F.col("claimed") - F.coalesce("present", F.lit(0))).alias("difference")))


def business_star_audit(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Listed stars against the mean review stars rounded to a half star."""
    means = (reviews.where(F.col("stars").isNotNull()).groupBy("business_id")
             .agg(F.avg("stars").alias("mean_stars")))
    out = business.select("business_id", F.col("stars").alias("listed_stars")).join(means, "business_id")
    computed = half_star(F.col("mean_stars"))
    return out.select("business_id", "listed_stars", "mean_stars", computed.alias("computed_stars"),
                      (F.col("listed_stars") == computed).alias("matches"))


def orphan_reviews(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews naming a business id absent from the business table."""
    return (reviews.join(business.select("business_id"), "business_id", "left_anti")
            .select("review_id", "business_id", "date"))


def repeated_review_rows(review: DataFrame) -> DataFrame:
    """Review ids with two or more raw rows; ``identical`` when all rows are equal.

    Ids are counted first, so only rows of repeated ids are compared. Equality of
    every row is tested as min(row) <=> max(row) over the group, a streaming
    aggregate: no group is ever collected.
    """
    row = F.struct(*[F.col(c) for c in review.columns])
    counts = review.groupBy("review_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    same_id = review["review_id"].eqNullSafe(counts["review_id"])
    return (review.join(counts, same_id, "left_semi").groupBy("review_id")
            .agg(F.count(F.lit(1)).alias("n_copies"), F.min(row).alias("lo"), F.max(row).alias("hi"))
            .where(F.col("n_copies") >= 2)
            .select("review_id", "n_copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical")))


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews, businesses, mean stars and active period."""
    return (reviews.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.count_distinct("business_id").alias("n_businesses"),
                 F.avg("stars").alias("mean_stars"),
                 F.min("date").alias("first_date"),
                 F.max("date").alias("last_date")))


def reviewer_bias(reviews: DataFrame) -> DataFrame:
    """Per reviewer: reviews with stars, mean stars given, and the mean gap
    between the stars given and the reviewed business's mean review stars.

    ``reviews`` have repeated rows collapsed. Business means are one grouped
    aggregate, joined back on business_id (adaptive execution broadcasts the
    per-business table when its measured size allows, or splits the hot
    business's partition), then one aggregate per reviewer.
    """
    rated = reviews.where(F.col("stars").isNotNull()).select("user_id", "business_id", "stars")
    means = rated.groupBy("business_id").agg(F.avg("stars").alias("business_mean"))
    return (rated.where(F.col("user_id").isNotNull()).join(means, "business_id")
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("mean_stars"),
                 F.avg(F.col("stars") - F.col("business_mean")).alias("mean_gap")))


def business_categories(business: DataFrame) -> DataFrame:
    """(business_id, category) pairs: non-empty pieces of the ', ' list, each once."""
    pieces = F.array_distinct(F.filter(F.split(F.col("categories"), ", "), lambda x: x != ""))
    return business.select("business_id", F.explode(pieces).alias("category"))


def category_counts(business: DataFrame, reviews: DataFrame) -> DataFrame:
    """Businesses and distinct reviews per category.

    Reviews are first counted per business (a review belongs to one business),
    then summed over each category's businesses: the review rows are never
    joined to the category list, so a heavily reviewed business adds no skew.
    """
    pairs = business_categories(business)
    present = present_reviews(reviews)
    return (pairs.join(present, "business_id", "left").groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_businesses"),
                 F.coalesce(F.sum("present"), F.lit(0)).cast("long").alias("n_reviews")))


def city_name_variants(business: DataFrame) -> DataFrame:
    """Raw city spellings grouped by a normalised key."""
    return (business.where(F.col("city").isNotNull())
            .groupBy(city_key(F.col("city")).alias("city_key"))
            .agg(F.count(F.lit(1)).alias("n_businesses"),
                 F.sort_array(F.collect_set("city")).alias("variants")))


def business_flags(business: DataFrame) -> DataFrame:
    """Usable business rows: ``valid`` and the first failing ``reason``."""
    lat, lon, stars, cats = (F.col(c) for c in ("latitude", "longitude", "stars", "categories"))
    bad_coords = (lat.isNull() | lon.isNull() | ((lat == 0) & (lon == 0))
                  | (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180))
    bad_stars = stars.isNotNull() & ((stars < 1) | (stars > 5))
    no_cats = cats.isNull() | (F.trim(cats) == "")
    reason = (F.when(bad_coords, "bad_coordinates").when(bad_stars, "bad_stars")
              .when(no_cats, "no_categories"))
    return business.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def review_flags(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Usable review rows: ``valid`` and the first failing ``reason``.

    Business existence is a left join against distinct business ids; the
    adaptive planner broadcasts that side when it is small and splits the hot
    business's partition otherwise.
    """
    known = business.select("business_id").distinct().withColumn("_known", F.lit(True))
    stars = F.col("stars")
    reason = (F.when(F.col("_known").isNull(), "unknown_business")
              .when(stars.isNull() | ~stars.isin(1.0, 2.0, 3.0, 4.0, 5.0), "bad_stars")
              .when(is_blank(F.col("text")), "empty_text")
              .when((F.col("useful") < 0) | (F.col("funny") < 0) | (F.col("cool") < 0), "bad_votes"))
    return (reviews.join(known, "business_id", "left").withColumn("reason", reason)
            .withColumn("valid", F.col("reason").isNull()).drop("_known"))
