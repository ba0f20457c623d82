"""Reviews over time: versions of a review, stars month by month, turning points and returning guests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aspectlens.operators.trends import month_of


def review_versions(reviews: DataFrame, edits: DataFrame) -> DataFrame:
    """(review_id, version, valid_from, valid_to, stars, text, edit_id) of each review.

    Version 1 is the original. Each edit up to the first deletion makes the next one, in
    order of time and edit id, keeping what it leaves NULL. No version starts before the
    review's date. ``valid_to`` is NULL while a version is current. ``reviews`` must have
    repeated rows collapsed; edits of unknown reviews are ignored.
    """
    deletes = F.lower(F.trim(F.col("action"))) == "delete"
    changes = edits.select("review_id", "edited_at", "edit_id", "stars", "text", F.coalesce(deletes, F.lit(False)).alias("ends"))
    dated = changes.join(reviews.select("review_id", "date"), "review_id").select(
        "review_id", F.greatest("edited_at", "date").alias("valid_from"), F.lit(1).alias("step"), "edited_at", "edit_id",
        "stars", "text", "ends")
    originals = reviews.select("review_id", F.col("date").alias("valid_from"), F.lit(0).alias("step"),
                               F.lit(None).cast("timestamp").alias("edited_at"), F.lit(None).cast("long").alias("edit_id"),
                               "stars", "text", F.lit(False).alias("ends"))
    order = Window.partitionBy("review_id").orderBy("step", "edited_at", "edit_id")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return (originals.unionByName(dated)
            .withColumn("ended", F.coalesce(F.max("ends").over(earlier), F.lit(False)))
            .withColumns({"version": F.row_number().over(order), "valid_to": F.lead("valid_from").over(order),
                          "stars": F.last("stars", ignorenulls=True).over(so_far),
                          "text": F.last("text", ignorenulls=True).over(so_far)})
            .where(~F.col("ended") & ~F.col("ends"))
            .select("review_id", F.col("version").cast("int"), "valid_from", "valid_to", "stars", "text", "edit_id"))


def star_turning_points(reviews: DataFrame, min_side: int = 10) -> DataFrame:
    """Per business, the month from which its stars differ most from before.

    (business_id, month, n_before, n_after, mean_before, mean_after). The split leaves the
    smallest squared distances to the means of its sides, each of which holds at least
    ``min_side`` reviews; ties go to the earliest month. Reviews are summed per month first,
    so a business with very many costs a few rows.

    Half stars are counted as integers. What a split gains is then a fraction of integers,
    and it is compared by its whole part and its rest, so equal gains compare as equal.
    """
    monthly = (reviews.where(F.col("stars").isNotNull()).groupBy("business_id", month_of().alias("month"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum(F.round(F.col("stars") * 2).cast("long")).alias("halves")))
    business = Window.partitionBy("business_id")
    before = business.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    sides = (monthly.withColumns({"n1": F.coalesce(F.sum("n").over(before), F.lit(0)),
                                  "s1": F.coalesce(F.sum("halves").over(before), F.lit(0)),
                                  "n2": F.sum("n").over(business), "s2": F.sum("halves").over(business)})
             .withColumns({"n2": F.col("n2") - F.col("n1"), "s2": F.col("s2") - F.col("s1")})
             .where((F.col("n1") >= min_side) & (F.col("n2") >= min_side)))
    gap = (F.col("s1") * F.col("n2") - F.col("s2") * F.col("n1")).cast("decimal(19,0)")
    square, size = gap * gap, F.col("n1") * F.col("n2")
    rest = (square % size.cast("decimal(19,0)")).cast("double") / size.cast("double")
    whole = ((square - square % size.cast("decimal(19,0)")) / size.cast("decimal(19,0)")).cast("decimal(38,0)")
    best = Window.partitionBy("business_id").orderBy(F.desc("whole"), F.desc("rest"), "month")
    return (sides.withColumns({"whole": whole, "rest": rest}).withColumn("at", F.row_number().over(best)).where("at = 1")
            .select("business_id", "month", F.col("n1").alias("n_before"), F.col("n2").alias("n_after"),
                    (F.col("s1") / F.col("n1") / 2).alias("mean_before"), (F.col("s2") / F.col("n2") / 2).alias("mean_after")))


def star_history(versions: DataFrame, reviews: DataFrame) -> DataFrame:
    """(business_id, month, n_reviews, mean_stars) at the end of each month with a change.

    ``versions`` come from ``review_versions``; ``reviews`` name each review's business. A
    version enters in the month of its start and leaves in that of its end. Both are summed
    per business and month before the running totals, so a business costs one row a month.
    """
    placed = versions.join(reviews.select("review_id", "business_id"), "review_id")
    moves = placed.select("business_id", "stars", F.inline(F.array(
        F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("step"))))).where(F.col("at").isNotNull())
    monthly = moves.groupBy("business_id", month_of("at").alias("month")).agg(
        F.sum("step").alias("n"), F.sum(F.when(F.col("stars").isNotNull(), F.col("step")).otherwise(0)).alias("starred"),
        F.sum(F.coalesce(F.col("step") * F.col("stars"), F.lit(0.0))).alias("stars"))
    so_far = Window.partitionBy("business_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    starred = F.sum("starred").over(so_far)
    return monthly.select("business_id", "month", F.sum("n").over(so_far).alias("n_reviews"),
                          F.when(starred > 0, F.sum("stars").over(so_far) / starred).alias("mean_stars"))


def guest_returns(ratings: DataFrame, reviews: DataFrame) -> DataFrame:
    """(aspect, rating, n_reviews, n_returned, return_share): how often guests came back.

    ``ratings`` holds review_id, aspect and rating. A guest came back when ``reviews`` has a
    later review by the same reviewer of the same business. The last visit of each guest to
    each business tells that; repeated rows don't change it.
    """
    known = reviews.where(F.col("user_id").isNotNull()).select("review_id", "user_id", "business_id", "date")
    last = known.groupBy("user_id", "business_id").agg(F.max("date").alias("last"))
    rated = ratings.where(F.col("rating").isin(1, 2, 3)).join(known.dropDuplicates(["review_id"]), "review_id")
    back = F.coalesce(F.col("date") < F.col("last"), F.lit(False))
    return (rated.join(last, ["user_id", "business_id"]).groupBy("aspect", "rating")
            .agg(F.count(F.lit(1)).alias("n_reviews"), F.count_if(back).alias("n_returned"))
            .withColumn("return_share", F.col("n_returned") / F.col("n_reviews")))
