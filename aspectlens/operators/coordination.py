"""Reviewers who repeatedly give the same businesses the same stars at about the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aspectlens.operators.graph import connected_components
from aspectlens.session import checkpointed

WEEK = 7 * 24 * 3600 * 1_000_000


def _visits(rows: DataFrame, user: str, at: str) -> DataFrame:
    return rows.select(F.col("user_id").alias(user), "business_id", "stars", F.col("at").alias(at))


def _together(rows: DataFrame) -> DataFrame:
    """Rows (a, b, business_id) of visits at most a week apart."""
    return rows.where(F.abs(F.col("at_a") - F.col("at_b")) <= WEEK).select("a", "b", "business_id").distinct()


def coinciding_visits(reviews: DataFrame, min_shared: int = 3) -> DataFrame:
    """(a, b, business_id): businesses on which the reviewers a < b coincide, for all pairs
    that coincide on at least ``min_shared`` businesses.

    Two reviewers coincide on a business by reviews with equal stars at most a week apart.
    Reviews without a reviewer, stars or date take no part; repeated rows change nothing.

    Businesses have one order, by number of reviews. Of ``min_shared`` common businesses the
    rarest is never among the ``min_shared - 1`` most reviewed ones of either reviewer. Pairs
    are therefore looked for without those, so a business that everybody reviews seldom forms
    pairs, and are completed by looking up those few businesses for each pair found.
    """
    known = F.col("user_id").isNotNull() & F.col("stars").isNotNull() & F.col("date").isNotNull()
    visits = (reviews.where(known).select("user_id", "business_id", "stars", F.unix_micros("date").alias("at")).distinct()
              .transform(checkpointed))
    busy = visits.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("user_id").orderBy(F.desc("n"), "business_id")
    top = (visits.select("user_id", "business_id").distinct().join(busy, "business_id")
           .withColumn("place", F.row_number().over(order)).where(F.col("place") < min_shared)
           .select("user_id", "business_id").transform(checkpointed))
    rare = visits.join(top, ["user_id", "business_id"], "left_anti")
    often = visits.join(top, ["user_id", "business_id"], "left_semi")

    first = _visits(rare, "a", "at_a").withColumn("week", F.explode(F.array(*[
        F.floor(F.col("at_a") / WEEK) + step for step in (-1, 0, 1)])))
    second = _visits(rare, "b", "at_b").withColumn("week", F.floor(F.col("at_b") / WEEK))
    found = _together(first.join(second, ["business_id", "stars", "week"]).where("a < b")).transform(checkpointed)
    pairs = found.select("a", "b").distinct()
    of_a = pairs.join(_visits(often, "a", "at_a"), "a").join(_visits(visits, "b", "at_b"), ["b", "business_id", "stars"])
    of_b = pairs.join(_visits(often, "b", "at_b"), "b").join(_visits(rare, "a", "at_a"), ["a", "business_id", "stars"])
    shared = found.unionByName(_together(of_a)).unionByName(_together(of_b)).transform(checkpointed)
    linked = shared.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_shared)
    return shared.join(linked.select("a", "b"), ["a", "b"], "left_semi")


def coordinated_groups(reviews: DataFrame, min_shared: int = 3) -> DataFrame:
    """(user_id, group_id, group_size, n_partners, n_businesses) of each reviewer with a partner.

    Partners coincide on at least ``min_shared`` businesses. A group holds all reviewers that
    chains of partners connect, and is named by its smallest user_id.
    """
    shared = coinciding_visits(reviews, min_shared).transform(checkpointed)
    both = shared.select(F.col("a").alias("user_id"), F.col("b").alias("partner"), "business_id").unionByName(
        shared.select(F.col("b").alias("user_id"), F.col("a").alias("partner"), "business_id"))
    partners = both.select("user_id", "partner").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("n_partners"))
    places = both.select("user_id", "business_id").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("n_businesses"))
    # Each reviewer links itself and its partners, as a reviewer links businesses.
    links = both.select("user_id", F.explode(F.array("user_id", "partner")).alias("business_id")).distinct()
    groups = connected_components(links).select(
        F.col("business_id").alias("user_id"), F.col("component_id").alias("group_id"), F.col("component_size").alias("group_size"))
    return groups.join(partners, "user_id").join(places, "user_id")
