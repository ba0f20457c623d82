"""Businesses linked through shared reviewers: co-review pairs and components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectlens.operators.overlap import shared_counts
from aspectlens.session import checkpointed


def reviewer_edges(reviews: DataFrame, business: DataFrame) -> DataFrame:
    """Distinct (user_id, business_id) links of known businesses and known users.

    ``reviews`` may hold repeated rows: a copy has the same link, so the
    distinct below absorbs it and no separate de-duplication shuffle is needed.

    The distinct runs as a partial aggregate inside each scan task, so a user
    or business with many reviews contributes one row per task before the
    shuffle.
    """
    known = business.select("business_id")
    return (reviews.where(F.col("user_id").isNotNull()).select("user_id", "business_id")
            .join(known, "business_id", "left_semi").distinct())


HEAVY_REVIEWER_DEGREE = 1000


def shared_reviewer_pairs(edges: DataFrame, min_shared: int = 3,
                          heavy_degree: int = HEAVY_REVIEWER_DEGREE) -> DataFrame:
    """Pairs business_a < business_b with at least ``min_shared`` common reviewers.

    Exact, and only pairs that are results leave a task: see ``shared_counts``.
    ``heavy_degree`` is the number of businesses from which a reviewer is heavy.
    """
    links = edges.select(F.col("user_id").alias("member"), F.col("business_id").alias("item"))
    return shared_counts(links, min_shared, heavy_degree).select(
        F.col("item_a").alias("business_a"), F.col("item_b").alias("business_b"), "n_shared")


def connected_components(edges: DataFrame) -> DataFrame:
    """(business_id, component_id, component_size) over the business-reviewer graph.

    Minimum-label propagation on the bipartite graph: every reviewer takes the
    smallest label among its businesses, then every business the smallest
    label among its reviewers and then the label of that label, until nothing
    changes. The last step halves the way that is left, so long chains take few
    rounds. Links are stored once and labels every round, so neither the scan of
    the reviews nor the lineage grows with the number of rounds.
    """
    edges = edges.transform(checkpointed)
    labels = edges.select("business_id").distinct().withColumn("label", F.col("business_id"))
    labels = labels.transform(checkpointed)
    while True:
        user_min = (edges.join(labels, "business_id").groupBy("user_id")
                    .agg(F.min("label").alias("label")))
        pulled = (edges.join(user_min, "user_id").groupBy("business_id")
                  .agg(F.min("label").alias("candidate")))
        lowered = labels.join(pulled, "business_id", "left").select(
            "business_id", F.col("label").alias("_old"),
            F.least("label", F.coalesce("candidate", "label")).alias("_near"))
        further = labels.select(F.col("business_id").alias("_near"), F.col("label").alias("_far"))
        updated = (lowered.join(further, "_near")
                   .select("business_id", F.least("_near", "_far").alias("label"),
                           (F.least("_near", "_far") < F.col("_old")).alias("_changed"))
                   .transform(checkpointed))
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        "business_id", F.col("label").alias("component_id"), "component_size")
