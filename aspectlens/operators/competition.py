"""How a business's sentiment compares with its nearby competitors'."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectlens.operators.scores import ASPECT_PREFIX, ASPECTS, RATING_CLASSES


def _positive_share(p: str):
    total = sum((F.col(f"{p}_{name}") for name in RATING_CLASSES.values()), F.lit(0))
    return F.try_divide(F.col(f"{p}_positive").cast("double"), total.cast("double"))


def sentiment_gap(scorecard: DataFrame, pairs: DataFrame, aspects=ASPECTS) -> DataFrame:
    """Per target with competitors: its compound score and positive share per
    aspect beside the competitors' mean compound score and pooled positive
    share, and the differences (own minus competitors).

    ``pairs`` are (target_id, competitor_id) rows. Competitor scorecard rows are
    attached by one join on competitor_id, then folded per target by a single
    grouped aggregate; the target's own row joins the per-target result.
    """
    counts = [f"{ASPECT_PREFIX[a]}_{name}" for a in aspects for name in RATING_CLASSES.values()]
    rivals = scorecard.select(F.col("business_id").alias("competitor_id"), "v_composite", *counts)
    pooled = (pairs.select("target_id", "competitor_id").join(rivals, "competitor_id")
              .groupBy("target_id")
              .agg(F.count(F.lit(1)).alias("n_competitors"),
                   F.avg("v_composite").alias("competitor_composite"),
                   *[F.sum(c).alias(c) for c in counts]))
    own = scorecard.select(F.col("business_id").alias("target_id"), "v_composite",
                           *[_positive_share(ASPECT_PREFIX[a]).alias(f"{a}_share") for a in aspects])
    theirs = pooled.select("target_id", "n_competitors", "competitor_composite",
                           *[_positive_share(ASPECT_PREFIX[a]).alias(f"competitor_{a}_share")
                             for a in aspects])
    joined = own.join(theirs, "target_id")
    cols = ["target_id", "n_competitors", "v_composite", "competitor_composite",
            (F.col("v_composite") - F.col("competitor_composite")).alias("composite_gap")]
    for a in aspects:
        cols += [f"{a}_share", f"competitor_{a}_share",
                 (F.col(f"{a}_share") - F.col(f"competitor_{a}_share")).alias(f"{a}_gap")]
    return joined.select(*cols)
