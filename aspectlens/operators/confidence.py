"""How likely a rating is to be right, learned from hand labels."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectlens.operators.labels import LABELS
from aspectlens.operators.scores import ASPECTS
from aspectlens.session import checkpointed


def chance_right(parsed_scores: DataFrame, labels: DataFrame, aspects=ASPECTS) -> DataFrame:
    """(shard, aspect, row_index, review_id, rating, confidence, chance_right) of scored ratings.

    ``confidence`` is the stated percentage of the rating. Per aspect, an isotonic regression
    of right (1) and wrong (0) ratings on confidence, over all ratings with a cleaned label,
    gives the chance, so more confidence never means less chance. Between two checked
    confidences it runs straight, beyond them it stays level, and it is NULL for an aspect
    without labels. Checked ratings are summed per confidence before the fit.
    """
    stated = F.element_at(F.array("prob_pos", "prob_neu", "prob_neg"), F.col("rating"))
    rated = (parsed_scores.where(F.col("scored") & F.col("rating").isin(*LABELS))
             .select("shard", "aspect", "row_index", "review_id", "rating", stated.alias("confidence"))
             .where(F.col("confidence").isNotNull()).transform(checkpointed))
    truth = labels.where(F.col("review_id").isNotNull()).select("review_id", "aspect", "label")
    checked = (rated.join(truth, ["review_id", "aspect"]).groupBy("aspect", "confidence")
               .agg(F.avg((F.col("rating") == F.col("label")).cast("double")).alias("right"),
                    F.count(F.lit(1)).cast("double").alias("n")).transform(checkpointed))
    out = rated.where(~F.col("aspect").isin(*aspects)).withColumn("chance_right", F.lit(None).cast("double"))
    for aspect in aspects:
        own, known = rated.where(F.col("aspect") == aspect), checked.where(F.col("aspect") == aspect)
        if known.isEmpty():
            part = own.withColumn("chance_right", F.lit(None).cast("double"))
        else:
            part = IsotonicRegression(featuresCol="confidence", labelCol="right", weightCol="n",
                                      predictionCol="chance_right").fit(known).transform(own)
        out = out.unionByName(part)
    return out
