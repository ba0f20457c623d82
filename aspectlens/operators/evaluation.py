"""Prediction quality against hand labels: confusion tables, accuracy, log loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aspectlens.functions.numbers import argmax_class
from aspectlens.operators.labels import LABELS
from aspectlens.operators.scores import ASPECTS
from aspectlens.operators.trends import month_of


def label_prediction_pairs(labels: DataFrame, parsed_scores: DataFrame) -> DataFrame:
    """Each cleaned label paired with every scored, valid prediction of the same
    review and aspect: (aspect, predicted, actual, p_actual)."""
    preds = (parsed_scores.where(F.col("scored") & F.col("rating").isin(*LABELS)
                                 & F.col("review_id").isNotNull())
             .select("review_id", "aspect", F.col("rating").alias("predicted"),
                     "prob_pos", "prob_neu", "prob_neg"))
    lab = labels.where(F.col("review_id").isNotNull()).select(
        "review_id", "aspect", F.col("label").alias("actual"))
    pairs = lab.join(preds, ["review_id", "aspect"])
    p_actual = (F.when(F.col("actual") == 1, F.col("prob_pos"))
                .when(F.col("actual") == 2, F.col("prob_neu"))
                .when(F.col("actual") == 3, F.col("prob_neg")))
    return pairs.select("aspect", "predicted", "actual", p_actual.alias("p_actual"))


def confusion_matrix(pairs: DataFrame, aspects=ASPECTS) -> DataFrame:
    """Counts per aspect, predicted (rows) and actual (columns): all 27 cells."""
    spark = pairs.sparkSession
    grid = _cells(spark, aspects)
    counts = pairs.groupBy("aspect", "predicted", "actual").agg(F.count(F.lit(1)).alias("c"))
    return (grid.join(counts, ["aspect", "predicted", "actual"], "left")
            .select("aspect", "predicted", "actual", F.coalesce("c", F.lit(0)).cast("long").alias("n")))


def _cells(spark, aspects):
    return spark.createDataFrame([(a, p, q) for a in aspects for p in LABELS for q in LABELS],
                                 "aspect string, predicted int, actual int")


def confusion_rates(matrix: DataFrame) -> DataFrame:
    """Each cell over its predicted row's total; the diagonal reads as precision."""
    total = F.sum("n").over(Window.partitionBy("aspect", "predicted"))
    return matrix.select("aspect", "predicted", "actual",
                         F.when(total > 0, F.col("n") / total).alias("rate"))


def validation_metrics(pairs: DataFrame) -> DataFrame:
    """Per aspect: pairs, accuracy, mean log loss and the majority-label rate.

    Pairs without a probability of the actual label take no part in the log loss.
    """
    loss = F.when(F.col("p_actual").isNotNull(), -F.log(F.greatest(F.col("p_actual") / 100, F.lit(1e-15))))
    per_label = pairs.groupBy("aspect", "actual").agg(F.count(F.lit(1)).alias("n_label"))
    majority = per_label.groupBy("aspect").agg(F.max("n_label").alias("n_major"))
    stats = pairs.groupBy("aspect").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("accuracy"),
        F.avg(loss).alias("log_loss"))
    return (stats.join(majority, "aspect")
            .select("aspect", "n_pairs", "accuracy", "log_loss",
                    (F.col("n_major") / F.col("n_pairs")).alias("majority_rate")))


def rating_argmax_check(parsed_scores: DataFrame) -> DataFrame:
    """Scored predictions whose rating is not the class of the largest probability."""
    rows = parsed_scores.where(F.col("scored") & F.col("prob_pos").isNotNull()
                               & F.col("prob_neu").isNotNull() & F.col("prob_neg").isNotNull())
    rows = rows.withColumn("argmax_rating",
                           argmax_class(F.col("prob_pos"), F.col("prob_neu"), F.col("prob_neg")))
    return (rows.where(F.col("rating").isNull() | (F.col("rating") != F.col("argmax_rating")))
            .select("shard", "aspect", "row_index", "rating", "argmax_rating"))


def aspect_rating_model_drift(parsed_scores: DataFrame, reviews: DataFrame,
                              labels: DataFrame) -> DataFrame:
    """Monthly share of positive predictions beside the positive share of labels."""
    preds = parsed_scores.where(F.col("scored") & F.col("review_id").isNotNull()
                                & F.col("rating").isin(*LABELS))
    dated = preds.select("review_id", "aspect", "rating").join(
        reviews.select("review_id", "date"), "review_id")
    monthly = dated.groupBy("aspect", month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("n_predicted"),
        F.avg((F.col("rating") == 1).cast("double")).alias("predicted_positive_share"))
    label_share = labels.groupBy("aspect").agg(
        F.avg((F.col("label") == 1).cast("double")).alias("label_positive_share"))
    return monthly.join(label_share, "aspect", "left").select(
        "aspect", "month", "n_predicted", "predicted_positive_share", "label_positive_share")
