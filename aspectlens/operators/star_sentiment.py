"""Sentiment of reviews in any language, learned from the stars their writers gave.

Stars are a free label for every language, so no review has to fall back to neutral for want of
hand labels. Each language has its own model over hashed words, which needs no word list and has
the same size for every corpus.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectlens.functions.numbers import argmax_class

FEATURES = 1 << 16
#: One text in so many is held out from learning; equal texts stay together.
HOLD_OUT = 10


def star_class(stars: Column) -> Column:
    """1 positive (4 stars and more), 3 negative (under 3), 2 neutral; null without stars."""
    return F.when(stars >= 4, 1).when(stars < 3, 3).when(stars.isNotNull(), 2)


def held_out(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(HOLD_OUT)) == 0


def fit_star_model(reviews: DataFrame) -> PipelineModel:
    """A classifier of ``text`` fitted on the reviews of one language that have ``stars``.

    Every class is also taught by one weightless blank text, so a class that nobody gave, or a
    language without any stars, still gives a model with all three.
    """
    taught = reviews.select("text", (star_class(F.col("stars")) - 1).cast("double").alias("star_label"), F.lit(1.0).alias("weight"))
    blanks = reviews.sparkSession.range(0, 3, 1, 1).select(F.lit("").alias("text"), F.col("id").cast("double").alias("star_label"),
                                                  F.lit(1e-3).alias("weight"))
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="star_words", pattern=r"\p{L}+", gaps=False),
        HashingTF(inputCol="star_words", outputCol="star_features", numFeatures=FEATURES, binary=True),
        LogisticRegression(featuresCol="star_features", labelCol="star_label", weightCol="weight", family="multinomial",
                           regParam=0.02, maxIter=20, standardization=False, probabilityCol="star_probability",
                           predictionCol="star_prediction", rawPredictionCol="star_raw"),
    ]).fit(taught.where(F.col("star_label").isNotNull()).unionByName(blanks))


def rate_by_stars(reviews: DataFrame, model: PipelineModel) -> DataFrame:
    """``reviews`` with rating (the likeliest class, the first of equals) and percentages prob_pos, prob_neu, prob_neg."""
    chances = vector_to_array(F.col("star_probability"))
    rated = model.transform(reviews).withColumns({f"prob_{name}": chances[at] * 100 for at, name in enumerate(("pos", "neu", "neg"))})
    rating = argmax_class(F.col("prob_pos"), F.col("prob_neu"), F.col("prob_neg")).cast("int")
    return rated.select(*reviews.columns, rating.alias("rating"), "prob_pos", "prob_neu", "prob_neg")
