"""Word vectors from the company words keep, factorised on the cluster."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectlens.operators.ranking import rank_within_groups
from aspectlens.session import checkpointed


def neighbour_counts(docs: DataFrame, reach: int = 5) -> DataFrame:
    """(word, near, n): how often two words stand at most ``reach`` tokens apart, in both directions."""
    tokens, size = F.col("tokens"), F.size("tokens")

    def apart(step):
        left = F.greatest(size - step, F.lit(0))
        return F.zip_with(F.slice(tokens, F.lit(1), left), F.slice(tokens, step + 1, left),
                          lambda a, b: F.struct(a.alias("word"), b.alias("near")))

    pairs = docs.select(F.inline(F.flatten(F.transform(F.array(*[F.lit(i) for i in range(1, reach + 1)]), apart))))
    once = pairs.groupBy("word", "near").agg(F.count(F.lit(1)).alias("n"))
    return (once.unionByName(once.select(F.col("near").alias("word"), F.col("word").alias("near"), "n"))
            .groupBy("word", "near").agg(F.sum("n").alias("n")))


def word_vectors(docs: DataFrame, size: int = 50, min_count: int = 2, reach: int = 5, seed: int = 11) -> DataFrame:
    """(word, vector) for every word that ``docs`` (with ``tokens``) hold at least ``min_count`` times.

    Words that keep the same company get similar vectors. Pairs of neighbouring words are
    weighted by how much more often they meet than by chance, and the weights are factorised
    by alternating least squares. Vectors stay distributed, so the vocabulary may be of any
    size. A word that never has a neighbour gets a vector of zeros.
    """
    words = (docs.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") >= min_count).select("word", F.lit(0).alias("all")))
    words = rank_within_groups(words, ["all"], ["word"], "id").select("word", F.col("id").cast("int").alias("id")).transform(checkpointed)
    near = words.select(F.col("word").alias("near"), F.col("id").alias("near_id"))
    met = neighbour_counts(docs, reach).join(words, "word").join(near, "near").select("id", "near_id", "n").transform(checkpointed)
    total = met.agg(F.sum("n")).first()[0]
    if total is None:
        return words.select("word", F.array_repeat(F.lit(0.0), size).alias("vector"))
    often = met.groupBy("id").agg(F.sum("n").alias("n_word"))
    chance = F.col("n_word") * F.col("n_near") / F.lit(float(total))
    weights = (met.join(often, "id").join(often.toDF("near_id", "n_near"), "near_id")
               .select("id", "near_id", F.log(F.col("n") / chance).cast("float").alias("weight")).where("weight > 0"))
    model = ALS(rank=size, maxIter=8, regParam=0.05, implicitPrefs=True, alpha=5.0, seed=seed,
                userCol="id", itemCol="near_id", ratingCol="weight").fit(weights)
    found = model.userFactors.select("id", F.col("features").cast("array<double>").alias("vector"))
    return words.join(found, "id", "left").select("word", F.coalesce("vector", F.array_repeat(F.lit(0.0), size)).alias("vector"))
