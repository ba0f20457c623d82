"""Free-text search over reviews, ranked by BM25."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aspectlens.session import checkpointed

# BM25: how soon repeats of a word stop counting, and how much a long review is held back.
SATURATION = 1.2
LENGTH_SHARE = 0.75


def best_matches(docs: DataFrame, questions: DataFrame, k: int = 20) -> DataFrame:
    """(question, rank, review_id, score): the ``k`` best of ``docs`` for each question.

    ``docs`` (review_id, tokens) and ``questions`` (question, tokens) hold words normalised
    alike. Ties go to the smaller review_id; reviews without any word of a question are no
    match. One pass over the reviews keeps their lengths and the words asked for, which are
    few enough to be part of the expression; all else works on that.
    """
    asked = questions.select("question", F.explode(F.array_distinct("tokens")).alias("token")).distinct()
    wanted = [r["token"] for r in asked.select("token").distinct().collect()]
    found = docs.select("review_id", F.size("tokens").alias("length"),
                        F.filter("tokens", lambda w: w.isin(wanted)).alias("tokens")).transform(checkpointed)
    size = found.agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean")).first()
    hits = (found.select("review_id", "length", F.explode("tokens").alias("token"))
            .groupBy("review_id", "length", "token").agg(F.count(F.lit(1)).alias("f")))
    spread = hits.groupBy("token").agg(F.count(F.lit(1)).alias("d"))
    rarity = F.log(1 + (F.lit(size["n"]) - F.col("d") + 0.5) / (F.col("d") + 0.5))
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(size["mean"]))
    scored = (hits.join(asked.join(spread, "token"), "token")
              .withColumn("part", rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + held_back))
              .groupBy("question", "review_id").agg(F.round(F.sum("part"), 9).alias("score")).where("score > 0"))
    best = Window.partitionBy("question").orderBy(F.desc("score"), "review_id")
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("question", "rank", "review_id", "score"))
