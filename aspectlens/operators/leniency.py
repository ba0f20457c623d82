"""Business stars freed from how generous each business's reviewers are.

A review's stars are read as mean + business effect + reviewer effect. Both kinds of effects are
held towards 0 by a penalty on their squares, which makes the best fit unique. For given
business effects the best reviewer effects are a plain grouped sum, so only the business effects
are searched for, by conjugate gradients. Every step is two joins and two grouped sums over the
review pairs; the driver sees a few totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectlens.session import checkpointed

PENALTY = 5.0


def _felt_by_businesses(pairs: DataFrame, users: DataFrame, value: DataFrame) -> DataFrame:
    """(business_id, echo): what a ``value`` per business does to the businesses through shared reviewers."""
    moved = (pairs.join(value, "business_id").groupBy("user_id").agg(F.sum(F.col("n") * F.col("value")).alias("moved"))
             .join(users, "user_id").select("user_id", (F.col("moved") / F.col("weight")).alias("moved")))
    return pairs.join(moved, "user_id").groupBy("business_id").agg(F.sum(F.col("n") * F.col("moved")).alias("echo"))


def adjusted_stars(reviews: DataFrame, penalty: float = PENALTY, tolerance: float = 1e-4) -> DataFrame:
    """(business_id, n_reviews, mean_stars, adjusted_stars) over reviews with stars and a reviewer.

    ``adjusted_stars`` is the overall mean plus the business effect, at most ``tolerance`` from the
    exact minimum: the error is never larger than the remaining slope over the penalty, and the
    search goes on until that is small enough. ``reviews`` must not repeat rows. Others are left
    out; without any usable review the result is empty.
    """
    rated = reviews.where(F.col("stars").isNotNull() & F.col("user_id").isNotNull())
    pairs = (rated.groupBy("business_id", "user_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars"))
             .transform(checkpointed))
    mean = pairs.agg(F.sum("stars") / F.sum("n")).first()[0]
    if mean is None:
        return rated.select("business_id", F.lit(0).cast("long").alias("n_reviews"), F.col("stars").alias("mean_stars"),
                            F.col("stars").alias("adjusted_stars"))
    above = F.sum(F.col("stars") - mean * F.col("n")).alias("above")
    users = pairs.groupBy("user_id").agg((F.sum("n") + penalty).alias("weight"), above).transform(checkpointed)
    lenient = users.select("user_id", (F.col("above") / F.col("weight")).alias("moved"))
    explained = pairs.join(lenient, "user_id").groupBy("business_id").agg(F.sum(F.col("n") * F.col("moved")).alias("echo"))
    state = (pairs.groupBy("business_id").agg(F.sum("n").alias("n_reviews"), F.sum("stars").alias("total"), above)
             .join(explained, "business_id")
             .select("business_id", "n_reviews", "total", F.lit(0.0).alias("effect"), (F.col("above") - F.col("echo")).alias("slope"))
             .withColumn("step", F.col("slope") / (F.col("n_reviews") + penalty)).transform(checkpointed))

    own = F.col("n_reviews") + penalty
    total = lambda table, *sums: table.agg(*[F.sum(x) for x in sums]).first()
    size, left = total(state, F.col("slope") ** 2 / own, F.col("slope") ** 2)
    while left ** 0.5 > tolerance * penalty:
        echo = _felt_by_businesses(pairs, users, state.select("business_id", F.col("step").alias("value")))
        state = (state.join(echo, "business_id")
                 .withColumn("curve", own * F.col("step") - F.col("echo")).drop("echo").transform(checkpointed))
        length = size / total(state, F.col("step") * F.col("curve"))[0]
        slope: Column = F.col("slope") - length * F.col("curve")
        before = size
        size, left = total(state, slope ** 2 / own, slope ** 2)
        state = state.select("business_id", "n_reviews", "total", (F.col("effect") + length * F.col("step")).alias("effect"),
                             slope.alias("slope"), (slope / own + size / before * F.col("step")).alias("step"))
    return state.select("business_id", F.col("n_reviews").cast("long"), (F.col("total") / F.col("n_reviews")).alias("mean_stars"),
                        (F.lit(mean) + F.col("effect")).alias("adjusted_stars"))
