"""Recommendations from shared taste: businesses liked by those who like the same ones.

A score follows every way from a reviewer over a liked business and one of its other likers to a
new business. Neither all pairs of alike businesses nor all scores are ever shuffled: two of the
three steps are joined beforehand, those that make fewer pairs, and the last step is a product of
two sparse matrices, cut into tiles. A tile returns only the best businesses of its reviewers.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from aspectlens.session import checkpointed

#: Mean stars from which a reviewer likes a business.
LIKED = 4
#: Likes of one reviewer, or likers of one business, in a block.
BLOCK = 128
#: Tiles the scores are cut into, and matrix entries from which another tile pays.
TILES, TILE_LEAST = 48, 10_000
#: Matrix entries of either side that a tile holds at most, about.
TILE_MOST = 2_000_000


def reviewer_tastes(reviews: DataFrame) -> DataFrame:
    """(user_id, business_id, likes) for every business a named reviewer reviewed."""
    return (reviews.where(F.col("user_id").isNotNull()).groupBy("user_id", "business_id")
            .agg(F.coalesce(F.avg("stars") >= LIKED, F.lit(False)).alias("likes")))


def _pairs(likes: DataFrame, item: str, shared: str, weight: Column, block: int) -> DataFrame:
    """(a, b, weight), both ways, of two values of ``item`` that have values of ``shared`` in common.

    Sums the ``weight`` of the common values, which may depend on ``n``, the rows of such a value.
    Its items are cut into blocks and every two blocks meet in a row of their own, so a value of
    thousands of items is spread out.
    """
    sizes = (likes.groupBy(shared).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
             .select(shared, F.ceil(F.col("n") / block).alias("blocks"), weight.alias("weight")))
    place = F.pmod(F.xxhash64(item), F.col("blocks")).alias("block")
    blocks = (likes.join(sizes, shared).select(shared, item, "weight", place)
              .groupBy(shared, "block", "weight").agg(F.collect_list(item).alias("own")))
    others = blocks.select(shared, F.col("block").alias("other_block"), F.col("own").alias("others"))
    met = blocks.join(others, shared).where(F.col("block") <= F.col("other_block")).repartition(shared, "block", "other_block")
    together = (met.select(F.explode("own").alias("a"), "others", "weight", (F.col("block") == F.col("other_block")).alias("same"))
                .select("a", F.explode("others").alias("b"), "weight", "same").where(~F.col("same") | (F.col("a") < F.col("b")))
                .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                .agg(F.sum("weight").alias("weight")))
    both_ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return together.select(both_ways.alias("pair"), "weight").select("pair.*", "weight")


def _likers(likes: DataFrame, name: str) -> DataFrame:
    """(name, n_likers) of every liked business."""
    return likes.groupBy(F.col("business_id").alias(name)).agg(F.count(F.lit(1)).alias("n_likers"))


def business_similarity(likes: DataFrame, block: int = BLOCK) -> DataFrame:
    """(business_id, other_id, similarity), both ways, of businesses that a reviewer likes together.

    ``likes`` holds distinct (user_id, business_id). The similarity is the number of shared likers
    over the geometric mean of the likers of each.
    """
    return (_pairs(likes, "business_id", "user_id", F.lit(1.0), block)
            .join(_likers(likes, "a").withColumnRenamed("n_likers", "n_a"), "a")
            .join(_likers(likes, "b").withColumnRenamed("n_likers", "n_b"), "b")
            .select(F.col("a").alias("business_id"), F.col("b").alias("other_id"),
                    (F.col("weight") / F.sqrt(F.col("n_a") * F.col("n_b"))).alias("similarity")))


def _most_pairs(likes: DataFrame, item: str, shared: str) -> int:
    """No fewer than the pairs of ``item`` that have a value of ``shared`` in common."""
    squares = likes.groupBy(shared).count().agg(F.sum(F.col("count") * F.col("count"))).first()[0]
    return min(int(squares or 0), likes.select(item).distinct().count() ** 2)


def score_factors(likes: DataFrame, block: int = BLOCK) -> tuple[DataFrame, int, DataFrame, int]:
    """Two sparse matrices whose product scores every business for every reviewer, each with a bound of its entries.

    They are (user_id, middle, weight) and (middle, business_id, weight). In the middle stand
    reviewers of shared taste or liked businesses, whichever make fewer pairs: a few reviewers
    who like most businesses make nearly all businesses alike, but are few pairs themselves.
    The product is the sum of similarities only where the reviewer does not like the business.
    """
    n_likes = likes.count()
    by_reviewer, by_business = _most_pairs(likes, "user_id", "business_id"), _most_pairs(likes, "business_id", "user_id")
    if by_reviewer <= by_business:
        fellows = _pairs(likes, "user_id", "business_id", 1 / F.sqrt("n"), block)
        theirs = likes.join(_likers(likes, "business_id"), "business_id")
        return (fellows.select(F.col("a").alias("user_id"), F.col("b").alias("middle"), "weight"), by_reviewer,
                theirs.select(F.col("user_id").alias("middle"), "business_id", (1 / F.sqrt("n_likers")).alias("weight")), n_likes)
    own = likes.select("user_id", F.col("business_id").alias("middle"), F.lit(1.0).alias("weight"))
    return own, n_likes, business_similarity(likes, block).toDF("middle", "business_id", "weight"), by_business


def _best_of_tile(k: int) -> Callable[[pa.Table], pa.Table]:
    """The ``k`` best new businesses of each reviewer among those of one tile."""
    def best(tile: pa.Table) -> pa.Table:
        part, x, y, weight = (tile[name].to_numpy() for name in ("part", "x", "y", "weight"))
        left, right, known = (at[np.argsort(x[at], kind="stable")] for at in (np.flatnonzero(part == n) for n in range(3)))
        middles, start = np.unique(x[right], return_index=True)
        size = np.diff(np.append(start, len(right)))
        items, column = np.unique(y[right], return_inverse=True)
        factor = weight[right]
        left, known = left[np.isin(y[left], middles)], known[np.isin(y[known], items)]
        middle, seen = np.searchsorted(middles, y[left]), np.searchsorted(items, y[known])
        users, first = np.unique(x[left], return_index=True)
        last = np.append(first[1:], len(left))
        seen_first, seen_last = (np.searchsorted(x[known], users, side) for side in ("left", "right"))
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))]
        for at, user in enumerate(users):
            own = slice(first[at], last[at])
            n = size[middle[own]]
            entry = np.repeat(start[middle[own]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            scores = np.bincount(column[entry], np.repeat(weight[left[own]], n) * factor[entry], len(items))
            scores[seen[seen_first[at]:seen_last[at]]] = 0
            new = np.flatnonzero(scores > 0)
            rounded = np.floor(scores[new] * 1e9 + 0.5).astype(np.int64)
            if len(new) > k:
                enough = rounded >= np.partition(rounded, -k)[-k]
                new, rounded = new[enough], rounded[enough]
            order = np.lexsort((new, -rounded))[:k]
            found.append((np.full(len(order), user), items[new[order]], scores[new[order]], rounded[order]))
        return pa.table([np.concatenate(values) for values in zip(*found)], ["user_id", "business_id", "score", "rounded"])
    return best


def _best_scores(likes: DataFrame, tastes: DataFrame, k: int, block: int, tile_most: int) -> DataFrame:
    """(user_id, business_id, score, rounded): at least the ``k`` best new businesses of each reviewer.

    ``rounded`` counts billionths. Tiles are cut so that both matrices together travel least.
    """
    left, n_left, right, n_right = score_factors(likes, block)
    tiles = min(TILES, 1 + (n_left + n_right) // TILE_LEAST)
    columns = max(round((tiles * n_right / max(n_left, 1)) ** 0.5), 1)
    columns = max(min(columns, tiles), -(-n_right // tile_most))
    rows = max(-(-tiles // columns), -(-n_left // tile_most))

    def dealt(name: str, among: int) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(among)).cast("int")

    def every(among: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(among - 1)))

    def part(number: int, data: DataFrame, row: Column, column: Column, x: str, y: str, weight: Column) -> DataFrame:
        return data.select(row.alias("tile_row"), column.alias("tile_column"), F.lit(number).alias("part"),
                           F.col(x).alias("x"), F.col(y).alias("y"), weight.alias("weight"))

    parts = (part(0, left, dealt("user_id", rows), every(columns), "user_id", "middle", F.col("weight"))
             .unionByName(part(1, right, every(rows), dealt("business_id", columns), "middle", "business_id", F.col("weight")))
             .unionByName(part(2, tastes, dealt("user_id", rows), dealt("business_id", columns), "user_id", "business_id", F.lit(0.0))))
    return (parts.repartition(rows * columns, "tile_row", "tile_column").groupBy("tile_row", "tile_column")
            .applyInArrow(_best_of_tile(k), "user_id long, business_id long, score double, rounded long"))


def _numbers(rows: DataFrame, name: str) -> DataFrame:
    """(name, name_number): the distinct ids of a column with numbers in their order.

    Pairs of numbers take a third of the room of pairs of ids when they are shuffled.
    """
    return (rows.select(name).distinct().orderBy(name)
            .withColumn(f"{name}_number", F.monotonically_increasing_id()).transform(checkpointed))


def recommend(reviews: DataFrame, k: int = 10, block: int = BLOCK, tile_most: int = TILE_MOST) -> DataFrame:
    """(user_id, rank, business_id, score): up to ``k`` businesses new to each reviewer.

    The score is the sum of a business's similarities to all that the reviewer likes. It is compared
    after rounding to nine decimals; ties go to the smaller id. ``reviews`` must not repeat rows.
    Reviews without a reviewer count nowhere; those without stars only make a business known.
    """
    named = reviewer_tastes(reviews).transform(checkpointed)
    users, businesses = _numbers(named, "user_id"), _numbers(named, "business_id")
    tastes = (named.join(users, "user_id").join(businesses, "business_id")
              .select(F.col("user_id_number").alias("user_id"), F.col("business_id_number").alias("business_id"), "likes")
              .transform(checkpointed))
    likes = tastes.where("likes").select("user_id", "business_id")
    best = Window.partitionBy("user_id").orderBy(F.desc("rounded"), "business_id")
    top = (_best_scores(likes, tastes, k, block, tile_most)
           .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
           .withColumnsRenamed({"user_id": "user_id_number", "business_id": "business_id_number"}))
    return (top.join(users, "user_id_number").join(businesses, "business_id_number")
            .select("user_id", "rank", "business_id", "score"))
