"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectlens.session import checkpointed


#: Links that one task handles, so that the many passes over few links stay small.
LINKS_PER_PART = 100_000


def _with_smallest(links: DataFrame) -> DataFrame:
    """(node, other, least): every link beside the smallest end of its node's links."""
    least = links.groupBy("node").agg(F.min("other").alias("_least"))
    return (links.join(least, "node")
            .select("node", "other", F.least("node", "_least").alias("least")))


def _large_star(links: DataFrame, parts: int) -> DataFrame:
    """Tie every node's larger neighbours to the smallest node it can see."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (_with_smallest(both.coalesce(parts)).where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.col("least").alias("other")).coalesce(parts).distinct())


def _small_star(links: DataFrame, parts: int) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    ends = F.array(F.col("node"), F.col("other"))
    return (_with_smallest(links.coalesce(parts)).select(F.explode(ends).alias("node"), F.col("least").alias("other"))
            .where(F.col("node") > F.col("other")).coalesce(parts).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns ``node`` and ``other``).

    ``root`` is the smallest node that can be reached, the node itself included.
    Links with a null end or two equal ends are ignored; repeated links count once.
    An empty table gives an empty result.

    The two steps alternate until every node is tied directly to its root, which
    takes a number of passes that grows with the logarithm of the longest chain.
    Each pass groups by node with partial minima, so a node with very many links
    costs one row per task, and is written to the shared checkpoint folder.
    """
    stars = (links.where(F.col("node") != F.col("other"))
             .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
             .distinct().transform(checkpointed))
    before = None
    while True:
        state = tuple(stars.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, other))")).first())
        if state == before or state[0] == 0:
            break
        before, parts = state, 1 + state[0] // LINKS_PER_PART
        stars = _small_star(_large_star(stars, parts), parts).coalesce(parts).transform(checkpointed)
    roots = stars.select("other").distinct().select(F.col("other").alias("node"), F.col("other").alias("root"))
    return stars.select("node", F.col("other").alias("root")).unionByName(roots)
