"""Approximate nearest neighbours by cosine over balanced posting lists.

* Centroids of equally large groups are learned from a bounded sample and searched by an
  in-memory graph.
* Every vector goes to the list of its nearest centroid, and also to others that are almost
  as near, so that neighbours across a boundary meet.
* A query reads all lists whose centroids are within a ratio of its nearest distance. Well
  separated data needs few lists, data without structure many.
* The graph also finds these lists, spreading from the nearest centroid to its neighbours.
* Lists are read in blocks, each block returns its best rows, and the best of all blocks win.

Equal vectors are indexed once with their smallest ids. Their similarity to any query is the
same, so no other copy could be among the results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aspectlens.llm.centroid_graph import CentroidGraph, balanced_centroids, unit
from aspectlens.llm.storage import stored

#: Vectors per list aimed at, lists at most, and sampled vectors at most.
LIST_SIZE, MAX_LISTS, SAMPLE = 500, 4_096, 40_000
#: A vector joins up to so many lists within this ratio of its nearest centroid's distance.
COPIES, JOIN_RATIO = 4, 1.05
#: A query reads every list within this ratio. The more lists there are, the closer is the nearest
#: one; at 1.3 vectors without structure keep their neighbours with thousands of lists too.
READ_RATIO = 1.3
#: Vectors of a list that one task compares, on average, and queries that it compares them with.
BLOCK, QUERIES = 4_096, 65_536
#: Rows handed to Spark at once.
BATCH = 16_384


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows with an id and a finite vector that is not all zero."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~odd
                      & F.exists("vector", lambda x: x != 0))


def _placed(rows: DataFrame, graph: CentroidGraph, keep: int | None, ratio: float, schema: str) -> DataFrame:
    """``rows`` with a column ``list`` once for each list within ``ratio``, at most ``keep`` if given."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            size = 2048 if keep else 256
            for start in range(0, len(batch), size):
                part = batch.iloc[start:start + size]
                points = unit(np.stack(part["vector"]))
                if keep:
                    lists, distance = graph.nearest(points, keep)
                    row, column = np.nonzero(distance <= distance.min(axis=1, keepdims=True) * ratio + 1e-9)
                    number = lists[row, column]
                else:
                    row, number = graph.within(points, ratio)
                for at in range(0, len(row), BATCH):
                    some = slice(at, at + BATCH)
                    yield part.iloc[row[some]].assign(list=number[some])

    return rows.mapInPandas(place, f"{schema}, list int")


def _block_neighbours(k: int):
    def compare(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            base = unit(np.stack(rows["vector"]))
            members = rows["members"].to_numpy()
            keep = min(k + 1, len(rows))
            for start in range(0, len(queries), 1024):
                part = queries.iloc[start:start + 1024]
                points = unit(np.stack(part["vector"]))
                closeness = points @ base.T
                # Room for ties at the edge: everything as close as the last one kept.
                edge = np.partition(closeness, len(rows) - keep, axis=1)[:, len(rows) - keep]
                for i, number in enumerate(part["id"]):
                    near = np.flatnonzero(closeness[i] >= edge[i] - 1e-12)
                    exact = np.einsum("ij,j->i", base[near], points[i])
                    own = [(-score, other) for score, row in zip(exact, near) for other in members[row] if other != number]
                    found += [(number, other, -score) for score, other in sorted(own)[:k]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return compare


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` found nearest to each query.

    ``score`` is the cosine in double precision, ``rank`` starts at 1 and ties go to the
    smaller id. A row is never its own neighbour. Queries with fewer than ``k`` candidates
    get all of them.

    Vectors that are null, all zero, or hold null or non-finite components take no part, nor
    do rows without an id or with another number of components than most. Where rows repeat
    an id, the best score counts. Without usable rows the result is empty.
    """
    usable = _usable(vectors, id_col, vector_col)
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    width = sizes["size"] if sizes else 0
    first = Window.partitionBy("vector").orderBy("id")
    distinct = stored(usable.where(F.size("vector") == width).withColumn("at", F.row_number().over(first))
                      .where(F.col("at") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("members")),
                      "distinct-vectors")
    total = distinct.count()
    lists = min(MAX_LISTS, max(1, total // LIST_SIZE))
    draw = F.pmod(F.xxhash64("vector"), F.lit(1_000_000)) < int(1_000_000 * min(1.0, SAMPLE / max(total, 1))) + 1
    sample = distinct.where(draw).select("vector").toPandas()["vector"]
    points = unit(np.stack(sample)) if len(sample) else np.zeros((1, max(width, 1)))
    graph = CentroidGraph(balanced_centroids(points, lists))

    blocks = max(1, math.ceil(total / lists / BLOCK))
    indexed = _placed(distinct, graph, COPIES, JOIN_RATIO, "vector array<double>, members array<long>")
    indexed = indexed.withColumn("block", F.pmod(F.xxhash64("vector"), F.lit(blocks)).cast("int"))
    questions = _usable(queries, id_col, vector_col).where(F.size("vector") == width)
    parts = max(1, math.ceil(questions.count() / QUERIES))
    each_of = lambda number: F.explode(F.sequence(F.lit(0), F.lit(number - 1)))
    indexed = indexed.withColumn("part", each_of(parts))
    asked = _placed(questions, graph, None, READ_RATIO, "id long, vector array<double>")
    asked = asked.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")).withColumn("block", each_of(blocks))
    key = ["list", "block", "part"]
    found = (asked.groupBy(*key).cogroup(indexed.groupBy(*key))
             .applyInPandas(_block_neighbours(k), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
