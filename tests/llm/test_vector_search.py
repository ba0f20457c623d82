"""Nearest neighbours against brute force, with equal, odd and missing vectors."""

from __future__ import annotations

import numpy as np
import pytest

from aspectlens.llm import vector_search
from aspectlens.llm.centroid_graph import CentroidGraph, balanced_centroids, unit
from aspectlens.llm.vector_search import nearest_neighbours
from tests.conftest import data_dir

SCHEMA = "vec_id long, embedding array<float>, list string"


def _brute(rows, queries, k=5):
    """Per query the ids and cosines of its k nearest rows, ties to the smaller id."""
    held = {i: np.array(v, dtype=float) for i, v, *_ in rows}
    out = {}
    for q in queries:
        cosine = {i: float(held[q] @ v / np.linalg.norm(held[q]) / np.linalg.norm(v)) for i, v in held.items() if i != q}
        out[q] = sorted(((-round(c, 12), i) for i, c in cosine.items()))[:k]
    return out


def _found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((-round(r["score"], 12), r["vec_id"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_many_equal_vectors_tie_by_id(spark):
    draw = np.random.default_rng(1)
    copy = [float(x) for x in draw.normal(size=8).astype(np.float32)]
    rows = [(i, copy, "a") for i in range(40)] + [(100 + i, [float(x) for x in draw.normal(size=8).astype(np.float32)], None)
                                                  for i in range(30)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = _found(nearest_neighbours(vectors, vectors.where("vec_id % 10 = 0")))
    assert got == _brute(rows, [i for i, *_ in rows if i % 10 == 0])


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], "x"), (2, [1.0, 1.0], "x"), (3, None, "x"), (4, [0.0, 0.0], "x"), (5, [nan, 1.0], "x"),
            (6, [inf, 1.0], "x"), (7, [None, 1.0], "x"), (8, [], "x"), (9, [1.0, 2.0, 3.0], "x"), (None, [1.0, 0.0], "x"),
            (10, [1e-30, 0.0], "x")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = _found(nearest_neighbours(vectors, vectors))
    assert {q: [i for _, i in near] for q, near in got.items()} == {1: [10, 2], 2: [1, 10], 10: [1, 2]}
    assert nearest_neighbours(vectors.limit(0), vectors).collect() == []
    assert nearest_neighbours(vectors, vectors.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_recall_on_stored_vectors(spark, folder):
    vectors = spark.read.parquet(f"{data_dir(folder)}/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in vectors.where("embedding is not null").collect()]
    queries = [i for i, _ in rows if i % 50 == 0]
    got, expected = _found(nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))), _brute(rows, queries)
    hits = sum(len({i for _, i in got[q]} & {i for _, i in expected[q]}) for q in queries)
    assert hits >= 0.9 * 5 * len(queries)


def test_graph_finds_nearly_all_lists_within_the_ratio():
    draw = np.random.default_rng(6)
    points = unit(np.concatenate([draw.normal(size=(4_000, 32)), draw.normal(size=(4_000, 32)) * 0.2 + 3 * np.eye(32)[np.arange(4_000) % 32]]))
    graph = CentroidGraph(balanced_centroids(points, 512))
    asked = points[::40]
    distance = np.sqrt(np.maximum(2 - 2 * asked @ graph.centroids.T, 0))
    wanted = set(zip(*np.nonzero(distance <= distance.min(axis=1, keepdims=True) * 1.3)))
    found = set(zip(*graph.within(asked, 1.3)))
    assert len(found & wanted) > 0.98 * len(wanted) and len(found) < 1.05 * len(wanted)


def test_queries_in_several_parts(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES", 7)
    rows = [(i, [float(x) for x in v], None) for i, v in enumerate(np.random.default_rng(7).normal(size=(60, 4)).astype(np.float32))]
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert _found(nearest_neighbours(vectors, vectors)) == _brute(rows, range(60))


def test_recall_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_SIZE", 25)
    monkeypatch.setattr(vector_search, "SAMPLE", 4_000)
    drawn = np.random.default_rng(3).normal(size=(20_000, 64)).astype(np.float32)
    rows = [(i, [float(x) for x in v], None) for i, v in enumerate(drawn)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    queries = [i for i, *_ in rows if i % 500 == 0]
    got, expected = _found(nearest_neighbours(vectors, vectors.where("vec_id % 500 = 0"))), _brute(rows, queries)
    hits = sum(len({i for _, i in got[q]} & {i for _, i in expected[q]}) for q in queries)
    assert hits >= 0.9 * 5 * len(queries), hits / 5 / len(queries)
