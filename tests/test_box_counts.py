"""Neighbours counted in boxes against a comparison of all pairs."""

from __future__ import annotations

import time

import numpy as np
import pytest

from aspectlens.operators.box_counts import weights_in_boxes
from aspectlens.operators.geo import nearby_counts


def _brute(lat, lon, weight, width):
    return np.array([weight[(np.abs(lat - a) <= width) & (np.abs(lon - b) <= width)].sum() for a, b in zip(lat, lon)])


@pytest.mark.parametrize("decimals", [2, 6])
def test_boxes_equal_all_pairs(decimals):
    draw = np.random.default_rng(3)
    for n in (1, 2, 7, 500):
        lat, lon = np.unique(draw.uniform(43, 43.3, (n, 2)).round(decimals), axis=0).T
        weight = draw.integers(1, 5, len(lat))
        assert (weights_in_boxes(lat, lon, weight, lat, lon, 0.05) == _brute(lat, lon, weight, 0.05)).all()


def test_crowded_cell_in_spark(spark):
    draw = np.random.default_rng(4)
    lat, lon = draw.uniform(43.61, 43.69, (2, 20_000)).round(5)
    rows = [(str(i), float(a), float(b)) for i, (a, b) in enumerate(zip(lat, lon))] + [("none", None, 1.0), ("far", -10.0, 0.0)]
    got = {r["business_id"]: r["n_nearby"] for r in
           nearby_counts(spark.createDataFrame(rows, "business_id string, latitude double, longitude double")).collect()}
    expected = _brute(lat, lon, np.ones(len(lat), int), 0.05) - 1
    assert got == {str(i): n for i, n in enumerate(expected)} | {"far": 0}


def test_work_grows_nearly_in_proportion():
    def seconds(n):
        lat, lon = np.random.default_rng(5).uniform(43, 43.1, (2, n))
        start = time.process_time()
        weights_in_boxes(lat, lon, np.ones(n, int), lat, lon, 0.05)
        return time.process_time() - start
    assert seconds(160_000) < 40 * max(seconds(10_000), 0.005)
