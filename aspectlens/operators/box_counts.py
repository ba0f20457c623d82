"""Counting neighbours in a box around every location, without forming pairs.

Locations are dealt to grid cells as wide as the box reaches, each also to the eight cells
around its own. Inside a cell, locations are sorted by latitude and cut into strips of 1, 2, 4, ...
locations. Every strip holds its longitudes in order with running totals. The latitudes a box
covers are a handful of strips, and two look-ups in each give its count. A crowded cell of n
locations so costs about n log² n steps instead of n².
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reach(values: np.ndarray, around: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
    """First and end position in the sorted distinct ``values`` of those at most ``width`` from each of ``around``.

    Decided by the difference of two numbers, as a plain comparison would be, and not by the
    rounded edge of the box.
    """
    slack = width * 1e-6
    low = np.searchsorted(values, around - width - slack)
    high = np.searchsorted(values, around + width + slack, side="right")
    while (off := around - values[np.minimum(low, len(values) - 1)] > width).any():
        low = low + off
    while (off := values[high - 1] - around > width).any():
        high = high - off
    return low, high


def weights_in_boxes(lat: np.ndarray, lon: np.ndarray, weight: np.ndarray, own_lat: np.ndarray, own_lon: np.ndarray,
                     width: float) -> np.ndarray:
    """The summed ``weight`` of the points (lat, lon) within ``width`` of each own point, itself included."""
    order = np.argsort(lat, kind="stable")
    lat, lon, weight = lat[order], lon[order], weight[order]
    lats, first_of = np.unique(lat, return_index=True)
    lons, column = np.unique(lon, return_inverse=True)
    rows = [np.append(first_of, len(lat))[x] for x in reach(lats, own_lat, width)]
    columns = reach(lons, own_lon, width)
    total = np.zeros(len(own_lat), dtype=np.int64)
    place = np.arange(len(lat))
    for level in range(len(lat).bit_length()):
        key = (place >> level) * (len(lons) + 1) + column
        sort = np.argsort(key)
        key, running = key[sort], np.concatenate([[0], np.cumsum(weight[sort])])
        for end, sign in zip(rows, (-1, 1)):
            used = (end >> level) & 1 == 1
            strip = ((end[used] >> level) - 1) * (len(lons) + 1)
            low, high = (running[np.searchsorted(key, strip + x[used])] for x in columns)
            total[used] += sign * (high - low)
    return total


def box_counts(points: DataFrame, width: float) -> DataFrame:
    """(latitude, longitude, n) for distinct locations with a weight column ``w``: the weights in each one's box."""
    size = width * 1.000001
    near = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    dealt = (points.select("latitude", "longitude", "w", F.explode(near).alias("to"))
             .select("latitude", "longitude", "w", (F.floor(F.col("latitude") / size) + F.col("to.dx")).alias("cx"),
                     (F.floor(F.col("longitude") / size) + F.col("to.dy")).alias("cy"),
                     ((F.col("to.dx") == 0) & (F.col("to.dy") == 0)).alias("own")))

    def count(cell: pd.DataFrame) -> pd.DataFrame:
        own = cell[cell["own"]]
        values = [x.to_numpy() for x in (cell["latitude"], cell["longitude"], cell["w"], own["latitude"], own["longitude"])]
        return pd.DataFrame({"latitude": own["latitude"], "longitude": own["longitude"],
                             "n": weights_in_boxes(*values, width) if len(own) else np.empty(0, np.int64)})

    return dealt.groupBy("cx", "cy").applyInPandas(count, "latitude double, longitude double, n long")
