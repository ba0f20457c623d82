"""A fixed-size set of 64-bit values for cheap tests inside tasks.

The set is a bitmap of 8 MB whatever the number of values, so it may be sent to every
task. Values in it are always found. Others are found by chance, more often the fuller it
is, so an exact join follows every test.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def bitmap_of(values: DataFrame) -> np.ndarray:
    """The bitmap of the one long column of ``values``; nulls are left out."""
    column = values.columns[0]
    place = F.pmod(F.col(column), F.lit(BITS)) + 1
    parts = (values.where(F.col(column).isNotNull()).select(place.alias("place"))
             .groupBy(F.bitmap_bucket_number("place").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    bits = np.zeros(BITS // 8, dtype=np.uint8)
    for row in parts:
        piece = np.frombuffer(row["bits"], np.uint8)
        bits[(row["part"] - 1) * len(piece):row["part"] * len(piece)] = piece
    return bits


def in_bitmap(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    place = np.asarray(values).astype(np.int64) & np.int64(BITS - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1
