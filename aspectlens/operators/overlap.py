"""How many members two items share, for all pairs of items: a sparse matrix product in blocks.

Items are dealt over blocks and every two blocks meet in one group, which counts the shared
members of all their pairs at once. So the links travel, once for each block they meet, but
pairs do not: those with too few members in common never leave the task that counted them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectlens.session import checkpointed

#: Items in a block, about.
BLOCK_ITEMS = 2048
#: Heavy members multiplied at once, and pairs of light members listed at once.
HEAVY_STEP, LIGHT_STEP = 1024, 1 << 22
#: Rows of the block product returned at once.
ROWS_OUT = 256


def _light_counts(counts: np.ndarray, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> None:
    """Add to ``counts`` the pairs of items that (member, item) links ``a`` and ``b``, sorted by member, share."""
    first, last = np.searchsorted(b[0], a[0], "left"), np.searchsorted(b[0], a[0], "right")
    met = last > first
    item, first, size = a[1][met], first[met], (last - first)[met]
    ends = np.cumsum(size)
    start = 0
    while start < len(size):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + LIGHT_STEP, "right")))
        n = size[start:stop]
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        other = b[1][np.repeat(first[start:stop], n) + place]
        np.add.at(counts, (np.repeat(item[start:stop], n), other), 1)
        start = stop


def _heavy_counts(counts: np.ndarray, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> None:
    """The same for members of very many items, as a product of full matrices."""
    members = np.intersect1d(a[0], b[0])
    for start in range(0, len(members), HEAVY_STEP):
        step = members[start:start + HEAVY_STEP]
        full = []
        for (member, item), width in ((a, counts.shape[0]), (b, counts.shape[1])):
            low, high = np.searchsorted(member, step[0], "left"), np.searchsorted(member, step[-1], "right")
            row = np.searchsorted(step, member[low:high])
            known = step[row] == member[low:high]
            matrix = np.zeros((len(step), width), np.float32)
            matrix[row[known], item[low:high][known]] = 1
            full.append(matrix)
        counts += (full[0].T @ full[1]).astype(np.int32)


def _block_links(items: pa.Table) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
    """A block's items in byte order, and its light and its heavy (member, item) links by member."""
    ids = items["item"].combine_chunks()
    names = [x.encode() for x in ids.to_pylist()]
    order = pa.array(sorted(range(len(names)), key=names.__getitem__), pa.int64())
    parts = []
    for kind in ("light", "heavy"):
        lists = items[kind].combine_chunks().take(order)
        member, item = pc.list_flatten(lists).to_numpy(), pc.list_parent_indices(lists).to_numpy()
        by_member = np.argsort(member, kind="stable")
        parts.append((member[by_member], item[by_member]))
    return ids.take(order), parts


def _counter(min_shared: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        same = table["block"][0].as_py() == table["other"][0].as_py()
        ids_a, links_a = _block_links(table.filter(pc.equal(table["side"], 0)))
        ids_b, links_b = (ids_a, links_a) if same else _block_links(table.filter(pc.equal(table["side"], 1)))
        counts = np.zeros((len(ids_a), len(ids_b)), np.int32)
        if counts.size:
            _light_counts(counts, links_a[0], links_b[0])
            _heavy_counts(counts, links_a[1], links_b[1])
        for start in range(0, len(ids_a), ROWS_OUT):
            x, y = np.nonzero(counts[start:start + ROWS_OUT] >= min_shared)
            x += start
            if same:
                x, y = x[x < y], y[x < y]
            yield pa.RecordBatch.from_arrays([ids_a.take(pa.array(x)), ids_b.take(pa.array(y)), pa.array(counts[x, y].astype(np.int64))],
                                             ["x", "y", "n_shared"])
    return count


def shared_counts(links: DataFrame, min_shared: int = 1, heavy_degree: int = 1000, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """(item_a, item_b, n_shared) of items item_a < item_b that at least ``min_shared`` members link.

    ``links`` are distinct (member, item). Members of more than ``heavy_degree`` items are counted
    through full matrices, whose cost does not grow with their number of pairs; the others
    through lists of their pairs within two blocks.
    """
    links = links.transform(checkpointed)
    members = (links.groupBy("member").agg(F.count(F.lit(1)).alias("degree")).where("degree > 1")
               .select("member", F.monotonically_increasing_id().alias("number"), (F.col("degree") > heavy_degree).alias("heavy"))
               .transform(checkpointed))
    blocks = max(1, -(-links.select("item").distinct().count() // block_items))
    items = links.join(members, "member").groupBy("item").agg(
        F.collect_list(F.when(~F.col("heavy"), F.col("number"))).alias("light"),
        F.collect_list(F.when(F.col("heavy"), F.col("number"))).alias("heavy"))
    own, partner = F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = items.select("item", "light", "heavy", own.alias("own"), partner.alias("partner")).select(
        F.least("own", "partner").alias("block"), F.greatest("own", "partner").alias("other"),
        (F.col("own") > F.col("partner")).cast("int").alias("side"), "item", "light", "heavy")
    counted = (met.repartition(blocks * (blocks + 1) // 2, "block", "other").groupBy("block", "other")
               .applyInArrow(_counter(min_shared), "x string, y string, n_shared long"))
    return counted.select(F.least("x", "y").alias("item_a"), F.greatest("x", "y").alias("item_b"), "n_shared")
