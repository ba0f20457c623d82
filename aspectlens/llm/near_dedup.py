"""Near-duplicate documents: MinHash bands propose, full shingle sets decide.

1. Every text becomes a set of word shingles and a signature of 128 universal hash
   minima. Texts with equal sets form one class, and only its smallest id goes on.
2. The signature is cut into 32 bands of 4. Documents that agree in a band share a
   bucket. At a similarity of 0.8 two texts miss each other in all bands with a
   chance below one in ten million.
3. Each bucket links its members to its smallest one where the full sets are similar
   enough. This costs one comparison per member, however large a group of copies is.
4. Where a family of buckets still holds unlinked documents, those are compared with
   the whole family in blocks of bounded size: signatures first, then full sets.
5. Alternating large-star and small-star steps turn the links into groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectlens.llm.components import connected_components
from aspectlens.llm.membership import bitmap_of, in_bitmap
from aspectlens.llm.shingles import mixed, shingle_set
from aspectlens.llm.storage import stored

BANDS, ROWS = 32, 4
#: Documents on either side of one block comparison.
BLOCK = 512
#: Signatures may understate a similarity by up to this much (six standard deviations).
SLACK = 0.22
#: Parts that the members of one family are dealt over.
SALTS = 32

_draw = np.random.default_rng(20240229)
_SCALE = (_draw.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)[:, None]
_SHIFT = _draw.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32)[:, None]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each universal hash ``a * x + b`` over a non-empty set."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(values), 512):
        np.minimum(least, (_SCALE * values[start:start + 512] + _SHIFT).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band, different bands never sharing a key by design."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        keys = mixed(keys * np.uint64(0x100000001B3) + column)
    return keys.view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share at least ``percent`` hundredths of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """(id, n_shingles, digest, keys, signature) per row; the last three null for empty sets."""
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text, width)
                if len(shingles):
                    least = minima(shingles)
                    spread = mixed(shingles + np.uint64(len(shingles)))
                    digest = np.array([shingles.sum(), np.bitwise_xor.reduce(spread)], dtype=np.uint64)
                    rows.append((len(shingles), digest.tobytes(), band_keys(least),
                                 least.astype(np.uint8).tobytes()))
                else:
                    rows.append((0, None, None, None))
            out = pd.DataFrame(rows, columns=["n_shingles", "digest", "keys", "signature"])
            yield out.assign(id=batch["id"].to_numpy())[["id", *out.columns]]

    return docs.mapInPandas(sketch, "id long, n_shingles long, digest binary, keys array<long>, signature binary")


def _sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """(id, shingles) of the documents named by ``ids``.

    A bitmap of the ids picks the texts where they are read, so none is shuffled.
    """
    named = bitmap_of(ids)

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[in_bitmap(named, batch["id"])]
            yield pd.DataFrame({"id": batch["id"],
                                "shingles": [shingle_set(t, width).tobytes() for t in batch["text"]]})

    return (docs.where(F.col("id").isNotNull()).mapInPandas(shingles, "id long, shingles binary")
            .join(ids, "id", "left_semi"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` (node, other) whose full sets are similar enough."""
    @F.pandas_udf("boolean")
    def close(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent)
                          for x, y in zip(a, b)], dtype=bool)

    left = sets.select(F.col("id").alias("node"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("id").alias("other"), F.col("shingles").alias("_b"))
    return (pairs.join(left, "node").join(right, "other").where(close("_a", "_b")).select("node", "other"))


def _links_in_block(percent: int):
    """Compare a block of unlinked documents with a block of their family."""
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        def side(rows: pd.DataFrame):
            sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
            signatures = np.frombuffer(b"".join(rows["signature"]), np.uint8).reshape(len(rows), BANDS * ROWS)
            return rows["id"].to_numpy(), rows["label"].to_numpy(), sets, signatures

        loose = block["loose"].to_numpy(dtype=bool)
        ids, labels, sets, signatures = side(block[loose])
        others, groups, other_sets, other_signatures = side(block[~loose])
        links = []
        for i in range(len(ids)):
            agreeing = (other_signatures == signatures[i]).mean(axis=1)
            joined = {labels[i]}
            for j in np.flatnonzero(agreeing >= percent / 100 - SLACK):
                if groups[j] not in joined and similar(sets[i], other_sets[j], percent):
                    joined.add(groups[j])
                    links.append((ids[i], others[j]))
        return pd.DataFrame(links, columns=["node", "other"], dtype="int64")

    return compare


def _each_of(count: str) -> Column:
    """One row for each of 0, 1, ... up to the count less one."""
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _remaining_links(stars: DataFrame, links: DataFrame, sets: DataFrame, signatures: DataFrame,
                     percent: int) -> DataFrame:
    """Links that step 3 could not see, between documents of one family of buckets.

    A family is everything tied together by shared buckets. Its largest group of
    linked documents is settled; all others are loose and meet every member once.
    """
    families = connected_components(stars).select(F.col("node").alias("id"), F.col("root").alias("family"))
    labels = connected_components(links).select(F.col("node").alias("id"), F.col("root").alias("label"))
    members = (families.join(labels, "id", "left")
               .select("id", "family", F.coalesce("label", "id").alias("label")))
    groups = members.groupBy("family", "label").agg(F.count(F.lit(1)).alias("n"))
    open_families = (groups.groupBy("family")
                     .agg(F.max(F.struct("n", "label")).alias("main"), F.sum("n").alias("n"))
                     .where(F.col("main.n") < F.col("n"))
                     .select("family", F.col("main.label").alias("main"),
                             F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"),
                             F.ceil((F.col("n") - F.col("main.n")) / BLOCK).cast("int").alias("loose_blocks")))
    salt = F.pmod(F.hash("id", F.lit("salt")), F.lit(SALTS))
    open_families = open_families.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    placed = (members.withColumn("salt", salt).join(open_families, ["family", "salt"])
              .withColumn("spot", F.abs(F.hash("id", F.lit("block")).cast("long"))))
    whole = placed.select("id", "family", "label", F.lit(False).alias("loose"),
                          _each_of("loose_blocks").alias("row"), (F.col("spot") % F.col("blocks")).cast("int").alias("col"))
    loose = (placed.where(F.col("label") != F.col("main"))
             .select("id", "family", "label", F.lit(True).alias("loose"),
                     (F.col("spot") % F.col("loose_blocks")).cast("int").alias("row"), _each_of("blocks").alias("col")))
    return (whole.unionByName(loose).join(sets, "id").join(signatures, "id")
            .groupBy("family", "row", "col")
            .applyInPandas(_links_in_block(percent), "node long, other long"))


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): the group of near copies of every row.

    Two texts are linked when their sets of ``width``-word shingles share at least
    ``percent`` hundredths of their union; chains of links form one group. Its smallest
    id names the group and is the one ``kept``.

    Null, empty and blank texts have no shingles and stand alone. Rows without an id are
    returned with a null group and kept. Where rows repeat an id, each is judged by its own text.
    Other columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(_sketches(docs, width), "sketches")
    classes = (sketches.where(F.col("id").isNotNull() & F.col("digest").isNotNull()).groupBy("digest")
               .agg(F.min_by(F.struct("id", "keys", "signature"), "id").alias("first")).select("digest", "first.*"))
    classes = stored(classes, "classes")

    entries = classes.select("id", F.explode("keys").alias("key"))
    buckets = (entries.groupBy("key").agg(F.min("id").alias("other"), F.max("id").alias("_last"))
               .where(F.col("other") < F.col("_last")).select("key", "other"))
    stars = stored(entries.join(buckets, "key").where(F.col("id") != F.col("other"))
                   .select(F.col("id").alias("node"), "other").distinct(), "stars")
    named = stars.select(F.col("node").alias("id")).union(stars.select("other")).distinct()
    sets = stored(_sets(docs, named, width), "sets")
    links = stored(_confirmed(stars, sets, percent), "links")
    more = _remaining_links(stars, links, sets, classes.select("id", "signature"), percent)
    roots = connected_components(links.unionByName(more)).withColumnRenamed("node", "id")

    groups = (classes.select("digest", "id").join(roots, "id", "left")
              .select("digest", F.coalesce("root", "id").alias("root")))
    root = F.when(F.col("id").isNotNull(), F.coalesce("root", "id"))
    return (sketches.select("id", "n_shingles", "digest").join(groups, "digest", "left")
            .select(F.col("id").alias("doc_id"), "n_shingles", root.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
