"""Drawing the documents that are most like a target collection, with fair chances for all.

Words and word runs are counted in hashed buckets over all documents and over the target. The
gain of a bucket tells how much more common it is in the target. A document's weight is the sum of its
gains, added up from one array. With fixed Gumbel noise on top, taking the highest scores is a
draw without replacement in proportion to the weights.

The cut-off is found by bisection with exact counts over the stored scores, then over the ids
of the documents that tie at it. Only the drawn rows are sorted, in ranges.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectlens.llm.columns import spare_names
from aspectlens.llm.storage import stored

BUCKETS = 10_000
#: Bytes as they are read: A-Z in lower case, all other ASCII but digits and letters as blanks.
READ_AS = bytes(byte if re.match(rb"[0-9a-z\x80-\xff]", bytes([byte])) else 32 for byte in bytes(range(256)).lower())
#: Halvings of the search range that one count job settles.
HALVINGS = 4


def word_count_and_buckets(text: str | None, widest: int) -> tuple[int, np.ndarray]:
    """The number of words of ``text`` and the bucket of every run of up to ``widest`` words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(READ_AS).split()
    runs = list(words)
    for width in range(2, widest + 1):
        runs += [b" ".join(words[at:at + width]) for at in range(len(words) - width + 1)]
    return len(words), np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)) % BUCKETS


def bucket_counts(texts: DataFrame, widest: int = 1) -> np.ndarray:
    """How often each bucket occurs in the one text column of ``texts``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.iloc[:, 0]:
                total += np.bincount(word_count_and_buckets(text, widest)[1], minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counts = np.zeros(BUCKETS, dtype=np.int64)
    for row in texts.mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of its smoothed share in the target over that in the documents."""
    all_documents, all_target = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target)))
                     for s, t in zip(documents.tolist(), target.tolist())], dtype=np.int64)


def cutoff(rows: DataFrame, column: str, wanted: int) -> int:
    """The largest number that at least ``wanted`` (1 or more) values of the long ``column`` reach."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        step = max((high - low) >> HALVINGS, 1)
        bounds = range(low + step, high + 1, step)
        reached = rows.agg(*[F.count_if(F.col(column) >= bound) for bound in bounds]).first()
        enough = sum(count >= wanted for count in reached)
        low, high = low + enough * step, min(high, low + (enough + 1) * step - 1)
    return low


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with ``rank`` from 1, highest score first, then smallest id."""
    spark = rows.sparkSession
    order = [F.desc("score"), F.asc_nulls_first("id")]
    ranges = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("place", F.monotonically_increasing_id()), "drawn-documents")
    part, inside = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    before, offsets = 0, {}
    for row in sorted(ranges.groupBy(part.alias("part")).count().collect()):
        offsets[row["part"]], before = before, before + row["count"]
    if not offsets:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    starts = F.broadcast(spark.createDataFrame(list(offsets.items()), "part long, start long"))
    return ranges.join(starts, part == F.col("part")).select(*rows.columns, (F.col("start") + inside + 1).alias("rank"))


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, widest: int = 1,
                     seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_features, weight, score and rank of every row of ``docs``; drawn rows have a rank.

    Drawn are ``percent`` of the texts with at least ``least_words`` words. ``target`` has the same
    text column. The noise comes from a digest of ``seed`` and the id. Null and empty texts have
    no features and weight 0. Ids are numbers; rows that share a score and an id at the very
    cut-off are drawn together, rows without an id before all that tie with them.
    """
    texts = lambda table: table.select(F.col(text_col).cast("string").alias("text"))
    gains = bucket_gains(bucket_counts(texts(docs), widest), bucket_counts(texts(target), widest))

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(column: pd.Series) -> pd.DataFrame:
        rows = [(words, len(buckets), int(gains[buckets].sum()))
                for words, buckets in (word_count_and_buckets(text, widest) for text in column)]
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    scored = (docs.select(F.col(id_col).cast("long").alias("id"), weigh(F.col(text_col).cast("string")).alias("own"))
              .select("id", "own.*").withColumn("score", F.col("weight") + _noise(F.col("id"), seed)))
    scores = stored(scored, "importance-scores")
    able = scores.where(F.col("n_words") >= least_words)
    wanted = able.count() * percent // 100
    drawn = F.lit(False)
    if wanted:
        bound = cutoff(able, "score", wanted)
        ties = able.where(F.col("score") == bound).select((-F.coalesce("id", F.lit(-(1 << 62)))).alias("id"))
        last = -cutoff(ties, "id", wanted - able.where(F.col("score") > bound).count())
        drawn = (F.col("n_words") >= least_words) & (
            (F.col("score") > bound) | ((F.col("score") == bound) & (F.coalesce("id", F.lit(-(1 << 62))) <= last)))
    ranked = _ranked(scores.where(drawn))
    left = scores.where(~drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(left).select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def _noise(key: Column, seed: int) -> Column:
    """A fixed Gumbel number per id, a thousandfold and rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(chance))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, id_col: str = "doc_id", **settings) -> DataFrame:
    """The rows of ``docs`` that :func:`importance_ranks` draws, with all their columns."""
    ranks = importance_ranks(docs, target, percent, id_col=id_col, **settings).where("rank is not null")
    key, = spare_names(docs, "drawn_id")
    drawn = ranks.select(F.col(id_col).alias(key)).distinct()
    return docs.join(drawn, F.col(id_col).cast("long").eqNullSafe(F.col(key)), "left_semi")
