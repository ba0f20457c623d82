"""Removal of lines that many documents repeat, with an index that can be taken back.

The index has two parts:

* exact reference counts: one row per line with the number of documents that hold it
  and the largest of their ids;
* cuckoo filters, one per shard of the line hashes, holding the lines that enough
  documents repeat. They screen the lines of the documents, so that only likely repeats
  reach the exact counts.

Adding documents raises counts and deleting documents lowers them. Lines that cross the
threshold enter or leave the filters, so a deletion restores lines in what remains.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectlens.llm.cuckoo import CuckooFilter
from aspectlens.llm.columns import spare_names
from aspectlens.llm.storage import stored

MIN_CHARS, MIN_DOCS = 40, 5
#: Repeated lines per filter on average, which bounds a filter to about a megabyte.
LINES_PER_FILTER = 250_000
#: Streams that share the lines of one shard, so that no single line fills one task.
STREAMS = 16
#: Lines of one stream; a larger corpus gets more streams.
LINES_PER_STREAM = 200_000

_BLANK = " \t\n\x0b\f\r"


def line_key(line: str, min_chars: int = MIN_CHARS) -> bytes | None:
    """What makes two lines equal: no white space at the ends, A-Z lower-cased.

    128-bit digest of that form, or None if it has fewer than ``min_chars`` code points.
    """
    line = line.strip(_BLANK)
    if len(line) < min_chars:
        return None
    return hashlib.blake2b(line.encode("utf-8", "surrogatepass").lower(), digest_size=16).digest()


def line_references(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(line, doc_id): each line key once for every document that holds it."""
    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(key, doc) for doc, text in zip(batch["doc_id"], batch["text"])
                     for key in {line_key(x, min_chars) for x in text.split("\n")} - {None}]
            yield pd.DataFrame(found, columns=["line", "doc_id"])

    return (docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text")
            .mapInPandas(lines, "line binary, doc_id long").distinct())


def reference_counts(references: DataFrame) -> DataFrame:
    """(line, n_docs, last_doc) from (line, doc_id)."""
    return references.groupBy("line").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))


def changed_references(references: DataFrame, added: DataFrame | None = None,
                       deleted: DataFrame | None = None) -> DataFrame:
    """``references`` after documents were added or deleted.

    ``added`` are new references and ``deleted`` names documents by ``doc_id``. Doing the
    same change again alters nothing.
    """
    if deleted is not None:
        references = references.join(deleted.select("doc_id").distinct(), "doc_id", "left_anti")
    if added is not None:
        references = references.unionByName(added).distinct()
    return references.select("line", "doc_id")


def _shard(shards: int):
    return F.pmod(F.xxhash64("line"), F.lit(shards)).cast("int")


def _short(lines: pd.Series) -> np.ndarray:
    """The first eight bytes of each line key, which is what the filters hold."""
    return np.frombuffer(b"".join(x[:8] for x in lines), np.int64)


def changed_filters(filters: DataFrame | None, before: DataFrame | None, after: DataFrame, shards: int,
                    min_docs: int = MIN_DOCS) -> DataFrame:
    """(shard, filter) that hold the lines repeated ``after`` a change of the counts.

    Only lines that crossed ``min_docs`` since ``before`` are added or removed. Without
    ``filters`` and ``before``, new filters are built.
    """
    now = after.where(F.col("n_docs") >= min_docs).select("line")
    if filters is None or before is None:
        filters = after.sparkSession.createDataFrame([], "shard int, filter binary")
        crossed = now.withColumn("enters", F.lit(True))
    else:
        then = before.where(F.col("n_docs") >= min_docs).select("line")
        crossed = (now.join(then, "line", "left_anti").withColumn("enters", F.lit(True))
                   .unionByName(then.join(now, "line", "left_anti").withColumn("enters", F.lit(False))))

    def change(old: pd.DataFrame, lines: pd.DataFrame) -> pd.DataFrame:
        held = CuckooFilter.from_bytes(old["filter"][0]) if len(old) else CuckooFilter(len(lines))
        if len(lines):
            enters = lines["enters"].to_numpy(dtype=bool)
            held.remove(_short(lines["line"][~enters]))
            held.add(_short(lines["line"][enters]))
        shard = (old if len(old) else lines)["shard"].iloc[0]
        return pd.DataFrame({"shard": [shard], "filter": [held.to_bytes()]})

    return (filters.groupBy("shard").cogroup(crossed.withColumn("shard", _shard(shards)).groupBy("shard"))
            .applyInPandas(change, "shard int, filter binary"))


def possible_repeats(references: DataFrame, filters: DataFrame, shards: int, streams: int = STREAMS) -> DataFrame:
    """The ``references`` whose line its shard's filter knows: all repeats and few others.

    Filters and lines travel together and each filter comes first in its stream, so a
    task holds one filter and one batch of lines at a time.
    """
    nothing = F.lit(None)
    screens = filters.select("shard", F.explode(F.sequence(F.lit(0), F.lit(streams - 1))).alias("stream"),
                             "filter", nothing.cast("binary").alias("line"), nothing.cast("long").alias("doc_id"))
    lines = references.select(_shard(shards).alias("shard"),
                              F.pmod(F.xxhash64("doc_id"), F.lit(streams)).cast("int").alias("stream"),
                              nothing.cast("binary").alias("filter"), "line", "doc_id")

    def screen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, held = None, None
        for batch in batches:
            for number, rows in batch.groupby("shard", sort=False):
                first = rows["filter"].notna()
                if number != shard:
                    shard, held = number, None
                if first.any():
                    held = CuckooFilter.from_bytes(rows["filter"][first].iloc[0])
                rows = rows[~first]
                if held is not None and len(rows):
                    yield rows.loc[held.contains(_short(rows["line"])), ["line", "doc_id"]]

    return (screens.unionByName(lines).repartition("shard", "stream")
            .sortWithinPartitions("shard", F.col("filter").isNull())
            .mapInPandas(screen, "line binary, doc_id long"))


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without lines of ``min_chars`` or more that ``min_docs`` or more documents hold.

    The document with the largest id keeps its copies of such a line. All other lines
    stay, in order. Adds ``n_lines`` (before the removal) and ``n_dropped``, replacing
    columns of those names.

    A null or empty text is one empty line and comes back as an empty text. Rows without
    an id are left as they are and counted nowhere. Rows that repeat an id count as one
    document. An empty table stays empty.
    """
    plain = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    references = stored(line_references(plain, min_chars), "line-references")
    repeated = stored(reference_counts(references).where(F.col("n_docs") >= min_docs), "repeated-lines")
    shards = max(1, math.ceil(repeated.count() / LINES_PER_FILTER))
    filters = changed_filters(None, None, repeated, shards, min_docs)
    streams = max(STREAMS, math.ceil(references.count() / shards / LINES_PER_STREAM))
    doc, lost, kept_text = spare_names(docs, "lines_of", "lost_lines", "kept_text")
    drops = (possible_repeats(references, filters, shards, streams).join(repeated, "line")
             .where(F.col("doc_id") < F.col("last_doc"))
             .groupBy(F.col("doc_id").alias(doc)).agg(F.collect_list("line").alias(lost)))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def without(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        rows = []
        for text, drop in zip(texts, drops):
            lines = (text or "").split("\n")
            drop = set() if drop is None else set(drop)
            kept = [x for x in lines if line_key(x, min_chars) not in drop] if drop else lines
            rows.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    joined = docs.join(drops, docs[id_col].cast("long") == F.col(doc), "left")
    return (joined.withColumn(kept_text, without(F.col(text_col).cast("string"), lost))
            .withColumns({text_col: F.col(kept_text)["text"], "n_lines": F.col(kept_text)["n_lines"],
                          "n_dropped": F.col(kept_text)["n_dropped"]})
            .drop(doc, lost, kept_text))
