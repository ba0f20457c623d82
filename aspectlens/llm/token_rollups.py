"""Token totals by source, language and tokenizer, kept up to date by signed changes.

A batch of changes holds document versions with a sign: an insert adds a version, a deletion
takes one away, and a revision does both. Each batch is reduced to one signed sum per source
and language and appended to the rollup. Totals are sums over batches, so no stored document
is read again.

A batch can be committed again after a failure, or twice at the same time, without counting
twice: every attempt carries its number of rows, and readers use one complete attempt per
batch.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pandas as pd
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: How byte-level tokenizers of this kind cut a text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = ("batch string, attempt string, n_rows long, source string, lang string, tokenizer string, "
          "n_docs long, n_tokens long")


@lru_cache(maxsize=4)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})


def tokenizer_file(name: str = "byte_bpe_50k", folder: str | None = None) -> str:
    """The rank file of a tokenizer in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")


def count_tokens(docs: DataFrame, rank_file: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text; 0 for null and empty ones."""
    ranks = Path(rank_file).read_bytes()

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = _encoding(ranks).encode_ordinary
        for batch in texts:
            yield pd.Series([len(encode(x)) if x else 0 for x in batch], dtype="int64")

    return docs.withColumn(count_col, count(F.col(text_col).cast("string")))


def signed_totals(changes: DataFrame, rank_file: str) -> DataFrame:
    """(source, lang, tokenizer, n_docs, n_tokens) of document versions with a ``sign``.

    ``sign`` is 1 for a version that comes and -1 for one that goes; rows with a null sign are
    ignored. Null sources and languages are groups of their own. Repeated rows count each time.
    """
    counted = count_tokens(changes.where(F.col("sign").isNotNull()), rank_file)
    return (counted.groupBy("source", "lang")
            .agg(F.sum(F.col("sign").cast("long")).alias("n_docs"),
                 F.sum(F.col("sign") * F.col("n_tokens")).alias("n_tokens"))
            .select("source", "lang", F.lit(Path(rank_file).stem).alias("tokenizer"), "n_docs", "n_tokens"))


def _complete(spark: SparkSession, rollup: str) -> DataFrame:
    """The rows of one complete attempt per batch and tokenizer."""
    try:
        rows = spark.read.schema(SCHEMA).parquet(rollup)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMA)  # nothing was committed yet
    attempts = (rows.groupBy("batch", "tokenizer", "attempt", "n_rows").agg(F.count(F.lit(1)).alias("held"))
                .where(F.col("held") == F.col("n_rows"))
                .groupBy("batch", "tokenizer").agg(F.min("attempt").alias("attempt")))
    return rows.join(attempts, ["batch", "tokenizer", "attempt"], "left_semi")


def commit_batch(changes: DataFrame, rollup: str, batch: str, rank_file: str) -> bool:
    """Add a batch of signed changes to the ``rollup`` folder; False if it was there already.

    A batch without changes leaves one row of zeros, so that it counts as committed.
    """
    spark, name = changes.sparkSession, Path(rank_file).stem
    same = (F.col("batch") == batch) & (F.col("tokenizer") == name)
    if _complete(spark, rollup).where(same).limit(1).count():
        return False
    empty = spark.range(1).select(F.lit(None).cast("string").alias("source"), F.lit(None).cast("string").alias("lang"),
                                  F.lit(name).alias("tokenizer"), F.lit(0).cast("long").alias("n_docs"),
                                  F.lit(0).cast("long").alias("n_tokens"))
    rows = signed_totals(changes, rank_file).unionByName(empty)
    (rows.select(F.lit(batch).alias("batch"), F.lit(uuid.uuid4().hex).alias("attempt"),
                 F.count(F.lit(1)).over(Window.partitionBy("tokenizer")).alias("n_rows"), *rows.columns)
     .write.mode("append").parquet(rollup))
    return True


def token_totals(spark: SparkSession, rollup: str) -> DataFrame:
    """(source, lang, tokenizer, n_docs, n_tokens) after all committed batches.

    Groups whose documents all went are left out. A rollup without batches is empty.
    """
    return (_complete(spark, rollup).groupBy("source", "lang", "tokenizer")
            .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_tokens").alias("n_tokens"))
            .where((F.col("n_docs") != 0) | (F.col("n_tokens") != 0)))
