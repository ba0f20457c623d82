"""From raw documents to a training corpus, in five stages.

Poor text goes first, then lines that many documents repeat, near copies of other documents
and documents that hold benchmark items. What is left is drawn to a balanced mix. Every stage
works on all that the one before it kept. Its output is written before the next one starts,
so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectlens.llm import compression_quality, decontamination, line_dedup, mixing, near_dedup
from aspectlens.llm.columns import spare_names
from aspectlens.llm.queries import GOOD, read
from aspectlens.llm.storage import stored


def drop_poor_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the labelled examples make look good."""
    model = compression_quality.fit_quality(docs, read(spark, sf_dir, "labels"))
    score, = spare_names(docs, "quality")
    scored = compression_quality.score_quality(docs, model, score_col=score)
    return scored.where(F.col(score) >= GOOD).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that five or more documents hold from all but one of them."""
    cleaned = line_dedup.drop_repeated_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    groups = near_dedup.near_duplicate_groups(docs, width=4)
    copies = groups.where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item, also with other names or numbers."""
    return decontamination.without_leaks(docs, read(spark, sf_dir, "benchmark")).select(docs.columns)


def draw_balanced_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that large sources, languages and topics weigh less than before."""
    return mixing.sample_mix(docs)


STAGES = [
    ("quality classifier", drop_poor_text),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", draw_balanced_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training corpus made from the ``documents`` table under ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
