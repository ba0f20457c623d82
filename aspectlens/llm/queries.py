"""Training-data queries over one folder of tables.

The folder holds ``documents``, ``labels``, ``embeddings``, ``pages``, ``benchmark`` and
``conversations`` as Parquet. Every query reads its table whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aspectlens.llm import (compression_quality, decontamination, fill_in_middle, html_text, importance, language_id,
                            license_scan, line_dedup, mixing, near_dedup, vector_search)
from aspectlens.sources.tables import table_path

#: Documents scoring at least this much count as good.
GOOD = 0.3


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def fold(folds: int) -> Column:
    """A fixed number from 0 to ``folds`` - 1 per document, for held-out evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    vectors = read(spark, data_dir, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, verbatim or with other names, numbers or units."""
    return decontamination.benchmark_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels of four folds in five."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    model = compression_quality.fit_quality(docs, labels.where(fold(5) != 0))
    scored = compression_quality.score_quality(docs.select("doc_id", "text"), model, score_col="score")
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page and its length."""
    pages = html_text.extract_main_text(read(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def balanced_document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents drawn so that large sources, languages and topics weigh less than before."""
    return mixing.sample_mix(read(spark, data_dir, "documents")).select("doc_id", "source", "lang", "chance")


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines before and lost, and a digest of the text without repeated lines."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return (line_dedup.drop_repeated_lines(docs)
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document, by shingles of four words."""
    return near_dedup.near_duplicate_groups(read(spark, data_dir, "documents"), width=4)


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the languages given in three folds in four."""
    docs = read(spark, data_dir, "documents")
    model = language_id.fit_language_model(docs.where(fold(4) != 2))
    return (language_id.identify_language(docs.select("doc_id", "text"), model)
            .select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the tenth that is drawn by it."""
    return importance.importance_ranks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document was rearranged for gap filling, with digests of the result and of the text rebuilt from it."""
    made = fill_in_middle.fill_in_middle(read(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "fim.*")
    return made.select("doc_id", F.col("n_tokens").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(fill_in_middle.restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names or quotes."""
    found = license_scan.license_labels(read(spark, data_dir, "documents").select("doc_id", "text")).select("doc_id", "license.*")
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.col("phrase_labels").alias("base_labels"), "labels", "score")
