"""Vocabulary, inverse document frequency, tf-idf top terms and naive Bayes weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aspectlens.operators.labels import LABELS


def document_frequencies(docs: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """token, doc_freq: distinct documents containing each token."""
    return (docs.select(F.explode(F.array_distinct(F.col(tokens_col))).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("doc_freq")))


def build_vocabulary(docs: DataFrame, min_df: int = 2, size: int = 10000,
                     tokens_col: str = "tokens") -> DataFrame:
    """token, doc_freq, term_index: the ``size`` most frequent tokens with at least
    ``min_df`` documents, ordered by doc_freq descending then token.

    The ordered limit keeps only ``size`` rows per task before the final merge,
    so the index is assigned over at most ``size`` rows.
    """
    df = document_frequencies(docs, tokens_col).where(F.col("doc_freq") >= min_df)
    top = df.orderBy(F.col("doc_freq").desc(), F.col("token")).limit(size)
    w = Window.orderBy(F.col("doc_freq").desc(), F.col("token"))
    return top.select("token", "doc_freq", (F.row_number().over(w) - 1).cast("int").alias("term_index"))


def idf_weights(vocabulary: DataFrame, n_docs: int) -> DataFrame:
    """idf = ln((N + 1) / (doc_freq + 1)) for each vocabulary token."""
    return vocabulary.select("token", F.log((F.lit(float(n_docs)) + 1) / (F.col("doc_freq") + 1)).alias("idf"))


def top_terms(docs: DataFrame, idf: DataFrame, group: str = "business_id", k: int = 10,
              tokens_col: str = "tokens") -> DataFrame:
    """Per group: the ``k`` tokens with the highest tf x idf, ties by token.

    Term counts are aggregated per (group, token) with a partial aggregate
    before the shuffle; the vocabulary has a fixed maximum size, so the
    planner may broadcast it.
    """
    tf = (docs.select(group, F.explode(F.col(tokens_col)).alias("token"))
          .groupBy(group, "token").agg(F.count(F.lit(1)).alias("tf")))
    weighted = tf.join(idf, "token").withColumn("weight", F.col("tf") * F.col("idf"))
    w = Window.partitionBy(group).orderBy(F.col("weight").desc(), F.col("token"))
    return (weighted.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(group, F.col("rank").cast("int"), "token", "weight"))


def naive_bayes_weights(labelled: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Multinomial naive Bayes per aspect with add-one smoothing.

    (aspect, label, token, log_prior, log_prob) for every label present and
    every token of the aspect's vocabulary V:
    log_prob = ln((count + 1) / (T + V)) with T the label's token total.
    The per-(aspect, label) statistics are at most nine rows, so they are
    broadcast onto the aspect vocabulary.
    """
    rows = labelled.select("aspect", "label", F.col(tokens_col).alias("tokens"))
    per_label = rows.groupBy("aspect", "label").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.size("tokens")).alias("T"))
    per_aspect = rows.groupBy("aspect").agg(F.count(F.lit(1)).alias("n_aspect"))
    token_counts = (rows.select("aspect", "label", F.explode("tokens").alias("token"))
                    .groupBy("aspect", "label", "token").agg(F.count(F.lit(1)).alias("c")))
    vocab = token_counts.select("aspect", "token").distinct()
    v_size = vocab.groupBy("aspect").agg(F.count(F.lit(1)).alias("V"))
    stats = (per_label.join(per_aspect, "aspect").join(v_size, "aspect", "left")
             .where(F.col("label").isin(*LABELS)))
    grid = vocab.join(F.broadcast(stats), "aspect")
    full = grid.join(token_counts, ["aspect", "label", "token"], "left")
    return full.select(
        "aspect", "label", "token",
        F.log(F.col("n_rows") / F.col("n_aspect")).alias("log_prior"),
        F.log((F.coalesce("c", F.lit(0)) + 1) / (F.col("T") + F.col("V"))).alias("log_prob"))
