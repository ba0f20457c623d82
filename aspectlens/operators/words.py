"""Word lists and the token streams the scoring jobs read.

The word list is a small fixed table (valence words, boosters, negators, stop
words per language). It is read once per job, checked against a size bound,
and shipped inside the expressions as literals, so every row is scored where
it lives, with no shuffle. A list over the bound is refused rather than
silently pulled through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectlens.functions.text import ascii_words, join_tokens, remove_words

# Largest word list shipped inside expressions.
MAX_LIST_WORDS = 200_000
LANGUAGES = ("en", "fr", "es", "de")


def collect_words(word_list: DataFrame, kind: str, lang: str | None = None) -> dict[str, float | None]:
    """{word: weight} for one kind (and language), after a size check."""
    rows = word_list.where(F.col("kind") == kind)
    if lang is not None:
        rows = rows.where(F.col("lang") == lang)
    got = rows.select("word", "weight").limit(MAX_LIST_WORDS + 1).collect()
    if len(got) > MAX_LIST_WORDS:
        raise ValueError(f"word list {kind}/{lang} exceeds {MAX_LIST_WORDS} words")
    return {r["word"]: r["weight"] for r in got if r["word"] is not None}


def stop_words(word_list: DataFrame, lang: str = "en", keep_negations: bool = False) -> list[str]:
    """The stop words of a language; ``keep_negations`` takes "not" and its like off the list."""
    kept = collect_words(word_list, "negator", lang) if keep_negations else {}
    return sorted(set(collect_words(word_list, "stop", lang)) - set(kept))


def classifier_tokens(text: Column, stops: list[str]) -> Column:
    """Lower-case ASCII letter runs without stop words, order and repeats kept."""
    return remove_words(ascii_words(text), stops)


def with_tokens(df: DataFrame, word_list: DataFrame, text_col: str = "text",
                out: str = "tokens", keep_negations: bool = False) -> DataFrame:
    return df.withColumn(out, classifier_tokens(F.col(text_col), stop_words(word_list, "en", keep_negations)))


def normalized_tokens(reviews: DataFrame, word_list: DataFrame) -> DataFrame:
    """review_id, tokens_text, n_tokens: the word string the classifiers read."""
    tok = classifier_tokens(F.col("text"), stop_words(word_list, "en"))
    return reviews.select("review_id", join_tokens(tok).alias("tokens_text"),
                          F.size(tok).cast("int").alias("n_tokens"))
