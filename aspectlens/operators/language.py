"""Language detection from stop words, and the English filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectlens.functions.text import is_blank, letter_words
from aspectlens.operators.words import LANGUAGES, stop_words


def with_language(reviews: DataFrame, word_list: DataFrame, languages=LANGUAGES) -> DataFrame:
    """Add n_<lang> (distinct stop words of each language) and ``language``.

    The language with the most distinct stop words wins, ties in the order of
    ``languages``; 'und' when none is found (including NULL or empty text).
    Every list is a literal, so detection is a per-row expression. Spark copies that
    expression into filters on ``language``, so it names the text only once: each
    text is split into words once, however its language is used.
    """
    stops = {lang: stop_words(word_list, lang) for lang in languages}
    known = sorted(set().union(*stops.values()))
    stops_in_text = F.array_distinct(F.filter(letter_words(F.col("text")), lambda word: word.isin(known)))

    def add_word(counts, word):
        return F.struct(*[(counts[f"n_{lang}"] + word.isin(stops[lang]).cast("int")).alias(f"n_{lang}") for lang in languages])

    def with_best(counts):
        # Highest count first, then the earliest language in the tie order; 'und' is ahead of languages without a word.
        ranked = [F.struct(F.lit(0).alias("c"), F.lit(-1).alias("o"), F.lit("und").alias("lang"))]
        ranked += [F.struct((-counts[f"n_{lang}"]).alias("c"), F.lit(i).alias("o"), F.lit(lang).alias("lang"))
                   for i, lang in enumerate(languages)]
        return F.struct(*[counts[f"n_{lang}"].alias(f"n_{lang}") for lang in languages],
                        F.array_min(F.array(*ranked))["lang"].alias("language"))

    none = F.struct(*[F.lit(0).alias(f"n_{lang}") for lang in languages])
    out = reviews.withColumn("_found", F.aggregate(stops_in_text, none, add_word, with_best))
    out = out.select("*", *[F.col("_found")[f"n_{lang}"].alias(f"n_{lang}") for lang in languages])
    return out.withColumn("language", F.col("_found")["language"]).drop("_found")


def expected_scored(language_col: str = "language", text_col: str = "text"):
    """A review the classifiers must score: English and not blank."""
    return (F.col(language_col) == "en") & ~is_blank(F.col(text_col))


def neutral_fallback_audit(parsed_scores: DataFrame, languages: DataFrame) -> DataFrame:
    """Predictions breaking the fallback rule: (shard, aspect, row_index, review_id, problem).

    ``languages`` holds review_id and ``expected`` (see ``expected_scored``) of
    every known review; predictions of unknown reviews are expected to be
    unscored.
    """
    known = languages.select("review_id", F.col("expected").alias("_expected"))
    rows = (parsed_scores.where(F.col("review_id").isNotNull())
            .join(known, "review_id", "left")
            .withColumn("_expected", F.coalesce("_expected", F.lit(False))))
    scored = F.col("scored")
    good_fallback = ((F.col("rating") == 2) & (F.col("prob_pos") == 0) & (F.col("prob_neu") == 0)
                     & (F.col("prob_neg") == 0))
    problem = (F.when(scored & ~F.col("_expected"), "scored_not_english")
               .when(~scored & F.col("_expected"), "unscored_english")
               .when(~scored & ~F.coalesce(good_fallback, F.lit(False)), "bad_fallback"))
    return (rows.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("shard", "aspect", "row_index", "review_id", "problem"))
