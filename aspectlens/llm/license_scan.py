"""License notices in texts, found by votes of short word runs for a place.

Every run of three words of a text is looked up among the runs of known wordings. A match votes
for the diagonal "word in the text minus word in the wording", which is where the wording would
start. A verbatim copy puts all its votes on one diagonal; added or dropped words move the rest
to diagonals nearby, which are merged. Merged spans are verified by the words they really share.
Everything is built-in Spark functions: only the few runs that match are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aspectlens.llm.columns import spare_names
from aspectlens.llm.license_texts import NOTICES, PHRASES

#: Words in a run.
RUN = 3
#: Wordings shorter than this count only word for word.
SHORT = 8
#: The share of words that a span must have in common with a longer wording.
SHARED = 0.8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def scanned_words(text: Column) -> Column:
    """The words of ``text``: runs of digits, letters and non-ASCII characters, A-Z lower-cased."""
    plain = F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(plain, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _runs(table: DataFrame, words: Column, at: str, run: str) -> DataFrame:
    """One row per run of ``RUN`` words: its place ``at`` and the words as struct ``run``."""
    count = F.greatest(F.size(words) - RUN + 1, F.lit(0))
    zipped = F.arrays_zip(*[F.slice(words, offset + 1, count).alias(f"w{offset}") for offset in range(RUN)])
    return table.select(*[c for c in table.columns], F.posexplode(zipped).alias(at, run))


def _run_hash(run: str) -> Column:
    return F.xxhash64(*[F.col(run)[f"w{offset}"] for offset in range(RUN)])


def _wordings(spark, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """Runs of all wordings; as many rows as they have words."""
    rows = [F.struct(F.lit(n).alias("wording"), F.lit(label).alias("label"), F.lit(n < len(phrases)).alias("phrase"),
                     F.lit(text).alias("body")) for n, (label, text) in enumerate([*phrases, *notices])]
    table = (spark.range(1).select(F.inline(F.array(*rows))).withColumn("body", scanned_words(F.col("body")))
             .withColumn("length", F.size("body")))
    runs = _runs(table, F.col("body"), "in_wording", "known").drop("body")
    return runs.withColumn("hash", _run_hash("known"))


def license_spans(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where texts hold a known wording: id, text_hash, label, phrase, first_word, end_word, score.

    Wordings are (label, text) pairs of at least three words. A phrase counts word for word at
    every place. A notice counts with a ``score`` (shared words over the longer of wording and
    span) of at least ``SHARED``; of notices that overlap, the best stays. Words are numbered from
    0 and ``end_word`` is exclusive. ``text_hash`` tells texts with the same id apart. Repeated rows give one set of spans; null,
    empty and very short texts give none.
    """
    text = F.col(text_col).cast("string")
    words = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_hash"), scanned_words(text).alias("words"))
    runs = _runs(words, F.col("words"), "at", "run").drop("words").withColumn("run_hash", _run_hash("run"))
    same = [F.col("run")[f"w{offset}"] == F.col("known")[f"w{offset}"] for offset in range(RUN)]
    wordings = F.broadcast(_wordings(docs.sparkSession, phrases, notices))
    votes = runs.join(wordings, reduce(Column.__and__, same, F.col("run_hash") == F.col("hash")))

    text_key, wording = ["id", "text_hash"], ["wording", "label", "phrase", "length"]
    diagonals = (votes.withColumn("diagonal", F.col("at") - F.col("in_wording"))
                 .groupBy(*text_key, *wording, "diagonal").agg(F.collect_set("in_wording").alias("runs"))
                 .where(F.size("runs") * 25 >= F.col("length")))
    # Neighbouring diagonals are one place: an eighth of the words may have been added or dropped.
    in_order = Window.partitionBy(*text_key, "wording").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > F.floor(F.col("length") / SHORT)
    covered = F.flatten(F.transform("runs", lambda run: F.array(*[run + offset for offset in range(RUN)])))
    places = (diagonals.withColumn("place", F.sum(F.coalesce(apart.cast("int"), F.lit(0))).over(in_order))
              .withColumn("first_word", F.col("diagonal") + F.array_min("runs"))
              .withColumn("end_word", F.col("diagonal") + F.array_max("runs") + RUN)
              .withColumn("covered", covered)
              .groupBy(*text_key, *wording, "place")
              .agg(F.min("first_word").alias("first_word"), F.max("end_word").alias("end_word"),
                   F.size(F.array_distinct(F.flatten(F.collect_list("covered")))).alias("shared")))
    score = F.col("shared") / F.greatest(F.col("length"), F.col("end_word") - F.col("first_word"))
    needed = F.when(F.col("phrase") | (F.col("length") < SHORT), 1.0).otherwise(SHARED)
    found = places.withColumn("score", score).where(F.col("score") >= needed)

    # Overlapping notices form a group, in which the best score stays.
    in_text = Window.partitionBy(*text_key, "phrase").orderBy("first_word", "end_word", "wording")
    before = F.max("end_word").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    group = F.sum(F.when(F.col("first_word") < before, 0).otherwise(1)).over(in_text)
    best = F.max("score").over(Window.partitionBy(*text_key, "phrase", "overlap"))
    return (found.withColumn("overlap", group).withColumn("best", best)
            .where(F.col("phrase") | (F.col("score") == F.col("best")))
            .select(*text_key, "label", "phrase", "first_word", "end_word", "score"))


def license_labels(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``license``, made from :func:`license_spans`.

    Its fields: n_words; n_phrases, first_word and last_word (number of phrase places, their
    smallest and largest start); phrase_labels and labels (sorted, joined by commas); score (of
    the best span, 0 if none). Texts without a license have no places and empty labels. A
    column named ``license`` is replaced.
    """
    docs = docs.drop("license")
    spans = license_spans(docs, phrases, notices, id_col, text_col)
    joined = lambda labels: F.concat_ws(",", F.array_sort(labels))
    own = F.when(F.col("phrase"), F.col("first_word")).cast("long")
    facts = spans.groupBy("id", "text_hash").agg(
        F.count(own).alias("n_phrases"), F.min(own).alias("first_word"), F.max(own).alias("last_word"),
        joined(F.collect_set(F.when(F.col("phrase"), F.col("label")))).alias("phrase_labels"),
        joined(F.collect_set("label")).alias("labels"), F.max("score").alias("score"))
    own_hash, key, text_hash, n_words, found = spare_names(docs, "text_hash", "span_id", "span_hash", "n_words", "found")
    facts = facts.select(F.col("id").alias(key), F.col("text_hash").alias(text_hash), F.struct(*facts.columns[2:]).alias(found))
    text = F.col(text_col).cast("string")
    counted = docs.withColumns({n_words: F.size(scanned_words(text)).cast("long"), own_hash: F.xxhash64(text)})
    fact = F.col(found)
    return (counted.join(facts, F.col(id_col).eqNullSafe(F.col(key)) & (F.col(own_hash) == F.col(text_hash)), "left")
            .withColumn("license", F.struct(
                F.col(n_words).alias("n_words"), F.coalesce(fact["n_phrases"], F.lit(0)).alias("n_phrases"),
                fact["first_word"].alias("first_word"), fact["last_word"].alias("last_word"),
                F.coalesce(fact["phrase_labels"], F.lit("")).alias("phrase_labels"),
                F.coalesce(fact["labels"], F.lit("")).alias("labels"), F.coalesce(fact["score"], F.lit(0.0)).alias("score")))
            .drop(own_hash, key, text_hash, n_words, found))
