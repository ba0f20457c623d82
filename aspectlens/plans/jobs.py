"""Batch jobs with file outputs: each reads its inputs with declared schemas,
writes its stages and sinks under an output folder and returns a result.

Inputs may be JSON Lines (as the upstream dumps arrive) or Parquet. Outputs
between stages are Parquet; row-oriented formats are written only where a
downstream tool needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aspectlens.operators import audits, edits as edit_ops, labels as label_ops, lexicon
from aspectlens.operators import cohort as cohort_ops
from aspectlens.operators import scores as score_ops
from aspectlens.operators.scores import ASPECTS
from aspectlens.session import checkpointed, scratch_path
from aspectlens.sources import schemas
from aspectlens.sources.buckets import changed_buckets, rewrite_buckets, write_buckets
from aspectlens.operators.words import normalized_tokens
from aspectlens.sources.files import (BUCKET_COLUMN, CSV_WRITE_OPTIONS, publish_table, read_csv, read_json, write_csv, write_json,
                                      write_text_pairs)
from aspectlens.sources.tables import (Tables, distinct_aspect_scores, distinct_polarity, distinct_reviews,
                                        table_path)


# Hash buckets of the published review detail table: a refresh rewrites only
# the buckets holding changed reviews.
DETAIL_BUCKETS = 32
# Scorecard columns that only repeat the business table.
BUSINESS_FIELDS = ("name", "latitude", "longitude", "categories", "stars", "review_count")


def read_input(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json") -> DataFrame:
    """Read one input with its declared schema, as JSON Lines, Parquet or CSV (with header)."""
    if fmt == "json":
        return read_json(spark, path, schema)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv(spark, path, schema, header=True)
    raise ValueError(f"unknown input format {fmt!r}")


def write_prediction_files(predictions: DataFrame, out_dir: str, aspects=ASPECTS,
                           schema: T.StructType = schemas.PREDICTION_FILE) -> dict[str, str]:
    """Predictions as CSV files with a header, one folder per aspect and in it one
    per ``shard``. Returns the folder of each aspect.

    A large shard is split into files of the size that adaptive execution advises, so that
    neither writing nor reading it falls to a single task.

    ``predictions`` holds the columns of the file layout, ``aspect`` and ``shard``.
    """
    columns = [F.col(f.name).cast(f.dataType) for f in schema]
    for aspect in aspects:
        rows = predictions.where(F.col("aspect") == aspect).select(*columns, "shard").hint("rebalance", F.col("shard"))
        (rows.write.options(**CSV_WRITE_OPTIONS).option("header", "true").partitionBy("shard")
         .csv(f"{out_dir}/{aspect}"))
    return {aspect: f"{out_dir}/{aspect}" for aspect in aspects}


def read_prediction_files(spark: SparkSession, paths: dict[str, str],
                          schema: T.StructType = schemas.PREDICTION_FILE) -> DataFrame:
    """Classifier output CSV files (header, declared schema, one folder per aspect)
    as one long table. ``shard`` names where each row came from: the shard it was
    written under or, for files from elsewhere, the file. Names are text and stay as they are."""
    frames = None
    for aspect, path in paths.items():
        df, source = read_csv(spark, path, schema, header=True), F.col("_metadata.file_name")
        if "shard" in df.columns:
            source = F.col("shard")
            if not isinstance(df.schema["shard"].dataType, T.StringType):  # Spark took all names for numbers or dates
                df = read_csv(spark, path, T.StructType([*schema, T.StructField("shard", T.StringType())]), header=True)
        df = df.withColumn("shard", source).withColumn("aspect", F.lit(aspect))
        frames = df if frames is None else frames.unionByName(df)
    return frames


def predictions_with_text(t: Tables) -> DataFrame:
    """Imported predictions with the words that the classifier read, '' where the review is unknown."""
    scores = distinct_aspect_scores(t.aspect_score)
    read_words = normalized_tokens(distinct_reviews(t.review.select("review_id", "text")), t.word_list)
    named = (scores.where(F.col("review_id").isNotNull())
             .join(read_words.select("review_id", F.col("tokens_text").alias("text")), "review_id", "left"))
    rows = named.unionByName(scores.where(F.col("review_id").isNull()), allowMissingColumns=True)
    return rows.withColumn("text", F.coalesce("text", F.lit("")))


def staged_predictions(t: Tables, out_dir: str) -> DataFrame:
    """``predictions_with_text`` stored by aspect, so that the words are read once and not for every aspect's files."""
    rows = predictions_with_text(t)
    rows.write.partitionBy("aspect").parquet(f"{out_dir}/predictions.parquet")
    return t.spark.read.schema(rows.schema).parquet(f"{out_dir}/predictions.parquet")


def prediction_file_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imported predictions written as the CSV files that other tools exchange, with
    the words the classifier read, and imported again from those files."""
    out = scratch_path(spark, "prediction_files")
    paths = write_prediction_files(staged_predictions(Tables(spark, data_dir), out), f"{out}/files")
    return score_ops.parse_aspect_scores(read_prediction_files(spark, paths), extra=("text",))


def keyless_detail_job(spark: SparkSession, business: DataFrame, paths: dict[str, str], out_dir: str) -> DataFrame:
    """The review detail table made from prediction files without review ids (one folder per
    aspect), written as header-less CSV."""
    scores = read_prediction_files(spark, paths, schemas.KEYLESS_PREDICTION_FILE).withColumn("review_id", F.lit(None).cast("string"))
    detail = score_ops.keyless_review_detail(cohort_ops.select_cohort(business), score_ops.parse_aspect_scores(scores, extra=("text",)))
    detail.write.parquet(f"{out_dir}/detail.parquet")
    stored = spark.read.schema(detail.schema).parquet(f"{out_dir}/detail.parquet")
    write_csv(stored, f"{out_dir}/detail_csv", header=False)
    return stored


def keyless_review_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detail table when the prediction files name no reviews: aspects are matched by business and text."""
    t, out = Tables(spark, data_dir), scratch_path(spark, "keyless_detail")
    paths = write_prediction_files(staged_predictions(t, out), f"{out}/files", schema=schemas.KEYLESS_PREDICTION_FILE)
    return keyless_detail_job(spark, t.business, paths, out)


def import_polarity_files(spark: SparkSession, path: str) -> DataFrame:
    """Lexicon score files (JSON Lines) as a typed table, reloaded rows collapsed and impossible scores flagged."""
    return score_ops.polarity_rows(distinct_polarity(read_json(spark, path, schemas.POLARITY_FILE)))


def imported_polarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon rows written as the JSON Lines files that scorers deliver, and imported from them."""
    path = scratch_path(spark, "polarity_files")
    write_json(Tables(spark, data_dir).polarity_score, path)
    return import_polarity_files(spark, path)


def review_corpus_job(spark: SparkSession, business_path: str, review_path: str, out_dir: str,
                      fmt: str = "json", city: str = "Toronto", category: str = "Restaurants") -> int:
    """Cohort reviews, cleaned, written as a Parquet stage, header-less CSV, JSON
    Lines and one [business_id, text] line per review. Returns the row count."""
    business = read_input(spark, business_path, schemas.BUSINESS, fmt)
    review = read_input(spark, review_path, schemas.REVIEW, fmt)
    corpus = cohort_ops.review_corpus(cohort_ops.select_cohort(business, city, category),
                                      review)
    corpus.write.parquet(f"{out_dir}/corpus.parquet")
    stored = spark.read.parquet(f"{out_dir}/corpus.parquet")
    write_csv(stored, f"{out_dir}/corpus_csv", header=False)
    write_json(stored, f"{out_dir}/corpus_json")
    write_text_pairs(stored, "business_id", "text", f"{out_dir}/corpus_text")
    return stored.count()


def business_scorecard_job(spark: SparkSession, business: DataFrame, scores: DataFrame,
                           polarity: DataFrame, out_dir: str, published: str) -> DataFrame:
    """Scorecard written as JSON Lines and published keyed by business_id
    (rows of businesses present are replaced; others are kept)."""
    cohort = cohort_ops.select_cohort(business)
    card = score_ops.business_scorecard(
        cohort, distinct_aspect_scores(cohort_ops.cohort_rows(scores, cohort)),
        distinct_polarity(cohort_ops.cohort_rows(polarity, cohort, "id")))
    card.write.parquet(f"{out_dir}/scorecard.parquet")
    stored = spark.read.parquet(f"{out_dir}/scorecard.parquet")
    write_json(stored, f"{out_dir}/scorecard_json")
    return publish_table(stored, published, ["business_id"], mode="upsert")


def review_detail_job(spark: SparkSession, t: Tables, out_dir: str, published: str) -> DataFrame:
    """Detail table written as header-less CSV and published keyed by review_id."""
    cohort = cohort_ops.select_cohort(t.business)
    detail = score_ops.review_detail(
        cohort, cohort_ops.cohort_reviews(cohort, t.review),
        score_ops.parse_aspect_scores(distinct_aspect_scores(cohort_ops.cohort_rows(t.aspect_score, cohort))))
    detail.write.parquet(f"{out_dir}/detail.parquet")
    stored = spark.read.parquet(f"{out_dir}/detail.parquet")
    write_csv(stored, f"{out_dir}/detail_csv", header=False)
    return publish_table(stored, published, ["review_id"], mode="upsert", buckets=DETAIL_BUCKETS)


def ingest_business_job(spark: SparkSession, business_path: str, out_dir: str,
                        fmt: str = "json") -> DataFrame:
    """Valid business rows to ``clean``, invalid rows with their reason to
    ``quarantine``; returns (business_id, valid, reason)."""
    flagged = audits.business_flags(read_input(spark, business_path, schemas.BUSINESS, fmt))
    flagged.write.parquet(f"{out_dir}/flagged.parquet")
    stored = spark.read.parquet(f"{out_dir}/flagged.parquet")
    stored.where("valid").drop("valid", "reason").write.parquet(f"{out_dir}/clean")
    stored.where("NOT valid").drop("valid").write.parquet(f"{out_dir}/quarantine")
    return stored.select("business_id", "valid", "reason")


def ingest_reviews_job(spark: SparkSession, review_path: str, business_path: str, out_dir: str,
                       fmt: str = "json") -> DataFrame:
    """Distinct reviews: valid ones to ``clean``, invalid ones with their reason
    to ``quarantine``; returns (review_id, valid, reason)."""
    reviews = distinct_reviews(read_input(spark, review_path, schemas.REVIEW, fmt))
    business = read_input(spark, business_path, schemas.BUSINESS, fmt)
    flagged = audits.review_flags(reviews, business)
    flagged.write.parquet(f"{out_dir}/flagged.parquet")
    stored = spark.read.parquet(f"{out_dir}/flagged.parquet")
    stored.where("valid").drop("valid", "reason").write.parquet(f"{out_dir}/clean")
    stored.where("NOT valid").drop("valid").write.parquet(f"{out_dir}/quarantine")
    return stored.select("review_id", "valid", "reason")


def import_labels_job(spark: SparkSession, aspect_label: DataFrame, out_dir: str) -> DataFrame:
    """One labelled CSV set per aspect (label, text, with header); returns the
    number of dropped rows per reason."""
    cleaned = label_ops.clean_labels(aspect_label)
    for aspect in ASPECTS:
        write_csv(cleaned.where(F.col("aspect") == aspect).select("label_id", "review_id", "label", "text"),
                  f"{out_dir}/labels/{aspect}", header=True)
    return label_ops.dropped_label_reasons(aspect_label)


def polarity_job(spark: SparkSession, corpus: DataFrame, word_list: DataFrame, out_dir: str) -> DataFrame:
    """Lexicon scores of corpus reviews written as JSON Lines and CSV, in the
    polarity file layout (``id`` is the business id)."""
    scored = lexicon.polarity_scores(corpus, word_list).select(
        F.col("business_id").alias("id"), "review_id", "negative", "neutral", "positive", "composite")
    scored.write.parquet(f"{out_dir}/polarity.parquet")
    stored = spark.read.parquet(f"{out_dir}/polarity.parquet")
    write_json(stored, f"{out_dir}/polarity_json")
    write_csv(stored, f"{out_dir}/polarity_csv", header=True)
    return stored


def merge_review_edits(spark: SparkSession, table_path: str, review_edit: DataFrame) -> DataFrame:
    """Merge edits into the stored review table at ``table_path`` by review_id:
    edited reviews are updated, deleted ones removed and all columns kept. The
    merged rows are checkpointed before they replace the stored files, and running
    the same edits again leaves the table unchanged.

    Of a table stored by ``write_buckets`` with a ``last_edited_at`` column, only the
    folders that hold an edited review are rewritten."""
    stored = spark.read.parquet(table_path)
    if {BUCKET_COLUMN, "last_edited_at"} <= set(stored.columns):
        edited = stored.join(review_edit.select("review_id"), "review_id", "left_semi")
        rewrite_buckets(spark, table_path, changed_buckets(edited), lambda rows: edit_ops.merge_edits(rows, review_edit))
        return spark.read.schema(stored.schema).parquet(table_path).drop(BUCKET_COLUMN)
    merged = edit_ops.merge_edits(stored, review_edit).transform(checkpointed)
    merged.write.mode("overwrite").parquet(table_path)
    return spark.read.parquet(table_path)


def refresh_scorecard_job(spark: SparkSession, t: Tables, published: str) -> DataFrame:
    """Recompute the scorecard without deleted reviews and sync the published
    table: changed rows replaced, businesses that no longer qualify removed."""
    current = edit_ops.apply_review_edits(t.reviews, t.review_edit)
    cohort = cohort_ops.select_cohort(t.business)
    card = score_ops.business_scorecard(
        cohort,
        edit_ops.drop_deleted_review_rows(
            distinct_aspect_scores(cohort_ops.cohort_rows(t.aspect_score, cohort)), current),
        edit_ops.drop_deleted_review_rows(
            distinct_polarity(cohort_ops.cohort_rows(t.polarity_score, cohort, "id")), current))
    return publish_table(card.drop(*BUSINESS_FIELDS), published, ["business_id"], mode="sync")


def raw_review_scorecard_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """End to end from raw tables: corpus, trained aspect models, predictions,
    lexicon polarity and the scorecard, each written as a stage; the scorecard
    is published keyed by business_id."""
    from aspectlens.plans import models as model_plans
    t = Tables(spark, data_dir)
    cohort = cohort_ops.select_cohort(t.business)
    corpus = cohort_ops.review_corpus(cohort, t.review)
    corpus.write.parquet(f"{out_dir}/corpus.parquet")
    corpus = spark.read.parquet(f"{out_dir}/corpus.parquet")
    model_plans.train_models(spark, data_dir, out_dir).collect()
    preds = model_plans.predict_with_models(spark, data_dir, f"{out_dir}/models", out_dir)
    polarity = polarity_job(spark, corpus, t.word_list, out_dir)
    card = score_ops.business_scorecard(cohort, preds, polarity)
    card.write.parquet(f"{out_dir}/scorecard.parquet")
    stored = spark.read.parquet(f"{out_dir}/scorecard.parquet")
    return publish_table(stored, f"{out_dir}/published_scorecard", ["business_id"], mode="sync")


def written_review_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews of Toronto restaurants, written as Parquet, CSV, JSON Lines and text."""
    out = scratch_path(spark, "review_corpus")
    review_corpus_job(spark, table_path(data_dir, "business"), table_path(data_dir, "review"), out, "parquet")
    return spark.read.schema(schemas.CORPUS).parquet(f"{out}/corpus.parquet")


def ingested_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business rows flagged usable or not, split into a clean and a quarantine table."""
    return ingest_business_job(spark, table_path(data_dir, "business"), scratch_path(spark, "ingest_business"), "parquet")


def ingested_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews flagged usable or not, split into a clean and a quarantine table."""
    return ingest_reviews_job(spark, table_path(data_dir, "review"), table_path(data_dir, "business"),
                              scratch_path(spark, "ingest_reviews"), "parquet")


def imported_aspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned hand labels, written as one labelled CSV set per aspect with a report of
    the dropped rows beside them."""
    t, out = Tables(spark, data_dir), scratch_path(spark, "import_aspect_labels")
    write_json(import_labels_job(spark, t.aspect_label, out), f"{out}/dropped_rows")
    return label_ops.clean_labels(t.aspect_label)


def edited_review_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every review after edits and deletions were merged into a stored
    copy of the review table."""
    t, stored = Tables(spark, data_dir), f"{scratch_path(spark, 'apply_review_edits')}/review"
    write_buckets(t.reviews.withColumn("last_edited_at", F.lit(None).cast("timestamp")), stored, ["review_id"])
    return merge_review_edits(spark, stored, t.review_edit).select(
        "review_id", "business_id", "user_id", "stars", "text", "date", "last_edited_at")


def refreshed_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published scorecard after deleted reviews stopped counting: changed businesses
    are replaced and those that no longer qualify removed."""
    t, published = Tables(spark, data_dir), f"{scratch_path(spark, 'refresh_scorecard')}/scorecard"
    cohort = cohort_ops.select_cohort(t.business)
    before = score_ops.business_scorecard(cohort, distinct_aspect_scores(cohort_ops.cohort_rows(t.aspect_score, cohort)),
                                          distinct_polarity(cohort_ops.cohort_rows(t.polarity_score, cohort, "id")))
    publish_table(before.drop(*BUSINESS_FIELDS), published, ["business_id"], mode="overwrite")
    return refresh_scorecard_job(spark, t, published)


def publish_result_tables(spark: SparkSession, data_dir: str, scorecard_name: str = "business_combined",
                          detail_name: str = "review_sample", format: str = "parquet",
                          options: dict[str, str] | None = None) -> DataFrame:
    """Publish the scorecard and the review detail table under names that other tools can
    query, and report what the named tables hold. Publishing again replaces their rows."""
    from aspectlens.plans import relational
    counts = None
    for name, rows, key in ((scorecard_name, relational.business_scorecard(spark, data_dir), "business_id"),
                            (detail_name, relational.review_detail_table(spark, data_dir), "review_id")):
        rows.write.mode("overwrite").format(format).options(**(options or {})).saveAsTable(name)
        spark.catalog.refreshTable(name)
        one = spark.table(name).agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct(key).alias("n_keys"))
        one = one.select(F.lit(name).alias("table_name"), "n_rows", "n_keys")
        counts = one if counts is None else counts.unionByName(one)
    return counts


def restaurant_review_lookup(spark: SparkSession, data_dir: str, name: str = "Lakeshore Noodle Hall") -> DataFrame:
    """Scored reviews of every cohort restaurant with exactly this name, from the detail table.

    The businesses are narrowed by name first, so only their reviews are read on.
    """
    t = Tables(spark, data_dir)
    cohort = cohort_ops.select_cohort(t.business).where(F.col("name") == F.lit(name))
    scores = distinct_aspect_scores(cohort_ops.cohort_rows(t.aspect_score, cohort))
    return score_ops.review_detail(cohort, cohort_ops.cohort_reviews(cohort, t.review),
                                   score_ops.parse_aspect_scores(scores))


def published_business_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Toronto restaurant scorecard, written as JSON Lines and published as a
    table keyed by business_id under a fresh output folder."""
    t = Tables(spark, data_dir)
    out = scratch_path(spark, "business_scorecard")
    return business_scorecard_job(spark, t.business, t.aspect_score, t.polarity_score, out,
                                  f"{out}/published")


def published_review_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review detail table, written as header-less CSV and published as a
    table keyed by review_id under a fresh output folder."""
    out = scratch_path(spark, "review_detail_table")
    return review_detail_job(spark, Tables(spark, data_dir), out, f"{out}/published")


def written_lexicon_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon scores of every corpus review, written as JSON Lines and CSV."""
    t = Tables(spark, data_dir)
    corpus = cohort_ops.review_corpus(cohort_ops.select_cohort(t.business), t.review)
    stored = polarity_job(spark, corpus, t.word_list, scratch_path(spark, "lexicon_polarity"))
    return stored.select("review_id", F.col("id").alias("business_id"), "negative", "neutral",
                         "positive", "composite")


def raw_review_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Toronto restaurant scorecard computed from raw reviews with trained
    models and the lexicon scorer."""
    return raw_review_scorecard_job(spark, data_dir, scratch_path(spark, "raw_review_scorecard"))


def corpus_file_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as CSV (with header) and JSON Lines, read both back with
    the declared schema, and return the CSV copy; raises if either copy differs."""
    out = scratch_path(spark, "corpus_file_roundtrip")
    t = Tables(spark, data_dir)
    corpus = cohort_ops.review_corpus(cohort_ops.select_cohort(t.business), t.review)
    corpus.write.parquet(f"{out}/corpus.parquet")
    stored = spark.read.parquet(f"{out}/corpus.parquet")
    write_csv(stored, f"{out}/csv", header=True)
    write_json(stored, f"{out}/json")
    from_csv = read_csv(spark, f"{out}/csv", schemas.CORPUS, header=True)
    from_json = read_json(spark, f"{out}/json", schemas.CORPUS)
    for name, copy in (("CSV", from_csv), ("JSON Lines", from_json)):
        diff = copy.exceptAll(stored).limit(1).count() + stored.exceptAll(copy).limit(1).count()
        if diff:
            raise AssertionError(f"corpus {name} copy differs from the corpus")
    return from_csv
