"""Streaming jobs run over the stored tables until every file is consumed.

Each function starts its streaming query with an ``availableNow`` trigger,
waits until the input is drained and returns the table the query maintains.
Checkpoints and outputs go to a fresh folder under the session's shared
checkpoint folder. Services that run continuously call the ``start_*``
functions of ``aspectlens.streaming`` with their own paths and trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aspectlens.operators.cohort import select_cohort
from aspectlens.session import scratch_path
from aspectlens.sources import schemas
from aspectlens.sources.tables import Tables
from aspectlens.streaming import complaints
from aspectlens.streaming import reviews as review_streams
from aspectlens.streaming import scorecard as scorecard_stream
from aspectlens.streaming.sinks import read_latest
from aspectlens.streaming.sources import table_stream

DAILY_COUNTS = T.StructType([
    T.StructField("business_id", T.StringType()), T.StructField("day", T.DateType()),
    T.StructField("n_reviews", T.LongType())])

STREAM_SCORECARD = T.StructType(
    [f for f in schemas.SCORECARD.fields
     if f.name not in ("name", "latitude", "longitude", "categories", "stars", "review_count")])


def _latest_or_empty(spark: SparkSession, path: str, keys: list[str],
                     schema: T.StructType) -> DataFrame:
    try:
        return read_latest(spark, path, keys).select(*schema.names)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def incremental_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews ingested as a stream: each review_id once, late rows kept."""
    root = scratch_path(spark, "incremental_review_ingest")
    query = review_streams.start_review_ingest(
        table_stream(spark, data_dir, "review"), f"{root}/reviews", f"{root}/checkpoint")
    query.awaitTermination()
    return spark.read.schema(schemas.REVIEW).parquet(f"{root}/reviews")


def stream_daily_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews per business and day, maintained from the review stream."""
    root = scratch_path(spark, "stream_daily_review_counts")
    query = review_streams.start_daily_review_counts(
        table_stream(spark, data_dir, "review"), f"{root}/counts", f"{root}/checkpoint")
    query.awaitTermination()
    return _latest_or_empty(spark, f"{root}/counts", ["business_id", "day"], DAILY_COUNTS)


def stream_business_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Toronto restaurant scorecard maintained from streams of score files."""
    root = scratch_path(spark, "stream_business_scorecard")
    cohort = select_cohort(Tables(spark, data_dir).business)
    query = scorecard_stream.start_scorecard_stream(
        cohort, table_stream(spark, data_dir, "aspect_score"),
        table_stream(spark, data_dir, "polarity_score"),
        f"{root}/scorecard", f"{root}/checkpoint")
    query.awaitTermination()
    return _latest_or_empty(spark, f"{root}/scorecard", ["business_id"], STREAM_SCORECARD)


def stream_complaint_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of low-star reviews per business, maintained from the review stream."""
    root = scratch_path(spark, "stream_complaint_waves")
    complaints.start_complaint_waves(table_stream(spark, data_dir, "review"), f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return complaints.read_waves(spark, f"{root}/table")
