"""Waves of complaints, kept up to date while reviews arrive in any order.

A wave is a run of low-star reviews of one business with less than ``GAP_DAYS`` between
neighbours. Time is cut into periods of that length. Low reviews in one period always belong to one
run, so a period needs only its first and last date, and two periods join when the gap between
them is short. The streaming state is one row per business, period and reviewer: plain sums and
extremes, which come out the same whatever the order of arrival.

After each batch the waves of the businesses it touched are made anew from those rows and replace
all earlier waves of these businesses, so a wave that grew or was merged does not remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from aspectlens.streaming.reviews import AVAILABLE_NOW, distinct_review_stream
from aspectlens.streaming.sinks import BATCH_COLUMN, SNAPSHOT_EVERY, upsert_state, write_changes

LOW_STARS = 2
GAP_DAYS = 30
MIN_REVIEWS = 3
_MICROS = GAP_DAYS * 86_400_000_000
PERIOD_KEY = ["business_id", "period", "user_id"]


def complaint_periods(reviews: DataFrame) -> DataFrame:
    """(business_id, period, user_id, first, last, n) of the low reviews; works on tables and streams."""
    low = distinct_review_stream(reviews.where(F.col("stars") <= LOW_STARS).select("review_id", "business_id", "user_id", "date"))
    return (low.groupBy("business_id", F.floor(F.unix_micros("date") / _MICROS).alias("period"), "user_id")
            .agg(F.min("date").alias("first"), F.max("date").alias("last"), F.count(F.lit(1)).alias("n")))


def waves(periods: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """(business_id, wave_start, wave_end, n_reviews, n_reviewers) from :func:`complaint_periods`."""
    whole = periods.groupBy("business_id", "period").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_time = Window.partitionBy("business_id").orderBy("period")
    apart = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time)) >= _MICROS
    placed = (whole.withColumn("wave", F.sum(F.coalesce(apart.cast("int"), F.lit(0))).over(in_time))
              .select("business_id", "period", "wave"))
    return (periods.join(placed, ["business_id", "period"]).groupBy("business_id", "wave", "user_id")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
            .groupBy("business_id", "wave")
            .agg(F.min("first").alias("wave_start"), F.max("last").alias("wave_end"), F.sum("n").alias("n_reviews"),
                 F.count("user_id").alias("n_reviewers"))
            .where(F.col("n_reviews") >= min_reviews).drop("wave"))


def _publish_batch(path: str, snapshot_every: int):
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        periods = upsert_state(batch, batch_id, f"{path}/periods", PERIOD_KEY, snapshot_every)
        changed = spark.read.schema(batch.schema).parquet(f"{path}/periods/{BATCH_COLUMN}={batch_id}")
        touched = changed.select("business_id").distinct()
        write_changes(waves(periods.join(touched, "business_id", "left_semi")), batch_id, f"{path}/waves")
    return publish


def start_complaint_waves(reviews: DataFrame, path: str, checkpoint_path: str, trigger: dict | None = None,
                          snapshot_every: int = SNAPSHOT_EVERY) -> StreamingQuery:
    """Maintain the waves of a review stream under ``path``, to be read with :func:`read_waves`.

    A batch that is replayed after a failure writes the same rows to the same place.
    """
    return (complaint_periods(reviews).writeStream.outputMode("update").foreachBatch(_publish_batch(path, snapshot_every))
            .option("checkpointLocation", checkpoint_path).trigger(**(trigger or AVAILABLE_NOW)).start())


def read_waves(spark: SparkSession, path: str) -> DataFrame:
    """The current waves: per business, those of the last batch that touched it."""
    stored = spark.read.parquet(f"{path}/waves")
    last = F.max(BATCH_COLUMN).over(Window.partitionBy("business_id"))
    return stored.withColumn("last_batch", last).where(F.col(BATCH_COLUMN) == F.col("last_batch")).drop("last_batch", BATCH_COLUMN)
