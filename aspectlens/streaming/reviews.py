"""Review streams: exactly-once ingest and per-day review counts.

Both queries drop repeated review rows with a streaming ``dropDuplicates`` on
``review_id``. There is no watermark, because a copy or a late review may
arrive at any time and must still be recognised; the de-duplication state
therefore holds every review id seen. It is partitioned by review id across
the state-store partitions (fixed at the first start, from
``spark.sql.shuffle.partitions``) and kept in RocksDB, so it lives on executor
disk and is checkpointed incrementally rather than held in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aspectlens.streaming.sinks import upsert_writer

AVAILABLE_NOW = {"availableNow": True}


def distinct_review_stream(reviews: DataFrame) -> DataFrame:
    """The review stream with each review_id kept once, late rows included."""
    return reviews.dropDuplicates(["review_id"])


def start_review_ingest(reviews: DataFrame, target_path: str, checkpoint_path: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append each new review_id to the Parquet table at ``target_path`` once.

    The file sink records every committed batch in its own log next to the
    data, and the checkpoint records the source files consumed and the
    de-duplication state. A restart resumes from the checkpoint: a batch that
    was cut short is replayed with the same files and the same state, and the
    sink ignores a batch it has already committed, so no review is lost or
    appended twice.
    """
    return (distinct_review_stream(reviews).writeStream
            .format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint_path)
            .trigger(**(trigger or AVAILABLE_NOW))
            .start(target_path))


def daily_review_counts(reviews: DataFrame) -> DataFrame:
    """Distinct reviews per business and UTC calendar day of the review date.

    No watermark: a review counts in its own day however late it arrives. The
    aggregate state holds one row per (business, day), which grows with the
    calendar rather than with the number of reviews.
    """
    micros_per_day = 86_400_000_000
    day = F.date_from_unix_date(
        F.floor(F.unix_micros(F.col("date")) / micros_per_day).cast("int")).alias("day")
    return (distinct_review_stream(reviews)
            .groupBy("business_id", day)
            .agg(F.count(F.lit(1)).alias("n_reviews")))


def start_daily_review_counts(reviews: DataFrame, table_path: str, checkpoint_path: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Maintain the per-day counts as a keyed table at ``table_path``.

    Update mode emits only the (business, day) rows a batch changed; they are
    upserted by batch id (see ``aspectlens.streaming.sinks``), so a replayed
    batch rewrites the same rows instead of adding to them.
    """
    return (daily_review_counts(reviews).writeStream
            .outputMode("update")
            .foreachBatch(upsert_writer(table_path))
            .option("checkpointLocation", checkpoint_path)
            .trigger(**(trigger or AVAILABLE_NOW))
            .start())
