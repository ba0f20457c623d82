"""The business scorecard kept current while score files keep arriving.

Classifier rows and lexicon rows arrive as two streams. Each stream drops its
exact repeated rows (a score file loaded twice), keeps only cohort businesses
through a join with the static cohort, and the two are stacked into one
stream of per-row contributions. A single streaming aggregate per business
holds the nine rating counts, the lexicon row count and the exact sums of the
four scores in ten-thousandths; every micro-batch upserts the scorecard rows
of the businesses it changed. Counts only grow, so a business that qualifies
once keeps qualifying.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aspectlens.functions.numbers import mean_hundredths, ten_thousandths
from aspectlens.operators.scores import ASPECT_PREFIX, ASPECTS, POLARITY_SCORES, RATING_CLASSES
from aspectlens.streaming.sinks import write_changes

AVAILABLE_NOW = {"availableNow": True}


def scorecard_contributions(cohort: DataFrame, aspect_scores: DataFrame,
                            polarity: DataFrame) -> DataFrame:
    """One stream of (business_id, aspect, rating, lexicon units) rows.

    Classifier rows are identified by (shard, aspect, row_index), lexicon rows
    by their whole content. Only cohort businesses pass, so the de-duplication
    and aggregate state never holds rows of other businesses.
    """
    ids = cohort.select("business_id")
    ratings = (aspect_scores.join(ids, "business_id")
               .dropDuplicates(["shard", "aspect", "row_index"])
               .where(F.col("aspect").isin(*ASPECTS) & F.col("rating").isin(*RATING_CLASSES))
               .select("business_id", "aspect", "rating", F.lit(False).alias("is_polarity"),
                       *[F.lit(None).cast("long").alias(f"u_{c}") for c in POLARITY_SCORES]))
    lexicon = (polarity.join(ids.withColumnRenamed("business_id", "id"), "id")
               .dropDuplicates()
               .select(F.col("id").alias("business_id"), F.lit(None).cast("string").alias("aspect"),
                       F.lit(None).cast("int").alias("rating"), F.lit(True).alias("is_polarity"),
                       *[ten_thousandths(F.col(c)).alias(f"u_{c}") for c in POLARITY_SCORES]))
    return ratings.unionByName(lexicon)


def scorecard_state(contributions: DataFrame) -> DataFrame:
    """Per business: rating counts, lexicon row count and exact score sums."""
    a, r = F.col("aspect"), F.col("rating")
    aggs: list[Column] = []
    for aspect in ASPECTS:
        p = ASPECT_PREFIX[aspect]
        aggs += [F.count_if((a == aspect) & (r == k)).alias(f"{p}_{name}")
                 for k, name in RATING_CLASSES.items()]
    aggs.append(F.count_if(F.col("is_polarity")).alias("n_polarity"))
    aggs += [F.sum(f"u_{c}").alias(f"u_{c}") for c in POLARITY_SCORES]
    return contributions.groupBy("business_id").agg(*aggs)


def scorecard_rows(state: DataFrame) -> DataFrame:
    """Published scorecard rows of the businesses that qualify: a counted
    rating for every aspect and at least one lexicon row."""
    qualifies = F.col("n_polarity") > 0
    for aspect in ASPECTS:
        p = ASPECT_PREFIX[aspect]
        total = sum((F.col(f"{p}_{name}") for name in RATING_CLASSES.values()), F.lit(0))
        qualifies = qualifies & (total > 0)
    counts = [f"{ASPECT_PREFIX[a]}_{name}" for a in ASPECTS for name in RATING_CLASSES.values()]
    return state.where(qualifies).select(
        "business_id", *counts,
        *[mean_hundredths(F.col(f"u_{c}"), F.col("n_polarity")).alias(f"v_{c}")
          for c in POLARITY_SCORES])


def start_scorecard_stream(cohort: DataFrame, aspect_scores: DataFrame, polarity: DataFrame,
                           table_path: str, checkpoint_path: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Run the live scorecard, upserting changed rows into ``table_path`` by business_id."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_changes(scorecard_rows(batch), batch_id, table_path)

    state = scorecard_state(scorecard_contributions(cohort, aspect_scores, polarity))
    return (state.writeStream.outputMode("update")
            .foreachBatch(publish)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**(trigger or AVAILABLE_NOW))
            .start())
