"""Readers for the stored tables, with the duplicate rules each table follows.

Every reader takes the folder holding ``<name>.parquet`` files and applies the
declared schema, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aspectlens.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread round-robin over the cluster's cores when its scan yields
    fewer tasks than that, so per-row CPU work (tokenising, detection) is not
    confined to a few tasks. A large input already scans in many tasks and is
    returned unchanged, without a shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        narrow = df.rdd.getNumPartitions() < cores
    except Exception:  # sessions without RDD access (Spark Connect) keep the input as is
        return df
    return df.repartition(cores) if narrow else df


def distinct_reviews(review: DataFrame) -> DataFrame:
    """Collapse repeated review rows: equal ``review_id`` means an exact copy.

    Deduplicating on the key alone shuffles by ``review_id``, which spreads
    evenly even when one business or user owns a large share of the rows.
    """
    return review.dropDuplicates(["review_id"])


def distinct_aspect_scores(aspect_score: DataFrame) -> DataFrame:
    """Collapse files loaded twice: (shard, aspect, row_index) identifies a row."""
    return aspect_score.dropDuplicates(["shard", "aspect", "row_index"])


def distinct_polarity(polarity: DataFrame) -> DataFrame:
    """Collapse exact repeated lexicon rows (whole-row comparison).

    The partial aggregate before the shuffle folds copies inside each task,
    so a key with many copies never lands whole in one reducer.
    """
    return polarity.distinct()


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def business(self) -> DataFrame:
        return self.raw("business")

    @property
    def review(self) -> DataFrame:
        return self.raw("review")

    @property
    def reviews(self) -> DataFrame:
        """Reviews with repeated rows collapsed."""
        return distinct_reviews(self.raw("review"))

    @property
    def aspect_score(self) -> DataFrame:
        return self.raw("aspect_score")

    @property
    def aspect_scores(self) -> DataFrame:
        """Classifier output with reloaded files collapsed."""
        return distinct_aspect_scores(self.raw("aspect_score"))

    @property
    def polarity_score(self) -> DataFrame:
        return self.raw("polarity_score")

    @property
    def polarity(self) -> DataFrame:
        """Lexicon scores with exact repeated rows collapsed."""
        return distinct_polarity(self.raw("polarity_score"))

    @property
    def aspect_label(self) -> DataFrame:
        return self.raw("aspect_label")

    @property
    def review_edit(self) -> DataFrame:
        return self.raw("review_edit")

    @property
    def word_list(self) -> DataFrame:
        return self.raw("word_list")
