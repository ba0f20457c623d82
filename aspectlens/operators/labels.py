"""Hand-labelled training rows: cleaning, conflicts, class balance and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aspectlens.operators.ranking import rank_within_groups
from aspectlens.operators.scores import ASPECTS

LABELS = (1, 2, 3)


def normalised_aspect(col: str = "aspect"):
    return F.lower(F.trim(F.col(col)))


def _labelled_review():
    """The review a label belongs to; a label without one stands for itself, so that
    such labels do not gather in one window."""
    return F.coalesce(F.concat(F.lit("r"), "review_id"), F.concat(F.lit("l"), F.col("label_id").cast("string")))


def clean_labels(aspect_label: DataFrame, aspects=ASPECTS) -> DataFrame:
    """Cleaned labels: aspect trimmed and lower-cased; invalid rows dropped;
    a review labelled more than once for an aspect keeps its lowest label_id
    when all its labels agree and is dropped when they disagree."""
    rows = aspect_label.withColumn("aspect", normalised_aspect())
    rows = rows.where(F.col("aspect").isin(*aspects) & F.col("label").isin(*LABELS)
                      & F.col("text").isNotNull())
    w = Window.partitionBy(_labelled_review(), "aspect")
    keyed = (rows.withColumn("_lo", F.min("label").over(w))
             .withColumn("_hi", F.max("label").over(w))
             .withColumn("_first", F.min("label_id").over(w)))
    keep = F.col("review_id").isNull() | (
        (F.col("_lo") == F.col("_hi")) & (F.col("label_id") == F.col("_first")))
    return keyed.where(keep).select("label_id", "review_id", "aspect", "label", "text")


def dropped_label_reasons(aspect_label: DataFrame, aspects=ASPECTS) -> DataFrame:
    """Counts of dropped label rows per reason, for the cleaning report."""
    a = normalised_aspect()
    w = Window.partitionBy(_labelled_review(), "aspect_n")
    rows = aspect_label.withColumn("aspect_n", a)
    valid = rows.aspect_n.isin(*aspects) & F.col("label").isin(*LABELS) & F.col("text").isNotNull()
    rows = (rows.withColumn("_valid", valid)
            .withColumn("_lo", F.min(F.when(valid, F.col("label"))).over(w))
            .withColumn("_hi", F.max(F.when(valid, F.col("label"))).over(w))
            .withColumn("_first", F.min(F.when(valid, F.col("label_id"))).over(w)))
    reason = (F.when(~a.isin(*aspects) | a.isNull(), "unknown_aspect")
              .when(F.col("label").isNull() | ~F.col("label").isin(*LABELS), "invalid_label")
              .when(F.col("text").isNull(), "missing_text")
              .when(F.col("review_id").isNull(), None)
              .when(F.col("_lo") != F.col("_hi"), "conflicting_labels")
              .when(F.col("label_id") != F.col("_first"), "repeated_label"))
    return (rows.select(reason.alias("reason")).where(F.col("reason").isNotNull())
            .groupBy("reason").count())


def label_conflicts(aspect_label: DataFrame) -> DataFrame:
    """Reviews labelled more than once for an aspect, and whether labels agree."""
    rows = aspect_label.withColumn("aspect", normalised_aspect()).where(F.col("review_id").isNotNull())
    return (rows.groupBy("review_id", "aspect")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sort_array(F.collect_set("label")).alias("labels"),
                 F.count("label").alias("_n_labelled"))
            .where(F.col("n_rows") >= 2)
            .select("review_id", "aspect", "n_rows", "labels",
                    ((F.size("labels") == 1) & (F.col("_n_labelled") == F.col("n_rows"))).alias("agree")))


def aspect_label_grid(spark: SparkSession, aspects=ASPECTS) -> DataFrame:
    """Every (aspect, label) pair: the fixed 3 x 3 frame of class tables."""
    return spark.createDataFrame([(a, l) for a in aspects for l in LABELS], "aspect string, label int")


def label_class_balance(labels: DataFrame, aspects=ASPECTS) -> DataFrame:
    """Labels per aspect and class with shares and the majority class."""
    grid = aspect_label_grid(labels.sparkSession, aspects)
    counts = labels.groupBy("aspect", "label").agg(F.count(F.lit(1)).alias("n"))
    full = grid.join(counts, ["aspect", "label"], "left").withColumn("n_labels", F.coalesce("n", F.lit(0)))
    per_aspect = Window.partitionBy("aspect")
    order = Window.partitionBy("aspect").orderBy(F.col("n_labels").desc(), F.col("label"))
    total = F.sum("n_labels").over(per_aspect)
    return full.select(
        "aspect", "label", F.col("n_labels").cast("long"),
        F.when(total > 0, F.col("n_labels") / total).alias("share"),
        (F.row_number().over(order) == 1).alias("is_majority"))


def stratified_split(labels: DataFrame, fraction: float = 0.2, seed: int = 2,
                     key: str = "label_id", strata=("aspect", "label")) -> DataFrame:
    """Assign each row 'train' or 'validation': exactly round(fraction * n) rows of
    each stratum go to validation.

    Rows are ordered by a seeded hash of their key, so the assignment depends
    only on the input and the seed, never on partitioning; ranks come from
    ``rank_within_groups``, which never sorts a whole stratum in one task.
    """
    strata = list(strata)
    keyed = labels.withColumn("_u", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = rank_within_groups(keyed, strata, ["_u", key], "_rank")
    sizes = labels.groupBy(*strata).agg(F.count(F.lit(1)).alias("_n"))
    n_val = F.round(F.col("_n") * F.lit(fraction), 0)
    return (ranked.join(sizes, strata)
            .withColumn("split", F.when(F.col("_rank") <= n_val, "validation").otherwise("train"))
            .drop("_u", "_rank", "_n"))
