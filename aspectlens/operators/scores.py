"""Classifier output and lexicon scores: import, counts, means and the scorecard.

Aspect predictions are kept long, ``(review_id, business_id, aspect, rating,
prob_pos, prob_neu, prob_neg, scored)``, so a new aspect is data, not code.
The wide ``f_``, ``p_``, ``s_`` columns appear only in outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aspectlens.functions.numbers import mean_hundredths, parse_probability, ten_thousandths
from aspectlens.operators.cohort import cohort_rows

ASPECTS = ("food", "price", "service")
ASPECT_PREFIX = {"food": "f", "price": "p", "service": "s"}
# Rating classes: 1 positive, 2 neutral, 3 negative.
RATING_CLASSES = {1: "positive", 2: "neutral", 3: "negative"}
POLARITY_SCORES = ("composite", "positive", "neutral", "negative")


def parse_aspect_scores(aspect_score: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed long predictions: numeric probabilities and a ``scored`` flag.

    ``scored`` is true when the three parsed probabilities (NULL as 0) sum above
    0; fallback rows carry rating 2 and probabilities 0, 0, 0.
    """
    probs = {c: parse_probability(F.col(c)) for c in ("prob_pos", "prob_neu", "prob_neg")}
    total = sum((F.coalesce(v, F.lit(0.0)) for v in probs.values()), F.lit(0.0))
    return aspect_score.select(
        "shard", "aspect", "row_index", "review_id", "business_id", *extra, "rating",
        *[v.alias(k) for k, v in probs.items()],
        (total > 0).alias("scored"))


def valid_ratings(scores: DataFrame) -> DataFrame:
    return scores.where(F.col("rating").isin(1, 2, 3))


def rating_indicators(scores: DataFrame) -> DataFrame:
    """Three 0/1 columns per valid rating; invalid and NULL ratings are dropped."""
    r = F.col("rating")
    return valid_ratings(scores).select(
        "shard", "aspect", "row_index", "business_id",
        (r == 1).cast("int").alias("is_positive"),
        (r == 2).cast("int").alias("is_neutral"),
        (r == 3).cast("int").alias("is_negative"))


def aspect_counts(scores: DataFrame) -> DataFrame:
    """Positive, neutral and negative counts per business and aspect (long form)."""
    r = F.col("rating")
    return (valid_ratings(scores).groupBy("business_id", "aspect")
            .agg(F.count_if(r == 1).alias("n_positive"),
                 F.count_if(r == 2).alias("n_neutral"),
                 F.count_if(r == 3).alias("n_negative")))


def wide_aspect_counts(scores: DataFrame, aspects=ASPECTS) -> DataFrame:
    """One row per business: ``f_positive`` ... ``s_negative`` and per-aspect totals.

    A single grouped aggregate replaces a union of per-class slices; the partial
    aggregate runs before the shuffle, so a business holding a large share of
    the rows costs one partial row per task.
    """
    r, a = F.col("rating"), F.col("aspect")
    aggs: list[Column] = []
    for aspect in aspects:
        p = ASPECT_PREFIX.get(aspect, aspect[:1])
        for k, name in RATING_CLASSES.items():
            aggs.append(F.count_if((a == aspect) & (r == k)).alias(f"{p}_{name}"))
        aggs.append(F.count_if(a == aspect).alias(f"n_{aspect}"))
    return valid_ratings(scores).where(a.isin(*aspects)).groupBy("business_id").agg(*aggs)


def mean_polarity(polarity: DataFrame, key: str = "id") -> DataFrame:
    """Per business: row count and the four mean scores, rounded half away from
    zero to two decimals on the exact decimal value.

    A NULL score still counts in the divisor (it dilutes the mean); all NULL
    gives NULL. Sums are exact integers of ten-thousandths.
    """
    sums = [F.sum(ten_thousandths(F.col(c))).alias(f"u_{c}") for c in POLARITY_SCORES]
    agg = polarity.groupBy(F.col(key).alias("business_id")).agg(
        F.count(F.lit(1)).alias("n_rows"), *sums)
    return agg.select(
        "business_id", "n_rows",
        *[mean_hundredths(F.col(f"u_{c}"), F.col("n_rows")).alias(f"v_{c}")
          for c in POLARITY_SCORES])


SCORECARD_BUSINESS_COLUMNS = ("business_id", "name", "latitude", "longitude", "categories",
                              "stars", "review_count")


def scorecard_columns(aspects=ASPECTS) -> list[str]:
    cols = list(SCORECARD_BUSINESS_COLUMNS)
    for aspect in aspects:
        p = ASPECT_PREFIX.get(aspect, aspect[:1])
        cols += [f"{p}_{name}" for name in RATING_CLASSES.values()]
    cols += [f"v_{c}" for c in POLARITY_SCORES]
    return cols


def business_scorecard(cohort: DataFrame, scores: DataFrame, polarity: DataFrame,
                       how: str = "inner", aspects=ASPECTS) -> DataFrame:
    """Per cohort business: rating counts per aspect and mean lexicon scores.

    ``scores`` are long predictions with repeated rows collapsed, ``polarity`` the
    lexicon rows (``id`` = business id) with repeats collapsed. Both are
    aggregated to one row per business before any join, so the joins only see
    per-business rows. With ``how="inner"`` a business needs a counted rating for
    every aspect and at least one polarity row; ``how="left"`` keeps every cohort
    business.
    """
    counts = wide_aspect_counts(scores, aspects)
    if how == "inner":
        for aspect in aspects:
            counts = counts.where(F.col(f"n_{aspect}") > 0)
    means = mean_polarity(polarity)
    card = (cohort.select(*SCORECARD_BUSINESS_COLUMNS)
            .join(counts, "business_id", how)
            .join(means, "business_id", how))
    return card.select(*scorecard_columns(aspects))


def aspect_totals(scorecard: DataFrame, aspects=ASPECTS) -> DataFrame:
    """Sum of each aspect's three counts over all scorecard rows, one row per aspect.

    One global aggregate computes all nine sums; the result is unpivoted.
    """
    sums = []
    for aspect in aspects:
        p = ASPECT_PREFIX.get(aspect, aspect[:1])
        sums += [F.sum(f"{p}_{name}").alias(f"{p}_{name}") for name in RATING_CLASSES.values()]
    totals = scorecard.agg(*sums)
    rows = F.array(*[
        F.struct(F.lit(aspect).alias("aspect"),
                 *[F.coalesce(F.col(f"{ASPECT_PREFIX.get(aspect, aspect[:1])}_{name}"),
                              F.lit(0)).cast("long").alias(name)
                   for name in RATING_CLASSES.values()])
        for aspect in aspects])
    return totals.select(F.inline(rows))


def _first_row_per_aspect(scores: DataFrame, key: list[str], aspects, fields: list[str]) -> DataFrame:
    """Per ``key``, one struct per aspect: the row with the smallest (shard, row_index)."""
    a = F.col("aspect")
    aggs = [F.min(F.when(a == aspect, F.struct("shard", "row_index", *fields))).alias(aspect)
            for aspect in aspects]
    return scores.where(a.isin(*aspects)).groupBy(*key).agg(*aggs)


def align_aspects(scores: DataFrame, aspects=ASPECTS) -> DataFrame:
    """Each review's aspect ratings side by side, matched only by review_id.

    If an aspect has several rows for one review, the smallest (shard,
    row_index) wins. business_id comes from the first aspect present.
    """
    picked = _first_row_per_aspect(scores.where(F.col("review_id").isNotNull()),
                                   ["review_id"], aspects, ["business_id", "rating"])
    return picked.select(
        "review_id",
        F.coalesce(*[F.col(f"{a}.business_id") for a in aspects]).alias("business_id"),
        *[F.col(f"{a}.rating").alias(f"{a}_rating") for a in aspects])


def align_keyless_aspects(scores: DataFrame, aspects=ASPECTS) -> DataFrame:
    """Pair aspect files row by row through the (shard, row_index) they share."""
    a = F.col("aspect")
    aggs = [F.max(F.when(a == aspect, F.struct("review_id", "business_id", "rating"))).alias(aspect)
            for aspect in aspects]
    picked = scores.where(a.isin(*aspects)).groupBy("shard", "row_index").agg(*aggs)
    return picked.select(
        "shard", "row_index",
        F.coalesce(*[F.col(f"{x}.review_id") for x in aspects]).alias("review_id"),
        F.coalesce(*[F.col(f"{x}.business_id") for x in aspects]).alias("business_id"),
        *[F.col(f"{x}.rating").alias(f"{x}_rating") for x in aspects])


def review_detail(cohort: DataFrame, reviews: DataFrame, parsed_scores: DataFrame,
                  aspects=ASPECTS) -> DataFrame:
    """One row per scored cohort review with each aspect's rating and probabilities.

    Aspects are matched by review_id, so reviews of equal text length stay
    separate. A review needs a row for every aspect and a scored row for the
    last aspect (service), which drops the neutral fallback rows.
    """
    fields = ["business_id", "rating", "prob_pos", "prob_neu", "prob_neg", "scored"]
    picked = _first_row_per_aspect(parsed_scores.where(F.col("review_id").isNotNull()),
                                   ["review_id"], aspects, fields)
    for aspect in aspects:
        picked = picked.where(F.col(aspect).isNotNull())
    picked = picked.where(F.col(f"{aspects[-1]}.scored"))
    picked = picked.withColumn(
        "business_id", F.coalesce(*[F.col(f"{a}.business_id") for a in aspects]))
    located = picked.join(cohort.select("business_id", "longitude", "latitude", "name"),
                          "business_id")
    with_text = located.join(reviews.select("review_id", "text"), "review_id", "left")
    cols = [F.col("review_id"), F.col("longitude"), F.col("latitude"), F.col("business_id"),
            F.col("name"), F.col("text")]
    for aspect in aspects:
        p = ASPECT_PREFIX.get(aspect, aspect[:1])
        cols += [F.col(f"{aspect}.rating").alias(f"{aspect}_rating"),
                 F.col(f"{aspect}.prob_pos").alias(f"{p}_prob_pos"),
                 F.col(f"{aspect}.prob_neu").alias(f"{p}_prob_neu"),
                 F.col(f"{aspect}.prob_neg").alias(f"{p}_prob_neg")]
    return with_text.select(*cols)


def keyless_review_detail(cohort: DataFrame, parsed_scores: DataFrame, aspects=ASPECTS) -> DataFrame:
    """The detail table from predictions that carry no review id but the ``text`` they were made from.

    Aspects are matched by business, text and occurrence: the first row of a text with the first
    one in the other aspects, and so on, in order of (shard, row_index). So a text that came k times
    gives k rows. Texts are compared through a digest, never by their length. Blank texts and rows
    without a partner in every aspect are left out, as are those whose last aspect is not scored.
    """
    key = ["business_id", "digest", "occurrence"]
    rows = cohort_rows(parsed_scores.where(F.col("text") != ""), cohort).withColumn("digest", F.sha2("text", 256))
    # Matched rows have one text, so only those of the last aspect carry it through the shuffles.
    rows = rows.withColumn("text", F.when(F.col("aspect") == aspects[-1], F.col("text")))
    in_order = Window.partitionBy("aspect", "business_id", "digest").orderBy("shard", "row_index")
    fields = F.struct("rating", "prob_pos", "prob_neu", "prob_neg", "scored")
    picked = (rows.withColumn("occurrence", F.row_number().over(in_order)).groupBy(*key)
              .agg(F.max("text").alias("text"),
                   *[F.max(F.when(F.col("aspect") == aspect, fields)).alias(aspect) for aspect in aspects]))
    for aspect in aspects:
        picked = picked.where(F.col(aspect).isNotNull())
    placed = picked.where(F.col(aspects[-1])["scored"]).join(
        cohort.select("business_id", "longitude", "latitude", "name"), "business_id")
    columns = ["business_id", "text", "occurrence", "longitude", "latitude", "name"]
    for aspect in aspects:
        p = ASPECT_PREFIX.get(aspect, aspect[:1])
        columns += [F.col(aspect)["rating"].alias(f"{aspect}_rating"),
                    *[F.col(aspect)[name].alias(f"{p}_{name}") for name in ("prob_pos", "prob_neu", "prob_neg")]]
    return placed.select(*columns)


def polarity_rows(polarity: DataFrame) -> DataFrame:
    """Typed review-level lexicon rows with a ``valid`` flag for impossible scores."""
    shares = [F.col(c) for c in ("negative", "neutral", "positive")]
    out_of_range = F.lit(False)
    for s in shares:
        out_of_range = out_of_range | (s < 0) | (s > 1)
    comp = F.col("composite")
    bad_composite = comp.isNotNull() & ((comp < -1) | (comp > 1))
    # The shares have three decimals: compare their sum with 1 in exact units.
    total = ten_thousandths(shares[0]) + ten_thousandths(shares[1]) + ten_thousandths(shares[2])
    bad_sum = (F.abs(total - 10000) > 100) & (total != 0)
    valid = ~(F.coalesce(out_of_range, F.lit(False)) | bad_composite | F.coalesce(bad_sum, F.lit(False)))
    return polarity.select(F.col("id").alias("business_id"), "review_id", "negative", "neutral",
                           "positive", "composite", valid.alias("valid"))


def positive_share_intervals(scorecard: DataFrame, z: float = 1.96, aspects=ASPECTS) -> DataFrame:
    """Per scorecard business and aspect: rating count, positive share and its
    Wilson score interval at ``z`` standard errors.

    A business with three ratings gets a wide interval, so ranking on the lower
    bound does not reward small samples. Computed row by row from the
    scorecard counts; the aspects are unpivoted with one ``inline``.
    """
    rows = []
    for aspect in aspects:
        p = ASPECT_PREFIX.get(aspect, aspect[:1])
        n = sum((F.col(f"{p}_{name}") for name in RATING_CLASSES.values()), F.lit(0))
        rows.append(F.struct(F.lit(aspect).alias("aspect"), n.cast("long").alias("n_ratings"),
                             F.col(f"{p}_positive").cast("long").alias("n_positive")))
    long = scorecard.select("business_id", F.inline(F.array(*rows)))
    n = F.col("n_ratings").cast("double")
    share = F.try_divide(F.col("n_positive").cast("double"), n)
    z2 = z * z
    denom = F.lit(1.0) + F.lit(z2) / n
    centre = (F.col("positive_share") + F.lit(z2) / (F.lit(2.0) * n)) / denom
    half = (F.lit(z) * F.sqrt(F.col("positive_share") * (F.lit(1.0) - F.col("positive_share")) / n
                              + F.lit(z2) / (F.lit(4.0) * n * n)) / denom)
    return (long.where(F.col("n_ratings") > 0).withColumn("positive_share", share)
            .select("business_id", "aspect", "n_ratings", "n_positive", "positive_share",
                    (centre - half).alias("wilson_low"), (centre + half).alias("wilson_high")))
