"""What moves stars and ratings: aspect effects, telling phrases, corrected counts, next labels."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aspectlens.operators.geo import specific_category_list
from aspectlens.operators.scores import ASPECTS

_TERMS = ("one", "food", "price", "service")


def corrected_counts(scores: DataFrame, rates: DataFrame) -> DataFrame:
    """(business_id, aspect, n_scored, est_positive, est_neutral, est_negative).

    ``scores`` are counted per rating first; each count is then shared out over the true
    classes by the ``rates`` (aspect, predicted, actual, rate) measured on hand labels. A
    rating that no label was paired with keeps its own class.
    """
    counts = scores.groupBy("business_id", "aspect", F.col("rating").alias("predicted")).agg(F.count(F.lit(1)).alias("n"))
    share = F.coalesce("rate", (F.col("predicted") == F.col("actual")).cast("double")) * F.col("n")
    expected = lambda label: F.sum(F.when(F.col("actual") == label, share).otherwise(0.0))
    return (counts.join(rates, ["aspect", "predicted"]).groupBy("business_id", "aspect")
            .agg(F.sum(F.when(F.col("actual") == 1, F.col("n"))).alias("n_scored"), expected(1).alias("est_positive"),
                 expected(2).alias("est_neutral"), expected(3).alias("est_negative")))


def _solved(matrix: list[list[Fraction]], right: list[Fraction]) -> list[Fraction] | None:
    """The one solution of a small linear system, or None if there is none or more than one."""
    rows = [[*row, value] for row, value in zip(matrix, right)]
    for i in range(len(rows)):
        pivot = next((r for r in range(i, len(rows)) if rows[r][i]), None)
        if pivot is None:
            return None
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(len(rows)):
            if r != i and rows[r][i]:
                rows[r] = [a - rows[r][i] * b for a, b in zip(rows[r], rows[i])]
    return [row[-1] for row in rows]


def star_effects(detail: DataFrame, categories: DataFrame) -> DataFrame:
    """Least squares of stars on the three aspect ratings, per category and ('') overall.

    ``detail`` has business_id, stars, food, price and service (1 to 3); ``categories`` has
    business_id and categories. The sums that the fit needs are integers and are combined in
    Spark; only one row per category is solved, in exact fractions. Categories whose effects
    cannot be told apart are left out.
    """
    rows = detail.select("business_id", F.round(F.col("stars") * 2).cast("long").alias("y"), F.lit(1).alias("one"),
                         *[(2 - F.col(a)).cast("long").alias(a) for a in ASPECTS])
    products = {f"{a}_{b}": F.col(a) * F.col(b) for i, a in enumerate(_TERMS) for b in _TERMS[i:]}
    products |= {f"{a}_y": F.col(a) * F.col("y") for a in _TERMS} | {"y_y": F.col("y") * F.col("y")}
    per_business = rows.groupBy("business_id").agg(*[F.sum(v).alias(k) for k, v in products.items()])
    items = F.array_distinct(F.concat(F.array(F.lit("")), F.coalesce(specific_category_list(F.col("categories")),
                                                                     F.array().cast("array<string>"))))
    sums = (per_business.join(categories, "business_id").withColumn("category", F.explode(items))
            .groupBy("category").agg(*[F.sum(k).alias(k) for k in products]))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.to_dict("records"):
                cell = lambda a, b: Fraction(int(row.get(f"{a}_{b}", row.get(f"{b}_{a}"))))
                right = [cell(a, "y") for a in _TERMS]
                found = _solved([[cell(a, b) for b in _TERMS] for a in _TERMS], right)
                if found is None:
                    continue
                n, total = cell("one", "one"), cell("y", "y")
                spread = total - right[0] ** 2 / n
                left = total - sum(x * y for x, y in zip(found, right))
                fitted = [round(float(x / 2), 6) for x in found]
                out.append((row["category"], int(n), *fitted, round(float(1 - left / spread), 6) if spread else None))
            yield pd.DataFrame(out, columns=["category", "n_reviews", "base_stars", "food_effect", "price_effect",
                                             "service_effect", "r_squared"])

    return sums.mapInPandas(fit, "category string, n_reviews long, base_stars double, food_effect double, "
                                 "price_effect double, service_effect double, r_squared double")


def telling_phrases(ratings: DataFrame, tokens: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` two-word phrases per aspect and tone that mark praise and complaints.

    ``ratings`` has review_id, aspect and rating, ``tokens`` review_id and tokens. A phrase
    counts once per review. Its score is the difference between its shares of the positive
    and of the negative reviews. Counts are combined before phrases are ranked.
    """
    pairs = F.array_distinct(F.zip_with(F.slice("tokens", 1, F.greatest(F.size("tokens") - 1, F.lit(0))),
                                        F.slice("tokens", 2, F.greatest(F.size("tokens") - 1, F.lit(0))),
                                        lambda a, b: F.concat_ws(" ", a, b)))
    rated = ratings.where(F.col("rating").isin(1, 3))
    totals = rated.groupBy("aspect").agg(F.count_if(F.col("rating") == 1).alias("all_positive"),
                                         F.count_if(F.col("rating") == 3).alias("all_negative"))
    counts = (rated.join(tokens.select("review_id", pairs.alias("phrases")), "review_id")
              .select("aspect", "rating", F.explode("phrases").alias("phrase")).groupBy("aspect", "phrase")
              .agg(F.count_if(F.col("rating") == 1).alias("n_positive"), F.count_if(F.col("rating") == 3).alias("n_negative")))
    share = lambda n, total: F.when(F.col(total) > 0, F.col(n) / F.col(total)).otherwise(0.0)
    gap = share("n_positive", "all_positive") - share("n_negative", "all_negative")
    tones = F.explode(F.array(F.struct(F.lit("praise").alias("tone"), F.round(gap, 9).alias("score")),
                              F.struct(F.lit("complaint").alias("tone"), F.round(-gap, 9).alias("score"))))
    best = Window.partitionBy("aspect", "tone").orderBy(F.desc("score"), "phrase")
    return (counts.join(totals, "aspect").withColumn("_t", tones).select("aspect", "_t.*", "phrase", "n_positive", "n_negative")
            .where(F.col("score") > 0).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("aspect", "tone", F.col("rank").cast("int"), "phrase", "n_positive", "n_negative", "score"))


def least_sure_reviews(scores: DataFrame, reviews: DataFrame, labels: DataFrame, k: int = 1122) -> DataFrame:
    """(aspect, rank, review_id, margin, text) of the ``k`` reviews worth labelling next.

    The margin between the two likeliest classes tells how sure the classifier was. Reviews
    with a usable label for the aspect, or without a text, are left out, and of equal texts
    only the least sure stays. Texts are compared by digest and fetched for the chosen reviews alone.
    """
    usable = scores.where(F.col("scored") & F.col("review_id").isNotNull() & F.col("prob_pos").isNotNull()
                          & F.col("prob_neu").isNotNull() & F.col("prob_neg").isNotNull())
    order = F.sort_array(F.array("prob_pos", "prob_neu", "prob_neg"), asc=False)
    first = (usable.groupBy("aspect", "review_id")
             .agg(F.min_by((order[0] - order[1]), F.struct("shard", "row_index")).alias("margin")))
    texts = reviews.where(F.col("text").isNotNull()).select("review_id", "text")
    open_rows = (first.join(labels.where(F.col("review_id").isNotNull()).select("aspect", "review_id"),
                            ["aspect", "review_id"], "left_anti")
                 .join(texts.select("review_id", F.sha2("text", 256).alias("digest")), "review_id"))
    same_text = open_rows.groupBy("aspect", "digest").agg(F.min(F.struct("margin", "review_id")).alias("_m"))
    ranked = Window.partitionBy("aspect").orderBy("margin", "review_id")
    chosen = (same_text.select("aspect", "_m.*").withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k))
    return chosen.join(texts, "review_id").select("aspect", F.col("rank").cast("int"), "review_id", "margin", "text")
