"""Rule-based lexicon sentiment: valence words with booster and negation rules.

Scores are computed inside each row from the review's token array: valence,
booster and negator lists are literal maps, the context rules look back one to
three tokens by index, and the four scores are folds over the array. No token
is exploded and nothing is shuffled, so the job scales with the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectlens.functions.text import lexicon_words
from aspectlens.operators.words import collect_words

# Rule constants: a negated valence is multiplied by NEGATION_SCALAR; the
# compound score normalises the sum S as S / sqrt(S^2 + NORMALIZATION_ALPHA).
NEGATION_SCALAR = -0.74
NORMALIZATION_ALPHA = 15.0
NEGATION_WINDOW = 3


def _literal_map(words: dict[str, float | None]) -> Column:
    """Word -> weight as a literal map; a word without a weight carries none, so
    a valence word with a NULL weight scores as a neutral token."""
    items = []
    for w, v in sorted(words.items()):
        if v is not None:
            items += [F.lit(w), F.lit(float(v))]
    return F.create_map(*items) if items else F.create_map().cast("map<string,double>")


def _previous(values: Column, back: int, fill: Column) -> Column:
    """The value ``back`` places earlier at each position (``fill`` before the start)."""
    return F.slice(F.concat(F.array_repeat(fill, back), values), 1, F.size(values))


def _lookup(words: dict[str, float | None]):
    """token -> weight, NULL for other tokens. A hashed membership test runs
    first, so only listed words reach the (small) literal map."""
    listed = sorted(w for w, v in words.items() if v is not None)
    weights = _literal_map(words)
    if not listed:
        return lambda t: F.lit(None).cast("double")
    return lambda t: F.when(t.isin(listed), weights[t])


def token_valences(tokens: Column, valence: dict, boosters: dict, negators: list[str],
                   negation_scalar: float = NEGATION_SCALAR) -> Column:
    """Per token: its adjusted valence, or NULL for a neutral (non-valence) token.

    Three per-token arrays (valence, booster weight, negator flag) are built
    from the tokens; the context rules then read shifted copies of them, so
    every lambda sees only scalar arguments and each token costs a constant
    amount of work however long the review is.
    """
    negs = sorted(negators)
    base = F.transform(tokens, _lookup(valence))
    boost = F.transform(tokens, lambda t: F.coalesce(_lookup(boosters)(t), F.lit(0.0)))
    is_neg = F.transform(tokens, lambda t: F.coalesce(t.isin(negs), F.lit(False)) if negs else F.lit(False))
    boosted = F.zip_with(base, _previous(boost, 1, F.lit(0.0)),
                         lambda v, b: v + F.signum(v) * b)
    negated = _previous(is_neg, 1, F.lit(False))
    for back in range(2, NEGATION_WINDOW + 1):
        negated = F.zip_with(negated, _previous(is_neg, back, F.lit(False)), lambda x, y: x | y)
    return F.zip_with(boosted, negated,
                      lambda v, n: F.when(n, v * F.lit(negation_scalar)).otherwise(v))


def polarity_scores(df: DataFrame, word_list: DataFrame, text_col: str = "text",
                    negation_scalar: float = NEGATION_SCALAR,
                    alpha: float = NORMALIZATION_ALPHA) -> DataFrame:
    """Add negative, neutral, positive (shares, 3 decimals) and composite (4 decimals)."""
    valence = collect_words(word_list, "valence", "en")
    boosters = collect_words(word_list, "booster", "en")
    negators = list(collect_words(word_list, "negator", "en"))
    tokens = lexicon_words(F.col(text_col))
    vals = token_valences(F.col("_tokens"), valence, boosters, negators, negation_scalar)
    zero = F.lit(0.0)
    out = df.withColumn("_tokens", tokens).withColumn("_v", vals)
    s = F.aggregate(F.col("_v"), zero, lambda acc, x: acc + F.coalesce(x, zero))
    p = F.aggregate(F.col("_v"), zero, lambda acc, x: acc + F.when(x > 0, x).otherwise(zero))
    n = F.aggregate(F.col("_v"), zero, lambda acc, x: acc + F.when(x < 0, -x).otherwise(zero))
    u = F.size(F.filter(F.col("_v"), lambda x: x.isNull())).cast("double")
    out = out.withColumn("_s", s).withColumn("_p", p).withColumn("_n", n).withColumn("_u", u)
    total = F.col("_p") + F.col("_n") + F.col("_u")
    has = (F.size("_tokens") > 0) & (total > 0)

    def share(c):
        return F.when(has, F.round(F.col(c) / total, 3)).otherwise(zero)

    composite = F.when(F.size("_tokens") > 0,
                       F.round(F.col("_s") / F.sqrt(F.col("_s") * F.col("_s") + F.lit(alpha)), 4)
                       ).otherwise(zero)
    return (out.withColumn("negative", share("_n")).withColumn("neutral", share("_u"))
            .withColumn("positive", share("_p")).withColumn("composite", composite)
            .drop("_tokens", "_v", "_s", "_p", "_n", "_u"))
