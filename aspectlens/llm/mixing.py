"""Mixing documents to target shares of tokens by source, language and topic.

Token counts are summed in cells of source, language and topic. Iterative proportional
fitting rakes the cells: it scales them to the target shares of one dimension after the
other until all three hold. A cell's fitted weight over its present one is the chance at which
its documents are drawn. No chance is above 1: where a cell has too little text, others with the
same values make up for it. The mix is as large as the target shares allow.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectlens.llm.columns import spare_names
from aspectlens.llm.shingles import word_hashes
from aspectlens.llm.storage import stored

DIMENSIONS = ("source", "lang", "topic")
#: Up to so many cells are sent to every task; more are joined by a shuffle.
BROADCAST_CELLS = 1_000_000
#: How far present shares are kept where no target is given: 1 wholly, 0 not at all.
POWER = 0.8
#: Topics are the sign patterns of this many word scores.
TOPIC_BITS = 2


def _word_balance(text: str) -> list[float]:
    words = word_hashes(text.encode("utf-8", "surrogatepass").split())
    bits = np.arange(TOPIC_BITS, dtype=np.uint64)[:, None]
    balance = 1 - 2 * ((words >> bits) & np.uint64(1)).mean(axis=1) if len(words) else np.zeros(TOPIC_BITS)
    return [float(x) for x in balance]


def word_scores(text: Column) -> Column:
    """``TOPIC_BITS`` numbers per text, each the balance of two fixed random halves of all words.

    Texts on one subject share words and so lean the same way.
    """
    @F.pandas_udf("array<double>")
    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(_word_balance)

    return scores(text)


def tempered_shares(tokens: pd.Series, power: float) -> pd.Series:
    """Shares that lie between the present ones (power 1) and equal ones (power 0)."""
    raised = tokens.clip(lower=0) ** power * (tokens > 0)
    return raised / max(raised.sum(), 1e-300)


def rake(tokens: np.ndarray, targets: list[np.ndarray], places: list[np.ndarray] | None = None,
         tolerance: float = 1e-6, passes: int = 1_000,
         most: np.ndarray | float = np.inf) -> tuple[np.ndarray, float]:
    """Cell weights, summing to 1, whose margins match ``targets``; and the largest gap left.

    ``places`` holds the number of each cell's value per dimension. Without it ``tokens`` is
    a full grid with one axis per dimension. Empty cells stay empty. Targets that empty cells
    rule out are met as nearly as the last pass leaves them, which the gap tells. No weight
    exceeds ``most``.
    """
    places = [x.ravel() for x in np.indices(tokens.shape)] if places is None else places
    weights = tokens.ravel() / max(tokens.sum(), 1e-300)
    gap = np.inf
    for _ in range(passes):
        for place, target in zip(places, targets):
            have = np.bincount(place, weights, len(target))
            weights = np.minimum(weights * np.divide(target, have, out=np.zeros_like(have), where=have > 0)[place], most)
        gaps = [np.abs(np.bincount(place, weights, len(target)) - target).max() for place, target in zip(places, targets)]
        if max(gaps) <= tolerance or abs(gap - max(gaps)) < tolerance * 1e-3:
            return weights.reshape(tokens.shape), max(gaps)
        gap = max(gaps)
    return weights.reshape(tokens.shape), gap


def fit_chances(cells: pd.DataFrame, targets: dict[str, dict[str, float]] | None = None,
                power: float = POWER) -> pd.DataFrame:
    """(source, lang, topic, chance) for ``cells`` of source, lang, topic and tokens.

    ``targets`` holds wanted shares per dimension and value.

    A dimension without targets is tempered: its present shares are raised to ``power`` and
    scaled to 1, which lifts rare values. Values missing from given targets get none. Given shares
    are met within a twentieth, tempered ones within a thousandth of all tokens.
    """
    held = cells[cells["tokens"] > 0].groupby(list(DIMENSIONS), as_index=False)["tokens"].sum()
    tokens = held["tokens"].to_numpy(dtype=float)
    places, goals = [], []
    for name in DIMENSIONS:
        place, values = pd.factorize(held[name])
        present = pd.Series(np.bincount(place, tokens, len(values)), index=values)
        given = (targets or {}).get(name)
        share = tempered_shares(present, power) if given is None else pd.Series(given).reindex(values).fillna(0.0)
        places.append(place)
        goals.append((share / max(share.sum(), 1e-300)).to_numpy(dtype=float))
    present = tokens / tokens.sum()
    fitted, _ = rake(tokens, goals, places)
    missed = lambda weights: [np.abs(np.bincount(place, weights, len(goal)) - goal) for place, goal in zip(places, goals)]
    allowed = [gap + (1e-3 if (targets or {}).get(name) is None else 0.05 * goal)
               for name, gap, goal in zip(DIMENSIONS, missed(fitted), goals)]
    low, high = 1 / max((fitted / present).max(), 1.0), 1.0
    chance = fitted / present * low
    for _ in range(10):  # the largest part of the tokens that can have the target shares
        part = (low + high) / 2
        fitted, _ = rake(tokens, goals, places, passes=200, most=present / part)
        if all((left <= most).all() for left, most in zip(missed(fitted), allowed)):
            low, chance = part, fitted / present * part
        else:
            high = part
    return held[list(DIMENSIONS)].assign(chance=np.minimum(chance, 1.0))


def sample_mix(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, power: float = POWER,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The ``docs`` drawn for a mix of tokens with the target shares, and their ``chance``.

    Needs the columns ``source`` and ``lang``. ``topic`` is found from the words of the text
    within each language. Tokens are estimated as a quarter of the bytes of a text. The draw
    depends only on the id and text of a document, so a second run draws the same rows.

    Every source and language has a target of its own; nulls count as one value. Null and empty texts weigh nothing and are
    always kept. A column named ``chance`` is replaced; an empty table stays empty.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    key = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("(none)"))
    facts = stored(docs.select(key("source").alias("source"), key("lang").alias("lang"), word_scores(text).alias("scores"),
                               (F.octet_length(text) / 4).alias("tokens")), "mixing-facts")
    middles = facts.groupBy("lang").agg(*[F.avg(F.col("scores")[bit]).alias(f"b{bit}") for bit in range(TOPIC_BITS)])
    of = dict(zip((*DIMENSIONS, "chance"), spare_names(docs, *[f"_{name}" for name in (*DIMENSIONS, "chance")])))
    middle = spare_names(docs, *[f"_b{bit}" for bit in range(TOPIC_BITS)])
    bits = ", ".join(f"{name} double" for name in middle)
    middles = F.broadcast(docs.sparkSession.createDataFrame([tuple(row) for row in middles.collect()], f"{of['lang']} string, {bits}"))

    def topic(scores: Column) -> Column:
        return F.concat(*[F.when(scores[bit] > F.col(middle[bit]), "1").otherwise("0") for bit in range(TOPIC_BITS)])

    cells = (facts.join(middles, F.col("lang") == F.col(of["lang"])).withColumn("topic", topic(F.col("scores")))
             .groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")).where(F.col("tokens") > 0).toPandas())
    if cells.empty:
        return docs.withColumn("chance", F.lit(1.0))
    chances = docs.sparkSession.createDataFrame(
        fit_chances(cells, targets, power).rename(columns=of),
        ", ".join(f"{name} {'double' if key == 'chance' else 'string'}" for key, name in of.items()))
    chances = F.broadcast(chances) if len(cells) <= BROADCAST_CELLS else chances
    placed = docs.withColumns({of["source"]: key("source"), of["lang"]: key("lang")}).join(middles, of["lang"], "left")
    placed = placed.withColumn(of["topic"], topic(word_scores(text))).drop(*middle)
    draw = F.pmod(F.xxhash64(F.col(id_col), text), F.lit(1 << 40)) / float(1 << 40)
    return (placed.join(chances, [of[name] for name in DIMENSIONS], "left")
            .withColumn("chance", F.when(text == "", 1.0).otherwise(F.coalesce(of["chance"], F.lit(1.0))))
            .where(draw < F.col("chance")).drop(*of.values()))
