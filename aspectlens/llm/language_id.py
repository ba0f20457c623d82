"""Language identification by sparse multinomial logistic regression.

A text becomes hashed character n-grams of one to three code points, weighted by TF-IDF.
One weight vector per language is learned with follow-the-regularised-leader steps under
an elastic-net penalty, which keeps most weights at zero. A temperature fitted on examples
that the training did not see turns the outputs into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
#: Texts per language that the weights are fitted on, on average.
EXAMPLES_PER_LANGUAGE = 2_000
UNKNOWN = "und"


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, counts) of the character n-grams of a text, case ignored."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    grams, run = [], np.zeros(len(codes), dtype=np.uint32)
    for length in range(1, min(3, len(codes)) + 1):
        run = run[:len(codes) - length + 1] * np.uint32(0x01000193) + codes[length - 1:] + np.uint32(length)
        spread = (run ^ (run >> np.uint32(15))) * np.uint32(0x9E3779B1)
        grams.append(spread >> np.uint32(32 - 14))
    counts = np.bincount(np.concatenate(grams), minlength=BUCKETS) if grams else np.zeros(BUCKETS, dtype=int)
    used = np.flatnonzero(counts)
    return used, counts[used]


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def features(self, used: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        values = (1 + np.log(counts)) * self.idf[used]
        return used, values / max(np.sqrt((values ** 2).sum()), 1e-12)

    def outputs(self, used: np.ndarray, counts: np.ndarray) -> np.ndarray:
        used, values = self.features(used, counts)
        return values @ self.weights[used] + self.bias

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 without any letter."""
        if text is None or not any(map(str.isalpha, text)) or not self.languages:
            return UNKNOWN, 0.0
        chances = _softmax(self.outputs(*gram_counts(text)) / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def _softmax(outputs: np.ndarray) -> np.ndarray:
    raised = np.exp(outputs - outputs.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def _train(model: LanguageModel, grams: list[tuple[np.ndarray, np.ndarray]], targets: np.ndarray, passes: int = 3,
           alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> None:
    """Follow-the-regularised-leader over single examples, updating only the n-grams they hold."""
    classes = len(model.languages)
    pull, squares = np.zeros((BUCKETS + 1, classes)), np.zeros((BUCKETS + 1, classes))

    def leader(rows: np.ndarray) -> np.ndarray:
        shrunk = np.sign(pull[rows]) * np.maximum(np.abs(pull[rows]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(squares[rows])) / alpha + l2)

    examples = [model.features(*x) for x in grams]
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            used, values = examples[i]
            rows, values = np.append(used, BUCKETS), np.append(values, 1.0)
            now = leader(rows)
            error = _softmax(values @ now)
            error[targets[i]] -= 1
            slope = values[:, None] * error
            grown = squares[rows] + slope ** 2
            pull[rows] += slope - (np.sqrt(grown) - np.sqrt(squares[rows])) / alpha * now
            squares[rows] = grown
    fitted = leader(np.arange(BUCKETS + 1))
    model.weights, model.bias = fitted[:-1], fitted[-1]


def _temperature(outputs: np.ndarray, targets: np.ndarray) -> float:
    """The divisor of the outputs under which the given answers are likeliest.

    Each answer counts as certain only up to one unseen error per class, so that faultless
    examples do not lead to a claim of certainty.
    """
    wanted = np.full(outputs.shape, 1 / (len(targets) + outputs.shape[1]))
    wanted[np.arange(len(targets)), targets] += 1 - wanted.sum(axis=1)
    tried = np.geomspace(0.02, 20, 200)
    losses = [-(wanted * np.log(_softmax(outputs / t) + 1e-300)).sum(axis=1).mean() for t in tried]
    return float(tried[int(np.argmin(losses))])


def _document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each n-gram bucket occurs, over all rows, and the number of texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, total = np.zeros(BUCKETS + 1, dtype=np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen[gram_counts(text)[0]] += 1
                total += 1
        seen[BUCKETS] = total
        held = np.flatnonzero(seen)
        yield pd.DataFrame({"bucket": held, "n": seen[held]})

    sums = docs.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    rows = sums.toPandas()
    found = np.zeros(BUCKETS + 1, dtype=np.int64)
    found[rows["bucket"].to_numpy(dtype=np.int64)] = rows["n"].to_numpy(dtype=np.int64)
    return found[:BUCKETS], int(found[BUCKETS])


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows with the n-gram counts of their texts in place of the texts."""
    for batch in batches:
        grams = [gram_counts(text) for text in batch["text"]]
        yield pd.DataFrame({"id": batch["id"], "lang": batch["lang"], "used": [x[0].astype(np.int16).tobytes() for x in grams],
                            "counts": [x[1].astype(np.int32).tobytes() for x in grams]})


def fit_language_model(docs: DataFrame, examples: int = EXAMPLES_PER_LANGUAGE, id_col: str = "doc_id",
                       text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn every language named in ``lang_col`` from the rows of ``docs``.

    Document frequencies cover all whole texts. The weights are fitted on about
    ``examples`` rows per language, picked by a hash of the id. Their whole texts are counted
    in tasks, so the driver gets at most one number per n-gram bucket of each.
    Rows with a null language or text, or with a text without a letter, teach nothing. A
    table without any usable row gives a model that answers ``und``.
    """
    rows = (docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text"),
                        F.col(lang_col).cast("string").alias("lang"))
            .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")))
    sizes = {row["lang"]: row["count"] for row in
             docs.where(F.col(lang_col).isNotNull()).groupBy(F.col(lang_col).cast("string").alias("lang"))
             .count().collect()}
    if not sizes:
        return LanguageModel([], np.ones(BUCKETS), np.zeros((BUCKETS, 0)), np.zeros(0))
    seen, total = _document_frequencies(rows)

    draw = F.pmod(F.xxhash64("id", F.lit("language")), F.lit(1_000_000))
    sample = (rows.where(draw < _by_language(sizes, examples))
              .mapInPandas(_counted, "id string, lang string, used binary, counts binary")
              .toPandas().sort_values("id"))
    languages = sorted(set(sample["lang"]))
    model = LanguageModel(languages, np.log((1 + total) / (1 + seen)) + 1,
                          np.zeros((BUCKETS, len(languages))), np.zeros(len(languages)))
    if len(languages) < 2:
        return model
    grams = [(np.frombuffer(used, np.int16).astype(np.int64), np.frombuffer(counts, np.int32))
             for used, counts in zip(sample["used"], sample["counts"])]
    targets = sample["lang"].map(languages.index).to_numpy()
    held = np.arange(len(grams)) % 5 == 4
    _train(model, [x for x, h in zip(grams, held) if not h], targets[~held])
    if held.any():
        model.temperature = _temperature(np.stack([model.outputs(*x) for x, h in zip(grams, held) if h]), targets[held])
    return model


def _by_language(sizes: dict[str, int], examples: int) -> Column:
    """How many of a million hash values a row's language may use to be drawn."""
    shares = [x for lang, n in sizes.items() for x in (F.lit(lang), F.lit(int(1_000_000 * min(1, examples / n)) or 1))]
    return F.create_map(*shares)[F.col("lang")]


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``lang_score`` for every whole text.

    Null texts and texts without a letter get ``und`` and 0. Columns of those names are
    replaced.
    """
    @F.pandas_udf("lang string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([model.predict(x) for x in batch], columns=["lang", "score"])

    return (docs.withColumn("_language", predict(F.col(text_col).cast("string")))
            .withColumns({"lang_pred": F.col("_language.lang"), "lang_score": F.col("_language.score")})
            .drop("_language"))
