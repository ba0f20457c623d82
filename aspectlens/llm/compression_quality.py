"""Text quality from how well good and bad examples help to compress a text.

Two zstandard dictionaries are built, one from labelled good text and one from labelled
bad text. A text is compressed with each, in blocks that each start from the dictionary
alone, so that a long text is judged like a short one. What counts is the difference of
the two compressed sizes, normalised by the larger one. A logistic calibration, which also
sees how far the text compresses at all, turns it into the probability of a good label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1024
DICTIONARY_BYTES = 112_640
LEVEL = 3
#: Bytes added to every size, so that a few chance matches do not decide on a short text.
MARGIN = 100
#: Labelled documents of either class that the model is fitted on, at most.
EXAMPLES_PER_CLASS = 4_000


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES] or b"\n" * 8,
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _blocks(text: str | bytes) -> list[bytes]:
    data = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text
    return [data[at:at + BLOCK] for at in range(0, len(data), BLOCK)]


def _compressor(dictionary: bytes, kind: int) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(dictionary, dict_type=kind)
    held.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False, write_dict_id=False)


@dataclass
class QualityModel:
    """Both dictionaries and the calibration; plain values that ship to every task."""

    good: tuple[bytes, int]
    bad: tuple[bytes, int]
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    empty: float = 0.5

    def sizes(self, texts: list[str | None]) -> np.ndarray:
        """(difference, compressed share) of each text; zeros for null and empty ones."""
        good, bad = _compressor(*self.good), _compressor(*self.bad)
        out = np.zeros((len(texts), 2))
        for row, text in enumerate(texts):
            data = (text or "").encode("utf-8", "surrogatepass")
            if data:
                blocks = _blocks(data)
                with_good = sum(len(good.compress(x)) for x in blocks)
                with_bad = sum(len(bad.compress(x)) for x in blocks)
                out[row] = ((with_bad - with_good) / (max(with_bad, with_good) + MARGIN),
                            min(with_bad, with_good) / (len(data) + MARGIN))
        return out

    def scores(self, texts: list[str | None]) -> np.ndarray:
        values = (_terms(self.sizes(texts)) - self.centre) / self.scale
        chance = 1 / (1 + np.exp(-np.clip(self.weights[0] + values @ self.weights[1:], -30, 30)))
        return np.where([bool(x) for x in texts], chance, self.empty)


def _terms(sizes: np.ndarray) -> np.ndarray:
    difference, share = sizes.T
    return np.stack([difference, share, difference ** 2, share ** 2, difference * share], axis=1)


def _calibrated(model: QualityModel, texts: list[str], good: np.ndarray, prior: float) -> QualityModel:
    """Fit the calibration by Newton steps, weighting the classes as they are among all labels."""
    terms = _terms(model.sizes(texts))
    model.centre, model.scale = terms.mean(axis=0), terms.std(axis=0) + 1e-9
    values = np.column_stack([np.ones(len(terms)), (terms - model.centre) / model.scale])
    weight = np.where(good, prior / max(good.mean(), 1e-9), (1 - prior) / max(1 - good.mean(), 1e-9))
    fitted, ridge = np.zeros(values.shape[1]), np.full(values.shape[1], max(0.01, 100 / len(texts)))
    ridge[0] = 1e-3
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(values @ fitted, -30, 30)))
        slope = values.T @ (weight * (good - chance)) - ridge * fitted
        curve = (values * (weight * chance * (1 - chance))[:, None]).T @ values + np.diag(ridge)
        step = np.linalg.solve(curve, slope)
        fitted += step * min(1.0, 4 / (np.abs(step).max() + 1e-12))
    model.weights = fitted
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES_PER_CLASS,
                id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn from ``labels`` (1 good, 0 bad) and the texts in ``docs`` that they name.

    At most ``examples`` documents per class are used, chosen by a hash of their id, with
    their whole texts. Half of them make the dictionaries, the other half the calibration.
    Labels other than 0 and 1, and labels of missing documents, are ignored. Those of null and
    empty texts give the one score that all such texts share. Without any usable label of one
    class every text gets the other class's share.
    """
    ids = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("good"))
    ids = ids.where(F.col("id").isNotNull() & F.col("good").isin(0, 1))
    counts = {row["good"]: row["count"] for row in ids.groupBy("good").count().collect()}
    order = F.xxhash64("id", F.lit("quality"))
    chosen = None
    for label in (0, 1):
        part = ids.where(F.col("good") == label).orderBy(order, "id").limit(examples)
        chosen = part if chosen is None else chosen.unionByName(part)
    text = F.col(text_col).cast("string")
    rows = (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "id").select("id", "good", "text").toPandas())
    empty = rows["good"][rows["text"] == ""]
    rows = rows[rows["text"] != ""].sort_values(["good", "id"]).reset_index(drop=True)
    good = rows["good"].to_numpy(dtype=bool)
    half = rows.groupby("good").cumcount().to_numpy() % 2 == 0

    def dictionary(which: np.ndarray) -> tuple[bytes, int]:
        made = _dictionary([block for x in rows["text"][which] for block in _blocks(x)])
        kind = zstandard.DICT_TYPE_FULLDICT if made.dict_id() else zstandard.DICT_TYPE_RAWCONTENT
        return made.as_bytes(), kind

    zero = np.zeros(5)
    model = QualityModel(dictionary(good & half), dictionary(~good & half), zero, zero + 1, np.zeros(6))
    prior = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
    model.empty = float((empty.sum() + prior) / (len(empty) + 1))
    if good[~half].any() and not good[~half].all():
        return _calibrated(model, list(rows["text"][~half]), good[~half], prior)
    model.weights[0] = np.log(prior / (1 - prior))
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text",
                  score_col: str = "quality_score") -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that each whole text is good.

    Null and empty texts all get the share of good labels that such texts had. A column named ``score_col`` is
    replaced.
    """
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.scores(batch.tolist()), dtype="float64")

    return docs.withColumn(score_col, score(F.col(text_col).cast("string")))
