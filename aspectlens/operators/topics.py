"""Topics of texts: latent Dirichlet allocation by variational Bayes, one Spark job a pass.

Each task infers the topic mixtures of its texts many at a time and sums what they say about the
terms. Only these sums, one row a term, are shuffled; the topics themselves are one small matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts whose mixtures are inferred at once, so that their terms fit a core's cache.
TEXTS_AT_ONCE = 512
#: Mean change of a mixture's weights at which it has settled, and the most steps until then.
SETTLED, MAX_STEPS = 1e-3, 10_000


def _digamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    z = 1 / (y * y)
    return np.log(y) - 0.5 / y - z * (1 / 12 - z * (1 / 120 - z / 252)) - sum(1 / (x + i) for i in range(6))


def _trigamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    z = 1 / (y * y)
    return 1 / y + z / 2 + z / y * (1 / 6 - z * (1 / 30 - z / 42)) + sum(1 / (x + i) ** 2 for i in range(6))


def _infer(weights: np.ndarray, counts: np.ndarray, sizes: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """The Dirichlet weights (topic, text) of texts of ``sizes`` terms, given each term's weight in the topics.

    Plain steps creep where topics are alike, so every two of them are carried on in their direction (SQUAREM).
    """
    found = np.empty((len(prior), len(sizes)))
    live, starts, least = np.arange(len(sizes)), np.cumsum(sizes) - sizes, prior[:, None]

    def step(now: np.ndarray) -> np.ndarray:
        theta = np.exp(_digamma(now))
        share = counts / np.einsum("kn,kn->n", weights, np.repeat(theta, sizes, axis=1))
        return least + theta * np.add.reduceat(weights * share, starts, axis=1)

    now = least + np.add.reduceat(counts, starts) / len(prior)
    for _ in range(MAX_STEPS // 2):
        once = step(now)
        twice = step(once)
        first, second = once - now, twice - once
        found[:, live] = twice
        moving = np.abs(second).mean(axis=0) > SETTLED
        if not moving.any():
            break
        bend = second - first
        far = np.maximum(1, np.sqrt((first ** 2).sum(axis=0) / np.maximum((bend ** 2).sum(axis=0), 1e-300)))
        ahead = now + 2 * far * first + far ** 2 * bend
        now = np.where(moving & (ahead >= least).all(axis=0), ahead, twice)
        if moving.mean() < 0.8:
            terms = np.repeat(moving, sizes)
            weights, counts, sizes, live, now = weights[:, terms], counts[terms], sizes[moving], live[moving], now[:, moving]
            starts = np.cumsum(sizes) - sizes
    return found


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, terms, counts, sizes) of the texts that have terms, some at a time."""
    for start in range(0, len(batch), TEXTS_AT_ONCE):
        vectors = batch.column("tf").slice(start, TEXTS_AT_ONCE)
        lists = [pc.struct_field(vectors, name) for name in ("indices", "values")]
        terms, counts = (x.flatten().to_numpy(zero_copy_only=False) for x in lists)
        sizes = lists[0].value_lengths().to_numpy(zero_copy_only=False)
        rows = np.flatnonzero(sizes)
        if len(rows):
            yield start + rows, terms, counts, sizes[rows]


def _summed(topics, prior: np.ndarray):
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, n_terms = topics.value.shape
        total = np.zeros((k, n_terms + 2))  # the last columns: of the mixtures' logarithms, and the number of texts
        for batch in batches:
            for _, terms, counts, sizes in _texts(batch):
                weights = topics.value[:, terms]
                found = _infer(weights, counts, sizes, prior)
                logs = _digamma(found) - _digamma(found.sum(axis=0))
                theta = np.repeat(np.exp(logs), sizes, axis=1)
                shares = weights * theta * (counts / np.einsum("kn,kn->n", weights, theta))
                seen, place = np.unique(terms, return_inverse=True)
                for topic in range(k):
                    total[topic, seen] += np.bincount(place, shares[topic], len(seen))
                total[:, -2] += logs.sum(axis=1)
                total[:, -1] += len(sizes)
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[:, used])], ["term", *(f"t{i}" for i in range(k))])
    return sums


def _next_prior(prior: np.ndarray, mean_logs: np.ndarray) -> np.ndarray:
    """One Newton step towards the prior that makes the mixtures likeliest."""
    slope = _digamma(prior.sum()) - _digamma(prior) + mean_logs
    bend, common = -_trigamma(prior), _trigamma(prior.sum())
    new = prior - (slope - (slope / bend).sum() / (1 / common + (1 / bend).sum())) / bend
    return new if (new > 0).all() else prior


def fit_topics(texts: DataFrame, n_terms: int, k: int, passes: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(topics, prior): the Dirichlet weight of every term in each of ``k`` topics, and of the topics in a text.

    The first topics differ by about a third: nearer ones settle slower, and wider ones end as worse topics.
    ``texts`` has ``tf``, the sparse vector of a text's term counts. Every pass reads all texts.
    """
    context = texts.sparkSession.sparkContext
    topics, prior = np.random.default_rng(seed).gamma(10, 0.1, (k, n_terms)), np.full(k, 1 / k)
    names = [f"t{i}" for i in range(k)]
    for _ in range(passes):
        shared = context.broadcast(term_weights(topics))
        sums = (texts.select("tf").mapInArrow(_summed(shared, prior), f"term long, {', '.join(f'{name} double' for name in names)}")
                .groupBy("term").agg(*[F.sum(name).alias(name) for name in names]).toArrow())
        shared.destroy()
        total = np.zeros((k, n_terms + 2))
        total[:, sums["term"].to_numpy()] = [sums[name].to_numpy() for name in names]
        if total[0, -1]:
            topics, prior = 1 / k + total[:, :-2], _next_prior(prior, total[:, -2] / total[0, -1])
    return topics, prior


def term_weights(topics: np.ndarray) -> np.ndarray:
    """The expected weight of each term in each topic, as the mixtures of texts are inferred from it."""
    return np.exp(_digamma(topics) - _digamma(topics.sum(axis=1, keepdims=True)))


def topic_mixtures(texts: DataFrame, topics: np.ndarray, prior: np.ndarray) -> DataFrame:
    """``texts`` with ``topic_mixture`` in place of ``tf``: the shares of the topics, all 0 without terms."""
    shared = texts.sparkSession.sparkContext.broadcast(term_weights(topics))
    kept = [name for name in texts.columns if name != "tf"]

    def mixed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = np.zeros((len(batch), len(prior)))
            for rows, terms, counts, sizes in _texts(batch):
                found = _infer(shared.value[:, terms], counts, sizes, prior)
                shares[rows] = (found / found.sum(axis=0)).T
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(prior))
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.ListArray.from_arrays(ends, pa.array(shares.ravel()))],
                                             [*kept, "topic_mixture"])
    schema = texts.select(*kept, F.array(F.lit(0.0)).alias("topic_mixture")).schema
    return texts.mapInArrow(mixed, schema)
