"""Word vectors: neighbour counts against a plain count, and near words that make sense."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np

from aspectlens.operators.embeddings import neighbour_counts, word_vectors


def _docs(spark, texts):
    return spark.createDataFrame([(t.split(),) for t in texts], "tokens array<string>")


def test_neighbour_counts_equal_a_plain_count(spark):
    texts = ["a b a c", "", "b", "c c b a d e f a"]
    expected = Counter()
    for words in map(str.split, texts):
        for i, one in enumerate(words):
            for other in words[i + 1:i + 4]:
                expected[one, other] += 1
                expected[other, one] += 1
    got = {(r["word"], r["near"]): r["n"] for r in neighbour_counts(_docs(spark, texts), 3).collect()}
    assert got == dict(expected)


def test_words_of_one_kind_are_near(spark):
    # Made-up reviews: dishes and staff are described by words of their own.
    rng = random.Random(5)
    kinds = {"dish": (["soup", "bread", "curry", "salad"], ["tasty", "salty", "fresh", "warm", "spicy"]),
             "staff": (["waiter", "manager", "host", "cook"], ["rude", "friendly", "slow", "helpful", "busy"])}
    texts = []
    for _ in range(1500):
        things, words = kinds[rng.choice(["dish", "staff"])]
        texts.append(f"{rng.choice(words)} {rng.choice(things)} {rng.choice(words)} today")
    rows = word_vectors(_docs(spark, [*texts, "alone", "alone", "once"]), size=8).collect()
    vectors = {r["word"]: np.array(r["vector"]) for r in rows}
    assert set(vectors) == {"today", "alone", *sum((a + b for a, b in kinds.values()), [])}
    assert not vectors["alone"].any() and all(len(v) == 8 for v in vectors.values())

    def alike(a, b):
        return vectors[a] @ vectors[b] / np.linalg.norm(vectors[a]) / np.linalg.norm(vectors[b])

    for own, others in ((kinds["dish"][0], kinds["staff"][0]), (kinds["staff"][0], kinds["dish"][0])):
        for word in own:
            assert min(alike(word, x) for x in own) > max(alike(word, x) for x in others)


def test_no_words_give_no_vectors(spark):
    assert word_vectors(_docs(spark, []), size=4).isEmpty()
