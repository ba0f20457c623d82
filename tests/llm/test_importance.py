"""Documents drawn for their likeness to a target, against a plain recount and full sort."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aspectlens.llm.importance import cutoff, importance_ranks, resample

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text, widest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + n]) for n in range(1, widest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def _expected(docs, target, percent, widest=1):
    have = Counter(b for _, text in docs for b in _features(text, widest)[1])
    want = Counter(b for text in target for b in _features(text, widest)[1])
    s_all, t_all, rows = sum(have.values()), sum(want.values()), []
    gain = lambda b: math.floor(1000 * math.log((want[b] + 1) * (s_all + 10_000) / ((have[b] + 1) * (t_all + 10_000))))
    for doc_id, text in docs:
        words, buckets = _features(text, widest)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, buckets))
        rows.append((doc_id, words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: n for n, r in enumerate(able[:len(able) * percent // 100], 1)}
    return {r[0]: (*r[2:], ranks.get(r[0])) for r in rows}


@pytest.mark.parametrize("percent, widest", [(10, 1), (33, 2), (0, 1), (100, 1)])
def test_equals_recount_and_full_sort(spark, percent, widest):
    rng = random.Random(5)
    words = "Alpha beta GAMMA delta ÉTÉ été x1 22 straße -- ... und".split()
    docs = [(i, " ".join(rng.choices(words[:4 + i % 8], k=rng.randint(0, 60)))) for i in range(400)] + [(900, None), (901, "")]
    target = ["alpha beta beta été", None, "delta " * 30]
    got = importance_ranks(spark.createDataFrame(docs, "doc_id long, text string"),
                           spark.createDataFrame([(t,) for t in target], "text string"), percent, widest=widest)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == _expected(docs, target, percent, widest)


def test_cutoff_with_ties(spark):
    values = [5] * 7 + [-3] * 4 + [10**12] + list(range(40, 60))
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for wanted in (1, 2, 21, 22, 28, 29, 32):
        assert cutoff(rows, "v", wanted) == sorted(values, reverse=True)[wanted - 1]


def test_odd_rows(spark):
    text = "twenty words or more are needed here so this text goes on and on until it has them all in it now ok"
    rows = [(None, text, 1), (None, text, 1), (3, text, 2), (3, text, 2), (4, None, 3), (5, "word " * 50_000, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    target = docs.select("text")
    got = importance_ranks(docs, target, 100).collect()
    assert len(got) == 6 and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4, 5]
    drawn = resample(docs, target, 100)
    assert drawn.columns == docs.columns and drawn.count() == 5
    assert importance_ranks(docs.limit(0), target).collect() == []
    assert {r["rank"] for r in importance_ranks(docs, target.limit(0), 0).collect()} == {None}
    assert resample(docs.withColumn("drawn_id", F.lit(0)), target, 50).count() >= 2
