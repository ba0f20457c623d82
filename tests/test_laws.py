"""Queries without an exact SQL statement, checked against the laws their
results must obey: error bounds, exact splits, fixed points and quality floors."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from aspectlens.plans import geo, quality, text
from aspectlens.sources.tables import Tables
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_length_quantiles_rank_error(spark, folder):
    path = data_dir(folder)
    lengths = quality.review_text_length(spark, path).select("review_id", "n_chars")
    langs = text.detect_review_language(spark, path).select("review_id", "language")
    per_lang = defaultdict(list)
    for r in lengths.join(langs, "review_id").where(F.col("n_chars").isNotNull()).collect():
        per_lang[r["language"]].append(r["n_chars"])
    got = {r["language"]: r for r in text.approx_review_length_quantiles(spark, path).collect()}
    assert set(got) == set(per_lang)
    for lang, values in per_lang.items():
        values.sort()
        n = len(values)
        row = got[lang]
        assert row["n_reviews"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks, (lang, col)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (lang, col)


def test_stratified_split_is_exact_and_repeatable(spark):
    path = data_dir("sf0.01")
    first = quality.stratified_label_split(spark, path)
    rows = first.collect()
    assert len(rows) == len({r["label_id"] for r in rows})
    counts = defaultdict(Counter)
    for r in rows:
        counts[(r["aspect"], r["label"])][r["split"]] += 1
    for key, c in counts.items():
        n = c["train"] + c["validation"]
        assert set(c) <= {"train", "validation"}
        assert c["validation"] == math.floor(0.2 * n + 0.5), key
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        again = quality.stratified_label_split(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_geojson_matches_competitor_rows(spark, folder):
    path = data_dir(folder)
    report = geo.competitor_report(spark, path).collect()
    by_target = defaultdict(list)
    for r in report:
        by_target[r["target_id"]].append(r)
    got = geo.competitor_geojson(spark, path).collect()
    assert {r["target_id"] for r in got} == set(by_target)
    for row in got:
        members = sorted(by_target[row["target_id"]], key=lambda r: r["competitor_id"])
        parsed = json.loads(row["features"])
        assert row["n_competitors"] == len(members)
        assert parsed["type"] == "FeatureCollection"
        assert [f["properties"]["message"] for f in parsed["features"]] == [m["competitor_name"] for m in members]
        assert [f["geometry"]["coordinates"] for f in parsed["features"]] == \
            [[m["longitude"], m["latitude"]] for m in members]
        assert all(f["type"] == "Feature" and f["geometry"]["type"] == "Point" for f in parsed["features"])


def test_geo_clusters_are_a_fixed_point(spark):
    rows = geo.business_geo_clusters(spark, data_dir("sf0.01")).collect()
    assert rows
    centres = {}
    members = defaultdict(list)
    for r in rows:
        centres.setdefault(r["cluster_id"], (r["center_lat"], r["center_lon"]))
        assert centres[r["cluster_id"]] == (r["center_lat"], r["center_lon"])
    assert len(centres) <= 20
    t = Tables(spark, data_dir("sf0.01"))
    coords = {r["business_id"]: (r["latitude"], r["longitude"]) for r in t.business.collect()}
    for r in rows:
        members[r["cluster_id"]].append(coords[r["business_id"]])
    for cid, pts in members.items():
        lat = sum(p[0] for p in pts) / len(pts)
        lon = sum(p[1] for p in pts) / len(pts)
        assert abs(lat - centres[cid][0]) < 1e-6 and abs(lon - centres[cid][1]) < 1e-6
    order = sorted(centres)
    for r in rows:
        la, lo = coords[r["business_id"]]
        best = min(order, key=lambda c: ((la - centres[c][0]) ** 2 + (lo - centres[c][1]) ** 2, c))
        assert best == r["cluster_id"]


def _rule_by_rule_compound(text, valence, boosters, negators):
    """The lexicon rules written out directly, one token at a time."""
    import regex
    tokens = [t.lower() for t in regex.findall(r"[\p{L}']+", (text or "").replace("’", "'"))]
    total = 0.0
    for i, tok in enumerate(tokens):
        v = valence.get(tok)
        if v is None:
            continue
        if i >= 1 and tokens[i - 1] in boosters:
            v += (1.0 if v > 0 else -1.0 if v < 0 else 0.0) * boosters[tokens[i - 1]]
        if any(i - b >= 0 and tokens[i - b] in negators for b in (1, 2, 3)):
            v *= -0.74
        total += v
    return total / math.sqrt(total * total + 15) if tokens else 0.0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_edited_review_sentiment_shift(spark, folder):
    path = data_dir(folder)
    t = Tables(spark, path)
    words = defaultdict(dict)
    for r in t.word_list.where(F.col("lang") == "en").collect():
        if r["weight"] is not None:
            words[r["kind"]][r["word"]] = r["weight"]
    negators = set(words["negator"]) | {r["word"] for r in t.word_list.where(
        (F.col("lang") == "en") & (F.col("kind") == "negator")).collect()}
    reviews = {r["review_id"]: r["text"] for r in t.review.select("review_id", "text").collect()}
    edits = defaultdict(list)
    for r in t.review_edit.collect():
        edits[r["review_id"]].append(r)
    expected = {}
    for rid, rows in edits.items():
        if rid not in reviews or any(r["action"].strip().lower() == "delete" for r in rows):
            continue
        texts = sorted((r for r in rows if r["text"] is not None), key=lambda r: (r["edited_at"], r["edit_id"]))
        if texts:
            expected[rid] = (reviews[rid], texts[-1]["text"])
    got = quality.edited_review_sentiment_shift(spark, path).collect()
    assert {r["review_id"] for r in got} == set(expected)
    for r in got:
        old, new = expected[r["review_id"]]
        assert abs(r["old_composite"] - _rule_by_rule_compound(old, words["valence"], words["booster"], negators)) <= 1.01e-4
        assert abs(r["new_composite"] - _rule_by_rule_compound(new, words["valence"], words["booster"], negators)) <= 1.01e-4
        assert abs(r["composite_shift"] - (r["new_composite"] - r["old_composite"])) < 1e-9
