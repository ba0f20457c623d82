"""Near-duplicate groups and connected components against brute force over small rows."""

from __future__ import annotations

import random

import pytest

from aspectlens.llm.components import connected_components
from aspectlens.llm.near_dedup import near_duplicate_groups
from tests.conftest import data_dir


def _shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _groups(rows, width):
    """The smallest id that each id reaches over pairs sharing 80 % of their shingles."""
    sets = {number: _shingles(text, width) for number, text in rows}
    root = {number: number for number in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {number: (len(sets[number]), find(number)) for number in sets}


def _check(spark, rows, width=5):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(docs, width).collect()}
    assert got == _groups(rows, width)


def test_families_of_edited_copies_match_brute_force(spark):
    draw = random.Random(5)
    word = lambda: draw.choice("abcdefghij") + draw.choice("klmnopqrst") + draw.choice("uvwxyz")
    rows = []
    for family in range(6):
        base = [word() for _ in range(120)]
        for _ in range(25):
            copy = list(base)
            for _ in range(draw.randrange(0, 6)):
                copy[draw.randrange(len(copy))] = word()
            rows.append((len(rows) + 1, " ".join(copy)))
    _check(spark, rows)


def test_odd_texts(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    _check(spark, [(5, None), (6, ""), (7, " \n\t"), (3, "one two"), (9, "ONE  two"), (4, "one two three"),
                   (1, long), (2, long + " end"), (8, "É é É é É é"), (10, "é é é é é é")])


def test_rows_without_id_repeated_rows_and_clashing_columns(spark):
    text = "a text that is long enough to have several shingles of five words"
    rows = [(None, text, 1, "x"), (2, text, 1, "x"), (2, text, 1, "x"), (1, text, 2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int, label string")
    got = sorted((tuple(r) for r in near_duplicate_groups(docs).collect()), key=str)
    assert got == [(1, 9, 1, True), (2, 9, 1, False), (2, 9, 1, False), (None, 9, None, True)]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_stored_documents_match_brute_force(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text").orderBy("doc_id").limit(400)
    _check(spark, [tuple(r) for r in docs.collect()], width=4)


@pytest.mark.parametrize("links, expected", [
    ([], {}),
    ([(1, None), (None, 2), (3, 3)], {}),
    ([(i, i + 1) for i in range(150)], {i: 0 for i in range(151)}),
    ([(9, i) for i in range(20, 60)] + [(9, 20), (7, 5)], {**{i: 9 for i in [9, *range(20, 60)]}, 5: 5, 7: 5}),
])
def test_components(spark, links, expected):
    table = spark.createDataFrame(links, "node long, other long")
    assert {r["node"]: r["root"] for r in connected_components(table).collect()} == expected
