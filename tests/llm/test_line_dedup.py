"""Repeated-line removal against brute force, and an index that deletions take back."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from aspectlens.llm import line_dedup
from aspectlens.llm.cuckoo import CuckooFilter
from tests.conftest import data_dir

LINE = "A line that is long enough to count as boilerplate text."


def _key(line):
    return line.strip(" \t\n\x0b\f\r").encode().lower().decode()


def _expected(rows):
    holders = {}
    for number, text in rows:
        for line in (text or "").split("\n"):
            if len(_key(line)) >= 40:
                holders.setdefault(_key(line), set()).add(number)
    repeated = {line: max(held) for line, held in holders.items() if len(held) >= 5}
    out = {}
    for number, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if repeated.get(_key(x), number) == number]
        out[number] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def _check(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = line_dedup.drop_repeated_lines(docs).collect()
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in got} == _expected(rows)


def test_lines_in_five_documents_stay_in_the_last_only(spark):
    rows = [(i, f"own {i}\n  {LINE.upper()}\t\n{LINE}\n\nend") for i in range(1, 6)]
    rows += [(10 + i, f"{LINE[:39]}\n{LINE} in four documents") for i in range(4)]
    _check(spark, rows + [(20, None), (21, ""), (22, "\n"), (23, "É" * 40), (24, "x\n" * 20_000)])


def test_stored_documents(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet").select("doc_id", "text")
    _check(spark, [tuple(r) for r in docs.collect()])


def test_missing_ids_repeated_rows_and_clashing_columns(spark):
    rows = [(i, LINE, 7, "a") for i in (1, 2, 3, 4, 4)] + [(None, LINE, 7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, line string")
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == docs.columns + ["n_dropped"]
    assert [r["n_dropped"] for r in got.collect()] == [0] * 6
    assert line_dedup.drop_repeated_lines(docs.limit(0)).collect() == []


def test_deleting_documents_takes_the_index_back(spark):
    docs = spark.createDataFrame([(i, LINE) for i in range(1, 7)], "doc_id long, text string")
    references = line_dedup.line_references(docs)
    counts = line_dedup.reference_counts(references)
    filters = line_dedup.changed_filters(None, None, counts, shards=3)
    assert line_dedup.possible_repeats(references, filters, 3).count() == 6

    gone = docs.where("doc_id in (2, 6)")
    fewer = line_dedup.changed_references(references, deleted=gone)
    later = line_dedup.reference_counts(fewer)
    assert [tuple(r)[1:] for r in later.collect()] == [(4, 5)]
    emptied = line_dedup.changed_filters(filters, counts, later, shards=3)
    assert line_dedup.possible_repeats(fewer, emptied, 3).count() == 0

    again = line_dedup.changed_references(fewer, added=line_dedup.line_references(gone))
    assert sorted(again.collect()) == sorted(references.collect())
    refilled = line_dedup.changed_filters(emptied, later, line_dedup.reference_counts(again), shards=3)
    assert line_dedup.possible_repeats(again, refilled, 3).agg(F.count("*")).first()[0] == 6


def test_cuckoo_filter_loses_nothing_and_forgets_what_is_removed():
    keys = np.random.default_rng(3).integers(-2**63, 2**63, 20_000)
    held = CuckooFilter(10_000)
    held.add(keys[:10_000])
    held = CuckooFilter.from_bytes(held.to_bytes())
    assert held.contains(keys[:10_000]).all()
    assert held.contains(keys[10_000:]).mean() < 0.002
    held.remove(keys[:5_000])
    assert held.contains(keys[5_000:10_000]).all() and held.contains(keys[:5_000]).mean() < 0.002
    crowded = CuckooFilter(1)
    crowded.add(keys[:500])
    assert crowded.contains(keys[:500]).all()
    crowded.remove(keys[:500])
    assert not crowded.slots.any() and not len(crowded.overflow)


def test_columns_named_like_helpers_stay(spark):
    line = "a line that is long enough to count as a repeated one"
    docs = spark.createDataFrame([(i, f"{line}\nown {i}", "own", "own") for i in range(6)],
                                 "doc_id long, text string, lines_of string, _doc string")
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert all(r["lines_of"] == r["_doc"] == "own" and r["n_dropped"] == (r["doc_id"] < 5) for r in got.collect())
