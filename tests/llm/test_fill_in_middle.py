"""Fill-in-the-middle texts against a plain cut of the token list, and exact round trips."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aspectlens.llm.fill_in_middle import cuts, fill_in_middle, restored_text

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab é\n\t 😀."), max_size=120), st.integers(0, 2**32 - 1), st.integers(0, 2**32 - 1))
def test_cuts_equal_cut_token_list(text, first, second):
    tokens = TOKEN.findall(text)
    low, high = sorted((first % (len(tokens) + 1), second % (len(tokens) + 1)))
    assert cuts(text, first, second) == (len(tokens), len("".join(tokens[:low])), len("".join(tokens[:high])))


def test_cuts_of_long_text():
    text = "one  two\nthrée " * 40_000
    tokens = TOKEN.findall(text)
    for rank in (0, 1, 4_095, 4_096, 77_777, len(tokens)):
        assert cuts(text, rank, len(tokens))[1] == len("".join(tokens[:rank]))


def _expected(doc_id, text):
    """The rearranged text by string operations on the whole token list."""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[at:at + 8], 16) for at in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    low, high = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (tokens[:low], tokens[low:high], tokens[high:]))
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_and_round_trip(spark):
    odd = [None, "", " ", "\n\n", "holds <M> itself", "<P", "a <S b> c", "😀 é x  ", "word " * 50_000]
    rows = [(i, odd[i % len(odd)] if i % 3 else f"A text, number {i}.\nIt has <S lines>  and a {'long ' * i}tail ", "x")
            for i in range(300)]
    rows += [(None, "no id but words", "x"), (7, "same id twice", "x"), (7, "same id twice", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, whole string")
    made = fill_in_middle(docs.withColumn("fim", F.lit(1)))
    assert made.columns == ["doc_id", "text", "whole", "fim"]
    got = made.withColumn("back", restored_text(F.col("fim.output"), F.col("fim.form"))).collect()
    assert len(got) == len(rows) and {r["fim"]["form"] for r in got} == {"plain", "spm", "psm"}
    for row in got:
        assert tuple(row["fim"]) == _expected(row["doc_id"], row["text"] or "")
        assert row["back"] == (row["text"] or "")
    assert fill_in_middle(docs.limit(0)).collect() == []


@pytest.mark.parametrize("rate, forms", [(0, {"plain"}), (100, {"psm"})])
def test_rates(spark, rate, forms):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("some words to cut").alias("text"))
    assert {r[0] for r in fill_in_middle(docs, rate, suffix_first=0).select("fim.form").collect()} == forms
