"""Benchmark items found verbatim and re-parameterised, and clean text left alone."""

from __future__ import annotations

from aspectlens.llm.decontamination import benchmark_leaks, without_leaks
from tests.conftest import data_dir

ITEM = ("On Monday morning the baker Alice sold 12 loaves and then gave 3 loaves to her neighbour Robert "
        "before walking 5 km home, where Alice baked 12 more.")
CHANGED = (ITEM.replace("Alice", "Maria").replace("12", "40").replace("Robert", "Jens").replace("3", "7")
           .replace("5 km", "9 miles"))
MIXED = "the baker Anna sold 1 loaves and then gave 2 loaves to her neighbour Ben before walking 4 km home, where Carl baked 6 more"


def _found(spark, rows, items=((1, ITEM),)):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items), "item_id long, text string")
    return {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, benchmark).collect()}


def test_verbatim_and_changed_items(spark):
    filler = "Some other sentence about the weather in spring. " * 2_000
    rows = [(1, filler + ITEM + " " + filler), (2, "Before. " + CHANGED + " After."), (3, ITEM.upper()[:60]),
            (4, filler), (5, None), (6, ""), (None, ITEM)]
    assert _found(spark, rows) == {(1, 1), (2, 1)}


def test_values_without_one_counterpart_are_another_text(spark):
    item = MIXED.replace("Carl", "Anna").replace(" 6 ", " 1 ").replace(" 4 ", " 1 ").replace(" 2 ", " 1 ").replace("Ben", "Anna")
    assert _found(spark, [(1, MIXED), (2, item)], [(1, item)]) == {(2, 1)}


def test_item_that_repeats_a_phrase(spark):
    item = "Tom buys 3 bags of rice. Ann buys 5 bags of rice. How many bags do they have?"
    changed = item.replace("3", "8").replace("5", "2")
    filler = "Some other sentence about the weather in spring. "
    rows = [(i, filler * i + item + " " + filler) for i in range(6)] + [(9, filler + changed), (10, filler * 9)]
    assert _found(spark, rows, [(1, item)]) == {(i, 1) for i in (0, 1, 2, 3, 4, 5, 9)}


def test_items_in_other_letter_case(spark):
    item = "Anna Berg and Carl Dahl met Eva Falk in Lund, where Gustav Holm sold them 3 tickets to Malmo."
    filler = "Some other sentence about the weather in spring. " * 20
    rows = [(1, filler + item.lower()), (2, item.upper() + filler), (3, item.title()), (4, filler.upper()), (5, filler)]
    assert _found(spark, rows, [(1, item)]) == {(1, 1), (2, 1), (3, 1)}


def test_items_with_few_plain_words(spark):
    items = ["What is 12 + 34?", "2, 3, 5, 7, 11, 13, 17", "The Old Man And The Sea", "Name the largest planet", "Compute 3 * 4"]
    filler = "Some other sentence about the weather in spring. "
    rows = [(i, f"{filler * i}Question: {item} {filler}") for i, item in enumerate(items)]
    rows += [(7, filler), (8, filler + "What is 9 + 34? Name the largest city. The old man and a boat. 2, 3, 5, 8, 13, 21")]
    assert _found(spark, rows, list(enumerate(items))) == {(i, i) for i in range(len(items))}


def test_odd_benchmarks(spark):
    items = [(1, None), (2, ""), (None, ITEM), (3, ITEM), (4, ITEM), (3, ITEM), (5, "too short")]
    assert _found(spark, [(1, ITEM), (1, ITEM), (2, "far too short a text")], items) == {(1, 3), (1, 4)}
    assert _found(spark, [(1, ITEM)], []) == set()
    assert _found(spark, [], [(1, ITEM)]) == set()


def test_removal_keeps_columns_and_rows_without_id(spark):
    docs = spark.createDataFrame([(1, ITEM, 5), (2, "clean", None), (None, ITEM, 6)], "doc_id long, text string, window int")
    left = without_leaks(docs, spark.createDataFrame([(1, ITEM)], "item_id long, text string"))
    assert left.columns == docs.columns
    assert sorted(r["text"] for r in left.collect()) == sorted(["clean", ITEM])


def test_stored_documents(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir('sf0.01')}/benchmark.parquet")
    texts, items = docs.select("doc_id", "text").collect(), benchmark.collect()
    inside = {(d["doc_id"], i["item_id"]) for d in texts for i in items if i["text"] in (d["text"] or "")}
    assert inside and {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, benchmark).collect()} == inside
