"""Benchmark passages in documents, also where numbers, names or units were exchanged.

Texts are reduced to templates: numbers, names and units become typed placeholders and all
other words stay. Windows of five template words are hashed and joined with the windows of
the benchmark items. Where enough windows of an item line up in one part of a document, the
exchanged values are compared: a re-parameterised question puts one value for another
throughout, while text that merely has the same shape does not.

Capitals decide what is a name, so a copy in other letter case has another template. Items are
therefore also searched for by windows of their own lower-cased words. This also finds items whose
template says too little, such as bare arithmetic, lists of numbers or titles.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aspectlens.llm.columns import spare_names
from aspectlens.llm.membership import bitmap_of, in_bitmap
from aspectlens.llm.shingles import windows, word_hashes
from aspectlens.llm.storage import stored

WIDTH = 5
#: Template windows with fewer plain words say too little and are left out.
PLAIN_WORDS = 3
#: Share of an item's windows that must line up, and of its values that must agree.
MIN_SHARE, MIN_CONSISTENCY = 0.5, 0.8

#: Measurement and currency words that count as units next to a number.
UNITS = frozenset(
    "% $ £ € ° mm cm m km in inch inches ft feet foot yd yard yards mi mile miles metre metres meter meters "
    "kilometre kilometres kilometer kilometers mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs "
    "pound pounds ton tons tonne tonnes ml cl l litre litres liter liters gallon gallons ms s sec second "
    "seconds min minute minutes h hr hour hours day days week weeks month months year years cent cents "
    "dollar dollars euro euros percent degree degrees kmh mph w kw v".split())

#: A word, a number with its decimals, a currency or percent sign, or the end of a sentence.
_TOKEN = re.compile(r"\d+(?:[.,:]\d+)*|\w+|[%$£€°.!?\n]")
_PLAIN, _NUMBER, _NAME, _UNIT, _END = range(5)
#: By first character: what kind of token it starts, and whether it is a capital.
_KINDS = np.array([_END if chr(c) in ".!?\n" else _NUMBER if chr(c).isdigit() else _PLAIN for c in range(1 << 16)], np.int8)
_CAPITAL = np.array([chr(c).isupper() for c in range(1 << 16)])
_HASHES = word_hashes(["", "<number>", "<name>", "<unit>", ""])


def template(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(words, kinds, hashes, word hashes) of a text; placeholders of one kind share a hash.

    A number starts with a digit. A name is a capitalised word inside a sentence. A unit is
    a word of ``UNITS`` beside a number. A capitalised word that starts a sentence stays a word.
    """
    words = _TOKEN.findall(text or "")
    lower = np.empty(len(words), dtype=object)
    lower[:] = [x.lower() for x in words]
    first = np.frombuffer("".join([x[0] for x in words]).encode("utf-32-le", "surrogatepass"), np.uint32)
    first = np.where(first < len(_KINDS), first, 0)
    kinds, capital = _KINDS[first], _CAPITAL[first]
    inside = np.concatenate([[False], kinds[:-1] != _END])[:len(kinds)]
    kinds[capital & inside & (kinds == _PLAIN)] = _NAME
    for number in np.flatnonzero(kinds == _NUMBER):
        for at in (number - 1, number + 1):
            if 0 <= at < len(words) and kinds[at] == _PLAIN and lower[at] in UNITS:
                kinds[at] = _UNIT
    kept = kinds != _END
    lower, kinds = lower[kept], kinds[kept]
    exact = word_hashes(lower)
    return lower, kinds, np.where(kinds == _PLAIN, exact, _HASHES[kinds]), exact


def _cut(parts: tuple[np.ndarray, ...], width: int, exact: bool) -> tuple[np.ndarray, np.ndarray]:
    """(windows, which of them say enough) of a ``template``; with ``exact``, of its words as they are.

    Windows of words never equal windows of templates.
    """
    _, kinds, hashes, words = parts
    if exact:
        found = ~windows(words, width).view(np.int64)
        return found, np.ones(len(found), dtype=bool)
    plain = np.concatenate([[0], np.cumsum(kinds == _PLAIN)])
    return windows(hashes, width).view(np.int64), plain[width:] - plain[:-width] >= min(PLAIN_WORDS, width)


def _slots(parts: tuple[np.ndarray, ...], at: int, width: int, exact: bool) -> list[str]:
    """The values behind the placeholders of a window."""
    words, kinds = parts[:2]
    return [] if exact else [words[i] for i in range(at, at + width) if kinds[i] != _PLAIN]


def _texts(table: DataFrame, key: str, text_col: str) -> DataFrame:
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.where(F.col("id").isNotNull() & F.col("text").isNotNull())


def _item_windows(items: DataFrame) -> DataFrame:
    """(id, exact, width, spot, window, slots, n_words) of every item with a word.

    An item shorter than a window is one window. Every item is cut twice: by its template and by
    its words.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for number, text in zip(batch["id"], batch["text"]):
                parts = template(text)
                length = len(parts[0])
                width = min(WIDTH, length)
                if not width:
                    continue
                for exact in (False, True):
                    found, good = _cut(parts, width, exact)
                    rows += [(number, exact, width, at, found[at], _slots(parts, at, width, exact), length)
                             for at in np.flatnonzero(good)]
            yield pd.DataFrame(rows, columns=["id", "exact", "width", "spot", "window", "slots", "n_words"])

    return items.mapInPandas(cut, "id long, exact boolean, width int, spot long, window long, "
                                  "slots array<string>, n_words long")


def _document_windows(docs: DataFrame, wanted: np.ndarray, kinds: list[tuple[int, bool]]) -> DataFrame:
    """(id, spot, window, slots) of the windows in the bitmap ``wanted``.

    ``kinds`` lists the (width, exact) of the items' windows. Short templates fit too much:
    they are compared with documents of the same length only, as are one or two words.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for number, text in zip(batch["id"], batch["text"]):
                parts = template(text)
                length = len(parts[0])
                for width, exact in kinds:
                    if length == width or length > width >= (PLAIN_WORDS if exact else WIDTH):
                        found, good = _cut(parts, width, exact)
                        rows += [(number, at, found[at], _slots(parts, at, width, exact))
                                 for at in np.flatnonzero(good & in_bitmap(wanted, found))]
            yield pd.DataFrame(rows, columns=["id", "spot", "window", "slots"])

    return docs.mapInPandas(cut, "id long, spot long, window long, slots array<string>")


def _value_consistency(pairs: list[tuple[int, int, list[str], list[str]]]) -> float:
    """Distinct item values over distinct (item value, document value) pairs, 1 without values.

    ``pairs`` holds (item spot, document spot, item values, document values) of equal windows.
    A phrase that an item repeats has equal windows at several spots. Each window of the item
    is compared with the one in the document that continues the window before it, so that
    the values of one repetition are not held against those of another. The first window may
    begin at any of its spots; the best beginning counts.
    """
    spots: dict[int, list[tuple[int, list[str], list[str]]]] = {}
    for item_spot, spot, item_slots, slots in pairs:
        spots.setdefault(item_spot, []).append((spot - item_spot, item_slots, slots))
    order = sorted(spots)
    best = 0.0
    for shift in sorted({x[0] for x in spots[order[0]]}):
        values = set()
        for item_spot in order:
            shift, item_slots, slots = min(spots[item_spot], key=lambda x: (abs(x[0] - shift), x[0]))
            values.update(zip(item_slots, slots))
        best = max(best, len({x[0] for x in values}) / len(values) if values else 1.0)
    return best


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE,
                    min_consistency: float = MIN_CONSISTENCY, id_col: str = "doc_id",
                    text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """(doc_id, item_id, share, consistency) for every benchmark item that a document holds.

    ``share`` is the part of the item's windows found together in one part of the document.
    ``consistency`` is the part of the item's distinct values that have one counterpart each
    there, 1 if it has no values. Both must reach their bound.

    Items of one or two words are found only in documents that hold nothing else.
    Null and empty texts hold nothing and rows without an id are left out, on both sides.
    Repeated items and documents count once per id. Empty tables give an empty result.
    """
    items = stored(_item_windows(_texts(benchmark, item_col, text_col)), "benchmark-windows")
    kinds = sorted((row["width"], row["exact"]) for row in items.select("width", "exact").distinct().collect())
    sizes = items.groupBy("id", "exact").agg(F.countDistinct("window").alias("n_windows"))
    items = items.join(sizes, ["id", "exact"]).select(
        F.col("id").alias("item_id"), "exact", F.col("spot").alias("item_spot"), "window",
        F.col("slots").alias("item_slots"), F.col("n_words").alias("length"), "n_windows")
    hits = _document_windows(_texts(docs, id_col, text_col), bitmap_of(items.select("window")), kinds)

    # Places twice as long as the item, laid out twice with half a place between them: a passage
    # that was shortened or stretched a little still falls wholly into one.
    shift = F.col("spot") - F.col("item_spot")
    place = F.explode(F.array(F.floor(shift / (2 * F.col("length"))) * 2,
                              F.floor((shift + F.col("length")) / (2 * F.col("length"))) * 2 + 1))
    lined = hits.join(items, "window").select(F.col("id").alias("doc_id"), "item_id", "exact", "n_windows", "window",
                                              F.struct("item_spot", "spot", "item_slots", "slots").alias("pair"),
                                              place.alias("place"))
    found = (lined.groupBy("doc_id", "item_id", "exact", "place", "n_windows")
             .agg(F.countDistinct("window").alias("n"), F.collect_set("pair").alias("pairs"))
             .withColumn("share", F.col("n") / F.col("n_windows")).where(F.col("share") >= min_share))
    # Marked as nondeterministic so that the filter below does not compute it a second time.
    consistency = F.udf(_value_consistency, "double", useArrow=False).asNondeterministic()
    return (found.withColumn("consistency", consistency("pairs")).where(F.col("consistency") >= min_consistency)
            .groupBy("doc_id", "item_id")
            .agg(F.max("share").alias("share"), F.max("consistency").alias("consistency")))


def without_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that hold a benchmark item. Rows without an id stay."""
    leaks = benchmark_leaks(docs, benchmark, id_col=id_col, text_col=text_col)
    leaking, = spare_names(docs, "leaking")
    found = leaks.select(F.col("doc_id").alias(leaking)).distinct()
    return docs.join(found, docs[id_col].cast("long") == F.col(leaking), "left_anti")
