"""Fill-in-the-middle training texts, cut between tokens at exact ranks.

A text is cut into a prefix, a middle and a suffix, which are written in another order behind
sentinels, so that a model learns to fill gaps. Cuts are ranks in the text's tokens: a word
with the white space before it, or white space at the end. An indexable skip list over the
tokens finds a rank's code point: its express lanes carry how many tokens and how many code
points each link passes, so a descent reads a few links per lane however long the text is.
Only the cuts leave Python; Spark cuts and joins the texts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aspectlens.llm.columns import spare_names

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Links of one lane that a link of the next lane passes.
FAN = 16


def token_widths(text: str) -> np.ndarray:
    """The number of code points of every token of ``text``."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    blank = (points == 32) | ((points >= 9) & (points <= 13))
    last = np.ones(len(points), dtype=bool)
    last[:-1] = ~blank[:-1] & blank[1:]
    return np.diff(np.flatnonzero(last) + 1, prepend=0)


class SkipList:
    """The tokens of one text, found by rank. A link is a pair (tokens passed, code points passed)."""

    def __init__(self, widths: np.ndarray) -> None:
        self.size = len(widths)
        self.lanes = [(np.ones(len(widths), dtype=np.int64), widths)]
        while len(self.lanes[-1][0]) > FAN:
            starts = np.arange(0, len(self.lanes[-1][0]), FAN)
            self.lanes.append(tuple(np.add.reduceat(passed, starts) for passed in self.lanes[-1]))

    def offset(self, rank: int) -> int:
        """Code points before the token of ``rank`` (from 0), or in the whole text for ``size``."""
        link = tokens = points = 0
        for units, widths in reversed(self.lanes):
            link *= FAN
            while link < len(units) and tokens + units[link] <= rank:
                tokens, points, link = tokens + units[link], points + widths[link], link + 1
        return int(points)


def cuts(text: str, first: int, second: int) -> tuple[int, int, int]:
    """Tokens of ``text`` and the code points before its two cuts, for two random numbers."""
    tokens = SkipList(token_widths(text))
    low, high = sorted((first % (tokens.size + 1), second % (tokens.size + 1)))
    return tokens.size, tokens.offset(low), tokens.offset(high)


def _cuts(text: Column, first: Column, second: Column) -> Column:
    @F.pandas_udf("n_tokens long, low int, high int")
    def found(texts: pd.Series, firsts: pd.Series, seconds: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cuts(*row) for row in zip(texts, firsts, seconds)], columns=["n_tokens", "low", "high"])

    return found(text, first, second)


def fill_in_middle(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = 42,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``fim``: n_tokens, form, prefix_chars, middle_chars and output.

    ``rate`` percent of the texts are cut, ``suffix_first`` percent of these in the form ``spm``
    (suffix, prefix, middle) and the others as ``psm``. All choices come from a digest of ``seed``
    and the id, so every run makes the same ones; repeated rows get equal results and rows
    without an id share one choice. Texts that are null (read as empty), empty or hold a
    sentinel stay ``plain``, with null lengths. A column named ``fim`` is replaced.
    """
    docs = docs.drop("fim")
    text, = spare_names(docs, "whole")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    h1, h2, h3, h4 = (F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25))
    whole, cut = F.col(text), F.col(f"{text}_cuts")
    plain = (whole == "") | (h3 % 100 >= rate)
    for sentinel in (PREFIX, SUFFIX, MIDDLE):
        plain = plain | whole.contains(sentinel)
    form = F.when(plain, "plain").when(h4 % 100 < suffix_first, "spm").otherwise("psm")
    prefix = F.concat(F.lit(PREFIX), F.substring(whole, F.lit(1), cut["low"]))
    suffix = F.concat(F.lit(SUFFIX), F.substring(whole, cut["high"] + 1, F.length(whole)))
    middle = F.concat(F.lit(MIDDLE), F.substring(whole, cut["low"] + 1, cut["high"] - cut["low"]))
    output = (F.when(form == "plain", whole).when(form == "spm", F.concat(suffix, prefix, middle))
              .otherwise(F.concat(prefix, suffix, middle)))
    length = lambda chars: F.when(form != "plain", chars.cast("long"))
    return (docs.withColumn(text, F.coalesce(F.col(text_col).cast("string"), F.lit("")))
            .withColumn(f"{text}_cuts", _cuts(whole, h1, h2))
            .withColumn("fim", F.struct(cut["n_tokens"].alias("n_tokens"), form.alias("form"),
                                        length(cut["low"]).alias("prefix_chars"),
                                        length(cut["high"] - cut["low"]).alias("middle_chars"), output.alias("output")))
            .drop(text, f"{text}_cuts"))


def restored_text(output: Column, form: Column) -> Column:
    """The exact text from which :func:`fill_in_middle` made ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
