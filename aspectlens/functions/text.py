"""Text expressions: corpus cleaning, classifier tokens, language tokens."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The corpus cleaning pattern (a four-character sequence, not alternatives):
# one punctuation mark from the bracketed set, a line feed, an apostrophe, then
# one character that is not a capital letter, digit or hyphen.
CORPUS_CLEAN_PATTERN = "[-()\"#/@;:<>{}`+=~|.!?,]\n'[^A-Z0-9-]"


def clean_text(text: Column) -> Column:
    """Delete the rare cleaning sequence, then lower-case (Unicode rules).

    Ordinary punctuation, accents, emoji and white space survive; NULL stays NULL.
    """
    return F.lower(F.regexp_replace(text, CORPUS_CLEAN_PATTERN, ""))


def ascii_words(text: Column) -> Column:
    """Lower-case runs of ASCII letters: every other character separates words.

    NULL or letter-free text gives an empty array.
    """
    runs = F.regexp_extract_all(text, F.lit("[A-Za-z]+"), 0)
    return F.coalesce(F.transform(runs, F.lower), F.array().cast("array<string>"))


def letter_words(text: Column) -> Column:
    """Lower-cased runs of letters of any script (accented letters included)."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit("\\p{L}+"), 0),
                      F.array().cast("array<string>"))


def lexicon_words(text: Column) -> Column:
    """Lower-cased runs of letters and apostrophes; a curly apostrophe reads as '."""
    straight = F.translate(text, "’", "'")
    runs = F.regexp_extract_all(straight, F.lit("[\\p{L}']+"), 0)
    return F.coalesce(F.transform(runs, F.lower), F.array().cast("array<string>"))


def remove_words(tokens: Column, words: Iterable[str]) -> Column:
    """Drop tokens found in ``words``, keeping order and repeats of the rest.

    ``words`` is a small, size-checked list; ``isin`` becomes a hash-set test.
    """
    stop = sorted(set(words))
    if not stop:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(stop))


def join_tokens(tokens: Column) -> Column:
    """Tokens joined by single spaces (empty array gives '')."""
    return F.array_join(tokens, " ")


def text_length(text: Column) -> Column:
    """Number of Unicode code points; NULL stays NULL."""
    return F.char_length(text)


def is_blank(text: Column) -> Column:
    """True for NULL text or text that is empty after trimming white space,
    tabs, line breaks and no-break spaces."""
    stripped = F.regexp_replace(text, "[\\s ]+", "")
    return text.isNull() | (stripped == "")


def city_key(city: Column) -> Column:
    """City trimmed, inner white space collapsed to one space, lower-cased."""
    return F.lower(F.regexp_replace(F.trim(city), "\\s+", " "))
