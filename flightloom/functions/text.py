"""Word tokenization, sentence splitting and template rendering."""

from __future__ import annotations

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}]+"
WORD_WITHOUT_DIGITS = r"(?<![\p{L}\p{N}])\p{L}++(?!\p{N})"
_SEPARATOR = r"[^\p{L}\p{N}]+"
_SENTENCE_BREAK = r"(?<=[.!?])\s+"

# Common words to ignore when extracting keywords from a question.
STOP_WORDS = frozenset(
    "a an and are at be by did do does for from has have how in is it its of on or that the this "
    "to was were what when where which who why with".split()
)


def normalise_code(column: str) -> Column:
    """Uppercase and trim a code column."""
    return F.trim(F.upper(column))


def words(text: Column, pattern: str = WORD) -> Column:
    """Tokenize text into lowercase words, by default runs of Unicode letters and digits."""
    return F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), F.lower)


def split_on_word_boundaries(text: Column) -> Column:
    """Split text into words and separators that concatenate back to the original."""
    return F.regexp_extract_all(text, F.lit(f"{WORD}|{_SEPARATOR}"), 0)


def split_sentences(text: Column) -> Column:
    """Split text into sentences on whitespace following ``.``, ``!`` or ``?``."""
    return F.split(text, _SENTENCE_BREAK)


def capitalise_first(word: Column) -> Column:
    """Uppercase the first character of a word, leaving the rest unchanged."""
    return F.concat(F.upper(F.substring(word, 1, 1)), F.substr(word, F.lit(2)))


def keywords(question: str) -> list[str]:
    """Return a question's distinct lowercase words in sorted order, excluding stop words."""
    return sorted(
        {word.lower() for word in re.findall(r"[^\W_]+", question)} - STOP_WORDS
    )


def render_template(template: str, **values: Column) -> Column:
    """Fill each ``{name}`` placeholder from ``values``, falling back to the column of that name.

    The result is null if any substituted value is null.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            parts.append(values[name] if name in values else F.col(name).cast("string"))
    return F.concat(*parts)
