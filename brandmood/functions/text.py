"""Tokenization and normalization of post text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

NO_LOCATION = "None"

# ASCII whitespace, ';', ',' and '#'. Listed explicitly because Java matches a plain character class faster than \s.
SEPARATOR = r"[ \t\n\x0B\f\r;,#]"
# A token is a whole separator-delimited substring of four or more code points, all of them letters.
TOKEN_PATTERN = SEPARATOR + r"(\p{L}{4,})" + f"(?={SEPARATOR})"
WORD_PATTERN = r"[\p{L}']+"


def topic_tokens(text: Column | str) -> Column:
    """Extract lowercase tokens for the topic models, in text order. Null text yields an empty array.

    Tokens with non-letters (``great!``, ``@name``, links) are dropped entirely; ``#Battery`` yields ``battery``.
    """
    padded_text = concat_ws(" ", lit(""), lower(text), lit(""))
    return regexp_extract_all(padded_text, lit(TOKEN_PATTERN), 1)


def sentiment_words(text: Column | str) -> Column:
    """Extract lowercase runs of letters and apostrophes for lexicon lookup, in text order."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def normalize_location(location: Column | str) -> Column:
    """Lowercase and trim a free-text location and collapse its whitespace. Missing values become ``NO_LOCATION``."""
    normalized = lower(trim(regexp_replace(location, r"\s+", " ")))
    return regexp_replace(coalesce(normalized, lit("")), r"\A(none)?\z", NO_LOCATION)


def parse_decimal_id(id_str: Column) -> Column:
    """Cast a string id to bigint, returning null unless it is all ASCII digits and within range."""
    return when(id_str.rlike(r"\A[0-9]+\z"), id_str.try_cast("bigint"))
