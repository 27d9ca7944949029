"""Parsing and serialization of the topic numbers and topic words stored as strings in the cluster tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_max,
    left,
    length,
    regexp_extract,
    split,
    struct,
    transform,
    when,
)

WORD_TERMINATOR = "|"


def parse_topic_number(topic_str: Column | str) -> Column:
    """Parse the integer part of a topic number (``1``, ``1.0`` and ``1.9`` yield 1), returning null if invalid."""
    return regexp_extract(topic_str, r"\A(\d{1,9})(?:\.\d++)?\z", 1).try_cast("int")


def split_topic_words(words_str: Column | str) -> Column:
    """Split a list such as ``plug|dock|``, keeping empty elements. A null or empty list yields an empty array."""
    trimmed = left(words_str, length(words_str) - 1)
    return when(trimmed != "", split(trimmed, f"[{WORD_TERMINATOR}]")).otherwise(
        array()
    )


def join_topic_words(words: Column | str) -> Column:
    """Serialize an array of words to a string with a pipe after each word."""
    return array_join(array_append(words, ""), WORD_TERMINATOR)


def best_topic(topics: Column | str, score_fn: Callable[[Column], Column]) -> Column:
    """Select the topic whose words score highest from an array of (``topic``, ``words``) structs.

    Ties are broken by lowest topic number. Return a struct with ``score`` and ``topic``, or null if no topic
    scores above 0.
    """

    def score_topic(entry: Column) -> Column:
        return struct(
            score_fn(entry["words"]).alias("score"),
            -entry["topic"],
            entry["topic"].alias("topic"),
        )

    return array_max(F.filter(transform(topics, score_topic), lambda x: x["score"] > 0))
