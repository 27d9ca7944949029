"""Sentiment label expressions and report aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

LABELS = ("neg", "neu", "pos")
LABEL_THRESHOLD = 0.25


def score_to_label(score: Column, threshold: float = LABEL_THRESHOLD) -> Column:
    """Map a score to ``neg`` below ``-threshold``, ``pos`` above ``threshold``, and ``neu`` otherwise."""
    return (
        when(score < -threshold, "neg").when(score > threshold, "pos").otherwise("neu")
    )


def has_valid_label() -> Column:
    """Return whether a row's ``result`` exactly matches one of the three labels."""
    return col("result").isin(*LABELS)


def label_to_sentiment() -> Column:
    """Map ``result`` to the topic grouping key ``sentiment``. Anything but ``pos`` and ``neu`` is negative."""
    result = col("result")
    return (
        when(result == "pos", "POSITIVE")
        .when(result == "neu", "NEUTRAL")
        .otherwise("NEGATIVE")
        .alias("sentiment")
    )


def sentiment_to_label() -> Column:
    """Map ``sentiment`` to the ``result`` label used in the published tables."""
    sentiment = col("sentiment")
    return (
        when(sentiment == "POSITIVE", "pos")
        .when(sentiment == "NEUTRAL", "neu")
        .otherwise("neg")
        .alias("result")
    )


def label_counts() -> list[Column]:
    """Return the aggregates ``neg``, ``neu`` and ``pos``, each counting rows with exactly that ``result``."""
    return [count_if(col("result") == label).alias(label) for label in LABELS]


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 if all values are null."""
    return coalesce(F.sum(column), lit(0))


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column name."""
    return [F.sum(column).alias(column) for column in columns]
