"""Lexicon sentiment scoring with boosters and negation, based on the rule-based VADER model (Hutto and Gilbert, 2014).

A sentiment word contributes its valence, strengthened or dampened by boosters in the three preceding words, and
reversed if one of them is a negation. The sum of a text's contributions is normalized to a score from -1 to 1.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    nvl2,
    posexplode,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    var_samp,
    when,
)

from brandmood.functions.labels import score_to_label
from brandmood.functions.text import sentiment_words
from brandmood.scaling.frames import compute_once
from brandmood.scaling.lookup import LookupDictionary

# Model constants: booster weights at distances of one, two and three words, the negation multiplier, and the alpha
# used to normalize a sum of valences to a score.
BOOSTER_DISTANCE_WEIGHTS = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
NORMALIZATION_ALPHA = 15

ENTRIES_COL = "_entries"


class Lexicon:
    """A lookup table (``term``, ``valence``, ``kind``) of sentiment words, boosters and negations."""

    def __init__(self, lexicon: DataFrame):
        self.table = lexicon
        entry = struct("term", "kind", "valence")
        self._dictionary = LookupDictionary(
            lexicon.select(col("term").alias("key"), entry.alias("value"))
        )

    def with_entries(self, posts: DataFrame, words: Column) -> DataFrame:
        """Add the ``ENTRIES_COL`` array with the lexicon entry for each of the ``words``, or null for unknown words."""
        return self._dictionary.look_up(posts, words, ENTRIES_COL)

    def score(self, posts: DataFrame) -> DataFrame:
        """Add each text's sentiment word count (``hits``), ``score`` and label (``result``)."""
        entries = self.with_entries(posts, sentiment_words("text"))
        return with_score(entries, _contributions()).drop(ENTRIES_COL)


class LexiconHit:
    """A sentiment word matched in a text, with its lexicon ``entry`` and its index (``place``) in ``ENTRIES_COL``."""

    def __init__(self, entry: Column, index: Column):
        self.entry = entry
        self.place = index
        self._before = [
            get(ENTRIES_COL, index - offset)
            for offset in range(1, len(BOOSTER_DISTANCE_WEIGHTS) + 1)
        ]

    def is_negated(self) -> Column:
        """Return whether any of the three preceding words is a negation."""
        return (
            lit("negation")
            .isin(*(word["kind"] for word in self._before))
            .eqNullSafe(True)
        )

    def contribution(self) -> Column:
        """Return the word's valence adjusted for boosters and negation."""
        boosts = [
            when(word["kind"] == "booster", word["valence"] * weight).otherwise(0.0)
            for word, weight in zip(self._before, BOOSTER_DISTANCE_WEIGHTS)
        ]
        valence = self.entry["valence"]
        return (valence + signum(valence) * sum(boosts)) * when(
            self.is_negated(), NEGATION_FACTOR
        ).otherwise(1.0)


def map_hits(func: Callable[[LexiconHit], Column]) -> Column:
    """Apply ``func`` to each sentiment word in ``ENTRIES_COL`` and return the results as an array in text order."""
    per_word = transform(
        ENTRIES_COL,
        lambda entry, index: when(
            entry["kind"] == "word", func(LexiconHit(entry, index))
        ),
    )
    return array_compact(per_word)


@cache
def _contributions() -> Column:
    return map_hits(LexiconHit.contribution)


def with_score(
    posts: DataFrame, contributions: Column, emphasis: Column | None = None
) -> DataFrame:
    """Add ``hits``, ``score`` and ``result`` from an array of contributions. ``emphasis`` amplifies their sum."""
    total = aggregate("_parts", lit(0.0), lambda acc, x: acc + x)
    if emphasis is not None:
        # Round first so that floating-point error doesn't give a zero sum a sign to amplify.
        total += signum(F.round(total, 9)) * emphasis
    summed = compute_once(
        compute_once(posts, _parts=contributions), hits=size("_parts"), _total=total
    )
    total = col("_total")
    scored = summed.withColumn(
        "score", F.round(total / sqrt(total * total + NORMALIZATION_ALPHA), 4)
    )
    return scored.select(
        *posts.columns, "hits", "score", score_to_label(col("score")).alias("result")
    )


def rescore(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Recompute the score and label of stored posts, keeping the previous label as ``old_result``.

    Posts with a null text can't be scored and keep their existing values.
    """
    scored = lexicon.score(posts.withColumnRenamed("result", "old_result"))
    updated_columns = {
        "sentiment_score": nvl2("text", "score", "sentiment_score"),
        "result": nvl2("text", "result", "old_result"),
    }
    return scored.withColumns(updated_columns).select(*posts.columns, "old_result")


def aggregate_word_contributions(posts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Compute occurrence, post and negation counts and the total contribution per brand and sentiment word."""

    def hit_to_struct(hit: LexiconHit) -> Column:
        return struct(
            hit.entry["term"].alias("term"),
            hit.is_negated().alias("negated"),
            hit.contribution().alias("value"),
        )

    entries = lexicon.with_entries(
        posts.select("brand", "text"), sentiment_words("text")
    )
    # Sorting a post's hits by term identifies each term's first occurrence, which avoids a distinct count of posts.
    is_first_in_post = ~col("hit.term").eqNullSafe(
        get("hits", col("place") - 1)["term"]
    )
    return (
        compute_once(entries, hits=sort_array(map_hits(hit_to_struct)))
        .select("brand", "hits", posexplode("hits").alias("place", "hit"))
        .groupBy("brand", "hit.term")
        .agg(
            count("*").alias("occurrences"),
            count_if(is_first_in_post).alias("num_posts"),
            count_if("hit.negated").alias("negated"),
            F.sum("hit.value").alias("contribution"),
        )
    )


def find_lexicon_candidates(
    posts: DataFrame, lexicon: Lexicon, min_posts: int = 20, min_gap: float = 0.05
) -> DataFrame:
    """Find words missing from the lexicon whose posts have stored scores that differ from their lexicon scores.

    ``avg_gap`` is the stored score minus the lexicon score, averaged over the posts containing the word. A word is reported
    if it occurs in at least ``min_posts`` posts and ``abs(avg_gap)`` exceeds ``min_gap`` by more than three standard errors.
    """
    scored = lexicon.score(
        posts.filter("sentiment_score IS NOT NULL").select("text", "sentiment_score")
    )
    gap = col("sentiment_score") - col("score")
    avg_gap = col("avg_gap")
    return (
        scored.select(
            gap.alias("gap"),
            explode(array_distinct(sentiment_words("text"))).alias("term"),
        )
        .groupBy("term")
        .agg(
            count("*").alias("num_posts"),
            avg("gap").alias("avg_gap"),
            sqrt(var_samp("gap") / count("*")).alias("std_error"),
        )
        .filter(
            (col("num_posts") >= min_posts)
            & (F.abs(avg_gap) - 3 * col("std_error") > min_gap)
        )
        .join(lexicon.table, "term", "anti")
        .withColumn("leaning", when(avg_gap > 0, "pos").otherwise("neg"))
    )
