"""Sentiment scoring with extra VADER rules (Hutto and Gilbert, 2014): caps, punctuation, contrast, idioms and symbols.

Text that triggers none of these rules gets exactly the same score as with ``Lexicon.score``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    signum,
    transform,
    when,
    zip_with,
)

from brandmood.functions.text import WORD_PATTERN
from brandmood.operators.sentiment import (
    ENTRIES_COL,
    LexiconHit,
    Lexicon,
    map_hits,
    with_score,
)
from brandmood.scaling.frames import compute_once
from brandmood.scaling.lookup import collect_if_small

# VADER constants for emphasis and for weighting the clauses before and after "but".
CAPITALS_EMPHASIS = 0.733
EXCLAMATION_EMPHASIS, MOST_EXCLAMATIONS = 0.292, 4
QUESTION_EMPHASIS = 0.18
MOST_QUESTIONS = 3
MANY_QUESTIONS_EMPHASIS = 0.96
BEFORE_CONTRAST, AFTER_CONTRAST = 0.5, 1.5

# Default valences for phrases and symbols, on the lexicon's scale. A lexicon row with the same term overrides the
# default, and the lexicon may define additional emoji.
IDIOMS = {
    "the bomb": 3.0,
    "to die for": 3.0,
    "over the moon": 3.1,
    "top notch": 2.7,
    "game changer": 2.4,
    "works like a charm": 2.8,
    "worth every penny": 2.7,
    "cut the mustard": 2.0,
    "yeah right": -2.0,
    "let down": -1.9,
    "fed up": -2.1,
    "rip off": -2.6,
    "waste of money": -2.7,
    "waste of time": -2.5,
    "last straw": -2.3,
    "an arm and a leg": -1.8,
}
# Hedges, and phrases that contain a negation word but don't act as negations.
BOOSTING_PHRASES = {
    "kind of": -0.293,
    "sort of": -0.293,
    "a bit": -0.293,
    "never so": 0.293,
    "never this": 0.293,
    "without doubt": 0.293,
    "without a doubt": 0.293,
    "not only": 0.0,
    "at least": 0.0,
    "very least": 0.0,
}
NEGATING_WORDS = {"least": 0.0}
EMOTICONS = {
    ":)": 2.0,
    ":-)": 2.0,
    "=)": 2.0,
    ":d": 2.3,
    ":-d": 2.3,
    ";)": 1.0,
    ";-)": 1.0,
    ":p": 1.0,
    "<3": 1.9,
    "^_^": 2.0,
    ":(": -1.9,
    ":-(": -1.9,
    "=(": -1.9,
    ":'(": -2.2,
    ":/": -1.4,
    ":-/": -1.4,
    ">:(": -2.7,
    "</3": -2.5,
    "-_-": -1.2,
}
EMOJI = {
    "😀": 2.0,
    "😁": 2.0,
    "😂": 1.8,
    "😊": 2.2,
    "😍": 3.0,
    "🥰": 3.0,
    "❤": 2.8,
    "👍": 1.9,
    "👏": 1.8,
    "🎉": 2.2,
    "💯": 2.0,
    "😞": -2.0,
    "😢": -2.1,
    "😭": -2.2,
    "😠": -2.5,
    "😡": -2.9,
    "🤬": -3.2,
    "🤮": -2.9,
    "🙄": -1.3,
    "👎": -1.9,
    "💔": -2.6,
}

# Phrases and emoticons are matched by a single regex, so cap the number of terms to bound its size.
MAX_SOCIAL_TERMS = 5_000


class SocialLexicon(Lexicon):
    """A lexicon that scores text with the full rule set.

    ``social`` is an optional table of extra terms whose ``kind`` is ``idiom``, ``emoticon`` or ``emoji``. For duplicate
    terms, ``lexicon`` takes precedence, then ``social``, then the built-in defaults. Matching is case-insensitive.
    """

    def __init__(self, lexicon: DataFrame, social: DataFrame | None = None):
        social_rows = (
            [] if social is None else collect_if_small(social, MAX_SOCIAL_TERMS)
        )
        if social_rows is None:
            raise ValueError(
                f"A social lexicon may have {MAX_SOCIAL_TERMS} terms; put words and emoji in the lexicon"
            )
        idioms, emoticons, emoji = (
            defaults
            | {
                row.term.lower(): row.valence
                for row in sorted(social_rows)
                if row.kind == kind
            }
            for kind, defaults in {
                "idiom": IDIOMS,
                "emoticon": EMOTICONS,
                "emoji": EMOJI,
            }.items()
        )
        terms_by_kind = {
            "booster": BOOSTING_PHRASES,
            "negation": NEGATING_WORDS,
            "word": idioms | emoticons | emoji,
        }
        rows_by_term = {
            term: {"term": term, "valence": valence, "kind": kind}
            for kind, terms in terms_by_kind.items()
            for term, valence in terms.items()
        }
        extra_terms = lexicon.sparkSession.createDataFrame(
            pa.Table.from_pylist(list(rows_by_term.values()))
        )
        super().__init__(lexicon.unionByName(extra_terms.join(lexicon, "term", "anti")))
        self._token_pattern = _token_pattern([*idioms, *BOOSTING_PHRASES], emoticons)

    def score(self, posts: DataFrame) -> DataFrame:
        """Add ``hits`` (the number of matched sentiment words and symbols), ``score`` and the ``result`` label."""
        tokens = regexp_extract_all(
            replace("text", lit("’"), lit("'")), lit(self._token_pattern), 0
        )
        has_lower_case = col("text").rlike(r"\p{Ll}")
        df = compute_once(
            posts, _tokens=coalesce(tokens, array()), _has_lower_case=has_lower_case
        )
        df = df.withColumn("_words", transform("_tokens", lambda token: lower(token)))
        df = compute_once(df, _but_at=array_position("_words", "but") - 1)
        df = self.with_entries(df, col("_words"))
        df = df.withColumn(
            ENTRIES_COL, zip_with(ENTRIES_COL, "_tokens", _apply_caps_emphasis)
        )
        scored = with_score(
            df,
            map_hits(lambda hit: hit.contribution() * _contrast_weight(hit)),
            _punctuation_emphasis(),
        )
        return scored.select(*posts.columns, "hits", "score", "result")


def _token_pattern(phrases: Iterable[str], emoticons: Iterable[str]) -> str:
    """Build a regex matching, in order of priority, the longest standalone emoticon or phrase, a word, or a symbol."""

    def build_alternation(terms: Iterable[str]) -> str:
        return (
            "(?iu:"
            + "|".join(map(re.escape, sorted(terms, key=len, reverse=True)))
            + ")"
        )

    phrase_pattern = build_alternation(phrases) + r"(?![\p{L}'])"
    emoticon_pattern = (
        r"(?=\S)(?<!\S)" + build_alternation(emoticons) + r"(?![^\s.,;!?])"
    )
    return rf"{emoticon_pattern}|(?=[\p{{L}}'])(?:{phrase_pattern}|{WORD_PATTERN})|\p{{So}}"


def _apply_caps_emphasis(entry: Column, token: Column) -> Column:
    """Amplify the valence of an all-caps word or booster, but only if the text also contains lowercase letters."""
    is_emphasised = (
        entry.isNotNull() & col("_has_lower_case") & token.rlike(r"\A[\p{Lu}' ]+\z")
    )
    boosted_valence = entry["valence"] + signum(entry["valence"]) * CAPITALS_EMPHASIS
    return when(is_emphasised, entry.withField("valence", boosted_valence)).otherwise(
        entry
    )


def _contrast_weight(hit: LexiconHit) -> Column:
    """Return the weight of a hit: reduced before the first "but", increased after it, and 1 if there is no "but"."""
    but_index = col("_but_at")
    return (
        when(but_index < 0, 1.0)
        .when(hit.place < but_index, BEFORE_CONTRAST)
        .otherwise(AFTER_CONTRAST)
    )


def _punctuation_emphasis() -> Column:
    """Return the emphasis from exclamation marks and from two or more question marks. Both contributions are capped."""
    exclamations, questions = (
        octet_length("text") - octet_length(replace("text", lit(mark))) for mark in "!?"
    )
    return least(exclamations, lit(MOST_EXCLAMATIONS)) * EXCLAMATION_EMPHASIS + (
        when(questions <= 1, 0.0)
        .when(questions <= MOST_QUESTIONS, questions * QUESTION_EMPHASIS)
        .otherwise(MANY_QUESTIONS_EMPHASIS)
    )
