"""Classify parsed posts and convert them to the post store schema."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from brandmood import schemas
from brandmood.operators.brands import BrandList
from brandmood.operators.parsing import parse_messages
from brandmood.operators.sentiment import Lexicon
from brandmood.operators.social_rules import SocialLexicon
from brandmood.operators.transliteration import AsciiMap
from brandmood.sources.catalog import Catalog


class Classifier:
    """Classifies posts using a catalog's brand list, lexicon and ASCII map, loaded lazily and reused across batches.

    With ``social_rules``, scoring also accounts for capitalization, punctuation, "but", idioms, emoticons and emoji,
    including entries from the catalog's ``social_lexicon`` if present.
    """

    def __init__(self, catalog: Catalog, social_rules: bool = False):
        self._catalog = catalog
        self._social_rules = social_rules

    @cached_property
    def brands(self) -> BrandList:
        """The tracked brands."""
        return BrandList(self._catalog.read("brands"))

    @cached_property
    def lexicon(self) -> Lexicon:
        """The sentiment lexicon."""
        catalog = self._catalog
        entries = self._catalog.read("lexicon")
        if not self._social_rules:
            return Lexicon(entries)
        return SocialLexicon(
            entries,
            catalog.read("social_lexicon") if catalog.has("social_lexicon") else None,
        )

    @cached_property
    def ascii_map(self) -> AsciiMap:
        """The ASCII transliteration map applied to stored text."""
        return AsciiMap(self._catalog.read("ascii_map"))

    def label(self, posts: DataFrame) -> DataFrame:
        """Return the posts that mention a brand, with ``brand``, ``score`` and ``result`` columns added."""
        return self.lexicon.score(self.brands.branded(posts))

    def classify(self, posts: DataFrame) -> DataFrame:
        """Return labelled posts in the store schema, transliterating text to ASCII only after matching and scoring."""
        return select_store_columns(self._in_ascii(self.label(posts)))

    def triage(self, messages: DataFrame) -> DataFrame:
        """Parse and ``classify`` messages in a single pass, retaining rejected rows for quarantine.

        Split the result with ``select_store_columns(accepted(...))`` and ``rejected(...)``.
        """
        matched_or_rejected = self.brands.match(parse_messages(messages)).filter(
            "brand IS NOT NULL OR reason IS NOT NULL"
        )
        return self._in_ascii(
            self.lexicon.score(
                matched_or_rejected.drop("quoted_id", "quoted_text", "matched_in")
            )
        )

    def _in_ascii(self, posts: DataFrame) -> DataFrame:
        transliterated = self.ascii_map.transliterate(posts).drop(
            "text", "replaced", "dropped"
        )
        return transliterated.withColumnRenamed("ascii_text", "text")


def select_store_columns(posts: DataFrame) -> DataFrame:
    """Select the post store's columns from classified posts."""
    return posts.withColumnRenamed("score", "sentiment_score").selectExpr(
        *schemas.column_names(schemas.STORED_POSTS)
    )
