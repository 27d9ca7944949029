"""Seed data for a new installation: the brand list, sentiment lexicon and ASCII transliteration map."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit, lower

from brandmood import schemas

WORD_LIST_SCHEMA = "term string, valence double"

# Common English modifiers that intensify, dampen or negate the following words, and the published booster increment.
INTENSIFIERS = "absolutely completely deeply especially extremely highly incredibly really so totally truly very"
DAMPENERS = (
    "almost barely hardly kinda marginally partly scarcely slightly somewhat sorta"
)
NEGATIONS = (
    "ain't aren't can't cannot couldn't didn't doesn't don't hadn't hasn't haven't isn't neither never no none nor "
    "not nothing shouldn't wasn't weren't without won't wouldn't"
)
BOOSTER_INCREMENT = 0.293

# A small default English lexicon for posts about products and services, keyed by valence.
STARTER_WORDS = {
    3.0: "amazing awesome best brilliant excellent fantastic love loved loves outstanding perfect superb wonderful",
    2.0: "beautiful delighted enjoy enjoyed excited favorite favourite friendly fun glad good great happy helpful "
    "impressed impressive lovely nice pleased recommend reliable satisfied thank thanks",
    1.0: "affordable better comfortable cool decent easy fair fast fine fixed improved quick smooth solid useful worth",
    -1.0: "bug confusing delay delayed expensive glitch issue issues late meh missing noisy slow waiting",
    -2.0: "angry annoyed annoying bad broke broken buggy crash crashed crashes disappointed disappointing fail failed "
    "faulty frustrated frustrating overpriced poor problem problems rude sad ugly unhappy unreliable useless worse",
    -3.0: "awful disaster disgusting fraud furious garbage hate hated hates horrible nightmare scam terrible worst",
}

# Letters and symbols that have no Unicode decomposition to ASCII.
ASCII_REPLACEMENTS = {
    "ß": "ss",
    "Æ": "AE",
    "æ": "ae",
    "Œ": "OE",
    "œ": "oe",
    "Ø": "O",
    "ø": "o",
    "Đ": "D",
    "đ": "d",
    "Ð": "D",
    "ð": "d",
    "Þ": "Th",
    "þ": "th",
    "Ł": "L",
    "ł": "l",
    "ı": "i",
    "‘": "'",
    "’": "'",
    "“": '"',
    "”": '"',
    "«": "<<",
    "»": ">>",
    "‐": "-",
    "–": "-",
    "—": "--",
    "⁄": "/",
    "×": "x",
    "•": "*",
    "€": "EUR",
    "©": "(c)",
    "®": "(r)",
}


def build_brand_table(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Build the deduplicated table of tracked brands, using input order as precedence."""
    return spark.createDataFrame(
        [(name, rank) for rank, name in enumerate(dict.fromkeys(names), 1)],
        schemas.BRANDS,
    )


def lexicon_from_word_list(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Build a lexicon from the English modifiers and the word list at ``path``, defaulting to ``STARTER_WORDS``.

    The file is tab-separated, with a term followed by its valence from -4 to 4. Malformed lines and extra fields are
    ignored. Terms are lowercased, and the valences of duplicate terms are averaged.
    """
    groups = [
        (INTENSIFIERS, BOOSTER_INCREMENT, "booster"),
        (DAMPENERS, -BOOSTER_INCREMENT, "booster"),
        (NEGATIONS, 0.0, "negation"),
    ]
    modifier_rows = [
        (term, valence, kind)
        for terms, valence, kind in groups
        for term in terms.split()
    ]
    modifiers = spark.createDataFrame(modifier_rows, schemas.LEXICON)
    if path:
        raw_words = spark.read.csv(path, schema=WORD_LIST_SCHEMA, sep="\t", quote="")
    else:
        default_rows = [
            (term, valence)
            for valence, terms in STARTER_WORDS.items()
            for term in terms.split()
        ]
        raw_words = spark.createDataFrame(default_rows, WORD_LIST_SCHEMA)
    words = (
        raw_words.dropna()
        .groupBy(lower("term").alias("term"))
        .agg(avg("valence").alias("valence"), lit("word").alias("kind"))
    )
    return modifiers.unionByName(words.join(modifiers, "term", "anti"))


def build_ascii_map(spark: SparkSession) -> DataFrame:
    """Build the ASCII transliteration map using NFKD normalization, ``ASCII_REPLACEMENTS`` and accent stripping."""
    translation_table = str.maketrans(ASCII_REPLACEMENTS)
    rows = []
    for char in map(chr, range(128, sys.maxunicode + 1)):
        if char in ASCII_REPLACEMENTS or unicodedata.decomposition(char):
            decomposed = unicodedata.normalize("NFKD", char).translate(
                translation_table
            )
            replacement = "".join(
                part for part in decomposed if not unicodedata.combining(part)
            )
            if replacement.isascii():
                rows.append((char, replacement))
    return spark.createDataFrame(rows, schemas.ASCII_MAP)
