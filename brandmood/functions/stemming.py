"""The Porter stemmer ("An algorithm for suffix stripping", 1980) as Spark expressions.

A ``y`` that acts as a consonant is first replaced with ``Y``. Vowels and consonants are then plain character classes,
and the paper's conditions on a stem become regular expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    str_to_map,
    transform,
    translate,
    try_element_at,
    when,
)

VOWEL = "[aeiouy]"
CONSONANT = "[^aeiouy]"
# A stem's measure is its number of vowel-consonant sequences.
SYLLABLE = f"{CONSONANT}*+{VOWEL}++{CONSONANT}"
MEASURE_ABOVE_0 = f"{SYLLABLE}.*"
MEASURE_ABOVE_1 = f"{SYLLABLE}{SYLLABLE}.*"
HAS_VOWEL = f"{CONSONANT}*+{VOWEL}.*"
SHORT_STEM = f"{CONSONANT}++{VOWEL}[^aeiouywxY]"

# Suffixes and their replacements for steps 2, 3 and 4 of the paper.
DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
FINAL_SUFFIXES = "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split()


def _mark_consonant_y(word: Column) -> Column:
    return regexp_replace(word, f"(^|{VOWEL})y", "$1Y")


def _drop_plural(word: Column) -> Column:
    return regexp_replace(word, "(?<=ss|i)es$|(?<!s)s$", "")


def _drop_participle(word: Column) -> Column:
    stem = regexp_replace(word, "(ed|ing)$", "")
    return (
        when(
            word.endswith("eed"),
            regexp_replace(word, f"^({MEASURE_ABOVE_0})eed$", "$1ee"),
        )
        .when(~word.rlike(f"^{HAS_VOWEL}(ed|ing)$"), word)
        .when(stem.rlike(f"(at|bl|iz|^{SHORT_STEM})$"), concat(stem, lit("e")))
        .otherwise(regexp_replace(stem, r"([^aeiouylsz])\1$", "$1"))
    )


def _final_y_to_i(word: Column) -> Column:
    return regexp_replace(word, f"^({HAS_VOWEL})[yY]$", "$1i")


def _replace_longest_suffix(replacements: Mapping[str, str], word: Column) -> Column:
    suffix_pattern = f"({'|'.join(replacements)})$"
    stem = regexp_replace(word, suffix_pattern, "")
    suffix_map = str_to_map(
        lit(",".join(f"{old}:{new}" for old, new in replacements.items()))
    )
    replaced = concat(
        stem, try_element_at(suffix_map, regexp_extract(word, suffix_pattern, 1))
    )
    return when(
        word.rlike(suffix_pattern) & stem.rlike(f"^{MEASURE_ABOVE_0}"), replaced
    ).otherwise(word)


def _drop_final_suffix(word: Column) -> Column:
    stem = regexp_replace(word, f"({'|'.join(FINAL_SUFFIXES)})$", "")
    return when(
        stem.rlike(f"^{MEASURE_ABOVE_1}") & ~word.rlike("[^st]ion$"), stem
    ).otherwise(word)


def _drop_final_e(word: Column) -> Column:
    return regexp_replace(word, f"^(?!{SHORT_STEM}e$)({MEASURE_ABOVE_0})e$", "$1")


def _undouble_final_l(word: Column) -> Column:
    return regexp_replace(word, f"^(?={MEASURE_ABOVE_1})(.*l)l$", "$1")


STEPS: tuple[Callable[[Column], Column], ...] = (
    _mark_consonant_y,
    _drop_plural,
    _drop_participle,
    _final_y_to_i,
    partial(_replace_longest_suffix, DOUBLE_SUFFIXES),
    partial(_replace_longest_suffix, DERIVATIONAL_SUFFIXES),
    _drop_final_suffix,
    _drop_final_e,
    _undouble_final_l,
)


def porter_stem(token: Column) -> Column:
    """Stem a lowercase token. Tokens with characters outside a-z are returned unchanged."""
    # Wrap the word in a single-element array so each step is evaluated once, however often the next references it.
    word_array = array(token)
    for step in STEPS:
        word_array = transform(word_array, step)
    return when(
        token.rlike(r"\A[a-z]++\z"), translate(get(word_array, 0), "Y", "y")
    ).otherwise(token)
