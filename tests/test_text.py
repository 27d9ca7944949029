"""Check tokenization, stemming and ASCII transliteration against plain Python. Edge-case texts are synthetic."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from brandmood import schemas
from brandmood.functions.stemming import (
    DERIVATIONAL_SUFFIXES,
    DOUBLE_SUFFIXES,
    FINAL_SUFFIXES,
    porter_stem,
)
from brandmood.functions.text import topic_tokens
from brandmood.operators.transliteration import AsciiMap
from tests.plain_stemmer import reference_stem
from tests.support import (
    ASCII_MAP,
    collect_column_by_key,
    make_df,
    reference_tokenize,
    make_texts_df,
    to_sorted_tuples,
)

texts_strategy = st.lists(
    st.text("abcdeABCÉß𝐛ぬ" * 3 + " \t\n\v\f\r;,#!'1\u00a0\u0301😀", max_size=40),
    min_size=30,
    max_size=60,
)

# Examples from Porter's paper, with all stemming steps applied.
EXPECTED_STEMS = {
    "caresses": "caress",
    "ponies": "poni",
    "cats": "cat",
    "feed": "feed",
    "agreed": "agre",
    "plastered": "plaster",
    "bled": "bled",
    "motoring": "motor",
    "sing": "sing",
    "conflated": "conflat",
    "sized": "size",
    "hopping": "hop",
    "falling": "fall",
    "fizzed": "fizz",
    "filing": "file",
    "happy": "happi",
    "sky": "sky",
    "relational": "relat",
    "rational": "ration",
    "vietnamization": "vietnam",
    "sensibiliti": "sensibl",
    "electrical": "electr",
    "adoption": "adopt",
    "replacement": "replac",
    "rate": "rate",
    "cease": "ceas",
    "controll": "control",
    "roll": "roll",
    "generalizations": "gener",
    "oscillators": "oscil",
}


def evaluate_expression(spark, texts, expression) -> list:
    return collect_column_by_key(
        make_texts_df(spark, texts).withColumn("value", expression), "value"
    )


def test_tokens_with_non_letter_characters_are_dropped(spark):
    texts = [
        "#Battery died;again,TODAY",
        "great! @name http://x.example don't 4ever the",
        "no\u00a0break",
        "",
        None,
    ]
    assert evaluate_expression(spark, texts, topic_tokens("text")) == [
        ["battery", "died", "again", "today"],
        [],
        [],
        [],
        [],
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(texts_strategy)
def test_tokenizer_matches_reference_on_arbitrary_text(spark, texts):
    assert evaluate_expression(spark, texts, topic_tokens("text")) == [
        reference_tokenize(text) for text in texts
    ]


def test_stemmer_matches_published_examples(spark):
    expected = EXPECTED_STEMS | {"étés": "étés", "straßes": "straßes"}
    assert (
        dict(
            zip(
                expected, evaluate_expression(spark, expected, porter_stem(col("text")))
            )
        )
        == expected
    )
    assert {word: reference_stem(word) for word in EXPECTED_STEMS} == EXPECTED_STEMS


def test_stemmer_matches_reference_for_every_suffix(spark):
    rng = random.Random(5)
    suffixes = [
        *DOUBLE_SUFFIXES,
        *DERIVATIONAL_SUFFIXES,
        *FINAL_SUFFIXES,
        "sion",
        "tion",
        "at",
        "bl",
        "iz",
        "ll",
        "yy",
        "",
    ]
    endings = ["", "", "s", "es", "ies", "sses", "ed", "eed", "ing", "y", "e"]
    words = [
        "".join(rng.choices("aeiouyybcdlmstwxz", k=rng.randint(1, 6)))
        + suffix
        + rng.choice(endings)
        for suffix in suffixes + [""] * 20
        for _ in range(120)
    ]
    assert dict(
        zip(words, evaluate_expression(spark, words, porter_stem(col("text"))))
    ) == {w: reference_stem(w) for w in words}


def test_transliteration_replaces_or_drops_non_ascii_code_points(spark, any_table_size):
    texts_df = make_texts_df(
        spark,
        [
            "",
            " plain\t'text' ",
            "Café über Straße",
            "e\u0301\u200b😀 €5",
            "𝐛" * 30_000 + "!",
        ],
    )
    transliterated_df = AsciiMap(
        make_df(spark, ASCII_MAP, schemas.ASCII_MAP)
    ).transliterate(texts_df)
    assert to_sorted_tuples(
        transliterated_df, "id", "ascii_text", "replaced", "dropped"
    ) == [
        (0, "", 0, 0),
        (1, " plain\t'text' ", 0, 0),
        (2, "Cafe uber Strasse", 3, 0),
        (3, "e EUR5", 2, 2),
        (4, "b" * 30_000 + "!", 30_000, 0),
    ]
