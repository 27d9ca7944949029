"""Tests for lexicon scores against hand-computed values and for the trained classifier's accuracy."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col

from brandmood import schemas
from brandmood.functions.labels import score_to_label
from brandmood.operators.learned_sentiment import SentimentModel
from brandmood.operators.sentiment import Lexicon
from brandmood.operators.social_rules import SocialLexicon
from brandmood.plans.classifier_training import train_and_test
from brandmood.queries import ingest, ingest_sql, learning
from tests.support import (
    LEXICON,
    collect_column_by_key,
    make_df,
    make_post_row,
    make_posts_df,
    records,
    run_sql,
    make_texts_df,
    to_sorted_tuples,
)

# Expected raw score for each text: the sum of its token contributions before normalization.
PLAIN_RAW_SCORES = {
    "": 0,
    "very not": 0,
    "good bad": 2 - 2.5,
    "ÜBER": 0.7,
    "very good": 2 + 0.293,
    "very bad": -2.5 - 0.293,
    "barely, so good": 2 - 0.293 * 0.95,
    "very very very good": 2 + 0.293 * (1 + 0.95 + 0.9),
    "very a b c good": 2,
    "isn't very good": (2 + 0.293) * -0.74,
    "not not. good": 2 * -0.74,
    "not a b c good": 2,
    "goodness good's": 0,
    "filler " * 20_000 + "not bad": -2.5 * -0.74,
}
SOCIAL_RAW_SCORES = {
    "so GOOD": 2 + 0.733,
    "SO GOOD": 2,
    "VERY bad": -2.5 - 0.293 - 0.733,
    "good!!": 2 + 2 * 0.292,
    "bad!!!!!!": -2.5 - 4 * 0.292,
    "nothing!!!": 0,
    "good?": 2,
    "good??": 2 + 2 * 0.18,
    "good?????": 2 + 0.96,
    "good but bad": 2 * 0.5 - 2.5 * 1.5,
    "a Waste of money": -2.7,
    "the bombastic one": 0,
    "not top notch": 2.7 * -0.74,
    "kind of good": 2 - 0.293,
    "not only good": 2,
    "never so good": 2 + 0.293,
    "the least good": 2 * -0.74,
    "At least good": 2,
    "new phone :)": 2.0,
    "see http://x.example/:(a": 0,
    "phone😡😡": 2 * -2.9,
    "isn’t good": 2 * -0.74,
}


def normalize_scores(raw_scores: dict[str, float]) -> list[float]:
    return [
        round(score / math.sqrt(score * score + 15), 4) for score in raw_scores.values()
    ]


def test_boosters_and_negations_apply_within_three_tokens(spark, any_table_size):
    lexicon = Lexicon(make_df(spark, LEXICON, schemas.LEXICON))
    assert collect_column_by_key(
        lexicon.score(make_texts_df(spark, PLAIN_RAW_SCORES)), "score"
    ) == normalize_scores(PLAIN_RAW_SCORES)


def test_score_at_threshold_is_neutral(spark):
    scores = make_df(
        spark, enumerate([-0.2501, -0.25, 0.0, 0.25, 0.2501]), "id int, score double"
    )
    labelled = scores.withColumn("result", score_to_label(col("score")))
    assert collect_column_by_key(labelled, "result") == [
        "neg",
        "neu",
        "neu",
        "neu",
        "pos",
    ]


def test_social_rules_extend_base_rules(spark, any_table_size):
    raw_scores = PLAIN_RAW_SCORES | SOCIAL_RAW_SCORES
    scored = SocialLexicon(make_df(spark, LEXICON, schemas.LEXICON)).score(
        make_texts_df(spark, raw_scores)
    )
    assert dict(zip(raw_scores, collect_column_by_key(scored, "score"))) == dict(
        zip(raw_scores, normalize_scores(raw_scores))
    )


def test_lexicon_overrides_built_in_symbol(spark):
    lexicon = make_df(
        spark, [(":)", -1.0, "word"), ("🍋", -2.0, "word")], schemas.LEXICON
    )
    raw_scores = {":) 🍋": -3.0}
    assert collect_column_by_key(
        SocialLexicon(lexicon).score(make_texts_df(spark, raw_scores)), "score"
    ) == normalize_scores(raw_scores)


def test_custom_social_lexicon_matches_longest_idioms_and_emoticons(spark):
    idioms = [
        ("isn't bad", 1.0, "idiom"),
        ("isn't bad either", 1.5, "idiom"),
        ("nothing but déjà vu", -2.0, "idiom"),
    ]
    social_entries = make_df(
        spark,
        [*idioms, ("xD", 2.0, "emoticon"), (":\\", -1.0, "emoticon")],
        schemas.LEXICON,
    )
    raw_scores = {
        "isn't bad": 1.0,
        "Isn't bad either": 1.5,
        "good, nothing but DÉJÀ vu": 0,
        "xD :\\": 1.0,
        "xDx": 0,
    }
    lexicon = SocialLexicon(make_df(spark, LEXICON, schemas.LEXICON), social_entries)
    assert collect_column_by_key(
        lexicon.score(make_texts_df(spark, raw_scores)), "score"
    ) == normalize_scores(raw_scores)


def test_social_rules_score_every_valid_message(spark, sample_dir):
    baseline_labels = {
        row["msg_id"]: row["result"]
        for row in run_sql(sample_dir, ingest_sql.POST_SENTIMENT)
    }
    rows = records(ingest.sentiment_full_rules(spark, str(sample_dir)))
    assert sorted(row["msg_id"] for row in rows) == sorted(baseline_labels)
    assert all(-1 <= row["score"] <= 1 for row in rows)
    assert (
        0.7
        < sum(row["result"] == baseline_labels[row["msg_id"]] for row in rows)
        / len(rows)
        < 1
    )


def test_trained_classifier_beats_majority_class_baseline(spark, sample_dir):
    rows = records(learning.sentiment_classifier(spark, str(sample_dir)))
    holdout_sql = "FROM posts WHERE post_id % 5 = 0 AND text IS NOT NULL AND result IN ('neg', 'neu', 'pos')"
    assert Counter(row["post_id"] for row in rows) == Counter(
        row["post_id"] for row in run_sql(sample_dir, holdout_sql)
    )
    majority_count = max(Counter(row["result"] for row in rows).values())
    assert sum(
        row["predicted"] == row["result"] for row in rows
    ) > majority_count + 0.15 * len(rows)
    assert all(1 / 3 <= row["confidence"] <= 1 for row in rows)


def test_training_excludes_holdout_and_reloaded_model_matches(spark, tmp_path):
    training_rows = [
        make_post_row(1, text="lovely", result="pos"),
        make_post_row(2, text="not lovely", result="neg"),
    ] * 5
    posts = make_posts_df(
        spark, training_rows + [make_post_row(5, text="lovely", result="neu")] * 50
    )
    [(predicted, confidence)] = set(
        to_sorted_tuples(
            train_and_test(posts, str(tmp_path)), "predicted", "confidence"
        )
    )
    assert predicted == "pos"

    reloaded_predictions = SentimentModel.load(spark, str(tmp_path)).predict(
        make_texts_df(spark, ["Lovely", "never lovely"])
    )
    assert collect_column_by_key(reloaded_predictions, "predicted") == ["pos", "neg"]
    assert collect_column_by_key(reloaded_predictions, "confidence")[
        0
    ] == pytest.approx(confidence)


def test_predictions_are_null_without_training_rows(spark, tmp_path):
    predictions = train_and_test(
        make_posts_df(spark, [make_post_row(10)]), str(tmp_path)
    )
    assert to_sorted_tuples(predictions) == [(10, "Acme", "neg", None, None)]
