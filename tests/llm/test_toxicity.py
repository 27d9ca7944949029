import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from brandmood.llm import gru, queries
from brandmood.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from brandmood.llm.toxicity_model import ToxicitySettings
from brandmood.llm.word_inputs import TokenizedTexts
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Nonsense placeholders for toxic terms.
TOXIC_WORDS = ["grawlix", "quimp", "nittle"]
SIMILAR_BENIGN_WORDS = ["green", "quiet", "little"]


@pytest.fixture(scope="module")
def model(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        words = [
            *generate_text(doc_id, rng.randint(5, 120)).split(),
            rng.choice(SIMILAR_BENIGN_WORDS),
        ]
        if doc_id % 4 == 0:
            words.insert(
                rng.randrange(len(words) + 1),
                rng.choice(TOXIC_WORDS) + rng.choice(["", "y", "er", "ish"]),
            )
        rows.append((doc_id, " ".join(words)))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
        (500, 0),
    ]
    docs_df = documents(spark, [*rows, rows[3], (500, None)])
    return train_toxicity(
        docs_df,
        spark.createDataFrame(labels, LABELS_SCHEMA),
        ToxicitySettings(steps=150),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(np.float64)
        for name, value in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.standard_normal((5, 4, 3))
    logit_grads = rng.standard_normal(4)
    word_mask = np.arange(5)[:, None] < [5, 1, 3, 5]
    weight_grads, input_grads = gru.backward(
        weights, gru.forward(weights, inputs, word_mask, for_training=True), logit_grads
    )
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_logits = gru.forward(weights, inputs, word_mask).logits
            values[index] += 1e-7
            delta = (
                gru.forward(weights, inputs, word_mask).logits - base_logits
            ) @ logit_grads
            assert gradient[index] == pytest.approx(delta / 1e-7, abs=1e-5)


def test_windows_overlap_and_cover_every_word():
    words = TokenizedTexts.of(pa.array(["A b, a-B é", "", "c d e f g h i j", "k"]))
    starts, ends, counts = words.window_starts(np.arange(4), size=4, stride=3)
    assert words.codes[:5].tolist() == [0, 1, 0, 1, 2]
    assert list(zip(starts, ends)) == [
        (0, 4),
        (1, 5),
        (5, 9),
        (8, 12),
        (9, 13),
        (13, 14),
    ]
    assert counts.tolist() == [2, 0, 3, 1]


def test_detects_single_toxic_word_at_any_position_or_with_unseen_suffix(model):
    clean_text = generate_text(1000, 5000)
    texts = [
        f"QUIMP! {clean_text} {clean_text}",
        f"{clean_text} grawlix {clean_text}",
        f"{clean_text} {clean_text} nittle",
        f"{clean_text} grawlixing",
    ]
    assert (
        model.score(pa.array(texts)).min()
        > 0.3
        > model.score(pa.array([clean_text]))[0]
    )


def test_edge_case_rows_and_empty_input(spark, model, odd_docs, no_docs):
    scored_rows = score_toxicity(odd_docs, model).collect()
    assert Counter((row.doc_id, row.text) for row in scored_rows) == Counter(
        make_edge_case_rows()
    )
    assert all(
        0 <= row.score < 0.3 if row.text else row.score == 0 for row in scored_rows
    )
    assert collect_multiset(
        drop_toxic(odd_docs.union(documents(spark, [(1, "you quimp")])), model, 0.3)
    ) == collect_multiset(odd_docs)
    assert score_toxicity(no_docs, model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0), (4, 0)]])
def test_scores_are_near_zero_without_positive_labels(spark, odd_docs, labels):
    baseline_model = train_toxicity(
        odd_docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert (
        baseline_model.score(pa.array(["quimp", generate_text(1, 80), ""])).max()
        < 0.001
    )


def test_query_is_accurate_on_held_out_labels(spark, sample_dir):
    data_dir = sample_dir.with_name("sf0.1")
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, str(data_dir)).collect()
    assert len(rows) == len(read_table_rows(data_dir, "documents", "doc_id"))
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
