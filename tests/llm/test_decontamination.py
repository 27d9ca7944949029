import hashlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from brandmood.llm import queries
from brandmood.llm.automaton import SuffixAutomaton
from brandmood.llm.decontamination import (
    ContaminationRule,
    decontaminate,
    find_contamination,
)
from tests.llm import plain
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"
short_text_strategy = st.lists(st.sampled_from("abc"), max_size=12).map(" ".join)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(short_text_strategy, max_size=5),
    st.lists(st.sampled_from("abcd"), max_size=40).map(" ".join),
    st.integers(1, 6),
)
def test_automaton_matches_ngram_reference(items, text, ngram_size):
    automaton = SuffixAutomaton(
        [(item_id, item.split()) for item_id, item in enumerate(items)], ngram_size
    )
    result = automaton.match(text.split())
    [(_, matched_positions, item_ids)] = plain.find_benchmark_matches(
        [text], enumerate(items), ngram_size
    )
    assert [position for span in result.spans for position in range(*span)] == sorted(
        matched_positions
    )
    assert sorted(map(str, result.items)) == item_ids


def test_benchmark_overlap_query_matches_ngram_reference(
    spark, sample_dir, sample_texts
):
    matches = plain.find_benchmark_matches(
        sample_texts.values(),
        read_table_rows(sample_dir, "benchmark", "item_id", "text"),
        13,
    )
    expected = Counter(
        (
            doc_id,
            n_words,
            len(positions),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            0 < 20 * len(positions) >= n_words,
        )
        for doc_id, (n_words, positions, ids) in zip(sample_texts, matches)
    )
    assert any(row[-1] for row in expected)
    assert (
        collect_multiset(
            queries.benchmark_overlap(spark, str(sample_dir)).drop("longest_match")
        )
        == expected
    )


@pytest.mark.parametrize("automaton_bytes", [2**20, 150])
def test_handles_edge_cases_in_single_and_multiple_passes(
    spark, odd_docs, automaton_bytes
):
    words = generate_text(1, 80).split()
    items = [
        (10, " ".join(words[:20])),
        (9, "; ".join(words[15:40])),
        (9, "YES, no"),
        (None, "x"),
        (3, None),
        (4, "?"),
    ]
    rule = ContaminationRule(automaton_bytes=automaton_bytes)
    results = find_contamination(
        odd_docs, spark.createDataFrame(items + items[:1], ITEMS_SCHEMA), rule
    ).collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(
        make_edge_case_rows()
    )
    for row, (n_words, matched_positions, item_ids) in zip(
        results, plain.find_benchmark_matches([row.text for row in results], items, 13)
    ):
        assert (row.n_words, row.n_hit, row.item_ids, row.doc) == (
            n_words,
            len(matched_positions),
            item_ids,
            "doc",
        )
        assert [position for span in row.spans for position in range(*span)] == sorted(
            matched_positions
        )


def test_drops_contaminated_documents_and_removes_long_spans(spark):
    item = " ".join(f"w{i}" for i in range(13))
    texts = [
        f"{generate_text(1, 247)} {item}",
        f"É {generate_text(1, 246)} ({item.upper()}) end",
        f"{generate_text(2, 99)} short one",
        None,
    ]
    rows = [(doc_id, text, -1) for doc_id, text in enumerate(texts)]
    docs_df = documents(spark, rows, "doc_id bigint, text string, n_chars bigint")
    cleaned_df = decontaminate(
        docs_df,
        spark.createDataFrame([(1, item), (2, "short one")], ITEMS_SCHEMA),
        length_column="n_chars",
    )
    expected_text = f"É {generate_text(1, 246)} () end"
    assert cleaned_df.dtypes == docs_df.dtypes
    assert collect_multiset(cleaned_df, "doc_id", "text", "n_chars") == Counter(
        [(1, expected_text, len(expected_text)), *rows[2:]]
    )


def test_handles_empty_documents_or_benchmark(spark, odd_docs, no_docs):
    assert (
        decontaminate(
            no_docs, spark.createDataFrame([(1, "a b")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert collect_multiset(
        decontaminate(odd_docs, spark.createDataFrame([], ITEMS_SCHEMA))
    ) == collect_multiset(odd_docs)
