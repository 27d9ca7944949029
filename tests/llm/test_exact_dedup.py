from collections import Counter

import duckdb
import pytest

from brandmood.llm import queries, queries_sql
from brandmood.llm.exact_dedup import drop_exact_duplicates, find_duplicates
from tests.llm.corpus import collect_multiset, documents, make_edge_case_rows


def expected_verdicts(rows):
    ids_by_text = {}
    for doc_id, text in rows:
        ids_by_text.setdefault(text or "", []).append(doc_id)
    for ids in ids_by_text.values():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        for position, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), position == ids.index(keep_id)


def test_exact_duplicates_query_matches_sql_reference(spark, sample_dir):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
    expected = Counter(conn.execute(queries_sql.EXACT_DUPLICATES).fetchall())
    assert (
        collect_multiset(queries.exact_duplicates(spark, str(sample_dir))) == expected
    )


def test_handles_edge_case_rows(odd_docs):
    assert collect_multiset(find_duplicates(odd_docs)) == Counter(
        expected_verdicts(make_edge_case_rows())
    )


@pytest.mark.parametrize("sieve_bits", [1, 2**20])
def test_distinguishes_texts_with_same_length_and_prefix(spark, sieve_bits):
    texts = [
        "same start, one end",
        "same start, two end",
        "Same start, one end",
        "same start, one end ",
        "é",
        "é",
    ]
    rows = list(enumerate(texts + texts[:1] * 200))
    result_df = find_duplicates(
        documents(spark, rows), prefix_bytes=4, sieve_bits=sieve_bits
    )
    assert collect_multiset(result_df) == Counter(expected_verdicts(rows))


def test_computes_full_hash_only_for_duplicate_candidates(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        "brandmood.llm.groups.stored",
        lambda df: captured_dfs.append(df) or df.checkpoint(),
    )
    find_duplicates(
        documents(spark, list(enumerate(["abc1", "abc2", "xyz1", "abc11"]))),
        prefix_bytes=3,
    )
    assert collect_multiset(
        captured_dfs[0].filter("digest IS NOT NULL"), "doc_id"
    ) == Counter([(0,), (1,)])


def test_deduplication_keeps_one_unchanged_row_per_text(odd_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert collect_multiset(deduplicated_df) <= collect_multiset(odd_docs)
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        (row[0],) for row in expected_verdicts(make_edge_case_rows()) if row[3]
    )


def test_handles_empty_input(no_docs):
    assert (
        find_duplicates(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )
