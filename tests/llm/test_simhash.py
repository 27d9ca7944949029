import random
from collections import Counter

import pytest

from brandmood.llm import queries
from brandmood.llm.components import find_connected_components
from brandmood.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.llm import plain
from tests.llm.corpus import collect_multiset, make_edge_case_rows


def test_query_matches_all_pairs_reference(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: plain.simhash(text) for doc_id, text in sample_texts.items()
    }
    roots = plain.find_near_duplicate_components(fingerprints, 2)
    expected = Counter(
        (doc_id, f"{fingerprints[doc_id]:016x}", roots[doc_id])
        for doc_id in fingerprints
    )
    assert collect_multiset(queries.near_duplicates(spark, str(sample_dir))) == expected


@pytest.mark.parametrize(
    ("distance", "bucket_limit"),
    [(0, 32), (1, 32), (2, 1000), (2, 3), (2, 1), (3, 1000), (3, 2)],
)
def test_edges_yield_same_components_as_hamming_distance_reference(
    spark, distance, bucket_limit
):
    rng = random.Random(distance)
    values = [0, 2**64 - 1]
    for _ in range(250):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
    signed_values = {value - 2**64 * (value >= 2**63) for value in values}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed_values], "fingerprint bigint"
    )
    edges = link_fingerprints(
        fingerprints_df, SimHashSettings(3, distance, bucket_limit)
    ).collect()
    assert plain.components(
        signed_values, edges
    ) == plain.find_near_duplicate_components(
        {value: value for value in signed_values}, distance
    )


def test_connected_components_handle_long_chain_star_and_duplicate_edges(spark):
    chain = random.Random(0).sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(100, 300)),
        (1000, 1001),
        (1001, 1000),
        (7, 7),
    ]
    roots = plain.components({node for edge in edges for node in edge}, edges)
    components_df = find_connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    assert collect_multiset(components_df) == Counter(
        (node, root) for node, root in roots.items() if node != root
    )


def test_edge_case_rows(odd_docs):
    rows = sorted(make_edge_case_rows(), key=lambda row: plain.nulls_last_key(row[0]))
    fingerprints = dict(enumerate(plain.simhash(text) for _, text in rows))
    roots = plain.find_near_duplicate_components(fingerprints, 2)
    actual = find_near_duplicates(odd_docs).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id, row.kept)
        for row in actual
    ) == Counter(
        (rows[i][0], fingerprints[i], rows[root][0], i == root)
        for i, root in roots.items()
    )
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        rows[root] for root in set(roots.values())
    )


def test_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []
