"""Tests that each query with a DuckDB reference statement returns the same rows as that statement."""

import importlib

import pytest

from brandmood.queries.index import discover_queries
from tests.support import assert_same_rows, make_catalog, run_sql

STATEMENTS = {
    name: statement
    for name, query in discover_queries().items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

# Together, these cover every lookup, dictionary and ranking with a separate code path for large tables.
SIZE_DEPENDENT_QUERIES = (
    "stream_topic_assign",
    "stream_dedup_posts",
    "quote_chain_brand",
    "brand_match_losses",
    "range_report",
    "post_term_vectors",
    "corpus_summary",
    "topic_coherence",
)


def get_selected_queries(request) -> list[str]:
    """Return the query names of the tests that pytest selected in the requesting class."""
    return [
        test.callspec.params["name"]
        for test in request.session.items
        if test.cls is request.cls
    ]


class TestSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, start_queries, spark, sample_dir):
        return start_queries(spark, sample_dir, get_selected_queries(request))

    @pytest.mark.parametrize("name", STATEMENTS)
    def test_same_rows(self, results, sample_dir, name):
        expected = run_sql(sample_dir, STATEMENTS[name])
        assert expected
        assert_same_rows(results[name].result(), expected)


class TestAwkwardTablesInAFarTimeZone:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, start_queries, far_spark, awkward_dir):
        return start_queries(far_spark, awkward_dir, get_selected_queries(request))

    @pytest.mark.parametrize("name", STATEMENTS)
    def test_same_rows(self, results, awkward_dir, name):
        expected = run_sql(awkward_dir, STATEMENTS[name])
        assert expected
        assert_same_rows(results[name].result(), expected)


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, start_queries, spark, tmp_path_factory):
        catalog = make_catalog(
            spark, tmp_path_factory.mktemp("empty"), brands=[], lexicon=[], ascii_map=[]
        )
        return start_queries(spark, catalog.folder, get_selected_queries(request))

    @pytest.mark.parametrize("name", discover_queries())
    def test_no_rows(self, results, name):
        assert results[name].result() == []


def test_same_rows_when_tables_exceed_broadcast_threshold(
    start_queries, spark, awkward_dir, large_tables
):
    for name, future in start_queries(
        spark, awkward_dir, SIZE_DEPENDENT_QUERIES
    ).items():
        assert_same_rows(future.result(), run_sql(awkward_dir, STATEMENTS[name]))
