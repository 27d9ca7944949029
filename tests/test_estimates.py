"""Tests that approximate queries stay within their stated error bounds."""

import math

import pytest

from brandmood.operators.terms import estimate_frequent_terms
from brandmood.queries.clusters_sql import CLUSTER_UNION
from brandmood.queries.ingest_sql import VALID_POSTS
from brandmood.queries.reports_sql import REQUEST_VALIDATION
from brandmood.queries.words_sql import TOKENS
from tests.support import group_rows, run_sql, to_sorted_tuples

APPROX_QUERIES = (
    "approx_cluster_users",
    "approx_range_authors",
    "approx_latency_percentiles",
    "approx_top_terms",
)


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(start_queries, spark, data_dir):
    return start_queries(spark, data_dir, APPROX_QUERIES)


def assert_close_audiences(estimated, exact, key_columns, distinct_count_columns):
    estimated = group_rows(estimated, *key_columns)
    exact = group_rows(exact, *key_columns)
    assert estimated.keys() == exact.keys()
    for key, [exact_row] in exact.items():
        [row] = estimated[key]
        assert row["num_posts"] == exact_row["num_posts"]
        for column in distinct_count_columns:
            assert row[column] == pytest.approx(exact_row[column], rel=0.05)


def test_approx_distinct_users_per_cluster(results, data_dir):
    exact_sql = f"""
        SELECT DISTINCT brand, result, topic, count(*) OVER (PARTITION BY brand, result, topic) AS num_posts,
               count(DISTINCT user_id) OVER (PARTITION BY brand, result, topic) AS cluster_users,
               count(DISTINCT user_id) OVER (PARTITION BY brand, result) AS result_users,
               count(DISTINCT user_id) OVER (PARTITION BY brand) AS brand_users
        FROM ({CLUSTER_UNION}) WHERE topic IS NOT NULL
    """
    key_columns = ("brand", "result", "topic")
    distinct_count_columns = ("cluster_users", "result_users", "brand_users")
    assert_close_audiences(
        results["approx_cluster_users"].result(),
        run_sql(data_dir, exact_sql),
        key_columns,
        distinct_count_columns,
    )


def test_approx_distinct_authors_in_date_range(results, data_dir):
    exact_sql = f"""
        SELECT request_id, count(post_id) AS num_posts, count(DISTINCT user_id) AS authors,
               count(DISTINCT user_id) FILTER (result = 'neg') AS critics
        FROM ({REQUEST_VALIDATION}) form
        LEFT JOIN posts ON posts.brand = form.brand AND created_date BETWEEN from_day AND to_day
        WHERE status = 'ok' GROUP BY request_id
    """
    estimated = results["approx_range_authors"].result()
    assert_close_audiences(
        estimated, run_sql(data_dir, exact_sql), ["request_id"], ["authors", "critics"]
    )


def test_approx_latency_percentiles(results, data_dir):
    exact_sql = f"""
        SELECT date_trunc('hour', ingest_ts) AS hour_start,
               list_sort(list(floor((epoch_us(ingest_ts) - epoch_us(created_at)) / 1000)::BIGINT)) AS latencies
        FROM ({VALID_POSTS}) GROUP BY ALL
    """
    latencies_by_hour = {
        row["hour_start"]: row["latencies"] for row in run_sql(data_dir, exact_sql)
    }
    rows = results["approx_latency_percentiles"].result()
    assert sorted(row["hour_start"] for row in rows) == sorted(latencies_by_hour)
    for row in rows:
        latencies = latencies_by_hour[row["hour_start"]]
        assert (row["deliveries"], row["max_ms"]) == (len(latencies), latencies[-1])
        for column, quantile in {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}.items():
            min_rank = math.floor((quantile - 0.005) * len(latencies))
            max_rank = math.ceil((quantile + 0.005) * len(latencies))
            assert row[column] in latencies[max(min_rank - 1, 0) : max_rank]


def test_finds_frequent_terms_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr("brandmood.operators.terms.SKETCHES_PER_MERGE", 2)
    text_expr = (
        "CASE WHEN id < 500 THEN 'early' WHEN id % 200 = 0 THEN 'steady' WHEN id % 260 = 1 THEN 'scarce' "
        "ELSE 'rare' || translate(string(id), '0123456789', 'abcdefghij') END AS text"
    )
    frequent_terms = estimate_frequent_terms(
        spark.range(100_000, numPartitions=5).selectExpr("'Acme' AS brand", text_expr)
    )
    assert dict(
        to_sorted_tuples(frequent_terms, "term", "est_occurrences")
    ) == pytest.approx({"early": 500, "steady": 497}, abs=100)


def test_approx_frequent_terms(results, data_dir):
    exact_sql = f"""
        SELECT brand, term, count(*) AS occurrences, (sum(count(*)) OVER (PARTITION BY brand))::BIGINT AS total
        FROM (SELECT brand, unnest({TOKENS}) AS term FROM posts) GROUP BY brand, term
    """
    estimated = group_rows(results["approx_top_terms"].result(), "brand", "term")
    for exact_row in run_sql(data_dir, exact_sql):
        frequency = exact_row["occurrences"] / exact_row["total"]
        rows = estimated.pop((exact_row["brand"], exact_row["term"]), [])
        assert frequency >= 0.004 if rows else frequency < 0.005
        for row in rows:
            assert row["total_tokens"] == exact_row["total"]
            assert (
                abs(row["est_occurrences"] - exact_row["occurrences"])
                <= 0.001 * exact_row["total"]
            )
    assert not estimated
