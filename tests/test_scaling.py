"""Tests that operators for large and skewed tables match the standard ones and produce the expected physical plans."""

import random
from collections import Counter
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    array,
    asc,
    col,
    desc,
    lit,
    row_number,
    spark_partition_id,
)

from brandmood.operators.leaders import latest_posts, rank_by_recency
from brandmood.operators.parsing import parse_valid_posts
from brandmood.operators.versions import deduplicate_posts
from brandmood.queries import reports
from brandmood.scaling.frames import materialize_with_sums
from brandmood.scaling.lookup import LookupDictionary, LookupTable
from brandmood.scaling.ranking import with_row_number
from brandmood.scaling.sieve import with_bloom_filter_flag
from brandmood.session import CHECKPOINT_SETTING, ensure_checkpoint_dir, new_work_dir
from brandmood.sources.catalog import Catalog
from tests.support import (
    DAY,
    assert_same_rows,
    collect_column_by_key,
    make_df,
    get_physical_plan,
    make_post_row,
    make_posts_df,
    to_sorted_tuples,
)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(spark, any_table_size, how):
    keys = [1] * 40 + [None] * 30 + [99] * 20 + list(range(20))
    df = make_df(
        spark, [(key, index) for index, key in enumerate(keys)], "key int, number int"
    )
    lookup_df = make_df(
        spark,
        [(key, f"v{key}") for key in (1, 1, 2, 3, 5, 50, None)],
        "key int, value string",
    )
    assert_same_rows(
        LookupTable(lookup_df, ["key"]).join(df, how), df.join(lookup_df, "key", how)
    )


def test_broadcasts_only_tables_below_size_threshold(spark, monkeypatch):
    monkeypatch.setattr("brandmood.scaling.lookup.BROADCAST_BYTES", 10_000)
    assert LookupTable(
        spark.range(10).withColumn("text", lit("short")), ["id"]
    ).is_small
    assert not LookupTable(
        spark.range(10).withColumn("text", array(lit("long" * 300))), ["id"]
    ).is_small
    assert not LookupTable(spark.range(1_000), ["id"]).is_small


def test_hot_key_is_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr("brandmood.scaling.lookup.BROADCAST_BYTES", 1_000)
    monkeypatch.setattr("brandmood.scaling.lookup.HOT_KEYS", 5)
    skewed_df = spark.range(6_000, numPartitions=4).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = LookupTable(spark.range(6_000).toDF("key"), ["key"]).join(skewed_df)
    hot_rows_per_partition = Counter(
        partition_id
        for key, partition_id in to_sorted_tuples(
            joined_df.select("key", spark_partition_id())
        )
        if key == 0
    )
    assert list(hot_rows_per_partition.values()) == [500] * 4


def test_dictionary_lookup_preserves_key_order(spark, any_table_size):
    entries = [("a", 1), ("é😀", 2), ('"\\', 3), ("", 4)]
    keys = [["é😀", "b", "a", "a", '"\\', ""], [], None]
    dictionary = LookupDictionary(make_df(spark, entries, "key string, value int"))
    result_df = dictionary.look_up(
        make_df(spark, enumerate(keys), "id int, keys array<string>"),
        col("keys"),
        "found",
    )
    assert collect_column_by_key(result_df, "found") == [[2, None, 1, 1, 3, 4], [], []]


def test_distributed_row_number_matches_window_function(spark, large_tables):
    session = spark.newSession()
    rng = random.Random(3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(rng.choice("aaaaabc"), rng.randrange(5), name) for name in range(900)]
    df = make_df(session, rows, "group string, size int, name int")
    order_by = [desc("size"), asc("name")]
    expected = (
        row_number().over(Window.partitionBy("group").orderBy(*order_by)).cast("bigint")
    )
    assert_same_rows(
        with_row_number(df, ["group"], order_by, "rank", len(rows)),
        df.withColumn("rank", expected),
    )


def test_materialize_with_sums_returns_rows_and_totals(spark):
    df, sums = materialize_with_sums(
        spark.range(10), total=col("id"), small=col("id") < 3
    )
    assert (df.count(), sums) == (10, {"total": 45, "small": 3})
    assert materialize_with_sums(spark.range(0), total=col("id"))[1] == {"total": 0}


def test_work_dirs_are_unique_and_under_configured_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        sparkContext=spark.sparkContext, conf={CHECKPOINT_SETTING: str(tmp_path)}
    )
    assert new_work_dir(session, "store").startswith(f"{tmp_path}/store-")
    assert new_work_dir(session, "store") != new_work_dir(session, "store")


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        ensure_checkpoint_dir(cluster_session)


def test_classification_parses_json_once_without_shuffle(
    spark, awkward_dir, classifier
):
    plan = get_physical_plan(
        classifier.classify(
            parse_valid_posts(Catalog(spark, awkward_dir).read("messages"))
        )
    )
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_report_prunes_unused_columns(spark, awkward_dir):
    plan = get_physical_plan(reports.sentiment_shares(spark, str(awkward_dir)))
    assert "ReadSchema: struct<brand:string,result:string>" in plan


def test_latest_posts_pushes_down_limit_and_filter_before_shuffle(spark, awkward_dir):
    plan = get_physical_plan(reports.latest_posts(spark, str(awkward_dir)))
    assert "row_number(), 3, Partial" in plan and "PushedFilters: [In(result" in plan


@pytest.mark.parametrize("query", [reports.latest_posts, reports.top_engaged_posts])
def test_top_post_ids_are_pushed_down_to_text_scan_unless_over_limit(
    spark, awkward_dir, monkeypatch, query
):
    pushdown_df = query(spark, str(awkward_dir))
    monkeypatch.setattr("brandmood.operators.leaders.MAX_FETCHED_IDS", 5)
    fallback_df = query(spark, str(awkward_dir))
    assert "(post_id,603)" in get_physical_plan(
        pushdown_df
    ) and "(post_id,603)" not in get_physical_plan(fallback_df)
    assert_same_rows(pushdown_df, fallback_df)


@pytest.mark.parametrize("count", [1, 3])
def test_daily_id_range_pruning_keeps_latest_posts_with_out_of_order_ids(spark, count):
    rng = random.Random(count)
    days = [None, *(DAY + timedelta(days=offset) for offset in range(5))]
    rows = [
        make_post_row(
            100 * brand + rng.randrange(8),
            brand=str(brand),
            text=text,
            created_date=rng.choice(days),
        )
        for brand in range(1, 31)
        for text in rng.choices(["a", "b", None], k=brand)
    ]
    posts = make_posts_df(spark, rows)
    assert_same_rows(latest_posts(posts, count), rank_by_recency(posts, count))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(10_000).withColumn("word", lit("kept"))
    matches = to_sorted_tuples(
        with_bloom_filter_flag(df, spark.range(100), bits=2**14).filter("survives"),
        "id",
        "word",
    )
    assert matches[:100] == [(key, "kept") for key in range(100)] and len(matches) < 250


@pytest.mark.parametrize("sieve_bits", [1, 64, 2**20])
def test_deduplication_is_independent_of_bloom_filter_size(spark, sieve_bits):
    rng = random.Random(3)
    ids = [rng.randrange(100) for _ in range(100)] + [7] * 50
    posts = make_posts_df(
        spark,
        [
            make_post_row(post_id, retweet_count=retweets)
            for retweets, post_id in enumerate(ids)
        ],
    )
    max_retweets = {post_id: retweets for retweets, post_id in enumerate(ids)}
    expected = sorted(
        (post_id, max_retweets[post_id], copies)
        for post_id, copies in Counter(ids).items()
    )
    assert (
        to_sorted_tuples(
            deduplicate_posts(posts, sieve_bits), "post_id", "retweet_count", "copies"
        )
        == expected
    )
