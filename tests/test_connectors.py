"""Tests for message channels, the relational table and staged text files."""

from pathlib import Path

import pytest
from pyspark.sql.functions import length, lit, repeat

from brandmood.config import TopicSettings
from brandmood.plans.corpus_staging import (
    compute_document_stats,
    read_staged_files,
    stage_documents,
)
from brandmood.sources.channels import (
    FolderChannel,
    KafkaChannel,
    from_kafka_records,
    open_channel,
    to_kafka_records,
)
from brandmood.sources.editions import current_version_path
from tests.support import (
    DAY,
    NOON,
    make_df,
    make_messages_df,
    make_post_row,
    make_posts_df,
    to_sorted_tuples,
)

ALL_BRANDS_SETTINGS = TopicSettings(min_brand_posts=1)


def test_open_channel_resolves_kafka_and_folder_uris():
    assert open_channel("kafka://a.example:9092,b.example:9092/Posts") == KafkaChannel(
        "a.example:9092,b.example:9092", "Posts"
    )
    assert open_channel("hdfs://cluster.example/channel", 5) == FolderChannel(
        "hdfs://cluster.example/channel", 5
    )
    options = open_channel("kafka://a.example:9092", 500).source_options
    assert (options["subscribe"], options["maxOffsetsPerTrigger"]) == ("Brands", "500")


def test_messages_round_trip_through_kafka_records(spark):
    bodies = ['{"text": "é😀"}', None]
    sent = to_sorted_tuples(to_kafka_records(make_messages_df(spark, bodies)))
    delivered = [
        (*record, partition, offset, NOON)
        for offset, record in enumerate(sent)
        for partition in (0, 1)
    ]
    records = make_df(
        spark,
        delivered,
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    received = to_sorted_tuples(from_kafka_records(records), "msg_id", "msg_value")
    assert len(dict(received)) == 4
    assert {body for _, body in received} == set(bodies)


def test_folder_channel_starts_empty_and_publish_is_idempotent(spark, tmp_path):
    channel = FolderChannel(str(tmp_path / "channel"))
    messages = make_messages_df(spark, ["one", None])
    assert channel.read(spark).isEmpty()
    channel.publish(messages, "first")
    channel.publish(messages, "first")
    assert to_sorted_tuples(channel.read(spark)) == to_sorted_tuples(messages)


def test_staging_writes_one_file_per_day_and_replaces_previous_output(spark, tmp_path):
    stage_documents(
        make_posts_df(spark, [make_post_row(brand="Gone")]),
        str(tmp_path),
        ALL_BRANDS_SETTINGS,
    )
    posts = [
        make_post_row(brand="a/b=c é+", text=text, result="pos")
        for text in ("été\r\nété", "été\r\nété", None)
    ]
    stage_documents(make_posts_df(spark, posts), str(tmp_path), ALL_BRANDS_SETTINGS)
    assert to_sorted_tuples(read_staged_files(spark, str(tmp_path))) == [
        ("a/b=c é+", "POSITIVE", DAY, "été\r\nété\n" * 2)
    ]


def test_staging_keeps_large_document_in_one_file_and_preserves_long_brand_name(
    spark, tmp_path
):
    brand = "Ж" * 100
    posts = make_posts_df(spark, [make_post_row(brand=brand)] * 40).withColumn(
        "text", repeat(lit("x"), 2**20)
    )
    stage_documents(posts, str(tmp_path), ALL_BRANDS_SETTINGS)
    files = read_staged_files(spark, str(tmp_path))
    assert to_sorted_tuples(files.select("brand", length("text"))) == [
        (brand, 40 * 2**20 + 40)
    ]


def test_staging_rejects_document_exceeding_read_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("brandmood.plans.corpus_staging.READABLE_BYTES", 15)
    with pytest.raises(ValueError, match="max_file_bytes"):
        stage_documents(
            make_posts_df(spark, [make_post_row()] * 2),
            str(tmp_path),
            ALL_BRANDS_SETTINGS,
        )


def test_files_split_by_max_file_bytes_count_as_one_document(spark, tmp_path):
    posts = [make_post_row(text="same text again")] * 300 + [
        make_post_row(text="something else")
    ]
    stage_documents(
        make_posts_df(spark, posts),
        str(tmp_path),
        ALL_BRANDS_SETTINGS,
        max_file_bytes=1_000,
    )
    assert (
        len(list(Path(current_version_path(spark, str(tmp_path))).rglob("*.txt"))) > 1
    )
    stats = compute_document_stats(read_staged_files(spark, str(tmp_path)))
    assert to_sorted_tuples(stats) == [("Acme", "NEGATIVE", DAY, 300 * 16 + 15, 902, 5)]
