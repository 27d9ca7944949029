"""End-to-end CLI tests in which each job reads the output of the previous one."""

import json
import shlex
from datetime import date

import pytest

from brandmood import schemas
from brandmood.cli import COMMANDS, main
from brandmood.sources.editions import current_version_path
from tests.support import (
    NOON,
    make_catalog,
    make_delete_notice,
    make_message_rows,
    make_post_json,
    make_post_row,
    to_sorted_tuples,
    write_parquet_file,
)

BODIES = [
    make_post_json(11, "Acme has a bad battery"),
    make_post_json(12, "Acme is good"),
    "{",
    make_post_json(12, "Acme is good"),
]
STORED_POSTS = [
    make_post_row(1, text="bad battery"),
    make_post_row(1, text="bad battery"),
    make_post_row(5, text="good battery"),
]
FORM_ROW = (1, "Acme", "02/01/2024 9:00 AM", "02/29/2024 9:00 AM")
STREAM_ARGS_TEMPLATE = "--channel {0}/channel --drain --checkpoint {0}/checkpoints/"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a CLI command and returns its stdout. ``{0}`` expands to the test data directory."""
    make_catalog(
        spark,
        tmp_path,
        posts=STORED_POSTS,
        report_requests=[FORM_ROW],
        cluster_topics=[("Acme", "neg", 7, "battery|")],
    )
    write_parquet_file(
        tmp_path / "channel" / "1.parquet", make_message_rows(BODIES), schemas.MESSAGES
    )
    write_parquet_file(
        tmp_path / "feed" / "1.parquet",
        [(*line, NOON) for line in enumerate(BODIES)],
        schemas.FEED_LINES,
    )

    def run_command(command: str) -> str:
        main(shlex.split(command.format(tmp_path)))
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def written(spark, tmp_path):
    """Return a function that reads selected columns of an output's current version as sorted tuples."""
    return lambda name, *columns: to_sorted_tuples(
        spark.read.parquet(current_version_path(spark, str(tmp_path / name))), *columns
    )


def test_every_command_prints_help(capsys):
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            main([command.name, "--help"])
        assert f"usage: brandmood {command.name}" in capsys.readouterr().out


def test_feed_to_report_as_separate_jobs(run, written):
    run(
        "collect --feed {0}/feed --channel {0}/topic --tables {0} --checkpoint {0}/collecting --drain"
    )
    run(
        "ingest --channel {0}/topic --store {0}/store --quarantine {0}/quarantine --tables {0} "
        "--checkpoint {0}/ingesting --drain --skip-known-posts --delay-log {0}/delays"
    )
    report = json.loads(
        run(
            "report --posts {0}/store --brand Acme --from-date 02/29/2024 --to-date 02/29/2024"
        )
    )
    assert (report["neg"], report["pos"], report["latest_pos"]) == (
        1,
        1,
        ["Acme is good"],
    )
    with pytest.raises(SystemExit, match="reversed"):
        run(
            "report --posts {0}/store --brand Acme --from-date 03/01/2024 --to-date 02/29/2024"
        )

    run(
        "answer-forms --posts {0}/store --requests {0}/report_requests.parquet --out {0}/forms"
    )
    assert written("forms/edition-000001/answers", "request_id", "pos") == [(1, 1)]
    run("throughput --delay-log {0}/delays --out {0}/throughput")
    assert written("throughput", "minute_posts") == [(2,)]


def test_feed_to_report_as_single_job(run, written):
    run(
        "feed-to-report --feed {0}/feed --tables {0} --requests {0}/report_requests.parquet --out {0}/chain"
    )
    assert written("chain/counts", "neg", "neu", "pos") == [(1, 0, 2)]


def test_profile_reads_streaming_topic_assignments(run):
    run(
        f"assign-topics --words {{0}}/cluster_topics.parquet --tables {{0}} --out {{0}}/live {STREAM_ARGS_TEMPLATE}"
    )
    profile = json.loads(
        run("profile --posts {0}/posts.parquet --clusters {0}/live --brand Acme")
    )
    assert [
        (cluster["tweet_ids"], cluster["topics"]) for cluster in profile["clusters"]
    ] == [([11], ["battery"])]


def test_ingest_with_clusters_and_deletions(run, tmp_path):
    second_batch = make_message_rows(
        [make_post_json(13, "Acme: bad battery"), make_delete_notice("11")], first_id=10
    )
    write_parquet_file(
        tmp_path / "channel" / "2.parquet", second_batch, schemas.MESSAGES
    )
    run(
        "ingest --store {0}/store --quarantine {0}/quarantine --tables {0} --clusters {0}/live --earlier-clusters {0} "
        f"--withdrawals {{0}}/withdrawals --batch-limit 1 {STREAM_ARGS_TEMPLATE}"
    )
    profile = json.loads(
        run("profile --posts {0}/store --clusters {0}/live --brand Acme")
    )
    assert (
        profile["total_num_tweets"],
        [cluster["tweet_ids"] for cluster in profile["clusters"]],
    ) == (3, [[13]])


def test_report_reads_live_summaries(run):
    run(
        f"follow-dashboard --posts {{0}}/posts.parquet --tables {{0}} --out {{0}}/live {STREAM_ARGS_TEMPLATE}"
    )
    report = json.loads(
        run(
            "report --dashboard {0}/live --brand Acme --from-date 02/29/2024 --to-date 02/29/2024"
        )
    )
    assert (report["neg"], report["from_stream"], report["latest_pos"]) == (
        4,
        3,
        ["Acme is good"] * 2,
    )


@pytest.mark.parametrize(
    ("job", "table", "column", "expected"),
    [
        ("watch --table latency", "latency", "received", [4]),
        ("follow --table engagement --tables {0}", "engagement", "deliveries", [1, 2]),
        (
            "follow-daily --posts {0}/posts.parquet --tables {0}",
            "daily-sentiment",
            "num_posts",
            [2, 4],
        ),
        (
            "assign-topics --words {0}/cluster_topics.parquet --tables {0}",
            "clusters",
            "topic",
            [None, None, 7],
        ),
        (
            "follow-topics --posts {0}/posts.parquet --tables {0} --min-brand-posts 1 --num-topics 1 --iterations 2",
            "topics",
            "term",
            ["acme", "acme", "battery", "good", "good"],
        ),
    ],
)
def test_streaming_table_snapshots(run, written, job, table, column, expected):
    run(f"{job} --out {{0}}/live {STREAM_ARGS_TEMPLATE}")
    run(f"snapshot --table {table} --folder {{0}}/live --out {{0}}/snapshot")
    assert [value for (value,) in written("snapshot", column)] == expected


def test_report_includes_dates_untouched_by_backfill(run, tmp_path):
    write_parquet_file(
        tmp_path / "old.parquet",
        [make_post_row(1, created_date=date(2024, 1, 5))],
        schemas.POSTS,
    )
    run("import-posts --posts {0}/old.parquet --store {0}/store")
    run("compact --store {0}/store")
    run(
        "backfill --archive {0}/channel --store {0}/store --quarantine {0}/quarantine --tables {0}"
    )
    report = json.loads(
        run(
            "report --posts {0}/store --brand Acme --from-date 01/01/2024 --to-date 02/29/2024"
        )
    )
    assert (report["neg"], report["pos"]) == (2, 1)


def test_topic_training_and_inference_from_saved_models(run, written):
    run(
        "topics --posts {0}/posts.parquet --out {0}/topics --words {0}/cluster_topics.parquet "
        "--num-topics 1 --words-per-topic 1 --iterations 2 --stop-word-limit 0 --min-brand-posts 3"
    )
    assert written("topics/words", "topic", "topic_words") == [(0, "battery|")]
    run(
        "infer-topics --posts {0}/posts.parquet --models {0}/topics/models --out {0}/mixtures"
    )
    assert written("mixtures", "post_id", "known_tokens", "topic") == [
        (1, 1, 0),
        (1, 1, 0),
        (5, 2, 0),
    ]


def test_profiles_from_refreshed_clusters(run, tmp_path):
    run(
        "refresh-profiles --posts {0}/posts.parquet --out {0}/clusters --num-topics 1 --min-brand-posts 1"
    )
    profile = json.loads(
        run("profile --posts {0}/posts.parquet --clusters {0}/clusters --brand Acme")
    )
    assert [
        (cluster["num_tweets"], cluster["topics"]) for cluster in profile["clusters"]
    ] == [(3, ["battery", "good"])]
    run(
        "export-profiles --posts {0}/posts.parquet --clusters {0}/clusters --out {0}/export"
    )
    assert (
        json.loads(
            "".join(file.read_text() for file in (tmp_path / "export").rglob("part-*"))
        )
        == profile
    )


def test_classifier_training_and_prediction(run, written):
    assert (
        json.loads(run("train-classifier --posts {0}/posts.parquet --out {0}/model"))[
            "held_out"
        ]
        == 1
    )
    run(
        "predict-sentiment --posts {0}/posts.parquet --model {0}/model --out {0}/predicted"
    )
    assert written("predicted", "predicted") == [("neg",)] * 3


def test_runs_query_by_name(run):
    assert "NEGATIVE" in run("query topic_groups --tables {0}")
