"""Table writes are atomic, no matter when a job is interrupted."""

import random
import shutil
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, rand
from brandmood.sources.editions import (
    current_version_path,
    create_version,
    publish_table,
)
from brandmood.sources.folds import count_folders_to_compact
from brandmood.sources.reading import read_table
from brandmood.sources.tables import Table, UpsertTable
from tests.support import make_df, to_sorted_tuples

COUNTS_SCHEMA = "key string, n bigint"


def make_failing_df(rows):
    """Return a DataFrame whose tasks fail when it is written."""
    return rows.filter(assert_true(rand() < 0, "the job is stopped").isNull())


def sum_by_key(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def entries(folder: Path) -> list[str]:
    return sorted(path.name for path in folder.iterdir())


def test_append_is_idempotent_and_empty_or_failed_batches_leave_no_files(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), COUNTS_SCHEMA)
    rows = make_df(spark, [("a", 1)], COUNTS_SCHEMA)
    table.append(rows, "first")
    table.append(rows, "first")
    table.append(rows.filter("n > 1"), "empty")
    with pytest.raises(PySparkException):
        table.append(make_failing_df(rows), "second")
    assert entries(tmp_path) == ["batch-first"]

    table.append(rows, "second")
    assert to_sorted_tuples(table.read()) == [("a", 1), ("a", 1)]


def test_compaction_during_rewrite_does_not_duplicate_rows_or_undo_deletes(
    spark, tmp_path
):
    table = Table(spark, str(tmp_path), COUNTS_SCHEMA)
    table.max_small_batches = 3

    def append_batches(*batch_ids):
        for batch_id in batch_ids:
            table.append(
                make_df(spark, [("row", batch_id)], COUNTS_SCHEMA),
                f"run-{batch_id:010d}",
            )

    def drop_first_while_streaming(rows):
        append_batches(2, 3, 4)
        return rows.filter("n > 0")

    append_batches(0, 1)
    table.rewrite(drop_first_while_streaming)
    append_batches(5, 6)
    assert to_sorted_tuples(table.read(), "n") == [(n,) for n in range(1, 7)]
    table.rewrite(lambda rows: rows)
    for path in table.unused_paths():
        shutil.rmtree(path)
    append_batches(6, 7)
    assert to_sorted_tuples(table.read(), "n") == [(n,) for n in range(1, 8)]


def test_compaction_write_amplification_stays_low_over_a_day_of_batches():
    sizes, rows_rewritten = [], 0
    for _ in range(86_400):
        if len(sizes) == Table.max_small_batches:
            count = count_folders_to_compact(sizes)
            sizes[-count:] = [sum(sizes[-count:])]
            rows_rewritten += sizes[-1]
        sizes.append(1)
    assert rows_rewritten < 10 * sum(sizes)


def test_upserts_aggregate_correctly_across_auto_compaction(spark, tmp_path):
    UpsertTable(spark, str(tmp_path), COUNTS_SCHEMA, sum_by_key).append(
        make_df(spark, [("all", 100)], COUNTS_SCHEMA), "earlier-run"
    )
    table = UpsertTable(spark, str(tmp_path), COUNTS_SCHEMA, sum_by_key)
    table.batches_between_checks = 2
    for batch_id in range(7):
        table.append(
            make_df(spark, [("all", 1), (f"only {batch_id}", 1)], COUNTS_SCHEMA),
            f"run-{batch_id}",
        )
    table.append(make_df(spark, [("all", 1)], COUNTS_SCHEMA), "run-6")

    assert to_sorted_tuples(table.read()) == [("all", 107)] + [
        (f"only {batch_id}", 1) for batch_id in range(7)
    ]
    assert "batch-run-0" not in entries(tmp_path)
    assert "batch-earlier-run" in entries(tmp_path)


def test_output_is_replaced_only_by_a_committed_version(spark, tmp_path):
    publish_table(make_df(spark, [("old", 1)], COUNTS_SCHEMA), str(tmp_path))
    with pytest.raises(KeyboardInterrupt), create_version(
        spark, str(tmp_path)
    ) as version_path:
        make_df(spark, [("half", 2)], COUNTS_SCHEMA).write.parquet(version_path)
        raise KeyboardInterrupt
    assert to_sorted_tuples(
        spark.read.parquet(current_version_path(spark, str(tmp_path)))
    ) == [("old", 1)]

    publish_table(make_df(spark, [("new", 3)], COUNTS_SCHEMA), str(tmp_path))
    assert to_sorted_tuples(read_table(spark, str(tmp_path), COUNTS_SCHEMA)) == [
        ("new", 3)
    ]


def test_concurrent_writer_that_commits_last_fails(spark, tmp_path):
    with pytest.raises(OSError, match="another job"), create_version(
        spark, str(tmp_path)
    ) as version_path:
        make_df(spark, [("slow", 1)], COUNTS_SCHEMA).write.parquet(version_path)
        publish_table(make_df(spark, [("quick", 2)], COUNTS_SCHEMA), str(tmp_path))
    assert to_sorted_tuples(read_table(spark, str(tmp_path), COUNTS_SCHEMA)) == [
        ("quick", 2)
    ]
