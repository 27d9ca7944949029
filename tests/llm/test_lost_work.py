"""Test that operators that write files produce the same results when failed tasks are retried."""

from collections import Counter

from pyspark import TaskContext

from brandmood.llm import storage
from brandmood.llm.queries import TRAINING_TOKENIZER
from brandmood.llm.substring_dedup import remove_duplicate_substrings
from brandmood.llm.token_files import read_token_files, write_token_files
from brandmood.llm.warc import read_captures, write_archives
from tests.llm.corpus import collect_multiset, documents, generate_text

ROWS = [(doc_id, generate_text(doc_id % 5, 40)) for doc_id in range(12)]
EXPECTED_ID_COUNTS = Counter((doc_id,) for doc_id, _ in ROWS)


def fail_first_attempt(df):
    """Wrap a DataFrame so that each task fails at the end of its first attempt."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is lost")

    return df.mapInArrow(fail_once, df.schema)


def write_flaky_manifest(files, path):
    storage.write_manifest(fail_first_attempt(files), path)


def test_write_token_files_handles_task_retries(
    spark, tmp_path, monkeypatch, tokenizer_files
):
    monkeypatch.setattr(
        "brandmood.llm.token_files.write_manifest", write_flaky_manifest
    )
    write_token_files(
        documents(spark, ROWS), str(tmp_path), TRAINING_TOKENIZER, end_id=1
    )
    assert (
        len(list(tmp_path.glob("*.tokens")))
        == 2 * storage.read_manifest(spark, str(tmp_path)).count()
    )
    assert (
        collect_multiset(read_token_files(spark, str(tmp_path)), "doc_id")
        == EXPECTED_ID_COUNTS
    )


def test_write_archives_handles_task_retries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("brandmood.llm.warc.write_manifest", write_flaky_manifest)
    write_archives(
        documents(spark, ROWS).selectExpr(
            "doc_id AS page_id", "text AS html", "NULL AS url"
        ),
        str(tmp_path),
    )
    assert (
        collect_multiset(read_captures(spark, str(tmp_path)), "page_id")
        == EXPECTED_ID_COUNTS
    )


def test_substring_dedup_handles_task_retries(spark, monkeypatch):
    monkeypatch.setattr(
        "brandmood.llm.substring_dedup.stored",
        lambda df: storage.stored(fail_first_attempt(df)),
    )
    deduplicated_df = remove_duplicate_substrings(documents(spark, ROWS)).selectExpr(
        "doc_id", "string(kept) AS text"
    )
    assert collect_multiset(deduplicated_df) == Counter(
        (doc_id, text if doc_id < 5 else "") for doc_id, text in ROWS
    )
