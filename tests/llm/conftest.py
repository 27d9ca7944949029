import os

import pytest

from tests.llm.corpus import documents, make_edge_case_rows, read_table_rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    return documents(spark, make_edge_case_rows()).checkpoint()


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, []).checkpoint()


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    """Return the sample document texts, keyed by document ID."""
    return dict(read_table_rows(sample_dir, "documents", "doc_id", "text"))


@pytest.fixture(scope="session")
def tokenizer_files() -> None:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR doesn't name the folder of the tokenizers")
