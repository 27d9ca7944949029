import zlib
from collections import Counter

import pytest

import corpus_pipeline
from brandmood.llm.storage import stored
from brandmood.sources.editions import current_version_path
from tests.llm.corpus import collect_multiset, make_edge_case_rows, generate_text

pytestmark = pytest.mark.usefixtures("tokenizer_files")

# Nonsense placeholder for a toxic term.
TOXIC_WORD = "grawlix"
BENCHMARK_ITEM = " ".join(f"w{i}" for i in range(20))
CLEAN_DOC_IDS = range(1000, 1090)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    texts = {doc_id: f"{generate_text(doc_id, 30)} green" for doc_id in CLEAN_DOC_IDS}
    texts |= {
        doc_id: f"{generate_text(doc_id, doc_id % 25)} {TOXIC_WORD} {generate_text(-doc_id * 3, 5)}"
        for doc_id in range(2000, 2030)
    }
    labels = [(doc_id, int(TOXIC_WORD in text)) for doc_id, text in texts.items()]
    texts |= {
        1: texts[1000],
        3000: texts[1001].replace(" ", "\n"),
        3001: f"{generate_text(3001, 9)} {BENCHMARK_ITEM}",
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": (
            [(*row, len(row[1])) for row in texts.items()],
            "doc_id bigint, text string, n_chars bigint",
        ),
        "labels": (labels, "doc_id bigint, toxic int"),
        "benchmark": ([(1, BENCHMARK_ITEM)], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_pipeline_drops_bad_documents_and_packs_clean_ones(spark, data_dir):
    assert collect_multiset(corpus_pipeline.run(spark, data_dir), "doc_id") == Counter(
        (doc_id,) for doc_id in CLEAN_DOC_IDS
    )


def test_export_writes_clean_documents_and_token_ids(spark, data_dir, tmp_path):
    corpus_pipeline.export(spark, data_dir, str(tmp_path))
    export_dir = current_version_path(spark, str(tmp_path))
    docs_df = spark.read.parquet(f"{export_dir}/documents")
    assert collect_multiset(docs_df, "doc_id") == Counter(
        (doc_id,) for doc_id in CLEAN_DOC_IDS
    )
    checksums = Counter(
        (
            piece.doc_id,
            piece.piece,
            zlib.crc32(
                sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            ),
        )
        for sequence in spark.read.parquet(f"{export_dir}/sequences").collect()
        for piece in sequence.pieces
    )
    assert checksums == collect_multiset(
        corpus_pipeline.pack_training_sequences(spark, docs_df, data_dir),
        "doc_id",
        "piece",
        "ids_crc32",
    )


def test_stages_preserve_schema_for_edge_case_rows(spark, data_dir, odd_docs):
    docs_df = odd_docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == odd_docs.dtypes
    assert collect_multiset(docs_df) <= collect_multiset(odd_docs)
    assert docs_df.count() == len(
        {(text or "").strip() for _, text in make_edge_case_rows()}
    )
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    assert collect_multiset(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_multiset(docs_df, "doc_id")


def test_empty_input(spark, data_dir, no_docs):
    assert all(
        stage(spark, no_docs, data_dir).isEmpty() for _, stage in corpus_pipeline.STAGES
    )


def test_handles_all_null_text_and_nested_extra_columns(spark, data_dir):
    docs_df = spark.range(3).selectExpr(
        "int(id) AS doc_id", "int(NULL) AS text", "map('a', array(id)) AS `found.spans`"
    )
    stages = dict(corpus_pipeline.STAGES)
    assert stages["exact_dedup"](spark, docs_df, data_dir).collect() == [
        (2, None, {"a": [2]})
    ]
    assert stages["benchmark_decontamination"](spark, docs_df, data_dir).count() == 3
    assert collect_multiset(
        stages["best_fit_packing"](spark, docs_df, data_dir), "length", "sequence_id"
    ) == {(1, 0): 3}
