"""From raw documents to packed training sequences: drop toxic texts, copies and benchmark passages, then pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. Every stage except the last returns the retained rows with their input columns. Null text is treated as empty,
rows with null or duplicate IDs are processed normally, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from brandmood.llm import queries
from brandmood.llm.decontamination import decontaminate
from brandmood.llm.exact_dedup import drop_exact_duplicates
from brandmood.llm.simhash import drop_near_duplicates
from brandmood.llm.storage import stored
from brandmood.llm.toxicity import drop_toxic
from brandmood.session import build_session
from brandmood.sources.editions import create_version


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Texts with no words are kept."""
    return drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest ID."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs, queries.SIMHASH_SETTINGS)


def remove_benchmark_contamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents, remove long benchmark passages from the rest and update ``n_chars``."""
    benchmark_df = queries.read_table(spark, sf_dir, "benchmark")
    return decontaminate(
        docs, benchmark_df, queries.CONTAMINATION_RULE, length_column="n_chars"
    )


def pack_training_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per document piece, with its assigned training sequence and offset."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_contamination),
    ("best_fit_packing", pack_training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    return _apply_stages(STAGES, spark, sf_dir)


def export(spark: SparkSession, sf_dir: str, path: str) -> None:
    """Publish the training dataset: the filtered ``documents`` and their packed ``sequences``."""
    docs = _apply_stages(STAGES[:-1], spark, sf_dir)
    with create_version(spark, path) as version_dir:
        docs.write.parquet(f"{version_dir}/documents")
        queries.build_training_sequences(docs).write.parquet(f"{version_dir}/sequences")


def _apply_stages(
    stages: Sequence[tuple[str, Callable[..., DataFrame]]],
    spark: SparkSession,
    sf_dir: str,
) -> DataFrame:
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables",
        required=True,
        help="folder with the documents, labels and benchmark",
    )
    parser.add_argument(
        "--out",
        required=True,
        help="folder to write the kept documents and their sequences to",
    )
    args = parser.parse_args()
    export(build_session(), args.tables, args.out)


if __name__ == "__main__":
    main()
