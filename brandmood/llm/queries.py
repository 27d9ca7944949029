"""Predefined queries that each apply one operator, with production settings, to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
)

from brandmood.llm.batches import text_or_empty
from brandmood.llm.capture_index import build_capture_index
from brandmood.llm.decontamination import ContaminationRule, find_contamination
from brandmood.llm.exact_dedup import find_duplicates
from brandmood.llm.packing import (
    PackingSettings,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from brandmood.llm.simhash import SimHashSettings, find_near_duplicates
from brandmood.llm.storage import create_scratch_dir
from brandmood.llm.substring_dedup import (
    SubstringDedupSettings,
    remove_duplicate_substrings,
)
from brandmood.llm.token_counts import count_tokens
from brandmood.llm.token_files import read_token_files, write_token_files
from brandmood.llm.toxicity import score_toxicity, train_toxicity
from brandmood.llm.toxicity_model import ToxicityModel
from brandmood.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    apply_rules,
    classify_urls,
)
from brandmood.llm.warc import ArchiveSettings, read_captures, write_archives

TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
TOXICITY_THRESHOLD = 0.3
ARCHIVE_SETTINGS = ArchiveSettings(min_revisit_bytes=100)
SUBSTRING_DEDUP_SETTINGS = SubstringDedupSettings(min_bytes=50)
CONTAMINATION_RULE = ContaminationRule(window_words=13, coverage_percent=5)
SIMHASH_SETTINGS = SimHashSettings(shingle_words=3, max_distance=2)
PACKING_SETTINGS = PackingSettings(capacity=4096)
URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory, inferring its schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout split, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout split."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each document piece to a training sequence and offset, replacing its token ids with a checksum."""
    pieces = split_into_pieces(
        docs, TRAINING_TOKENIZER, END_ID, PACKING_SETTINGS.capacity
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), PACKING_SETTINGS
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack the documents into training sequences, each with its token ids and source pieces."""
    return assemble_sequences(
        pack_pieces(
            split_into_pieces(
                docs, TRAINING_TOKENIZER, END_ID, PACKING_SETTINGS.capacity
            ),
            PACKING_SETTINGS,
        )
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token files, and read back each document's offset, token count and checksum."""
    path = create_scratch_dir(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"), path, TRAINING_TOKENIZER, END_ID
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained document id and the size of each document's exact-duplicate group."""
    return find_duplicates(
        read_table(spark, data_dir, "documents"), text_sha256=sha2(text_or_empty(), 256)
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives, read them back, and merge their captures into one sorted index."""
    path = create_scratch_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path, ARCHIVE_SETTINGS)
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return build_capture_index(read_captures(spark, path)).select(
        *record_cols, "url_key", "timestamp"
    )


def duplicate_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings seen in earlier documents and return removal counts and a digest of each remaining text."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), SUBSTRING_DEDUP_SETTINGS
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark word overlap, a summary of the matched items, and a contamination flag."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(
        docs.select("doc_id", "text"), benchmark, CONTAMINATION_RULE
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL. A model trained on the URLs that match a rule classifies the rest."""
    pages = read_table(spark, data_dir, "pages")
    model = UrlModel.train(apply_rules(pages, URL_RULES).select("url", "verdict"))
    return classify_urls(pages, URL_RULES, model).select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    scored_df = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and tokens, and whether it exceeds the token limit."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), COUNTING_TOKENIZER
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_packing_plan`` on all documents."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest document id in its connected component."""
    components_df = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SIMHASH_SETTINGS
    )
    return components_df.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
