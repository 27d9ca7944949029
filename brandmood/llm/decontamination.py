"""Detect and remove benchmark contamination in training documents.

Texts are normalised and tokenised into words: ASCII letters are lowercased, and any non-alphanumeric ASCII character is
a separator. Documents are matched map-side against a suffix automaton of the benchmark items, without a shuffle.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from brandmood.llm.automaton import Matches, SuffixAutomaton
from brandmood.llm.batches import map_texts, cache_per_worker, text_bytes
from brandmood.llm.storage import stored

WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
NORMALIZATION_TABLE = bytes(
    byte if byte in WORD_BYTES else ord(" ") for byte in range(256)
).lower()
# ``rest`` is the text with spans of at least ``cut_words`` words removed, or null if there are no such spans.
MATCHES_SCHEMA = (
    "struct<n_words: bigint, n_hit: bigint, spans: array<struct<start: bigint, end: bigint>>, "
    "longest_match: bigint, item_ids: array<string>, rest: string>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging contaminated documents and removing matched spans from the remaining ones.

    Attributes:
        window_words: the n-gram size. A word matches if it lies in an n-gram of an item, or in a whole shorter item.
        coverage_percent: a document is contaminated if at least this percentage of its words match, and at least one.
        cut_words: spans of at least this many matched words are removed from documents.
        automaton_bytes: the bytes of item text per automaton, which needs up to a hundred times as much memory.
            A larger benchmark is hash-partitioned into shards of about this size, with one pass per shard.
    """

    window_words: int = 13
    coverage_percent: float = 5
    cut_words: int = 13
    automaton_bytes: int = 2 * 2**20

    def __post_init__(self) -> None:
        if min(self.window_words, self.cut_words, self.automaton_bytes) < 1:
            raise ValueError(
                "window_words, cut_words and automaton_bytes must be at least 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Adds ``n_words``, ``n_hit``, ``spans`` (the ``[start, end)`` ranges of matched words),
    ``longest_match`` (in words, 0 if nothing matches), ``item_ids`` (sorted strings) and ``contaminated``.

    Null and empty texts have no words, in both documents and items. Items sharing an id count as one; an item with a
    null id is matched but not listed. Each document is evaluated independently, regardless of its id.
    """
    matched = _match_benchmark(docs, benchmark, rule)
    added_cols = matched.drop("doc", "rest").columns
    return matched.select(
        *(col("doc")[name].alias(name) for name in docs.drop(*added_cols).columns),
        *added_cols,
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    length_column: str = "",
) -> DataFrame:
    """Drop contaminated documents and remove long matched spans from the ``text`` of the remaining ones.

    If ``length_column`` exists, it is updated to the new character count for each shortened text.
    All other values are unchanged, including null texts.
    """
    doc = col("doc").withField("text", coalesce("rest", "doc.text"))
    if length_column in docs.columns:
        doc = doc.withField(
            length_column, coalesce(length("rest"), col("doc")[length_column])
        )
    return (
        _match_benchmark(docs, benchmark, rule)
        .where(~col("contaminated"))
        .select(doc.alias("doc"))
        .select("doc.*")
    )


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return each row of ``docs`` as a ``doc`` struct, alongside the ``MATCHES_SCHEMA`` fields and ``contaminated``."""
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    total_bytes = items.agg(
        F.sum(length("text") + coalesce(length("item_id"), lit(0)))
    ).first()[0]
    num_shards = max(1, math.ceil((total_bytes or 0) / rule.automaton_bytes))

    matched = docs.select(
        struct("*").alias("doc"), lit(None).cast(MATCHES_SCHEMA).alias("found")
    )
    for shard in range(num_shards):
        shard_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).collect()
        item_words = [(item_id, _words(bytes(text))) for item_id, text in shard_items]
        get_automaton = cache_per_worker(
            docs.sparkSession, SuffixAutomaton, item_words, rule.window_words
        )
        matched = (stored(matched) if shard else matched).withColumn(
            "found", _accumulate_matches(get_automaton, rule.cut_words)
        )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= rule.coverage_percent * col("n_words")
    )
    return matched.select("doc", "found.*").withColumn("contaminated", is_contaminated)


def _accumulate_matches(
    get_automaton: Callable[[], SuffixAutomaton], cut_words: int
) -> Column:
    """Merge one automaton's matches with those from previous passes, held in the ``found`` column."""
    arrow_type = to_arrow_type(DataType.fromDDL(MATCHES_SCHEMA))

    def match_text(text: bytes, previous: dict | None) -> dict:
        words = _words(text)
        matches = get_automaton().match(words)
        if previous:
            spans = [(span["start"], span["end"]) for span in previous["spans"]]
            matches = matches.united(
                Matches(spans, set(previous["item_ids"]), previous["longest_match"])
            )
        return {
            "n_words": len(words),
            "n_hit": sum(end - start for start, end in matches.spans),
            "spans": matches.spans,
            "longest_match": matches.longest,
            "item_ids": sorted(matches.items - {None}),
            "rest": _remove_spans(
                text,
                [
                    (start, end)
                    for start, end in matches.spans
                    if end - start >= cut_words
                ],
            ),
        }

    def match_batch(texts: pa.Array, previous: pa.Array) -> pa.Array:
        return pa.array(
            list(map(match_text, texts.to_pylist(), previous.to_pylist())), arrow_type
        )

    return map_texts(match_batch, MATCHES_SCHEMA, "doc.text", earlier=col("found"))


def _words(text: bytes) -> list[bytes]:
    return text.translate(NORMALIZATION_TABLE).split()


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> str | None:
    """Return the text with the given word spans removed, or None if ``spans`` is empty."""
    if not spans:
        return None
    word_offsets = [
        match.span()
        for match in re.finditer(rb"[^ ]+", text.translate(NORMALIZATION_TABLE))
    ]
    starts = [0, *(word_offsets[end - 1][1] for _, end in spans)]
    ends = [*(word_offsets[start][0] for start, _ in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(starts, ends)).decode()
