"""Read and write a tokenized corpus as compressed binary files that support random access.

Each file holds a range of document ids and is listed in the manifest; sorting the files by name puts the ranges in
order. File layout (all little-endian):

    blocks          the documents' concatenated token ids, encoded with ``pfor``
    block index     int64: the start offset of each block, and the end offset of the last
    documents       ``DOCUMENT_DTYPE`` records
    footer          ``FOOTER_FORMAT``: the number of blocks, the number of documents, ``MAGIC``
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from brandmood.llm.batches import (
    bounded_ranges,
    select_id_and_bytes,
    sizes_to_offsets,
    iter_text_slices,
    to_binary_array,
)
from brandmood.llm.pfor import BLOCK_VALUES, PERCENTILE, decode_blocks, encode_blocks
from brandmood.llm.storage import (
    create_file,
    repartition_manifest,
    new_file_name,
    open_file,
    create_output_dir,
    read_manifest,
    write_manifest,
)
from brandmood.llm.tokenizing import TOKEN_ID_DTYPE, shared_encoder
from brandmood.sources.files import Folder

MAGIC = b"PFORTOK1"
FOOTER_FORMAT = "<qq8s"
DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<i8")])
TOKENS_PER_BATCH = 2**19


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = PERCENTILE,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write the token ids in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Null ids sort first; rows with the same id are all written, ordered
    by a hash of their text. Other columns aren't stored, and empty input produces a directory with no token files.

    Args:
        percentile: the percentage of a block's values that must fit in its bit width.
    """
    if not 0 <= percentile <= 100:
        raise ValueError("percentile must be from 0 to 100")
    output_dir = create_output_dir(docs.sparkSession, path)
    get_encoder = shared_encoder(docs.sparkSession, tokenizer_file, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = iter_text_slices(batches)
        if (first := next(slices, None)) is None:
            return
        name = new_file_name(".tokens")
        with create_file(output_dir, name) as file:
            writer = TokenWriter(file, percentile)
            for batch in chain([first], slices):
                writer.add(batch["doc_id"], *get_encoder().encode(batch["text"]))
            n_tokens = writer.finish()
        yield pa.record_batch({"file": [name], "n_tokens": [n_tokens]})

    # Sort before tokenizing: range partitioning samples its input in a separate pass, which would tokenize twice.
    sort_cols = ("doc_id", "tie_break")
    keyed_docs = select_id_and_bytes(docs).withColumn("tie_break", xxhash64("text"))
    sorted_docs = (
        keyed_docs.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("tie_break")
    )
    write_manifest(
        sorted_docs.mapInArrow(write_partition, "file string, n_tokens bigint"), path
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer(ids, "<u4")``.
    """
    input_dir = Folder(spark, path).uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(input_dir, entry["file"]) as file:
                yield from TokenReader(file).documents(entry["start"])

    # This unpartitioned window computes a running total over files, not documents.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    files = repartition_manifest(
        read_manifest(spark, path).select("file", start_offset.alias("start"))
    )
    return files.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenWriter:
    """Streaming writer for one token file. Token ids are buffered only until they fill a block."""

    def __init__(self, file: pa.NativeFile, percentile: float = PERCENTILE):
        self._file = file
        self._percentile = percentile
        self._pending = np.zeros(0, TOKEN_ID_DTYPE)
        self._block_sizes = [np.zeros(0, np.int64)]
        self._documents = [np.zeros(0, DOCUMENT_DTYPE)]

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents whose token ids are delimited by consecutive ``offsets``."""
        documents = np.zeros(len(doc_ids), DOCUMENT_DTYPE)
        documents["doc_id"], documents["id_is_null"] = (
            doc_ids.fill_null(0),
            doc_ids.is_null(),
        )
        documents["n_tokens"] = np.diff(offsets)
        self._documents.append(documents)
        token_ids = np.concatenate([self._pending, token_ids])
        aligned_length = len(token_ids) - len(token_ids) % BLOCK_VALUES
        self._write_blocks(token_ids[:aligned_length])
        self._pending = token_ids[aligned_length:]

    def finish(self) -> int:
        """Flush the last block, write the indexes and footer, and return the file's token count."""
        self._write_blocks(self._pending)
        sizes = np.concatenate(self._block_sizes)
        documents = np.concatenate(self._documents)
        self._file.write(sizes_to_offsets(sizes).astype("<i8").tobytes())
        self._file.write(documents.tobytes())
        self._file.write(struct.pack(FOOTER_FORMAT, len(sizes), len(documents), MAGIC))
        return int(documents["n_tokens"].sum())

    def _write_blocks(self, token_ids: np.ndarray) -> None:
        for start in range(0, len(token_ids), TOKENS_PER_BATCH):
            data, sizes = encode_blocks(
                token_ids[start : start + TOKENS_PER_BATCH], self._percentile
            )
            self._file.write(data)
            self._block_sizes.append(sizes)


class TokenReader:
    """Random-access reader for one token file. Decodes only the blocks that overlap the requested range."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_size = struct.calcsize(FOOTER_FORMAT)
        footer_start = file.size() - footer_size
        if footer_start < 0 or not (
            footer := file.read_at(footer_size, footer_start)
        ).endswith(MAGIC):
            raise ValueError("Not a complete token file")
        n_blocks, n_documents, _ = struct.unpack(FOOTER_FORMAT, footer)
        index_size = 8 * (n_blocks + 1)
        table_size = DOCUMENT_DTYPE.itemsize * n_documents
        self._block_starts = np.frombuffer(
            file.read_at(index_size, footer_start - table_size - index_size), "<i8"
        )
        self._documents = np.frombuffer(
            file.read_at(table_size, footer_start - table_size), DOCUMENT_DTYPE
        )
        self._offsets = sizes_to_offsets(self._documents["n_tokens"])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)`` in the file."""
        if not 0 <= start <= stop <= self._offsets[-1]:
            raise IndexError(f"The file has no ids {start} to {stop}")
        if start == stop:
            return np.zeros(0, TOKEN_ID_DTYPE)
        first_block, offset_in_block = divmod(start, BLOCK_VALUES)
        bounds = self._block_starts[first_block : (stop - 1) // BLOCK_VALUES + 2]
        data = np.frombuffer(
            self._file.read_at(bounds[-1] - bounds[0], bounds[0]), np.uint8
        )
        return decode_blocks(data, bounds[:-1] - bounds[0])[
            offset_in_block : offset_in_block + stop - start
        ]

    def documents(self, start_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield all documents in the ``read_token_files`` schema, given the file's global token offset."""
        for start, end in bounded_ranges(self._offsets, TOKENS_PER_BATCH):
            documents = self._documents[start:end]
            offsets = self._offsets[start : end + 1]
            columns = {
                "doc_id": pa.array(
                    documents["doc_id"].copy(), mask=documents["id_is_null"].copy()
                ),
                "start": start_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(
                    self.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                ),
            }
            yield pa.record_batch(columns)
