"""Read and write web pages as WARC archives, deduplicating payloads with revisit records."""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, unix_seconds

from brandmood.llm.batches import text_bytes, configure_arrow_batch_size
from brandmood.llm.groups import MAX_ID, join_salted, with_row_id
from brandmood.llm.storage import (
    create_file,
    repartition_manifest,
    new_file_name,
    open_file,
    create_output_dir,
    read_manifest,
    stored,
    write_manifest,
)
from brandmood.llm.warc_records import Record, read_records
from brandmood.sources.files import Folder

# Revisit profile defined by the WARC standard for identical payloads.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:blank"
ROWS_PER_BATCH = 256
CAPTURE_DDL = (
    "url string, timestamp string, page_id bigint, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, file string, offset bigint, length bigint"
)
CAPTURE_ARROW_SCHEMA = pa.schema(
    (name, pa.string() if sql_type == "string" else pa.int64())
    for name, sql_type in map(str.split, CAPTURE_DDL.split(", "))
)


@dataclass(frozen=True)
class ArchiveSettings:
    """Options for writing WARC archives.

    Attributes:
        min_revisit_bytes: smaller payloads aren't deduplicated, since a revisit record wouldn't save space.
        time_column: optional column holding each page's fetch timestamp.
        default_time: fallback for pages without a timestamp.
        file_bytes: file size at which a task rolls over to a new file.
        compression_level: gzip compression level.
    """

    min_revisit_bytes: int = 100
    time_column: str | None = None
    default_time: datetime = datetime.fromtimestamp(0, UTC)
    file_bytes: int = 2**30
    compression_level: int = 4


def write_archives(
    pages: DataFrame, path: str, settings: ArchiveSettings = ArchiveSettings()
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html``, with the UTF-8 encoded HTML as the payload.

    Among duplicate payloads, the page with the smallest id is written as a ``response`` and the rest as ``revisit``
    records. Rows tied on that id are all responses, and a null id counts as the largest. Null HTML is treated as empty.
    Spaces, control and non-ASCII characters in URLs are percent-encoded, and a null or empty URL becomes
    ``about:blank``. Other columns are dropped. Empty input produces a directory with no archives.
    """
    configure_arrow_batch_size(pages.sparkSession)
    output_dir = create_output_dir(pages.sparkSession, path)
    fetched_at = (
        unix_seconds(col(settings.time_column).cast("timestamp"))
        if settings.time_column
        else lit(None)
    )
    captures = pages.select(
        col("page_id").cast("bigint").alias("page_id"),
        col("url").cast("string").alias("url"),
        coalesce(fetched_at, lit(int(settings.default_time.timestamp()))).alias(
            "seconds"
        ),
        text_bytes("html").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gzip_members = (
            _capture_to_record(row).compressed(settings.compression_level)
            for row in _rows(batches)
        )
        for first_member in gzip_members:
            file_name = new_file_name(".warc.gz")
            record_count = 0
            with create_file(output_dir, file_name) as file:
                for member in chain([first_member], gzip_members):
                    file.write(member)
                    record_count += 1
                    if file.tell() >= settings.file_bytes:
                        break
            yield pa.record_batch({"file": [file_name], "records": [record_count]})

    linked_captures = _with_originals(captures, settings.min_revisit_bytes)
    write_manifest(
        linked_captures.mapInArrow(write_files, "file string, records bigint"), path
    )


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Scan the archives in full and return one ``CAPTURE_DDL`` row per record. A digest mismatch raises an error.

    Revisit rows carry the size and digest of the original payload, and the original's page id in ``refers_to``.
    """
    archive_dir = Folder(spark, path).uri

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name in map(itemgetter("file"), _rows(batches)):
            with open_file(archive_dir, file_name) as file:
                captures = (
                    _record_to_capture(file_name, *entry)
                    for entry in read_records(file)
                )
                while chunk := list(islice(captures, 16 * ROWS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk, CAPTURE_ARROW_SCHEMA)

    return repartition_manifest(read_manifest(spark, path)).mapInArrow(
        read_files, CAPTURE_DDL
    )


def read_payloads(captures: DataFrame, path: str) -> DataFrame:
    """Return ``payload_digest`` and ``payload`` for each response in ``captures``, seeking to its file offset."""
    archive_dir = Folder(captures.sparkSession, path).uri

    def read_at_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, rows in groupby(_rows(batches), itemgetter("file")):
            with open_file(archive_dir, file_name) as file:
                while chunk := list(islice(rows, ROWS_PER_BATCH)):
                    payloads = []
                    for row in chunk:
                        file.seek(row["offset"])
                        payloads.append(next(read_records(file))[2].payload)
                    digests = [row["payload_digest"] for row in chunk]
                    yield pa.record_batch(
                        {"payload_digest": digests, "payload": payloads}
                    )

    locations = captures.filter(col("record_type") == "response").select(
        "payload_digest", "file", "offset"
    )
    sorted_locations = locations.repartition("file").sortWithinPartitions(
        "file", "offset"
    )
    return sorted_locations.mapInArrow(
        read_at_offsets, "payload_digest string, payload binary"
    )


def _with_originals(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``: the capture a row revisits, or null. Originals are selected without shuffling payloads."""
    rank = coalesce("page_id", lit(MAX_ID)).alias("rank")
    candidates = with_row_id(
        captures.filter(F.length("payload") >= min_bytes).drop("payload")
    )
    originals = candidates.groupBy("digest").agg(
        F.min(struct(rank, "seconds", "url", "page_id")).alias("original"),
        F.max(rank).alias("last"),
    )
    joined = join_salted(
        candidates,
        stored(originals.filter(col("original.rank") < col("last"))),
        "digest",
    )
    revisits = stored(
        joined.filter(rank > col("original.rank"))
        .select(rank, "digest", "original")
        .distinct()
    )
    return captures.select("*", rank).join(revisits, ["rank", "digest"], "left")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_BATCH):
            yield from batch[start : start + ROWS_PER_BATCH].to_pylist()


def _record_identity(capture: dict, digest: str) -> tuple[str, str, str]:
    """Return a capture's record id, target URI and date. These are deterministic across runs."""
    uri = quote(capture["url"] or PLACEHOLDER_URL, safe=string.punctuation)
    date = (
        datetime.fromtimestamp(capture["seconds"], UTC)
        .isoformat()
        .replace("+00:00", "Z")
    )
    record_key = f"{uri} {date} {capture['page_id']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>", uri, date


def _capture_to_record(capture: dict) -> Record:
    original = capture["original"]
    digest = capture["digest"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        **dict(
            zip(
                ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"),
                _record_identity(capture, digest),
            )
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": capture["page_id"],
    }
    if original:
        field_names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        fields |= dict(zip(field_names, _record_identity(original, digest)))
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(capture["payload"]),
    }
    return Record(fields, http_fields, b"" if original else capture["payload"])


def _record_to_capture(
    file_name: str, offset: int, length: int, record: Record
) -> dict:
    fields = record.fields
    digest = fields["warc-payload-digest"].removeprefix("sha256:")
    is_response = fields["warc-type"] == "response"
    if is_response and hashlib.sha256(record.payload).hexdigest() != digest:
        raise ValueError(
            f"The payload at {offset} of {file_name} doesn't have its digest"
        )
    return {
        "url": fields["warc-target-uri"],
        "timestamp": "".join(filter(str.isdigit, fields["warc-date"])),
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "record_type": fields["warc-type"],
        "refers_to": (
            int(fields["refers-to-page-id"]) if "refers-to-page-id" in fields else None
        ),
        "payload_bytes": (
            len(record.payload)
            if is_response
            else int(record.http_fields["content-length"])
        ),
        "payload_digest": digest,
        "file": file_name,
        "offset": offset,
        "length": length,
    }
