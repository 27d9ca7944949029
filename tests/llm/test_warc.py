import gzip
import hashlib
import io
from collections import Counter
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from brandmood.llm import queries
from brandmood.llm.capture_index import (
    IndexSettings,
    get_capture_history,
    build_capture_index,
    url_key,
)
from brandmood.llm.loser_tree import merge_runs
from brandmood.llm.warc import (
    ArchiveSettings,
    read_captures,
    read_payloads,
    write_archives,
)
from brandmood.llm.warc_records import Record, read_records
from tests.llm import plain
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    read_table_rows,
)

PAGES_SCHEMA = "page_id bigint, html string, url string"
RECORD_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_records(pages):
    first_id_by_payload = {}
    for page_id, html, *_ in sorted(
        pages, key=lambda page: plain.nulls_last_key(page[0])
    ):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("revisit", original_id)
            if len(payload) >= 100 and original_id != page_id
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref


@given(
    st.lists(
        st.lists(st.integers(0, 9) | st.integers(0, 9).map(float)).map(sorted),
        max_size=9,
    )
)
def test_loser_tree_merge_is_stable(runs):
    assert repr(list(merge_runs(runs))) == repr(
        sorted(item for run in runs for item in run)
    )


def test_read_records_returns_offsets_and_rejects_truncated_record():
    payloads = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n",
        hashlib.shake_128(b"noise").digest(100_000),
    ]
    members = [
        Record({"WARC-Type": "response"}, {}, payload).compressed(1)
        for payload in payloads
    ]
    archive = b"".join(members)
    actual = list(read_records(io.BytesIO(archive)))
    assert [archive[offset : offset + size] for offset, size, _ in actual] == members
    assert [record.payload for _, _, record in actual] == payloads
    with pytest.raises(ValueError, match="ends within"):
        list(read_records(io.BytesIO(archive[:-9])))


def test_query_returns_expected_record_per_page(spark, sample_dir):
    expected = Counter(
        expected_records(read_table_rows(sample_dir, "pages", "page_id", "html"))
    )
    assert (
        collect_multiset(
            queries.archive_round_trip(spark, str(sample_dir)), *RECORD_COLUMNS
        )
        == expected
    )


def test_edge_case_pages_and_revisits_round_trip(spark, tmp_path):
    urls = [
        None,
        "",
        "no url",
        "http://example.org/ä b\r\nWARC-Type: revisit",
        "https://example.org/",
    ]
    bodies = [
        *make_edge_case_rows(),
        (21, "é" * 50),
        (20, "é" * 50),
        (30, "x" * 99),
        (31, "x" * 99),
    ]
    pages = [(*body, urls[i % len(urls)]) for i, body in enumerate(bodies)]
    write_archives(
        documents(spark, pages, PAGES_SCHEMA),
        str(tmp_path),
        ArchiveSettings(file_bytes=2000),
    )
    index_df = build_capture_index(read_captures(spark, str(tmp_path))).checkpoint()
    assert collect_multiset(index_df, *RECORD_COLUMNS) == Counter(
        expected_records(pages)
    )
    payloads = {
        bytes(row.payload) for row in read_payloads(index_df, str(tmp_path)).collect()
    }
    assert payloads == {(html or "").encode() for _, html in bodies}
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    lines = [line.partition(b": ") for line in content.split(b"\r\n")]
    referenced_ids = {value for name, _, value in lines if name == b"WARC-Refers-To"}
    assert referenced_ids and referenced_ids < {
        value for name, _, value in lines if name == b"WARC-Record-ID"
    }


def test_index_is_globally_sorted_when_hot_key_spans_multiple_ranges(spark, tmp_path):
    url_variants = ["http://www.example.org/hot", "HTTPS://example.org:443/hot#top"]
    urls = [
        url_variants[n % 2] if n % 3 else f"http://host{n % 17}.example.org/"
        for n in range(400)
    ]
    pages = [
        (n, str(n), url, datetime(2000 + n * 7 % 20, 1, 1, tzinfo=UTC))
        for n, url in enumerate(urls)
    ]
    archive_settings = ArchiveSettings(time_column="fetched")
    write_archives(
        documents(spark, pages, f"{PAGES_SCHEMA}, fetched timestamp"),
        str(tmp_path),
        archive_settings,
    )
    index_df = build_capture_index(
        read_captures(spark, str(tmp_path)), IndexSettings(30, 40)
    ).checkpoint()
    keys = [
        (row.url_key, row.timestamp, row.file, row.offset)
        for row in index_df.orderBy("range", "position").collect()
    ]
    assert keys == sorted(set(keys)) and len(keys) == 400
    history = get_capture_history(index_df, "http://example.org/hot").collect()
    assert [row.timestamp for row in history] == sorted(
        f"{page[3]:%Y%m%d%H%M%S}" for page in pages if "hot" in page[2]
    )
    assert len({row.range for row in history}) > 2


def test_url_keys(spark):
    keys = {
        "https://User@WWW2.Blog.Example.com:8080/A/b?Q=1#x": "com,example,blog:8080)/a/b?q=1",
        "http://example.com:80": "com,example)/",
        "about:blank": "about:blank",
    }
    assert list(
        spark.range(1).select(*(url_key(lit(url)) for url in keys)).first()
    ) == list(keys.values())


def test_empty_input(spark, tmp_path):
    write_archives(documents(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert build_capture_index(read_captures(spark, str(tmp_path))).collect() == []
