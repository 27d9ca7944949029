"""Helpers for building test inputs and comparing results. All test posts, brands and authors are fictional."""

import io
import json
import math
import re
from contextlib import redirect_stdout
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from brandmood import schemas
from brandmood.sources.catalog import TABLE_SCHEMAS, Catalog

NOON = datetime(2024, 2, 29, 12, tzinfo=UTC)
DAY = date(2024, 2, 29)
ABSENT = object()

BRANDS = [("Acme", 1), ("Zed Go", 2), ("Zed", 3), ("Café+", 4)]
LEXICON = [
    ("good", 2.0, "word"),
    ("bad", -2.5, "word"),
    ("fine", 1.0, "word"),
    ("meh", -1.0, "word"),
    ("über", 0.7, "word"),
    ("very", 0.293, "booster"),
    ("barely", -0.293, "booster"),
    ("not", 0.0, "negation"),
    ("isn't", 0.0, "negation"),
]
ASCII_MAP = [
    ("é", "e"),
    ("ü", "u"),
    ("ß", "ss"),
    ("\u200b", ""),
    ("𝐛", "b"),
    ("€", "EUR"),
]


def make_post_json(post_id=1, text="Acme is good", **overrides) -> str:
    """Build a valid post in the platform's JSON format and apply overrides. Fields set to ``ABSENT`` are omitted."""
    post = {
        "created_at": "Thu Feb 29 12:00:00 +0000 2024",
        "id_str": str(post_id),
        "text": text,
        "lang": "en",
        "user": {"id_str": "7"},
    } | overrides
    return json.dumps(
        {name: value for name, value in post.items() if value is not ABSENT}
    )


def make_delete_notice(post_id) -> str:
    """Build the platform's JSON delete notice for a post. ``post_id`` is only valid as a string of digits."""
    return json.dumps({"delete": {"status": {"id_str": post_id}}})


def make_message_rows(bodies, first_id=1) -> list[tuple]:
    """Build message rows with sequential IDs and arrival times of ``NOON`` plus ``msg_id`` seconds."""
    return [
        (msg_id, None, body, NOON + timedelta(seconds=msg_id))
        for msg_id, body in enumerate(bodies, first_id)
    ]


def make_post_row(post_id=1, **overrides) -> dict:
    """Build a row for the posts table. Columns without a default or override are null."""
    return {
        "post_id": post_id,
        "brand": "Acme",
        "text": "some text",
        "result": "neg",
        "created_date": DAY,
    } | overrides


def make_arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_messages_df(spark, bodies) -> DataFrame:
    return make_df(spark, make_message_rows(bodies), schemas.MESSAGES)


def make_posts_df(spark, rows) -> DataFrame:
    return make_df(spark, rows, schemas.POSTS)


def make_texts_df(spark, texts) -> DataFrame:
    return make_df(spark, enumerate(texts), "id int, text string")


def write_parquet_file(path: Path, rows, schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)


def make_catalog(spark, folder: Path, **tables) -> Catalog:
    """Create a catalog in ``folder``. Omitted tables are empty, except for the default brands, lexicon and ASCII map."""
    tables = {"brands": BRANDS, "lexicon": LEXICON, "ascii_map": ASCII_MAP} | tables
    for name, schema in TABLE_SCHEMAS.items():
        write_parquet_file(folder / f"{name}.parquet", tables.get(name, []), schema)
    return Catalog(spark, str(folder))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row.values()) for row in records(selected_df)), key=_sort_key)


def group_rows(rows: list[dict], *key_columns: str) -> dict[tuple, list[dict]]:
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[name] for name in key_columns), []).append(row)
    return groups


def collect_column_by_key(df: DataFrame, column: str, key: str = "id") -> list:
    """Collect the values of ``column``, ordered by ``key``."""
    return [value for _, value in to_sorted_tuples(df, key, column)]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_sql(data_dir: Path, statement: str) -> list[dict]:
    """Run a DuckDB SQL statement against the tables in ``data_dir`` and return the result rows."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = data_dir / f"{table}.parquet"
            conn.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(conn.sql(statement)).to_pylist()


def reference_tokenize(text: str | None) -> list[str]:
    """Split text into topic tokens in pure Python, as a reference for the Spark implementation."""
    return [
        token
        for token in re.split("[ \t\n\v\f\r;,#]", (text or "").lower())
        if len(token) > 3 and token.isalpha()
    ]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding differences."""
    actual, expected = (
        sorted(records(rows) if isinstance(rows, DataFrame) else rows, key=_row_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def _is_close(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and all(
            _is_close(left[name], right[name]) for name in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return type(left) is type(right) and left == right


def _row_key(row: dict):
    non_float_values = tuple(
        None if isinstance(value, float) else value for value in row.values()
    )
    return _sort_key(non_float_values), _sort_key(tuple(row.values()))


def _sort_key(value):
    if value is None:
        return (0,)
    if isinstance(value, dict):
        value = tuple(value.values())
    return (
        1,
        tuple(map(_sort_key, value)) if isinstance(value, (tuple, list)) else value,
    )
