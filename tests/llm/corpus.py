"""Small synthetic test corpora. Some texts are intentionally malformed."""

import random
from collections import Counter

import pyarrow.parquet as pq

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row salt digest length prefix word bits kept keep_id group_size text_key any all whole place fingerprint root "
    "doc found spans n_hit contaminated rest score n_tokens n_bytes item stream offset sequence_id tie_break block "
    "start host path rule verdict block_score rank original payload seconds"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "x",
    "It's 12:30,  isn't it?\r\n\r\n  YES ; no . I'LL go",
    "Größe İstanbul ΟΔΥΣΣΕΥΣ ǅ é ́a  b  c　　d \x85e\x1c f",
    "日本語のテキスト 😀👍🏽 \x00 \x7f",
    "a<|endoftext|>b  <|endoftext|> <|ENDOFTEXT|> <|startoftext|>.",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate words from random syllables. Texts with different seeds share no long substring."""
    rng = random.Random(seed)
    syllables = [
        "ba",
        "re",
        "mi",
        "to",
        "lu",
        "ßa",
        "né",
        "Ko",
        "vi",
        "sha",
        "den",
        "or",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, duplicates, and null, extreme and repeated IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (1, generate_text(1, 80)),
        (2, generate_text(1, 80)),
        (2, generate_text(1, 80)),
        (3, generate_text(3, 40_000)),
        (4, generate_text(4, 50)),
        (4, generate_text(5, 50)),
        (None, generate_text(4, 50)),
        (None, generate_text(6, 50)),
        (None, None),
        (-(2**63), generate_text(7, 30)),
        (2**62 + 1, generate_text(7, 30)),
    ]


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame with an extra column for each name in ``CONFLICTING_COLUMNS``."""
    extra_columns = [f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return (
        spark.createDataFrame(rows, schema)
        .selectExpr("*", *extra_columns)
        .repartition(3)
    )


def collect_multiset(df, *columns) -> Counter:
    """Collect the given columns (all by default) as a multiset of rows for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def read_table_rows(data_dir, table, *columns) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
