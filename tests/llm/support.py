"""Synthetic corpora with edge cases, and reference helpers for how operators should read them."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, get_sample_data_dir

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "start length size count score rank shard slot piece ids key part kept spans label row "
    "component pivot bucket folder license dimension"
).split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate random synthetic words with occasional full stops."""
    rng = random.Random(seed)
    syllables = "ka lo mi ter an sö bra vin ul és do re".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


# Synthetic data: nulls, empty and long texts, duplicate rows and ids, and unusual characters.
EDGE_CASE_DOCUMENTS = [
    (None, "a row without an id"),
    (-(2**63), generate_text(60, 1)),
    (2**63 - 1, generate_text(60, 1)),
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "ONE"),
    (6, generate_text(40, 2)),
    (6, generate_text(40, 2)),
    (7, "the lesser text"),
    (7, "which of two texts counts"),
    (7, None),
    (8, generate_text(25_000, 3)),
    (9, "a" * 3_000),
    (10, " " * 700 + "x" + "\n" * 300),
    (
        11,
        "日本語のテキスト。🙂🙂 Ünï çödé ▁marked  \x00\x01 <|endoftext|> <s> it's 12345",
    ),
    (12, "ha " * 400),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition ``doc_id, text`` DataFrame with extra conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column to ``df`` for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return df.withColumns({name: lit("other") for name in CONFLICTING_COLUMN_NAMES})


def texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Map each non-null id to its lexicographically greatest text, treating null text as empty."""
    valid_rows = [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]
    return dict(sorted(valid_rows))


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    arrow_table = pq.read_table(
        f"{get_sample_data_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))
