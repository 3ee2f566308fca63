"""Small synthetic corpora, including edge-case rows that every operator must handle."""

import random

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    get_sample_data_dir,
    create_df,
    collect_rows,
)

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' internal and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "row key id size score shard slot group tokens copies kept fingerprint statistics _salt number a.`b".split()


def prose(seed: int, num_words: int = 60, letters: str = "aeiounrst") -> str:
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(num_words)
    )


LONG_TEXT = prose(0, 250_000)

EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n", "en", ""),
    (4, "One", "en", "a"),
    (5, "oNE", None, "b"),
    (6, "Été 日本語 🙂 é x\0y", "fr", "é"),
    (7, LONG_TEXT, "en", "a"),
    (8, prose(8), "en", None),
    (8, prose(8), "en", None),
    (8, prose(9), "en", "b"),
    (None, prose(10), "en", "b"),
    (None, "one", "en", "b"),
    (-(2**63), prose(11), "en", "b"),
    (2**63 - 1, prose(11), "en", "b"),
]


def make_documents(spark, rows) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows, adding extra columns with conflicting names."""
    extra_cols = [F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS]
    return create_df(spark, rows, DOCUMENT_SCHEMA).select(
        "*", *extra_cols, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def count_words(text: str | None) -> int:
    """Count the words in ``text``, splitting on ASCII whitespace only."""
    return len((text or "").encode().split())


def get_sample_table(name: str, scale: str = "sf0.01") -> pd.DataFrame:
    """Read a sample table into a pandas DataFrame."""
    return pd.read_parquet(f"{get_sample_data_dir(scale)}/{name}.parquet")


def assert_matches_sql(result_df: DataFrame, source: str, table: str, sql: str) -> None:
    """Assert that the result's schema and rows match those of a DuckDB query over a single table."""
    expected = (
        duckdb.read_parquet(f"{source}/{table}.parquet")
        .query(table, sql)
        .to_arrow_table()
    )
    actual = result_df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, collect_rows(expected))
