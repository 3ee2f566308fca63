"""Helpers for creating test data and comparing results."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playtally.sources.tables import TEXT_COLUMNS, table_schema
from playtally.summaries.snapshots import SNAPSHOT_NAMES
from playtally.summaries.tables import SUMMARIES

SCHEMAS = {
    **{name: table_schema(name) for name in TEXT_COLUMNS},
    **{SNAPSHOT_NAMES[summary.name]: summary.table.schema for summary in SUMMARIES},
    "feed_lines": "line_id bigint, feed string, file_name string, raw_line string",
    "account_reviews": "review_id bigint, user_email string, reviewed_at timestamp, verdict string",
}

# Disable broadcasts so joins use the same shuffle and salting code paths as large tables.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def at(timestamp: str) -> datetime:
    """Parse an ISO timestamp as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def create_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Create an Arrow table from rows. ``schema`` is a flat DDL string or the name of a source table."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(",")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows, filling omitted trailing columns with null."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_source(source_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all source tables as Parquet and return the directory path. Omitted tables are written empty."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(tables.get(name, ()), name),
            source_dir / f"{name}.parquet",
        )
    return str(source_dir)


def run_sql(source_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a source directory."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{source_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order and normalizing timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(
                [_normalize_value(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def assert_rows_equal(
    result: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that a result has exactly the expected rows, ignoring order and floating-point rounding."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key)
        for rows in (collect_rows(result), expected)
    )
    for found, row in zip(actual_rows, expected_rows):
        assert _values_match(found, row), f"found {found}, expected {row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result_df: DataFrame, source_dir: str, sql: str) -> None:
    """Assert that a DataFrame's column names, types and rows match the result of a DuckDB query."""
    actual = result_df.toArrow()
    expected = run_sql(source_dir, sql)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows_equal(actual, collect_rows(expected))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _normalize_value(value: Any) -> Any:
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _get_column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    numbers = [float(f"{value:.9g}") for value in row if isinstance(value, int | float)]
    return [
        repr(value) if not isinstance(value, int | float) else "" for value in row
    ], numbers


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, int | float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
