"""Helpers for unioning DataFrames with the same columns."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name. Requires at least one DataFrame."""
    return reduce(DataFrame.unionByName, dfs)


def pad_columns(
    prefix: str, columns: Sequence[str], width: int, data_type: str
) -> list[Column]:
    """Pad columns to ``width`` with nulls, cast to one type and alias by position, to union differing schemas."""
    padded = [*map(F.col, columns), *[F.lit(None)] * (width - len(columns))]
    return [
        column.cast(data_type).alias(f"{prefix}{index}")
        for index, column in enumerate(padded, 1)
    ]
