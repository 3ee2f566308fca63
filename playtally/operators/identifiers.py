"""Compact numeric surrogate keys for jobs that shuffle the same names many times."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.workspace import materialize


def add_unique_ids(df: DataFrame, id_column: str = "id") -> DataFrame:
    """Add a unique id to each row. The result is materialized so that task retries cannot change the ids."""
    return materialize(df.withColumn(id_column, F.monotonically_increasing_id()), "ids")


def build_key_encoder(keys: DataFrame) -> Callable[[str], Column]:
    """Return a function that uniquely encodes the values of a single-column DataFrame without a join.

    The encoder hashes the values if they have no hash collisions, and otherwise leaves them unchanged.
    """
    collisions = (
        keys.distinct()
        .groupBy(F.xxhash64(*keys.columns))
        .count()
        .filter(F.col("count") > 1)
    )
    return F.xxhash64 if collisions.isEmpty() else F.col
