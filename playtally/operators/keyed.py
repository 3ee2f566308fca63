"""Set-based upserts and foreign-key checks for keyed tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.operators.partitioning import estimate_shuffle_partitions
from playtally.operators.skew import skew_join


def find_new_rows(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``existing``, using one shuffle and null-safe equality.

    Both inputs must have the same columns. The result is range-partitioned by its leading columns, so it can be
    written to a table partitioned by the first column without another shuffle.
    """
    columns = df.columns
    combined = df.withColumn("_seen", F.lit(False)).unionByName(
        existing.withColumn("_seen", F.lit(True))
    )
    partitioned = combined.repartitionByRange(
        estimate_shuffle_partitions(combined), *columns
    )
    return (
        partitioned.groupBy(*columns)
        .agg(F.max("_seen").alias("_seen"))
        .filter(~F.col("_seen"))
        .drop("_seen")
    )


def upsert(existing: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert batch rows with new keys, replace rows with matching keys and keep all other existing rows."""
    return _join_on_keys(existing, batch, keys, "left_anti").unionByName(batch)


def upsert_by_normalized_key(
    existing: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    normalize: Callable[[Column], Column],
) -> DataFrame:
    """Upsert, matching keys after applying ``normalize``. Existing rows keep their original key values."""
    value_columns = [name for name in existing.columns if name not in keys]
    join_keys = {f"_form_{key}": normalize(F.col(key)) for key in keys}

    def pack_columns(df: DataFrame, prefix: str) -> DataFrame:
        structs = F.struct(*keys).alias(f"{prefix}_key"), F.struct(
            *value_columns
        ).alias(f"{prefix}_values")
        return df.withColumns(join_keys).select(*join_keys, *structs)

    joined = pack_columns(existing, "stored").join(
        pack_columns(batch, "batch"), list(join_keys), "full"
    )
    merged = joined.select(
        F.coalesce("stored_key", "batch_key").alias("key"),
        F.coalesce("batch_values", "stored_values").alias("values"),
    )
    return merged.select("key.*", "values.*").select(*existing.columns)


def find_missing_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the distinct child keys that are missing from the parent, in a column named ``key``."""
    return (
        child.select(key)
        .distinct()
        .join(parent.select(key), key, "left_anti")
        .toDF("key")
    )


def flag_missing_keys(
    child: DataFrame, parent: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` that is true when the row's key is missing from the parent."""
    parent_keys = parent.select(key).distinct().withColumn(flag_column, F.lit(False))
    return skew_join(child, parent_keys, key, "left").select(
        *child.columns, F.isnull(flag_column).alias(flag_column)
    )


def _join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_conditions = [
        F.col(f"rows.{key}").eqNullSafe(F.col(f"others.{key}")) for key in keys
    ]
    return left.alias("rows").join(right.alias("others"), join_conditions, how)
