"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That does not
apply when one side was just aggregated by the join key, which is the usual case in this library.
"""

from collections.abc import Hashable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StringType, TimestampType

from playtally.functions.predicates import all_not_null
from playtally.session import get_shuffle_partitions
from playtally.sizes import (
    broadcast_limit,
    estimate_size_bytes,
    input_bytes,
    get_plan_fingerprint,
)
from playtally.workspace import materialize, materialize_with_metrics

# Minimum row size for the broadcast threshold check, since repetitive rows compress to almost nothing.
_MIN_ROW_BYTES = 8

# Hot keys are split so that this many splits fill a shuffle partition. Two in one task then add little skew.
_SPLITS_PER_PARTITION = 8

# Input bytes sampled per shuffle partition. A key that fills one split appears hundreds of times in the sample.
_SAMPLE_BYTES_PER_PARTITION = 64 * 1024

# Spark assumes the maximum size for a table without statistics, which would otherwise yield an empty sample.
_MIN_SAMPLE_FRACTION = 0.0001

# A retried task must send each row to the same partition, or rows are lost or duplicated. Floating-point sums
# can round differently on recomputation, so only columns of these types are hashed into the salt.
_DETERMINISTIC_TYPES = (StringType, IntegralType, DateType, TimestampType)


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``facts.join(lookup, on, how)``, with the hot keys of ``facts`` spread across tasks.

    A lookup within the session's broadcast threshold needs no salting, since the facts are not shuffled.
    Otherwise, each hot key is salted in proportion to its frequency, and only its lookup rows are replicated.

    Hot keys are detected by sampling ``profile``, which defaults to ``facts``. Pass a plain scan with a similar
    key distribution if ``facts`` is expensive to recompute or is a stream. This affects performance only.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join cannot be salted, since it would return the copied lookup rows"
        )
    keys = [on] if isinstance(on, str) else list(on)
    profile = facts if profile is None else profile

    threshold = broadcast_limit(lookup.sparkSession)
    if (
        input_bytes(profile) + input_bytes(lookup) <= threshold / 4
        or estimate_size_bytes(lookup) <= threshold
    ):
        return facts.join(lookup, keys, how)
    if (broadcast_lookup := broadcast_if_small(lookup)) is not None:
        return facts.join(broadcast_lookup, keys, how)
    if (hot_keys := find_hot_keys(profile, keys)) is None:
        return facts.join(lookup, keys, how)

    # Spark cannot push filters down past the salt, so apply the join's implied not-null filter before salting.
    filtered_facts = (
        facts.filter(all_not_null(*keys)) if how in ("inner", "left_semi") else facts
    )
    salted_facts, replicated_lookup = _add_salt(filtered_facts, lookup, keys, hot_keys)
    return salted_facts.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def broadcast_if_small(df: DataFrame) -> DataFrame | None:
    """Return ``df`` with a broadcast hint if its materialized size and row count fit the threshold, else ``None``."""
    threshold = broadcast_limit(df.sparkSession)
    if input_bytes(df) > threshold:
        return None
    materialized, metrics = materialize_with_metrics(df, "lookup", rows=F.count("*"))
    return (
        F.broadcast(materialized)
        if max(estimate_size_bytes(materialized), metrics["rows"] * _MIN_ROW_BYTES)
        <= threshold
        else None
    )


def split_by_hot_keys(df: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows whose key fits in one task and rows with hot keys (``None`` if there are none).

    This lets a job use a single-shuffle plan for most rows and a more expensive, skew-aware plan for the rest.
    The hot rows are materialized so that plan can reuse them without rescanning the whole table.
    """
    is_small = input_bytes(df) <= broadcast_limit(df.sparkSession)
    hot_keys = None if is_small else find_hot_keys(df, keys)
    if hot_keys is None:
        return df, None
    is_hot = F.xxhash64(*keys) == F.col("_key_hash")
    return df.join(hot_keys, is_hot, "left_anti"), materialize(
        df.join(hot_keys, is_hot, "left_semi"), "hot-rows"
    )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt count of each key that exceeds one split of a shuffle partition.

    There are always fewer hot keys than splits across all partitions, so the result has a broadcast hint.
    Results are cached per query plan and key columns. Returns ``None`` if there are no hot keys.
    """
    spark = df.sparkSession
    hashes = df.select(F.xxhash64(*keys).alias("_key_hash"))
    cache_key = spark.sparkContext.applicationId, get_plan_fingerprint(hashes)
    return _find_hot_hashes(
        _KeyHashes(cache_key, hashes), get_shuffle_partitions(spark)
    )


@dataclass(frozen=True)
class _KeyHashes:
    identity: Hashable
    rows: DataFrame = field(compare=False)


@lru_cache(maxsize=64)
def _find_hot_hashes(hashes: _KeyHashes, partitions: int) -> DataFrame | None:
    target_fraction = (
        partitions * _SAMPLE_BYTES_PER_PARTITION / max(input_bytes(hashes.rows), 1)
    )
    sample = hashes.rows.sample(
        fraction=min(1.0, max(_MIN_SAMPLE_FRACTION, target_fraction)), seed=0
    )
    counts = sample.groupBy("_key_hash").count()
    key_fraction = F.col("count") / counts.agg(F.sum("count")).scalar()
    salt_count = F.ceil(key_fraction * partitions * _SPLITS_PER_PARTITION).cast("int")
    hot_keys = (
        counts.select("_key_hash", salt_count.alias("_salts"))
        .filter(F.col("_salts") > 1)
        .toArrow()
    )
    return (
        F.broadcast(hashes.rows.sparkSession.createDataFrame(hot_keys))
        if len(hot_keys)
        else None
    )


def _add_salt(
    facts: DataFrame, lookup: DataFrame, keys: list[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both sides, assigning one salt per fact row and replicating lookup rows for each salt."""

    def with_salt_count(df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_key_hash", F.xxhash64(*keys))
            .join(hot_keys, "_key_hash", "left")
            .drop("_key_hash")
        )

    # The partition id spreads duplicate rows across salts. Unlike a random number, it is stable across retries.
    salt_count = F.coalesce("_salts", F.lit(1))
    stable_columns = [
        column.name
        for column in facts.schema
        if isinstance(column.dataType, _DETERMINISTIC_TYPES)
    ]
    salt = F.pmod(F.hash(*stable_columns, F.spark_partition_id()), salt_count)
    salted_facts = with_salt_count(facts).withColumn("_salt", salt)
    replicated_lookup = with_salt_count(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_facts.drop("_salts"), replicated_lookup.drop("_salts")
