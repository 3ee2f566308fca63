"""Prefilter a large table to avoid shuffling rows that cannot match the other side."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Offsets of the three bit indexes within a key's hash. The low bits of the hash select the word.
_HASH_BIT_OFFSETS = (40, 46, 52)


def apply_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str], words: int = 2**19
) -> DataFrame:
    """Return rows whose keys occur in ``build_df``, plus false positives. Matching is null-safe; key types must agree.

    The Bloom filter holds at most ``words`` 64-bit words, so it can be broadcast regardless of key cardinality.
    More keys only raise the false positive rate.
    """
    key_hash = F.xxhash64(*keys)
    bit_indexes = (
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in _HASH_BIT_OFFSETS
    )
    mask_a, mask_b, mask_c = (
        F.call_function("shiftleft", F.lit(1).cast("long"), index)
        for index in bit_indexes
    )
    bloom_columns = {
        "_word": F.pmod(key_hash, F.lit(words)),
        "_bits": mask_a.bitwiseOR(mask_b).bitwiseOR(mask_c),
    }
    bloom_filter = (
        build_df.withColumns(bloom_columns)
        .groupBy("_word")
        .agg(F.bit_or("_bits").alias("_noted"))
    )
    joined = df.withColumns(bloom_columns).join(F.broadcast(bloom_filter), "_word")
    return joined.filter(
        F.col("_noted").bitwiseAND(F.col("_bits")) == F.col("_bits")
    ).select(*df.columns)
