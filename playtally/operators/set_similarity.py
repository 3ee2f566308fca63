"""Exact Jaccard set similarity self-join using prefix filtering.

Each set is ordered by ascending element frequency. Two sets with a large overlap must share elements in
their prefixes, so only prefixes are joined, and very frequent elements generate no candidate pairs.
Prefixes are slightly extended and must share several elements, which leaves few candidates to verify
(Xiao et al., WWW 2008; Wang, Li and Feng, SIGMOD 2012).
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.operators.identifiers import add_unique_ids
from playtally.operators.skew import skew_join
from playtally.workspace import materialize

_REQUIRED_PREFIX_MATCHES = 3


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return pairs ``owner_a`` < ``owner_b`` with ``similarity`` >= ``threshold`` and their ``shared`` element count.

    ``members`` must hold distinct, non-null (``owner``, ``element``) pairs and is scanned several times.
    Sets smaller than ``min_size`` are excluded. The search deduplicates identical sets by a 128-bit fingerprint.
    """
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "element")).alias(f"half_{seed}")
        for seed in range(2)
    ]
    owners = members.groupBy("owner").agg(
        F.struct(F.count("*").alias("size"), *hashes).alias("content")
    )
    owners = materialize(owners.filter(F.col("content.size") >= min_size), "owners")
    sets = add_unique_ids(
        owners.groupBy("content").agg(
            F.min("owner").alias("owner"), F.count("*").alias("copies")
        )
    )
    set_sizes = sets.select("owner", "id", "content.size")
    entries = materialize(
        skew_join(members, set_sizes, "owner").drop("owner"), "entries"
    )

    min_matches = min(_REQUIRED_PREFIX_MATCHES, math.ceil(threshold * min_size))
    candidates = materialize(
        _generate_candidates(
            _build_prefix_index(entries, threshold, min_matches), threshold, min_matches
        ),
        "candidates",
    )
    distinct_pairs = _verify_candidates(candidates, entries, threshold)
    identical_pairs = sets.filter(F.col("copies") > 1).select(
        F.col("id").alias("id_a"),
        F.col("id").alias("id_b"),
        F.col("content.size").alias("shared"),
        F.lit(1.0).alias("similarity"),
    )
    pairs = materialize(distinct_pairs.unionByName(identical_pairs), "similar-sets")
    return _map_ids_to_owners(
        pairs,
        skew_join(owners, sets.select("content", "id"), "content").select(
            "id", "owner"
        ),
    )


def _meets_threshold(overlap: Column, size_sum: Column, threshold: Fraction) -> Column:
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _build_prefix_index(
    entries: DataFrame, threshold: Fraction, min_matches: int
) -> DataFrame:
    """Return prefix entries. ``reach`` is the largest overlap that can have the entry in its first ``min_matches``."""
    frequencies = entries.groupBy("element").agg(F.count("*").alias("spread"))
    # Drop elements unique to one set: they would sort first and can never match.
    shared_entries = materialize(
        skew_join(entries, frequencies.filter(F.col("spread") > 1), "element"), "ranked"
    )

    # Elements of equal frequency share a position, so the window sorts one row per frequency, not the whole set.
    suffix_window = Window.partitionBy("id").orderBy(F.desc("spread"))
    max_overlap = F.sum("count").over(suffix_window) + min_matches - 1
    positions = (
        shared_entries.groupBy("id", "size", "spread")
        .count()
        .withColumn("reach", max_overlap)
    )
    prefix_positions = positions.filter(
        F.col("reach") * threshold.denominator >= F.col("size") * threshold.numerator
    )
    prefixes = skew_join(
        shared_entries,
        prefix_positions.select("id", "spread", "reach"),
        ["id", "spread"],
    )
    return materialize(prefixes.select("element", "id", "size", "reach"), "prefixes")


def _generate_candidates(
    prefixes: DataFrame, threshold: Fraction, min_matches: int
) -> DataFrame:
    # The smaller set in a pair must share a larger fraction of its elements, so a shorter prefix is sufficient.
    short_prefixes = prefixes.filter(
        _meets_threshold(F.col("reach"), 2 * F.col("size"), threshold)
    )
    smaller = short_prefixes.toDF("element", "id_a", "size_a", "reach_a")
    larger = prefixes.toDF("element", "id_b", "size_b", "reach_b")
    size_a, size_b = F.col("size_a"), F.col("size_b")
    return (
        skew_join(larger, smaller, "element")
        .filter(
            (size_a < size_b) | ((size_a == size_b) & (F.col("id_a") < F.col("id_b")))
        )
        .filter(
            _meets_threshold(
                F.least("reach_a", "reach_b", size_a), size_a + size_b, threshold
            )
        )
        .groupBy("id_a", "id_b", (size_a + size_b).alias("size_sum"))
        .count()
        .filter(F.col("count") >= min_matches)
        .drop("count")
    )


def _verify_candidates(
    candidates: DataFrame, entries: DataFrame, threshold: Fraction
) -> DataFrame:
    elements = entries.select("id", "element")
    probes = skew_join(candidates, elements.toDF("id_a", "element"), "id_a")
    overlap = F.col("count")
    size_sum = F.col("size_sum")
    return (
        probes.join(elements.toDF("id_b", "element"), ["id_b", "element"], "left_semi")
        .groupBy("id_a", "id_b", "size_sum")
        .count()
        .filter(_meets_threshold(overlap, size_sum, threshold))
        .select(
            "id_a",
            "id_b",
            overlap.alias("shared"),
            (overlap / (size_sum - overlap)).alias("similarity"),
        )
    )


def _map_ids_to_owners(pairs: DataFrame, owners: DataFrame) -> DataFrame:
    with_first_owner = skew_join(owners.toDF("id_a", "first"), pairs, "id_a")
    owner_pairs = skew_join(with_first_owner, owners.toDF("id_b", "second"), "id_b")
    deduplicated = owner_pairs.filter(
        (F.col("id_a") != F.col("id_b")) | (F.col("first") < F.col("second"))
    )
    ordered_owners = F.least("first", "second").alias("owner_a"), F.greatest(
        "first", "second"
    ).alias("owner_b")
    return deduplicated.select(*ordered_owners, "shared", "similarity")
