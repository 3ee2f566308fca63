"""Exact top-k Jaccard similarity search, without materializing all overlapping pairs of sets.

The most frequent elements would generate the most pairs, so they are encoded as bit flags instead:

1. Overlaps on the other elements are counted one co-occurrence row at a time ("stripes" in Lin and Dyer,
   Data-Intensive Text Processing with MapReduce), and shared flags are added. Only each set's top k are kept.
2. This misses only pairs that share nothing but flags. A set's k-th best similarity determines how many shared
   flags such a match would need, which prunes most sets entirely and leaves a short prefix to search for the rest.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.numbers import zero_if_null
from playtally.operators.identifiers import add_unique_ids
from playtally.operators.ranking import (
    take_top_n,
    add_running_total,
    take_top_n_per_group,
)
from playtally.operators.skew import skew_join
from playtally.session import get_shuffle_partitions
from playtally.workspace import materialize, materialize_with_metrics

# A set id packs the set's rank by name above this many bits for its size, so pairs can be ranked without a join.
_SIZE_BITS = 32

# Target number of set co-occurrences per task. Each may take up a row in the task's hash table.
_COOCCURRENCES_PER_TASK = 2_000_000


def find_nearest_sets(
    members: DataFrame,
    k: int,
    min_shared: int,
    flagged_elements: int = 63,
    sets_per_chunk: int = 2_000,
    elements_per_shard: int = 200_000,
) -> DataFrame:
    """Return the top ``k`` matches per ``owner``, with ``place``, ``partner``, ``shared`` and ``similarity``.

    ``members`` holds distinct, non-null pairs of ``owner`` and ``element``, and is read several times. Matches
    share at least ``min_shared`` elements, and ties are broken by name. No input is truncated: each element's sets
    are packed in chunks of about ``sets_per_chunk``, and large sets are counted in shards of about
    ``elements_per_shard``.
    """
    frequencies = add_unique_ids(
        members.groupBy("element").agg(F.count("*").alias("spread")), "number"
    )
    most_frequent = take_top_n(
        frequencies, [F.desc("spread"), "element"], flagged_elements
    )
    flags = materialize(
        most_frequent.select(
            "element", F.expr("shiftleft(1L, place - 1)").alias("flag")
        ),
        "flags",
    )
    with_flags = members.join(F.broadcast(flags), "element", "left")

    sets = _assign_set_ids(with_flags, min_shared)
    chunk_count = F.ceil(F.col("spread") / sets_per_chunk).alias("chunks")
    shared_elements = frequencies.filter(F.col("spread") > 1).select(
        "element", "number", "spread", chunk_count
    )
    encoded = skew_join(
        with_flags, shared_elements, "element", profile=members
    ).withColumn("element", F.col("number"))
    entries = skew_join(encoded.drop("number"), sets, "owner", profile=members).drop(
        "owner"
    )
    cooccurrence_count = zero_if_null(
        F.sum(F.when(F.isnull("flag"), F.col("spread") / 2))
    )
    entries, metrics = materialize_with_metrics(
        entries, "entries", meetings=cooccurrence_count
    )

    partition_count = max(
        get_shuffle_partitions(members.sparkSession),
        math.ceil(metrics["meetings"] / _COOCCURRENCES_PER_TASK),
    )
    overlaps = _count_unflagged_overlaps(
        entries.filter(F.isnull("flag")),
        sets,
        min_shared,
        elements_per_shard,
        partition_count,
    )
    initial_matches = materialize(_select_top_matches(overlaps, k), "leading")
    flagged_pairs = _find_flagged_pairs(
        entries.filter(F.isnotnull("flag")),
        initial_matches.filter(F.col("place") == k),
        min_shared,
    )
    candidates = initial_matches.unionByName(
        _select_top_matches(flagged_pairs, k)
    ).groupBy("id", "other")
    top_matches = _select_top_matches(
        candidates.agg(F.max("shared").alias("shared")), k
    )

    names = sets.select("id", "owner")
    with_names = skew_join(
        top_matches.join(names, "id"),
        names.toDF("other", "partner"),
        "other",
        profile=initial_matches,
    )
    return with_names.select("owner", "place", "partner", "shared", "similarity")


def _assign_set_ids(members: DataFrame, min_shared: int) -> DataFrame:
    sizes = members.groupBy("owner").agg(
        F.count("*").alias("size"), zero_if_null(F.sum("flag")).alias("flags")
    )
    ranked = add_running_total(
        sizes.filter(F.col("size") >= min_shared), ["owner"], F.lit(1), "rank"
    )
    set_id = F.shiftleft("rank", _SIZE_BITS) + F.col("size")
    return materialize(ranked.select("owner", set_id.alias("id"), "flags"), "sets")


def _size(identifier: str) -> Column:
    return F.col(identifier).bitwiseAND(2**_SIZE_BITS - 1)


def _extract_rank(identifier: Column) -> Column:
    return F.shiftright(identifier, _SIZE_BITS).cast("int")


def _jaccard_similarity() -> Column:
    return F.col("shared") / (_size("id") + _size("other") - F.col("shared"))


def _select_top_matches(pairs: DataFrame, k: int) -> DataFrame:
    scored = pairs.select(
        "id", "other", "shared", _jaccard_similarity().alias("similarity")
    )
    return take_top_n_per_group(scored, ["id"], [F.desc("similarity"), "other"], k)


def _join_stripes(queries: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each query entry to every chunk of sets containing its element, adding ``others`` and ``their_flags``."""
    chunk = F.pmod(F.xxhash64("id"), "chunks").alias("chunk")
    sorted_sets = F.sort_array(F.collect_list(F.struct("id", "flags")))
    posting_lists = entries.groupBy("element", chunk).agg(
        sorted_sets["id"].alias("others"), sorted_sets["flags"].alias("their_flags")
    )
    replicated = queries.withColumn(
        "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    )
    # The join output is far larger than its input, so Spark must not coalesce partitions based on input size.
    partition_count = get_shuffle_partitions(entries.sparkSession)
    return replicated.repartition(partition_count, "element", "chunk").join(
        posting_lists, ["element", "chunk"]
    )


def _explode_stripes(stripes: DataFrame) -> DataFrame:
    """Explode each stripe into one row per ``other`` set, with the pair's shared flags in ``common``."""
    exploded = stripes.select("*", F.posexplode("others").alias("index", "other"))
    return exploded.withColumn(
        "common", F.col("flags").bitwiseAND(F.get("their_flags", F.col("index")))
    )


def _count_unflagged_overlaps(
    entries: DataFrame,
    sets: DataFrame,
    min_shared: int,
    elements_per_shard: int,
    partition_count: int,
) -> DataFrame:
    """Count overlaps for pairs of sets that share an unflagged element.

    Each pair is counted once, under its lower id, and returned in both directions. Stripes dominate the shuffle,
    so they store only five bytes per set: its rank and its number of shared flags.
    """
    higher_id_count = F.size(
        F.filter("others", lambda other_id: other_id > F.col("id"))
    )
    shard_count = F.ceil(_size("id") / elements_per_shard)
    other_ids, other_flags = (
        F.slice(name, F.size(name) - F.col("later") + 1, "later")
        for name in ("others", "their_flags")
    )
    stripes = _join_stripes(entries, entries).withColumn("later", higher_id_count)
    stripes = stripes.select(
        "id",
        F.when(shard_count > 1, F.pmod(F.xxhash64("element"), shard_count)).alias(
            "shard"
        ),
        F.transform(other_ids, _extract_rank).alias("ranks"),
        F.transform(
            other_flags,
            lambda mask: F.bit_count(mask.bitwiseAND(F.col("flags"))).cast("byte"),
        ).alias("common"),
    )
    cooccurrences = stripes.repartition(partition_count, "id", "shard").select(
        "*", F.posexplode("ranks").alias("index", "rank")
    )
    partial_counts = cooccurrences.groupBy(
        "id", "shard", "rank", F.get("common", F.col("index")).alias("flagged")
    ).count()
    pairs = (
        partial_counts.filter(
            F.isnotnull("shard") | (F.col("count") + F.col("flagged") >= min_shared)
        )
        .repartition("rank")
        .groupBy("id", "rank", "flagged")
        .agg((F.sum("count") + F.col("flagged")).alias("shared"))
        .filter(F.col("shared") >= min_shared)
        .join(
            sets.select(
                _extract_rank(F.col("id")).alias("rank"), F.col("id").alias("other")
            ),
            "rank",
        )
    )
    reversed_pair = F.struct(F.col("other").alias("id"), F.col("id").alias("other"))
    return pairs.select(
        F.inline(F.array(F.struct("id", "other"), reversed_pair)), "shared"
    )


def _find_flagged_pairs(
    entries: DataFrame, kth_matches: DataFrame, min_shared: int
) -> DataFrame:
    """Find pairs that could enter the top k on shared flags alone, emitting each at its rarest shared flag."""
    more_frequent_count = F.bit_count(F.col("flags").bitwiseAND(F.col("flag") - 1))
    prefixes = entries.filter(more_frequent_count >= min_shared - 1)
    with_thresholds = prefixes.join(
        kth_matches.select("id", F.col("similarity").alias("bar")), "id", "left"
    ).fillna(0, "bar")
    queries = with_thresholds.filter(
        (more_frequent_count + 1) / _size("id") >= F.col("bar")
    )
    pairs = _explode_stripes(_join_stripes(queries, prefixes)).withColumn(
        "shared", F.bit_count("common").cast("long")
    )
    is_canonical_match = (F.col("common") - F.col("flag") < F.col("flag")) & (
        F.col("id") != F.col("other")
    )
    return pairs.filter(
        is_canonical_match
        & (F.col("shared") >= min_shared)
        & (_jaccard_similarity() >= F.col("bar"))
    )
