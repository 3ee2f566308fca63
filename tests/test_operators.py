"""Compare operators with brute-force references, using small size limits to exercise their splitting logic."""

import random
from fractions import Fraction
from itertools import accumulate, combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtally.operators.components import add_connected_components
from playtally.operators.keyed import find_new_rows, upsert
from playtally.operators.near_spellings import find_one_edit_pairs
from playtally.operators.overlap import find_nearest_sets
from playtally.operators.pagerank import pagerank
from playtally.operators.ranking import add_running_total
from playtally.operators.set_similarity import find_similar_sets
from playtally.operators.skew import find_hot_keys, skew_join
from tests.support import assert_rows_equal, at, create_df, collect_rows, settings


def reference_components(nodes, edges):
    component_by_node = {node: frozenset([node]) for node in nodes}
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def generate_random_sets(seed):
    """Generate sets with skewed element frequencies, near and exact duplicates, and elements common to most sets."""
    rng = random.Random(seed)
    sets = [
        {-1, -2, *(int(rng.paretovariate(0.4)) for _ in range(rng.randrange(40)))}
        for _ in range(30)
    ]
    sets += [
        {item for item in rng.choice(sets) if rng.random() < 0.8} | {rng.randrange(9)}
        for _ in range(30)
    ]
    return {f"s{i}": items for i, items in enumerate([*sets, *sets[:6], *sets[:3]])}


def create_membership_df(spark, sets):
    return create_df(
        spark,
        [(owner, str(item)) for owner in sets for item in sets[owner]],
        "owner string, element string",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_unsalted_join(spark, no_broadcast, how):
    keys = ["hot"] * 90 + [None] * 60 + ["hot but unknown"] * 60 + list("abcdef")
    facts_df = create_df(
        spark, [(key, i % 3) for i, key in enumerate(keys)], "key string, fact int"
    )
    lookup_df = create_df(
        spark,
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("unused", 5)],
        "key string, found int",
    )
    assert_rows_equal(
        skew_join(facts_df, lookup_df, "key", how),
        collect_rows(facts_df.join(lookup_df, "key", how)),
    )


def test_skew_join_distributes_identical_rows_across_partitions(spark, no_broadcast):
    skewed_key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    facts_df = spark.range(0, 30_000, numPartitions=64).select(skewed_key.alias("id"))
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        partition_sizes_df = (
            skew_join(facts_df, spark.range(30_000), "id")
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 30_000 / 8


def test_skew_join_partitioning_is_stable_under_float_rounding(spark, no_broadcast):
    def get_partition_ids(total):
        facts_df = spark.range(0, 500, numPartitions=2).withColumns(
            {"key": F.col("id") % 2, "sum": F.lit(total)}
        )
        return skew_join(facts_df, spark.range(2).toDF("key"), "key").select(
            "id", F.spark_partition_id()
        )

    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_rows_equal(
            get_partition_ids(0.1 + 0.2 + 0.3),
            collect_rows(get_partition_ids(0.3 + 0.2 + 0.1)),
        )


@pytest.mark.parametrize("claimed_bytes", [10**5, 2**40, 2**47])
def test_hot_key_in_single_file_is_detected_at_any_input_size(
    spark, tmp_path, monkeypatch, claimed_bytes
):
    monkeypatch.setattr(
        "playtally.operators.skew.input_bytes", lambda df: claimed_bytes
    )
    hot_key_df = spark.range(0, 300_000, numPartitions=1).select(
        F.lit(-1).cast("long").alias("id")
    )
    spark.range(0, 300_000, numPartitions=15).union(hot_key_df).write.parquet(
        f"{tmp_path}/rows"
    )
    hottest_key = (
        find_hot_keys(spark.read.parquet(f"{tmp_path}/rows"), ["id"])
        .orderBy(F.desc("_salts"))
        .first()
    )
    assert hottest_key["_key_hash"] == hot_key_df.select(F.xxhash64("id")).first()[0]


def test_hot_keys_are_cached_per_table_and_key(spark):
    df = spark.range(5_000).withColumns(
        {"key": F.col("id") % 2, "other": F.col("id") % 3}
    )
    hot_keys_df = find_hot_keys(df, ["key"])
    assert (
        find_hot_keys(df.drop("id").withColumn("extra", F.lit(1)), ["key"])
        is hot_keys_df
    )
    assert (
        hot_keys_df.count(),
        find_hot_keys(df, ["other"]).count(),
        find_hot_keys(df, ["id"]),
    ) == (2, 3, None)


def test_hot_keys_are_detected_when_table_size_is_unknown(spark, monkeypatch):
    monkeypatch.setattr("playtally.operators.skew.input_bytes", lambda df: 2**63 - 1)
    skewed_df = spark.range(20_000_000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("id")
    )
    assert_rows_equal(
        find_hot_keys(skewed_df, ["id"]).select("_key_hash"),
        collect_rows(spark.range(1).select(F.xxhash64("id"))),
    )


@pytest.mark.parametrize("broadcast_limit", ["1000", "-1"])
def test_find_new_rows_deduplicates_and_is_null_safe(spark, broadcast_limit):
    incoming_df = create_df(spark, [(None,), (5,), (-1,), (-1,)], "id bigint")
    existing_df = spark.range(10_000).select(F.nullif("id", F.lit(0)).alias("id"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert_rows_equal(find_new_rows(incoming_df, existing_df), [(-1,)])


def test_skew_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        skew_join(spark.range(1), spark.range(1), "id", "full")


def test_upsert_matches_null_keys(spark):
    existing_df = create_df(
        spark,
        [("a", None, 1), ("a", "x", 2), (None, None, 3)],
        "k string, l string, v int",
    )
    batch_df = create_df(
        spark, [("a", None, 9), ("b", None, 8)], "k string, l string, v int"
    )
    assert_rows_equal(
        upsert(existing_df, batch_df, ["k", "l"]),
        [("a", None, 9), ("a", "x", 2), (None, None, 3), ("b", None, 8)],
    )


def test_running_total_accumulates_across_range_partitions(spark):
    amounts = [i % 7 for i in range(500)]
    df = create_df(
        spark,
        random.Random(0).sample(list(enumerate(amounts)), 500),
        "position int, amount int",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = add_running_total(df, ["position"], F.col("amount"), "total")
    assert_rows_equal(totals_df, zip(range(500), amounts, accumulate(amounts)))


@pytest.mark.parametrize("edges_per_chunk", [10_000, 40])
def test_connected_components_handle_long_chains_and_large_star_graphs(
    spark, edges_per_chunk
):
    rng = random.Random(0)
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(400, leaf) for leaf in range(401, 500)] * 2
        + [(399, 399)]
    )
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(110)]
    nodes_df = create_df(spark, zip(range(700)), "n int")
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_chunk)}
    ):
        labelled_df = add_connected_components(
            nodes_df, "n", create_df(spark, edges, "a int, b int"), batches_per_chunk=1
        )
    components = collect_rows(labelled_df.groupBy("component").agg(F.collect_list("n")))
    assert {frozenset(members) for _, members in components} == reference_components(
        range(700), edges
    )
    assert labelled_df.count() == 700


@pytest.mark.parametrize("edges_per_relay", [1_000, 5])
def test_pagerank_matches_exact_solution_within_tolerance(spark, edges_per_relay):
    rng, num_nodes = random.Random(0), 60
    weights = {
        (rng.randrange(40), rng.randrange(50)): rng.randint(1, 4) for _ in range(80)
    }
    weights |= {(0, target): 1 for target in range(1, 51)} | {
        (source, 0): 9 for source in range(1, 30)
    }
    # These two cycles are rank sinks, which converge slowest. The highest-numbered nodes are isolated.
    weights |= {
        (50, 51): 1,
        (51, 50): 1,
        (1, 52): 5,
        (52, 53): 1,
        (53, 54): 1,
        (54, 52): 1,
    }

    transition_matrix = np.zeros((num_nodes, num_nodes))
    for edge, weight in weights.items():
        transition_matrix[edge] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    exact_scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    edges_df = create_df(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        "node int, target int, weight int",
    )
    scores = dict(
        collect_rows(
            pagerank(
                create_df(spark, zip(range(num_nodes)), "node int"),
                edges_df,
                edges_per_relay=edges_per_relay,
            )
        )
    )
    assert scores == pytest.approx(dict(enumerate(exact_scores)), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.parametrize(
    ("min_shared", "flagged", "split"), [(5, 63, 1_000), (5, 9, 7), (1, 2, 7)]
)
def test_nearest_sets_match_brute_force_with_ties_broken_by_name(
    spark, min_shared, flagged, split
):
    sets, expected = generate_random_sets(split), []
    for owner, items in sets.items():
        candidates = [
            (-len(items & other) / len(items | other), name, len(items & other))
            for name, other in sets.items()
        ]
        top_k = sorted(
            entry
            for entry in candidates
            if entry[1] != owner and entry[2] >= min_shared
        )[:4]
        expected += [
            (owner, rank, name, overlap, -score)
            for rank, (score, name, overlap) in enumerate(top_k, 1)
        ]
    assert_rows_equal(
        find_nearest_sets(
            create_membership_df(spark, sets), 4, min_shared, flagged, split, split
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("threshold", "min_size"),
    [(Fraction(1, 2), 10), (Fraction(1, 3), 1), (Fraction(4, 5), 4)],
)
def test_similar_sets_match_brute_force(spark, threshold, min_size):
    sets = generate_random_sets(min_size)
    eligible_owners = sorted(owner for owner in sets if len(sets[owner]) >= min_size)
    pairs = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(eligible_owners, 2)
    ]
    expected = [
        (a, b, overlap, overlap / union)
        for a, b, overlap, union in pairs
        if overlap >= threshold * union
    ]
    assert len(expected) > 10
    assert_rows_equal(
        find_similar_sets(create_membership_df(spark, sets), threshold, min_size),
        expected,
    )


def test_one_edit_pairs_are_valid_and_preserve_connected_components(spark):
    def is_one_edit_apart(shorter, longer):
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    words = [
        "".join(letters)
        for length in (2, 3, 4, 5)
        for letters in product("ab🎸 ", repeat=length)
    ]
    texts = sorted(
        [
            *random.Random(0).sample(words, 120),
            *("x" * length for length in (63, 64, 65, 67)),
        ],
        key=len,
    )
    nodes = range(len(texts))
    reference_pairs = {
        (a, b)
        for a, b in combinations(nodes, 2)
        if len(texts[a]) >= 3 and is_one_edit_apart(texts[a], texts[b])
    }
    actual_pairs = collect_rows(
        find_one_edit_pairs(
            create_df(spark, enumerate(texts), "id int, text string"), min_length=3
        )
    )
    assert {tuple(sorted(pair)) for pair in actual_pairs} <= reference_pairs
    assert reference_components(nodes, actual_pairs) == reference_components(
        nodes, reference_pairs
    )
