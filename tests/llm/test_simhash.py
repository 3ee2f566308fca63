"""Test SimHash against a bit-by-bit reference implementation and brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from playtally.llm import jobs
from playtally.llm.simhash import (
    find_hamming_edges,
    drop_near_duplicates,
    find_near_duplicates,
    build_bucket_masks,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, prose, get_sample_table
from tests.support import (
    assert_rows_equal,
    get_sample_data_dir,
    create_df,
    collect_rows,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    bits = "".join(
        f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles
    )
    return int(
        "".join(
            "01"[2 * bits[position::64].count("1") > len(shingles)]
            for position in range(64)
        ),
        2,
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def expected_rows(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows]
    values = {value for _, value in fingerprints}
    components = reference_components(values, find_pairs_within_radius(values, 3))
    for doc_id, value in fingerprints:
        yield doc_id, value, min(
            (
                n
                for n, other in fingerprints
                if other in components[value] and n is not None
            ),
            default=None,
        )


def test_fingerprints_and_components_match_reference_on_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (30, prose(30, 3000)),
        (31, prose(30, 3000) + " more"),
        (32, "two words"),
    ]
    expected = [
        (doc_id, to_signed_int64(fingerprint), component_id)
        for doc_id, fingerprint, component_id in expected_rows(rows)
    ]
    assert expected[-2][2] == 30
    assert_rows_equal(find_near_duplicates(make_documents(spark, rows)), expected)


@pytest.mark.parametrize("radius", range(4))
@pytest.mark.parametrize("shelves", [1, 10**6, 10**9])
def test_fingerprints_within_radius_match_under_at_least_one_mask(shelves, radius):
    masks = build_bucket_masks(shelves, radius)
    differences = map(sum, combinations([1 << bit for bit in range(64)], radius))
    assert all(
        any(not mask & difference for mask in masks) for difference in differences
    )


def test_comparisons_per_fingerprint_grow_slowly_with_corpus_size():
    def estimate_comparisons(corpus_size):
        num_buckets = corpus_size // 8192
        return sum(
            corpus_size / min(num_buckets, 2 ** (mask % 2**64).bit_count())
            for mask in build_bucket_masks(num_buckets, 3)
        )

    assert estimate_comparisons(2**40) <= 5 * estimate_comparisons(2**20)


@pytest.mark.parametrize(
    ("radius", "tile_size", "claimed_count"),
    [(3, 8192, None), (3, 5, None), (7, 16, None), (3, 8192, 10**11)],
)
def test_tiled_search_matches_brute_force_components(
    spark, no_broadcast, radius, tile_size, claimed_count
):
    rng = random.Random(tile_size)
    fingerprints = [
        0,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(30)),
        *range(2**40, 2**40 + 128),
    ]
    for _ in range(400):
        flipped_bits = rng.sample(
            range(64), rng.choice([1, radius, radius, radius + 1])
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = {to_signed_int64(value) for value in fingerprints}
    fingerprints_df = create_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = collect_rows(
        find_hamming_edges(
            fingerprints_df, claimed_count or len(fingerprints), radius, tile_size
        )
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_drop_near_duplicates_keeps_one_unchanged_row_per_component(spark):
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [EDGE_CASE_ROWS[i][:2] for i in (0, 3, 5, 6, 7, 9, 10, 12)],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()


def test_sample_documents_match_reference_without_broadcast_joins(spark, no_broadcast):
    rows = get_sample_table("documents")[["doc_id", "text"]].itertuples(index=False)
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected_rows(rows)
    ]
    assert_rows_equal(jobs.near_copies(spark, get_sample_data_dir("sf0.01")), expected)
