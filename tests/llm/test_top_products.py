"""Test top-k inner product search against brute force, using vectors that trigger each pruning strategy."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtally.llm import jobs, sql
from playtally.llm.top_products import (
    replicate_into_blocks,
    bucket_by_norm,
    search,
    find_top_inner_products,
    compute_candidate_mask,
)
from tests.llm.corpus import assert_matches_sql
from tests.support import assert_rows_equal, get_sample_data_dir, create_df

VECTORS_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.int64())})


def brute_force_top_k(queries, vectors, k):
    def compute_score(left, right):
        return max(-(2**63), min(sum(a * b for a, b in zip(left, right)), 2**63 - 1))

    for query_id, query in queries:
        ranked = sorted(
            (-compute_score(query, vector), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def generate_clustered_vectors(count, spread):
    """Generate vectors with many duplicates and norms varying by ``spread``, tightly clustered for high cosine thresholds."""
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(12, 6))[rng.integers(12, size=count)] + rng.normal(
        0, 0.1, (count, 6)
    )
    vectors = (
        100
        * directions
        / np.linalg.norm(directions, axis=1)[:, None]
        * rng.lognormal(0, spread, (count, 1))
    )
    vectors[::3] = vectors[0]
    return list(enumerate(vectors.astype(int).tolist()))


def create_vector_table(rows):
    ids, vectors = zip(*rows)
    norms = [np.linalg.norm(np.array(vector, float)) for vector in vectors]
    return pa.table(
        {"id": ids, "vector": pa.array(vectors, pa.list_(pa.int64())), "length": norms}
    )


def create_vector_df(spark, rows):
    df = spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(VECTORS_SCHEMA.names, row)) for row in rows], VECTORS_SCHEMA
        )
    )
    return df.withColumns(
        dict.fromkeys(
            ["id", "vector", "length", "band", "score", "rank"], F.lit("mine")
        )
    )


@pytest.mark.parametrize("spread", [0.01, 1.0])
def test_partitioned_search_matches_brute_force(spark, spread):
    rows = generate_clustered_vectors(900, spread)
    result_df = find_top_inner_products(
        create_vector_df(spark, rows[::4]),
        create_vector_df(spark, rows),
        5,
        rows_per_task=100,
    )
    assert_rows_equal(result_df, brute_force_top_k(rows[::4], rows, 5))


def test_outlier_query_does_not_replicate_every_band_to_every_block(
    spark, no_broadcast
):
    queries_df = create_df(
        spark, [*((n, 0) for n in range(99)), (99, 2)], "query bigint, last_band int"
    )
    query_blocks_df, vector_blocks_df = replicate_into_blocks(
        queries_df, create_df(spark, zip(range(4)), "band int"), block_rows=10
    )
    assert_rows_equal(
        vector_blocks_df.select("band", "block"),
        [*((0, block) for block in range(10)), (1, 0), (2, 0)],
    )
    assert_rows_equal(
        query_blocks_df.filter("band > 0").select("query", "band", "block"),
        [(99, 1, 0), (99, 2, 0)],
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1), max_size=3),
        min_size=1,
        max_size=14,
    )
)
def test_search_is_exact_for_zero_negative_ragged_and_huge_vectors(vectors):
    rows = list(enumerate(vectors))
    result = search(
        create_vector_table(rows),
        np.full(len(rows), -np.inf),
        create_vector_table(rows),
        2,
        exclude_own_id=True,
    )
    assert sorted(map(tuple, result.T.tolist())) == sorted(
        (row[0], *row[2:]) for row in brute_force_top_k(rows, rows, 2)
    )


def test_high_threshold_prunes_by_coordinates_and_low_threshold_by_norm():
    (vector_bucket,) = bucket_by_norm(
        create_vector_table([(1, [100, 0]), (2, [0, 99]), (3, [91, 0])]), 2
    )
    (query_bucket,) = bucket_by_norm(create_vector_table([(0, [1, 0])] * 3), 2)
    candidate_mask = compute_candidate_mask(
        query_bucket, np.array([50.0, 95.0, 101.0]), vector_bucket
    )
    assert candidate_mask.tolist() == [
        [True, True, True],
        [True, False, False],
        [False, False, False],
    ]


def test_excludes_rows_with_nulls_and_keeps_duplicates(spark):
    valid_rows = [(1, [1, 2]), (1, [1, 2]), (2, [0, 0]), (3, []), (4, [-1, -2, 5])]
    vectors_df = create_vector_df(
        spark, [*valid_rows, (None, [9, 9]), (5, None), (6, [9, None])]
    )
    assert_rows_equal(
        find_top_inner_products(vectors_df, vectors_df, 5),
        brute_force_top_k(valid_rows, valid_rows, 5),
    )


@pytest.mark.parametrize(("queries", "vectors"), [(0, 1), (1, 0), (1, 1)])
def test_empty_input_or_self_match_returns_no_rows(spark, queries, vectors):
    assert find_top_inner_products(
        create_vector_df(spark, [(1, [1])] * queries),
        create_vector_df(spark, [(1, [1])] * vectors),
        5,
    ).isEmpty()


def test_quantization_floors_components_and_drops_non_finite_vectors(spark, tmp_path):
    vectors = [
        [1.0, -0.001],
        [0.5, 0.999],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [None, 1.0],
        None,
    ]
    table = pa.table(
        {
            "vec_id": range(0, 300, 50),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    pq.write_table(table, tmp_path / "embeddings.parquet")
    score = 256 * 128 - 255
    assert_rows_equal(
        jobs.nearest_embeddings(spark, str(tmp_path)),
        [(0, 1, 50, score), (50, 1, 0, score)],
    )


def test_sample_embeddings_match_reference_sql(spark):
    source_dir = get_sample_data_dir("sf0.1")
    assert_matches_sql(
        jobs.nearest_embeddings(spark, source_dir),
        source_dir,
        "embeddings",
        sql.NEAREST_EMBEDDINGS,
    )
