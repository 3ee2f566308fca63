"""Exact top-k inner product search, with vectors bucketed by norm (Teflioudi, Gemulla and Mykytiuk, 2015).

An inner product is the product of two norms and a cosine. Once a query has k results, a bucket's largest norm
therefore gives the minimum cosine its vectors need to enter the top k. If that threshold exceeds 1, the bucket and
all lower-norm buckets are skipped. If it is high, vectors are pruned on a few coordinates; otherwise only by norm.
The remaining candidates are scored exactly.

Spark range-partitions the vectors into bands by norm and splits the queries into blocks, both of bounded size.
Each task searches one band for one block. Each query is first scored against the highest-norm vectors, then sent
only to the bands that could improve on those scores.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.llm.columns import named
from playtally.llm.tasks import Batches
from playtally.operators.skew import skew_join
from playtally.session import get_shuffle_partitions
from playtally.workspace import materialize

_BUCKET_ROWS = 512
# Minimum ratio of the smallest norm to the largest norm in a bucket.
_BUCKET_MIN_NORM_RATIO = 0.9

# At or above this local cosine threshold, a coordinate's feasible interval is narrow enough to be worth testing.
_COORDINATE_PRUNING_THRESHOLD = 0.8
_FOCUS_COORDINATES = 4

# Floating-point bounds are widened by this much so that rounding errors cannot prune a valid candidate.
_TOLERANCE = 1e-6
_INT64_INFO = np.iinfo(np.int64)
_EXACT_DOUBLE_LIMIT = 2.0**52


class Bucket(NamedTuple):
    """Vectors of similar norm, sorted by descending norm. ``rows`` holds their indices in the source table."""

    rows: np.ndarray
    ids: np.ndarray
    lengths: np.ndarray
    vectors: np.ndarray


def quantize_vector(vector: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it to a long. Return null if any is null or not finite."""
    values = vector.cast("array<double>")
    is_finite = F.forall(values, lambda value: F.abs(value) < math.inf)
    return F.when(is_finite, F.transform(values, lambda value: F.floor(value * scale)))


def find_top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    *,
    exclude_own_id: bool = True,
    rows_per_task: int = 32_768,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, the id column and ``score``.

    Ids and components are integers. Ties go to the smaller id. Rows with a null id, vector or component are
    skipped. Vectors with fewer dimensions are zero-padded, and scores are clamped to the range of a long.
    Duplicate rows count as separate queries and candidates. With ``exclude_own_id``, a query never matches a
    vector with the same id. Other columns are ignored, and empty input produces empty output.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = vectors.sparkSession
    band_count = max(
        get_shuffle_partitions(spark), math.ceil(vectors.count() / rows_per_task)
    )
    by_norm = _filter_valid_vectors(
        vectors, id_column, vector_column
    ).repartitionByRange(band_count, F.desc("length"), "id")
    bands = materialize(by_norm.withColumn("band", F.spark_partition_id()), "bands")

    with_bounds = _with_pruning_bounds(
        _filter_valid_vectors(queries, id_column, vector_column),
        bands,
        k,
        exclude_own_id,
    )
    with_bounds = with_bounds.filter(F.col("last_band") >= 0).withColumn(
        "query", F.monotonically_increasing_id()
    )
    query_blocks, vector_blocks = replicate_into_blocks(
        materialize(with_bounds, "queries"), bands, rows_per_task
    )

    def search_band(block: pa.Table, band: pa.Table) -> pa.Table:
        rows, ids, scores = search(
            block, block["floor"].to_numpy(), band, k, exclude_own_id
        )
        return pa.table(
            [block["query"].take(rows), block["id"].take(rows), ids, scores],
            names=result_columns,
        )

    result_columns = ["query", "query_id", "id", "score"]
    cogrouped = query_blocks.groupBy("band", "block").cogroup(
        vector_blocks.groupBy("band", "block")
    )
    matches = cogrouped.applyInArrow(
        search_band, ", ".join(f"{name} long" for name in result_columns)
    )
    ranked = matches.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id")),
    )
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_column), "score"
    )


def replicate_into_blocks(
    queries: DataFrame, bands: DataFrame, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return the queries and the vectors, each replicated to every ``band`` and ``block`` that needs it.

    Queries are split into blocks separately for each band, so a band with few queries is sent to few tasks and
    a band with no queries is sent to none.
    """
    target_band = F.explode(F.sequence(F.lit(0), "last_band"))
    by_band = (
        queries.groupBy("last_band")
        .count()
        .withColumn("band", target_band)
        .groupBy("band")
    )
    block_counts = materialize(
        by_band.agg(F.ceil(F.sum("count") / block_rows).cast("int").alias("blocks")),
        "demand",
    )

    query_blocks = skew_join(
        queries.withColumn("band", target_band), block_counts, "band"
    )
    query_blocks = query_blocks.withColumn("block", F.pmod(F.hash("query"), "blocks"))
    vector_blocks = bands.join(block_counts, "band").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return query_blocks.drop("blocks"), vector_blocks.drop("blocks")


def search(
    queries: pa.Table,
    score_thresholds: np.ndarray,
    vectors: pa.Table,
    k: int,
    exclude_own_id: bool,
) -> np.ndarray:
    """Return each query's top ``k`` matches that meet its threshold, as three rows: query index, id and score."""
    results = [np.empty((3, 0), np.int64)]
    dimensions = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1
        for table in (queries, vectors)
    )
    buckets = list(bucket_by_norm(vectors, dimensions))
    for query_bucket in bucket_by_norm(queries, dimensions):
        top_k = results[0]
        min_scores = score_thresholds[query_bucket.rows]
        for bucket in buckets:
            if (
                query_bucket.lengths * bucket.lengths[0] * (1 + _TOLERANCE) < min_scores
            ).all():
                break
            mask = compute_candidate_mask(query_bucket, min_scores, bucket)
            if exclude_own_id:
                mask &= query_bucket.ids[:, None] != bucket.ids
            top_k = np.hstack(
                [top_k, _verify_candidates(query_bucket, min_scores, bucket, mask, k)]
            )
            top_k = top_k[:, np.lexsort([top_k[1], ~top_k[2], top_k[0]])]
            top_k = top_k[:, _ranks(top_k[0]) < k]
            min_scores = np.maximum(
                min_scores, _compute_score_thresholds(top_k, k, len(min_scores))
            )
        results.append(np.vstack([query_bucket.rows[top_k[0]], top_k[1:]]))
    return np.hstack(results)


def bucket_by_norm(table: pa.Table, dimensions: int) -> Iterator[Bucket]:
    """Split a table of ``id``, ``length`` and ``vector`` into buckets, in descending order of norm."""
    norms = table["length"].to_numpy()
    order = np.argsort(-norms, kind="stable")
    while len(order):
        rows = order[:_BUCKET_ROWS]
        rows = rows[norms[rows] >= _BUCKET_MIN_NORM_RATIO * norms[rows[0]]]
        order = order[len(rows) :]
        members = table.take(rows)
        vectors = np.zeros((len(rows), dimensions), np.int64)
        has_value = (
            np.arange(dimensions)
            < pc.list_value_length(members["vector"]).to_numpy()[:, None]
        )
        vectors[has_value] = pc.list_flatten(members["vector"]).to_numpy()
        yield Bucket(rows, members["id"].to_numpy(), norms[rows], vectors)


def compute_candidate_mask(
    query_bucket: Bucket, min_scores: np.ndarray, bucket: Bucket
) -> np.ndarray:
    """Return a mask of the query-vector pairs whose inner product could meet the query's minimum score."""
    mask = (
        np.outer(query_bucket.lengths * (1 + _TOLERANCE), bucket.lengths)
        >= min_scores[:, None]
    )
    max_scores = query_bucket.lengths * bucket.lengths[0]
    min_cosines = np.divide(
        min_scores,
        max_scores,
        out=np.full_like(min_scores, -np.inf),
        where=max_scores > 0,
    )
    selective_rows = np.flatnonzero(
        (min_cosines >= _COORDINATE_PRUNING_THRESHOLD) & mask[:, 0]
    )
    if len(selective_rows):
        # The angles that two directions make with any axis differ by at most the angle between them.
        max_angles = np.arccos(np.minimum(min_cosines[selective_rows], 1) - _TOLERANCE)
        directions = (
            query_bucket.vectors[selective_rows]
            / query_bucket.lengths[selective_rows, None]
        )
        coordinates = bucket.vectors.T / bucket.lengths
        for axis in np.argsort(-np.abs(directions), axis=1).T[:_FOCUS_COORDINATES]:
            angle = np.arccos(
                directions[np.arange(len(selective_rows)), axis].clip(-1, 1)
            )
            lower, upper = np.cos((angle + [[1], [-1]] * max_angles).clip(0, np.pi))[
                :, :, None
            ]
            mask[selective_rows] &= (coordinates[axis] >= lower - _TOLERANCE) & (
                coordinates[axis] <= upper + _TOLERANCE
            )
    return mask


def _verify_candidates(
    query_bucket: Bucket,
    min_scores: np.ndarray,
    bucket: Bucket,
    mask: np.ndarray,
    k: int,
) -> np.ndarray:
    """Score candidates exactly and filter by ``min_scores``. For dense masks, one matrix product is cheaper."""
    exact_dtype = (
        np.float64
        if query_bucket.lengths[0] * bucket.lengths[0] < _EXACT_DOUBLE_LIMIT
        else object
    )
    left = query_bucket.vectors.astype(exact_dtype)
    right = bucket.vectors.astype(exact_dtype)
    if np.count_nonzero(mask) * left.shape[1] < mask.size:
        rows, columns = np.nonzero(mask)
        scores = (
            (left[rows] * right[columns])
            .sum(axis=1)
            .clip(_INT64_INFO.min, _INT64_INFO.max)
        )
    else:
        products = (left @ right.T).clip(_INT64_INFO.min, _INT64_INFO.max)
        if len(right) > k and np.isinf(min_scores).any():
            mask = mask & (
                products
                >= np.partition(np.where(mask, products, -np.inf), -k)[:, -k, None]
            )
        rows, columns = np.nonzero(mask & (products >= min_scores[:, None]))
        scores = products[rows, columns]
    return np.vstack([rows, bucket.ids[columns], scores.astype(np.int64)])[
        :, scores >= min_scores[rows]
    ]


def _ranks(rows: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    positions = np.arange(len(rows))
    return positions - np.maximum.accumulate(
        np.where(np.diff(rows, prepend=-1) != 0, positions, 0)
    )


def _compute_score_thresholds(
    top_k: np.ndarray, k: int, query_count: int
) -> np.ndarray:
    """Return a threshold just below each query's k-th score, or negative infinity if nothing can be pruned."""
    rows, _, scores = top_k[
        :, (_ranks(top_k[0]) == k - 1) & (top_k[2] > _INT64_INFO.min)
    ]
    thresholds = np.full(query_count, -np.inf)
    thresholds[rows] = np.nextafter(scores.astype(np.float64), -np.inf)
    return thresholds


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector = named(vector_column).cast("array<long>")
    squared_norm = F.aggregate(
        vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    with_norms = df.select(
        named(id_column).cast("long").alias("id"),
        vector.alias("vector"),
        F.sqrt(squared_norm).alias("length"),
    )
    return with_norms.dropna(subset=["id", "length"])


def _with_pruning_bounds(
    queries: DataFrame, bands: DataFrame, k: int, exclude_own_id: bool
) -> DataFrame:
    """Add ``floor``, a score threshold from the highest-norm vectors, and the ``last_band`` that could meet it."""
    probe_vectors = (
        bands.orderBy(F.desc("length"), "id").limit(2 * _BUCKET_ROWS + k).toArrow()
    )
    band_stats = (
        bands.groupBy("band")
        .agg(F.max("length").alias("top"))
        .toArrow()
        .sort_by("band")
    )
    band_ids = np.append(-1, band_stats["band"].to_numpy()).astype(np.int32)
    max_norms = band_stats["top"].to_numpy()

    def add_bounds(batches: Batches) -> Batches:
        for batch in batches:
            top_k = search(
                pa.table(batch),
                np.full(len(batch), -np.inf),
                probe_vectors,
                k,
                exclude_own_id,
            )
            min_scores = _compute_score_thresholds(top_k, k, len(batch))
            min_norms = np.divide(
                min_scores,
                batch["length"].to_numpy(),
                out=np.zeros_like(min_scores),
                where=min_scores > 0,
            )
            band_counts = np.searchsorted(
                -max_norms * (1 + _TOLERANCE), -min_norms, side="right"
            )
            last_band = pa.array(band_ids[band_counts])
            yield batch.append_column("floor", pa.array(min_scores)).append_column(
                "last_band", last_band
            )

    return queries.mapInArrow(
        add_bounds,
        "id long, vector array<long>, length double, floor double, last_band int",
    )
