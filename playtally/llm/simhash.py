"""Near-duplicate detection with SimHash (Charikar, 2002), using exact tiled comparison of fingerprints.

Distinct fingerprints are split into tiles of bounded size, each with a single popcount. The Hamming distance between
two fingerprints is at least the difference in their popcounts, so tile pairs whose popcounts differ by more than the
radius are pruned. The remaining pairs are distributed across tasks and compared exhaustively with XOR and bit count.

To avoid quadratic growth with corpus size, tiles are only compared within a bucket (the ``shelf`` column). When split
into bit blocks, fingerprints within the radius differ in at most ``radius`` blocks. Each combination of blocks that
could match is used as a bucket key, so no edge is missed (Manku, Jain and Das Sarma, 2007). A skewed bucket is simply
split into more tiles.
"""

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.columns import bytes_or_empty, named, select_rows_by_key
from playtally.llm.tasks import Batches, make_text_udf
from playtally.operators.components import (
    find_component_roots,
    add_connected_components,
)
from playtally.operators.skew import skew_join
from playtally.session import get_shuffle_partitions
from playtally.workspace import materialize, materialize_with_metrics

FINGERPRINT_BITS = 64
HASH_SEED = 42

_WHITE_SPACE = re.compile(rb"\s")
_WINDOW_BYTES = 2**20
_COMPARISON_BATCH_SIZE = 2**18


def iter_shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the XXH64 hashes of all ASCII-lowercased shingles. Non-blank text with too few words forms one shingle.

    Long text is processed in windows, carrying the trailing words of each window over to the next.
    """
    words, start, has_shingles = [], 0, False
    while start < len(text):
        boundary = _WHITE_SPACE.search(text, start + _WINDOW_BYTES)
        stop = boundary.end() if boundary else len(text)
        words += text[start:stop].lower().split()
        start = stop
        if len(words) >= shingle_words:
            shingles = map(
                b" ".join, zip(*(words[shift:] for shift in range(shingle_words)))
            )
            yield np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
            )
            words, has_shingles = words[len(words) - shingle_words + 1 :], True
    if words and not has_shingles:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)], "<u8")


def fingerprint(text_column: str, shingle_words: int = 3) -> Column:
    """Return the SimHash as a long: the bits set in over half of the shingle hashes, or 0 if the text has no words."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_simhash(text: bytes) -> int:
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        num_shingles = 0
        for hashes in iter_shingle_hashes(text, shingle_words):
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
            bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
            num_shingles += len(hashes)
        return int(
            np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]
        )

    return make_text_udf(lambda: compute_simhash, "long")(bytes_or_empty(text_column))


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    shingle_words: int = 3,
    radius: int = 3,
) -> DataFrame:
    """Return each document's ID, ``fingerprint`` and ``component_id``, the smallest ID in its connected component.

    Documents are connected if their fingerprints differ in at most ``radius`` bits. Text is not truncated. Null and
    empty texts have fingerprint 0 and are matched normally. Duplicate rows are preserved. Documents with null IDs
    are matched too, but ``component_id`` is null only if the component has no other ID. Other columns are ignored.
    Empty input returns an empty result.
    """
    fingerprints_df = _compute_fingerprints(docs, id_column, text_column, shingle_words)
    components_df, min_keys_df = _find_components(fingerprints_df, radius)
    component_ids_df = skew_join(
        components_df.drop("key"),
        min_keys_df.select("component", F.col("key.id").alias("first")),
        "component",
    )
    return skew_join(fingerprints_df, component_ids_df, "fingerprint").select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.col("first").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    shingle_words: int = 3,
    radius: int = 3,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component: the one with the smallest ID, with all columns."""
    _, min_keys_df = _find_components(
        _compute_fingerprints(docs, id_column, text_column, shingle_words), radius
    )
    return select_rows_by_key(
        docs,
        _build_document_key(id_column, text_column),
        min_keys_df.select("key", F.lit(1).alias("copies")),
    )


def find_hamming_edges(
    fingerprints_df: DataFrame,
    num_fingerprints: int,
    radius: int,
    tile_size: int = 8192,
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all pairs within ``radius``.

    The input holds ``num_fingerprints`` distinct ``fingerprint`` values. Each task returns a spanning forest of the
    pairs it finds, to avoid emitting every pair in a dense cluster.
    """
    num_buckets = math.ceil(max(num_fingerprints, 1) / tile_size)
    bucketed_df = _bucket_fingerprints(
        fingerprints_df, build_bucket_masks(num_buckets, radius), num_buckets
    )
    tile_counts_df = bucketed_df.groupBy("shelf", "ones").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    skewed_df = materialize(tile_counts_df.filter(F.col("tiles") > 1), "crowded")

    def with_tile_count(df: DataFrame) -> DataFrame:
        return skew_join(df, skewed_df, ["shelf", "ones"], "left").fillna(1, "tiles")

    tile_keys = ["shelf", "ones", "tile"]
    assigned_df = with_tile_count(bucketed_df).withColumn(
        "tile", F.pmod(F.xxhash64("fingerprint"), "tiles")
    )
    tiles_df = materialize(
        assigned_df.groupBy(*tile_keys).agg(
            F.collect_list("fingerprint").alias("members")
        ),
        "tiles",
    )

    # Pair each tile with itself and with later tiles in its bucket whose popcount is within the radius.
    probes_df = tiles_df.select(
        "shelf",
        F.struct("ones", "tile").alias("home"),
        F.col("members").alias("others"),
        F.explode(F.sequence("ones", F.col("ones") + radius)).alias("ones"),
    )
    candidates_df = with_tile_count(probes_df).withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    candidates_df = candidates_df.filter(F.col("home") <= F.struct("ones", "tile"))
    # The comparison is CPU-bound, so set an explicit partition count to stop AQE from coalescing by size.
    pairs_df = candidates_df.repartition(
        get_shuffle_partitions(fingerprints_df.sparkSession), *tile_keys
    ).join(tiles_df, tile_keys)
    edges_df = pairs_df.select("members", "others").mapInArrow(
        partial(_compare_fingerprints, radius=radius), "one long, other long"
    )
    # A retried task may produce a different forest. Materialize so that output from two attempts is never mixed.
    return materialize(edges_df, "links")


def build_bucket_masks(num_buckets: int, radius: int) -> list[int]:
    """Return bitmasks, as longs, such that any two fingerprints within ``radius`` match under at least one.

    Smaller blocks give wider masks, which can distinguish more buckets, but also more masks to compare under. The
    split with the fewest comparisons is chosen: at radius 3, four 16-bit masks, then ten 24-bit masks and so on.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"the radius must be from 0 to {FINGERPRINT_BITS - 1}")

    def estimate_cost(num_blocks: int) -> float:
        mask_bits = (num_blocks - radius) * (FINGERPRINT_BITS // num_blocks)
        return math.comb(num_blocks, radius) / min(num_buckets, 2**mask_bits)

    num_blocks = min(range(radius + 1, FINGERPRINT_BITS + 1), key=estimate_cost)
    width = FINGERPRINT_BITS // num_blocks
    block_masks = [(2**width - 1) << (block * width) for block in range(num_blocks)]
    masks = [sum(subset) for subset in combinations(block_masks, num_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_document_key(id_column: str, text_column: str) -> Column:
    """Build a key that sorts documents by ID, nulls last, with the text hash as a tiebreaker."""
    identifier = named(id_column)
    text_hash = F.xxhash64(bytes_or_empty(text_column))
    return F.struct(
        identifier.isNull().alias("unnamed"),
        identifier.alias("id"),
        text_hash.alias("text_hash"),
    )


def _compute_fingerprints(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int
) -> DataFrame:
    key = _build_document_key(id_column, text_column)
    simhash = fingerprint(text_column, shingle_words)
    return materialize(
        docs.select(key.alias("key"), simhash.alias("fingerprint")), "fingerprints"
    )


def _find_components(
    fingerprints_df: DataFrame, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ``component`` of each distinct fingerprint and the minimum ``key`` of each component."""
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("key"))
    distinct_df, metrics = materialize_with_metrics(
        distinct_df, "distinct", count=F.count("*")
    )
    components_df = add_connected_components(
        distinct_df,
        "fingerprint",
        find_hamming_edges(distinct_df, metrics["count"], radius),
    )
    return components_df, components_df.groupBy("component").agg(
        F.min("key").alias("key")
    )


def _bucket_fingerprints(
    fingerprints_df: DataFrame, masks: list[int], buckets_per_mask: int
) -> DataFrame:
    """Return one row per ``fingerprint`` and mask, with its popcount (``ones``) and bucket ID (``shelf``)."""
    bucket_ids = []
    for mask_index, mask in enumerate(masks):
        masked_bits = F.col("fingerprint").bitwiseAND(mask)
        bucket_ids.append(
            mask_index * buckets_per_mask
            + F.pmod(F.xxhash64(masked_bits), F.lit(buckets_per_mask))
        )
    return fingerprints_df.select(
        "fingerprint",
        F.bit_count("fingerprint").alias("ones"),
        F.explode(F.array(*bucket_ids)).alias("shelf"),
    )


def _compare_fingerprints(batches: Batches, radius: int) -> Batches:
    edges, num_buffered = [], 0
    for batch in batches:
        for left, right in zip(batch["members"], batch["others"]):
            left = left.values.to_numpy().view(np.uint64)
            right = right.values.to_numpy().view(np.uint64)
            chunk_size = max(1, _COMPARISON_BATCH_SIZE // len(right))
            for start in range(0, len(left), chunk_size):
                chunk = left[start : start + chunk_size]
                matches = np.flatnonzero(
                    np.bitwise_count(chunk[:, None] ^ right) <= radius
                )
                if len(matches):
                    edges.append(
                        np.stack(
                            [chunk[matches // len(right)], right[matches % len(right)]]
                        )
                    )
                    num_buffered += len(matches)
                if num_buffered > _COMPARISON_BATCH_SIZE:
                    yield _build_spanning_forest(edges)
                    edges, num_buffered = [], 0
    if edges:
        yield _build_spanning_forest(edges)


def _build_spanning_forest(edges: list[np.ndarray]) -> pa.RecordBatch:
    nodes, endpoints = np.unique(np.hstack(edges).view(np.int64), return_inverse=True)
    roots = nodes[find_component_roots(*endpoints.reshape(2, -1), len(nodes))]
    return pa.record_batch(
        {"one": roots[roots != nodes], "other": nodes[roots != nodes]}
    )
