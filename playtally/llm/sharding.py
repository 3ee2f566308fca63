"""Balance shards by bytes, tokens and rows using vector bin packing (Panigrahy et al., 2011).

Each document group has a three-dimensional load vector. Among the shards with capacity for its bytes, it is
assigned to the one whose residual capacity has the highest dot product with that vector.

This heuristic is sequential, so groups are split into batches of bounded size (the ``lane`` column). The batch with
the largest groups is packed first. The rest are packed in parallel, each into its own share of the residual capacity.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.columns import (
    bytes_or_empty,
    named,
    pack_row,
    unpack_row,
    word_count,
)
from playtally.llm.prefix_sums import with_position
from playtally.operators.skew import skew_join
from playtally.workspace import materialize, materialize_with_metrics

_LOAD_COLUMNS = ("size", "tokens", "rows")

# Groups per shard in each batch, chosen to keep a shard's rounding error under one percent.
_GROUPS_PER_SHARD = 128

# Groups above this multiple of the mean load are batched together; they would not fit in a batch of small groups.
_LARGE_GROUP_FACTOR = 8


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    group_column: str | None = None,
    tokens: Column | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the documents' ``columns`` (all by default) with ``size``, ``tokens``, ``shard`` and ``slot`` added.

    ``size`` is the text's length in UTF-8 bytes plus one for a separator, and ``tokens`` defaults to its word count.
    Null text is treated as empty. ``slot`` is the zero-based row number within a shard, ordered by ID with nulls
    first; duplicate rows get separate slots. Documents with the same ``group_column`` value (the text by default)
    share a shard. A group is split, by ID, only if it exceeds a shard's byte capacity, since shards could not be
    balanced otherwise. Input columns with the same name as an output column are overwritten. Empty input returns
    an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    loads_df = docs.select(
        pack_row(columns or docs.columns),
        named(id_column).alias("id"),
        F.unhex(F.md5(bytes_or_empty(group_column or text_column))).alias("group"),
        (F.length(bytes_or_empty(text_column)).cast("long") + 1).alias("size"),
        (
            word_count(text_column)
            if tokens is None
            else F.coalesce(tokens.cast("long"), F.lit(0))
        ).alias("tokens"),
        F.lit(1).alias("rows"),
    )
    loads_df, totals = materialize_with_metrics(
        loads_df, "loads", **{load: F.sum(load) for load in _LOAD_COLUMNS}
    )
    capacity = np.array([totals[load] or 1 for load in _LOAD_COLUMNS]) / num_shards

    groups_df, metrics = _compute_group_loads(loads_df)
    if (metrics["largest"] or 0) > capacity[0]:
        loads_df = _split_oversized_groups(
            loads_df, groups_df.filter(F.col("size") > capacity[0]), num_shards
        )
        groups_df, metrics = _compute_group_loads(loads_df)

    assigned_df = skew_join(
        loads_df,
        _assign_groups_to_shards(
            groups_df, max(metrics["groups"], 1), capacity, num_shards
        ),
        "group",
    )
    indexed_df = with_position(assigned_df, "slot", ["id", "group"], within=["shard"])
    return unpack_row(indexed_df, "size", "tokens", "shard", "slot")


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def pack_bins(loads: np.ndarray, residual_capacity: np.ndarray) -> np.ndarray:
    """Return a bin index for each row of ``loads``, given each bin's residual capacity.

    Each load goes to the bin with the highest dot product among those that fit its first dimension, or to the bin
    with the least overflow if none fits. Outliers are packed first, leaving typical loads to balance the bins.
    """
    residual_capacity = residual_capacity.copy()
    assignments = np.empty(len(loads), np.int32)
    deviations = np.abs(loads - np.median(loads, axis=0)).sum(axis=1)
    for index in np.argsort(-deviations, kind="stable"):
        load = loads[index]
        fits = residual_capacity[:, 0] >= min(load[0], residual_capacity[:, 0].max())
        assignments[index] = best_bin = np.where(
            fits, residual_capacity @ load, -np.inf
        ).argmax()
        residual_capacity[best_bin] -= load
    return assignments


def _sum_loads(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(*(F.sum(load).alias(load) for load in _LOAD_COLUMNS))


def _compute_group_loads(loads_df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    return materialize_with_metrics(
        _sum_loads(loads_df, "group"),
        "groups",
        groups=F.count("*"),
        largest=F.max("size"),
    )


def _split_oversized_groups(
    loads_df: DataFrame, oversized_df: DataFrame, num_shards: int
) -> DataFrame:
    """Split oversized groups by salting their keys. Each exceeds a shard, so there are fewer than ``num_shards``."""
    flagged_df = loads_df.join(
        F.broadcast(oversized_df.select("group", F.lit(True).alias("cut"))),
        "group",
        "left",
    )
    salt = (
        F.pmod(F.xxhash64("id"), F.lit(num_shards * _GROUPS_PER_SHARD))
        .cast("string")
        .cast("binary")
    )
    return flagged_df.withColumn(
        "group", F.when(F.col("cut"), F.concat("group", salt)).otherwise(F.col("group"))
    )


def _assign_groups_to_shards(
    groups_df: DataFrame, num_groups: int, capacity: np.ndarray, num_shards: int
) -> DataFrame:
    """Map each ``group`` to a ``shard``. Loads are normalized by shard capacity to weight all dimensions equally."""
    normalized_loads = [
        F.col(load) / float(limit) for load, limit in zip(_LOAD_COLUMNS, capacity)
    ]
    batch_size = math.ceil(
        num_groups / math.ceil(num_groups / (num_shards * _GROUPS_PER_SHARD))
    )
    ranked_df = with_position(
        groups_df,
        "place",
        [
            F.greatest(
                *normalized_loads, F.lit(_LARGE_GROUP_FACTOR * num_shards / num_groups)
            ).desc(),
            "group",
        ],
    )
    batched_df = materialize(
        ranked_df.withColumn("lane", F.floor(F.col("place") / batch_size)), "lanes"
    )

    def pack_batches(predicate: Column, residual_capacity: np.ndarray) -> DataFrame:
        def pack_batch(batch: pa.Table) -> pa.Table:
            batch = batch.sort_by("place")
            loads = (
                np.column_stack([batch[load].to_numpy() for load in _LOAD_COLUMNS])
                / capacity
            )
            assignments = pack_bins(
                loads,
                residual_capacity / residual_capacity.sum(axis=0) * loads.sum(axis=0),
            )
            return batch.select(["group", *_LOAD_COLUMNS]).append_column(
                "shard", pa.array(assignments)
            )

        schema = "group binary, size long, tokens long, rows long, shard int"
        return materialize(
            batched_df.filter(predicate)
            .groupBy("lane")
            .applyInArrow(pack_batch, schema),
            "packed",
        )

    residual_capacity = np.ones((num_shards, len(_LOAD_COLUMNS)))
    first_batch_df = pack_batches(F.col("lane") == 0, residual_capacity)
    for shard, *used in _sum_loads(first_batch_df, "shard").collect():
        residual_capacity[shard] = np.maximum(1 - np.array(used) / capacity, 1e-9)
    return first_batch_df.union(
        pack_batches(F.col("lane") > 0, residual_capacity)
    ).select("group", "shard")
