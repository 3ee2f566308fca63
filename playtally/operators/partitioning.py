"""Scale partition counts with input size to keep task sizes bounded."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playtally.session import (
    default_settings,
    overridden_settings,
    get_shuffle_partitions,
)
from playtally.sizes import input_bytes

_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Rows expand to roughly 20x their Parquet size in a hash table or sorter.
_INPUT_BYTES_PER_TASK = 8 * 2**20
_TASK_SIZES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "32m",
}

# Spark's default size estimate for a table without statistics.
_UNKNOWN_BYTES = 2**63 - 1

_MIN_GRAPH_PARTITIONS = 4


def estimate_shuffle_partitions(*inputs: DataFrame) -> int:
    """Estimate the shuffle partition count from the bytes scanned, with a minimum to keep small inputs parallel."""
    spark = inputs[0].sparkSession
    total_bytes = sum(map(input_bytes, inputs))
    if total_bytes >= _UNKNOWN_BYTES:
        return get_shuffle_partitions(spark)
    min_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(min_partitions, math.ceil(total_bytes / _INPUT_BYTES_PER_TASK))


@contextmanager
def tasks_sized_for(*inputs: DataFrame) -> Iterator[None]:
    """Bound the task size of actions run in this context. Explicit session settings take precedence."""
    spark = inputs[0].sparkSession
    partitions = max(
        get_shuffle_partitions(spark), estimate_shuffle_partitions(*inputs)
    )
    with default_settings(spark, {_INITIAL_PARTITIONS: str(partitions), **_TASK_SIZES}):
        yield


@contextmanager
def graph_partitions(
    spark: SparkSession, nodes: int, nodes_per_task: int
) -> Iterator[int]:
    """Yield the partition count for graph message passing and apply it to all shuffles in this context.

    A node receives one partial sum from every partition with an edge to it, so the count is only as high as needed
    to fit node values in memory. Edges sorted by target use sort-based aggregation, which needs no hash table.
    """
    partitions = max(_MIN_GRAPH_PARTITIONS, math.ceil(nodes / nodes_per_task))
    settings = {
        _INITIAL_PARTITIONS: str(partitions),
        "spark.sql.execution.replaceHashWithSortAgg": "true",
    }
    with overridden_settings(spark, settings):
        yield partitions
