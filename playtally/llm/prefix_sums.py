"""Distributed prefix sums and row numbers over groups of any size.

A window function would sort each group in a single task. Instead, rows are range-partitioned evenly and sorted,
each partition computes a local prefix sum, and only the partition totals go through a group-wide window.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.workspace import materialize


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_column: str,
    value: Column,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_column``, the sum of ``value`` over preceding rows in the same group. Null is a valid group key.

    Ties in ``order`` are broken arbitrarily. Use an exact numeric type for ``value`` so that the result does not
    depend on the partition boundaries.
    """
    # The source partition ID acts as a salt, spreading even identical rows over several range partitions.
    salted_df = df.withColumns(
        {
            "_group": F.struct(F.lit(0).alias("_all"), *within),
            "_origin": F.spark_partition_id(),
        }
    )
    sort_keys = [*within, *order, "_origin"]
    sorted_df = salted_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    indexed_df = sorted_df.withColumns(
        {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
    )
    indexed_df = materialize(indexed_df, "ranges")

    def sum_preceding(amount: Column, order_by: str, *partition_by: str) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(amount).over(window), F.lit(0))

    totals_df = indexed_df.groupBy("_group", "_range").agg(F.sum(value).alias("_total"))
    offsets_df = totals_df.select(
        "_group",
        "_range",
        sum_preceding(F.col("_total"), "_range", "_group").alias("_offset"),
    )
    local_sums_df = indexed_df.withColumn(
        "_local", sum_preceding(value, "_row", "_group", "_range")
    )
    prefix_sum = F.col("_offset") + F.col("_local")
    return local_sums_df.join(offsets_df, ["_group", "_range"]).select(
        *df.columns, prefix_sum.alias(output_column)
    )


def with_position(
    df: DataFrame,
    output_column: str,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_column``, a consecutive zero-based row number within each group."""
    return with_exclusive_prefix_sum(df, output_column, F.lit(1), order, within)
