"""Global and per-group ranking without sorting a large input in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.workspace import materialize

Order = Sequence[Column | str]


def ascending(column: str) -> list[Column]:
    """Return ascending, nulls-last sort keys for a column. They also work inside a struct."""
    return [F.isnull(column), F.col(column)]


def descending(column: str) -> list[Column]:
    """Return descending, nulls-last sort keys for a numeric column. They also work inside a struct."""
    return [F.isnull(column), -F.col(column)]


def take_top_n(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows, ranked from 1 in ``place``. Each task emits only its local top rows."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(rank.alias("place"), "*")


def take_top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with the group columns, a 1-based ``place``, then the other columns.

    Spark also applies a ``row_number`` filter before the shuffle, so each task shuffles at most
    ``limit`` rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    other_columns = [column for column in df.columns if column not in group_by]
    return df.select(*group_by, rank.alias("place"), *other_columns).filter(
        F.col("place") <= limit
    )


def add_running_total(
    df: DataFrame, order_by: Order, amount: Column, output_column: str
) -> DataFrame:
    """Add the cumulative sum of ``amount``, including the current row. The ordering must have no ties.

    Rows are range-partitioned and summed in parallel; only the per-partition totals go through a single task.
    The partitions are materialized first because Spark would sample different boundaries on recomputation.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    frame = (Window.unboundedPreceding, Window.currentRow)
    partition_totals = partitioned.groupBy("_range").agg(F.sum(amount).alias("_total"))
    offset = F.sum("_total").over(Window.orderBy("_range").rowsBetween(*frame)) - F.col(
        "_total"
    )
    partition_offsets = partition_totals.select("_range", offset.alias("_before"))
    local_running_total = F.sum(amount).over(
        Window.partitionBy("_range").orderBy(*order_by).rowsBetween(*frame)
    )
    return partitioned.join(F.broadcast(partition_offsets), "_range").select(
        *df.columns, (F.col("_before") + local_running_total).alias(output_column)
    )
