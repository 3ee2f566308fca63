"""Helpers that inspect a DataFrame's query plan without executing it. PySpark has no public API for this."""

from pyspark.sql import DataFrame, SparkSession


def input_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the inputs that a DataFrame scans."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(index).stats().sizeInBytes()))
        for index in range(scans.size())
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the estimated output size shown by ``explain("cost")``, which Spark uses to choose join strategies."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_plan_fingerprint(rows: DataFrame) -> tuple[int, int]:
    """Return a fingerprint that is equal for DataFrames with the same optimized plan and input size."""
    return rows._jdf.queryExecution().optimizedPlan().semanticHash(), input_bytes(rows)


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if nothing may be broadcast."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
