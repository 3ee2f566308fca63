"""Active listener counts and cohort retention.

Plays are first deduplicated to one row per listener and day or week, so the date range bounds window partition size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.dates import utc_date, utc_week
from playtally.functions.predicates import all_not_null


def compute_weekly_retention(user_replays: DataFrame) -> DataFrame:
    """Compute active listeners and retention rate by cohort (week of first play) and weeks elapsed."""
    cohort_week = F.min("period").over(Window.partitionBy("user_email"))
    weeks_since = (F.datediff("period", "cohort_week") / 7).cast("int")
    active_counts = (
        _get_active_periods(user_replays, utc_week("played_at"))
        .withColumn("cohort_week", cohort_week)
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_listeners"))
    )
    cohorts = active_counts.withColumn(
        "cohort_size", F.max("active_listeners").over(Window.partitionBy("cohort_week"))
    )
    return cohorts.withColumn(
        "retention", F.col("active_listeners") / F.col("cohort_size")
    )


def count_rolling_listeners(
    user_replays: DataFrame, window_sizes: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Count new listeners and exact distinct listeners per trailing window of days, for each date with plays.

    On any date, a listener is represented by their most recent active day. Active days can therefore be aggregated
    by how long they remain the most recent, and those counts exploded across dates instead of individual listeners.
    """
    user_window = Window.partitionBy("user_email").orderBy("period")
    interval_days = F.least(
        F.datediff(F.lead("period").over(user_window), "period"),
        F.lit(max(window_sizes)),
    )
    interval_counts = (
        _get_active_periods(user_replays, utc_date("played_at"))
        .select(
            "period",
            interval_days.alias("days"),
            F.lag("period").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("period", "days")
        .agg(F.count("*").alias("listeners"), F.count_if("is_first").alias("newcomers"))
    )

    def sum_within_window(days: int, count_col: str) -> Column:
        return F.sum(F.when(F.col("age") < days, F.col(count_col)).otherwise(0))

    daily_counts = (
        interval_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("days") - 1))
        )
        .groupBy(F.date_add("period", "age").alias("play_date"))
        .agg(
            F.min("age").alias("idle_days"),
            *(
                sum_within_window(days, "listeners").alias(f"listeners_{days}d")
                for days in window_sizes
            ),
            sum_within_window(1, "newcomers").alias("new_listeners"),
        )
    )
    return daily_counts.filter(F.col("idle_days") == 0).drop("idle_days")


def _get_active_periods(user_replays: DataFrame, period: Column) -> DataFrame:
    plays = user_replays.filter(all_not_null("user_email", "played_at"))
    return plays.select("user_email", period.alias("period")).distinct()
