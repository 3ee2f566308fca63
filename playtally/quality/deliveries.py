"""Audit of play event arrivals, to detect upstream incidents and measure what on-time streaming jobs drop."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.dates import utc_date
from playtally.functions.numbers import zero_if_null
from playtally.functions.predicates import all_not_null
from playtally.sources.tables import PLAY_KEY_COLUMNS
from playtally.streaming.timeliness import is_on_time


def audit_deliveries(user_replays: DataFrame) -> DataFrame:
    """Return row counts and quality metrics per UTC arrival date (null for rows with no arrival time).

    ``undated_rows`` counts rows with no ``played_at``; ``untimely_rows`` counts those and any others not on time.
    ``repeated_rows`` counts duplicates of plays with a ``played_at``, excluding the first to arrive.
    """
    delay_seconds = (F.unix_micros("received_at") - F.unix_micros("played_at")) / 1e6
    daily_df = user_replays.groupBy(utc_date("received_at").alias("arrival_date")).agg(
        F.count("*").alias("delivered_rows"),
        F.count_if(F.isnull("played_at")).alias("undated_rows"),
        F.count_if(~is_on_time()).alias("untimely_rows"),
        F.max(delay_seconds).alias("longest_delay_seconds"),
    )
    first_seen_df = (
        user_replays.filter(all_not_null("played_at"))
        .groupBy(*PLAY_KEY_COLUMNS)
        .agg(utc_date(F.min("received_at")).alias("first_date"))
        .groupBy("first_date")
        .agg(F.count("*").alias("first_copies"))
    )
    duplicates = (
        F.col("delivered_rows") - F.col("undated_rows") - zero_if_null("first_copies")
    )
    same_day = F.col("arrival_date").eqNullSafe(F.col("first_date"))
    return daily_df.join(first_seen_df, same_day, "left").select(
        *daily_df.columns, duplicates.alias("repeated_rows")
    )
