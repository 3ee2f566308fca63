"""Approximate aggregations using mergeable sketches, for play logs too large to aggregate exactly."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.dates import utc_date
from playtally.functions.numbers import clean_number
from playtally.functions.predicates import all_not_null
from playtally.reports.catalog import genre_plays, get_title_genres

# HyperLogLog with 2^12 registers: 1.6% standard error in at most 4 KB (less at low cardinality).
_HLL_LG_CONFIG_K = 12

# A KLL sketch of this size retains about 50 KB of values and has a rank error of about 0.1%.
_KLL_SIZE = 2_000

# A frequent-items sketch tracking n items has a maximum count error of this factor / n, as a fraction of all rows.
_FREQUENT_ITEMS_ERROR = 3.5

# Number of intermediate groups that per-partition sketches are merged into before the final merge.
_MERGE_GROUPS = 256


def estimate_listening_patterns(user_replays: DataFrame) -> DataFrame:
    """Build the listening report with approximate distinct title counts, avoiding a shuffle by listener and title."""
    return user_replays.groupBy("user_email").agg(
        F.count("*").alias("total_plays"),
        F.hll_sketch_estimate(_build_hll_sketch("song_title")).alias(
            "approx_unique_songs"
        ),
        F.avg(clean_number("replay_duration")).alias("avg_duration"),
    )


def build_daily_reach_sketches(
    user_replays: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Build one HLL sketch of ``listeners`` per non-null genre and UTC day."""
    title_genres = (
        get_title_genres(songs, artists)
        .filter(all_not_null("genre"))
        .drop("match_rows")
    )
    plays = user_replays.filter(all_not_null("user_email", "played_at"))
    return (
        genre_plays(plays, title_genres, "user_email", "played_at")
        .groupBy("genre", utc_date("played_at").alias("play_date"))
        .agg(_build_hll_sketch("user_email").alias("listeners"))
    )


def estimate_reach_from_sketches(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct listeners per genre for each month (period 'YYYY-MM') and overall (period 'all')."""
    periods = F.array(F.date_format("play_date", "yyyy-MM"), F.lit("all"))
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .groupBy("genre", "period")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias(
                "approx_listeners"
            )
        )
    )


def estimate_duration_percentiles(
    user_replays: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Count parseable durations per genre and estimate their 50th, 90th and 99th percentiles."""
    percentiles = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(percent / 100)).alias(
            f"p{percent}"
        )
        for percent in (50, 90, 99)
    ]
    return (
        genre_plays(
            user_replays,
            get_title_genres(songs, artists).drop("match_rows"),
            "duration",
        )
        .groupBy("genre")
        .agg(
            F.count("duration").alias("value_count"),
            F.kll_sketch_agg_double("duration", _KLL_SIZE).alias("sketch"),
        )
        .filter(F.col("value_count") > 0)
        .select("genre", "value_count", *percentiles)
    )


def find_frequent_songs(user_replays: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every title with at least ``min_share`` of plays with a non-null title, and none below half that share.

    Uses a single pass with a frequent-items sketch. Count error is at most ``min_share / 4`` of those plays.
    """
    max_items_tracked = F.lit(math.ceil(_FREQUENT_ITEMS_ERROR / (min_share / 4)))
    partial_sketches = (
        user_replays.filter(all_not_null("song_title"))
        .select(
            "song_title",
            F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("group"),
        )
        .groupBy("group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("song_title"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("plays"),
        )
    )
    # Group by a constant because Spark cannot serialize the result of merging zero sketches in an empty partition.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("plays").alias("all_plays"),
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_share))
    )
    return merged_sketch.select(
        F.inline(top_items).alias("song_title", "approx_plays"), "all_plays"
    ).filter(F.col("approx_plays") >= 0.75 * min_share * F.col("all_plays"))


def _build_hll_sketch(col_name: str) -> Column:
    # Hash values first because the sketch would otherwise skip empty strings as if they were null.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(col_name), F.xxhash64(col_name)), _HLL_LG_CONFIG_K
    )
