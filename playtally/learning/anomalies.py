"""Detect anomalous listening that suggests account sharing, bots or inflated play counts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.dates import time_bucket
from playtally.functions.numbers import zero_if_null
from playtally.functions.predicates import all_not_null
from playtally.reports.catalog import SKIP_THRESHOLD_SECONDS, with_duration
from playtally.workspace import materialize

# Maps each signal to its metric column and the minimum standard deviation of that metric on a log scale.
# The floor prevents small differences in a near-constant metric from producing huge z-scores.
ANOMALY_SIGNALS = {
    "heavy_days": ("busiest_day_plays", 0.25),
    "round_the_clock": ("longest_day_hours", 0.25),
    "parallel_streams": ("busiest_hour_full_plays", 0.25),
    "looping_titles": ("plays_per_title", 0.25),
    "many_playlists": ("playlists", 0.75),
}

# Minimum z-score for a signal to be listed in an account's ``reasons``.
REASON_Z_THRESHOLD = 3.0

# The z-score of the 90th percentile of a normal distribution.
_P90_Z_SCORE = 1.2816


def compute_suspicion_scores(
    user_replays: DataFrame, users: DataFrame, playlists: DataFrame
) -> DataFrame:
    """Return the metrics, a non-negative ``suspicion_score`` and its ``reasons`` for each account with plays.

    Each log-scaled metric is converted to a robust z-score, clipped at zero. The center and scale come from
    percentiles so that outliers cannot mask themselves. The score is the L2 norm of these z-scores;
    unregistered accounts get an additional component of 1.
    """
    playlist_counts = playlists.groupBy("user_email").agg(
        F.count("*").alias("playlists")
    )
    registered_users = (
        users.select("user_email").distinct().withColumn("registered", F.lit(True))
    )
    accounts = (
        _compute_listening_metrics(user_replays)
        .join(playlist_counts, "user_email", "left")
        .join(registered_users, "user_email", "left")
    )
    accounts = accounts.withColumns(
        {
            "playlists": zero_if_null("playlists"),
            "registered": F.isnotnull("registered"),
        }
    )
    accounts = materialize(accounts, "accounts")

    z_scores = _compute_excess_deviations(accounts)
    sum_of_squares = sum(
        (z_score * z_score for z_score in z_scores.values()),
        (~F.col("registered")).cast("double"),
    )
    reasons = F.array(
        *(
            F.when(z_score >= REASON_Z_THRESHOLD, signal)
            for signal, z_score in z_scores.items()
        )
    )
    return accounts.withColumns(
        {"suspicion_score": F.sqrt(sum_of_squares), "reasons": F.array_compact(reasons)}
    )


def _compute_listening_metrics(user_replays: DataFrame) -> DataFrame:
    plays = with_duration(user_replays).filter(all_not_null("user_email"))
    user_stats = plays.groupBy("user_email").agg(
        F.count("*").alias("total_plays"),
        zero_if_null(
            F.try_divide(F.count("song_title"), F.count_distinct("song_title"))
        ).alias("plays_per_title"),
    )
    # Frequent skipping is normal, but one listener can only fit a limited number of full plays into an hour.
    hourly_stats = (
        plays.filter(all_not_null("played_at"))
        .groupBy(
            "user_email", time_bucket("played_at", timedelta(hours=1)).alias("hour")
        )
        .agg(
            F.count("*").alias("plays"),
            F.count_if(F.col("duration") >= SKIP_THRESHOLD_SECONDS).alias("full_plays"),
        )
    )
    daily_stats = hourly_stats.groupBy("user_email", F.floor(F.col("hour") / 24)).agg(
        F.sum("plays").alias("plays"),
        F.count("*").alias("hours"),
        F.max("full_plays").alias("full_plays"),
    )
    peak_cols = {
        "busiest_day_plays": "plays",
        "longest_day_hours": "hours",
        "busiest_hour_full_plays": "full_plays",
    }
    peak_stats = daily_stats.groupBy("user_email").agg(
        *(F.max(metric).alias(name) for name, metric in peak_cols.items())
    )
    return user_stats.join(peak_stats, "user_email", "left").fillna(0, list(peak_cols))


def _compute_excess_deviations(accounts: DataFrame) -> dict[str, Column]:
    log_metrics = accounts.select(
        *(
            F.log1p(metric).alias(signal)
            for signal, (metric, _) in ANOMALY_SIGNALS.items()
        )
    )
    percentiles = log_metrics.approxQuantile(list(ANOMALY_SIGNALS), [0.5, 0.9], 0.001)
    z_scores = {}
    for (signal, (metric, min_stddev)), metric_percentiles in zip(
        ANOMALY_SIGNALS.items(), percentiles
    ):
        median, p90 = metric_percentiles or (0.0, 0.0)
        stddev = max((p90 - median) / _P90_Z_SCORE, min_stddev)
        z_scores[signal] = F.greatest((F.log1p(metric) - median) / stddev, F.lit(0.0))
    return z_scores
