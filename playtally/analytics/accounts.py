"""Account profiles and monthly signup cohort metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.dates import clean_date
from playtally.functions.numbers import zero_if_null
from playtally.functions.predicates import all_not_null
from playtally.operators.ranking import take_top_n_per_group
from playtally.reports.definitions import (
    aggregate_listener_genres,
    listening_measures,
    playlist_analytics,
)


def get_account_countries(users: DataFrame) -> DataFrame:
    """Return one row per account, resolving conflicts to the lexicographically smallest non-empty ``country``."""
    return users.groupBy("user_email").agg(
        F.min(F.nullif("country", F.lit(""))).alias("country")
    )


def build_account_profiles(
    users: DataFrame,
    user_replays: DataFrame,
    playlists: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
) -> DataFrame:
    """Return registration status, listening and playlist metrics, and favorite genre for every email in any table."""
    registered_users = get_account_countries(users).withColumn(
        "registered", F.lit(True)
    )
    listening_metrics = user_replays.groupBy("user_email").agg(
        *listening_measures(), F.max("played_at").alias("last_played_at")
    )
    listener_genres = aggregate_listener_genres(user_replays, songs, artists).filter(
        F.isnotnull("genre")
    )
    favorite_genres = take_top_n_per_group(
        listener_genres, ["user_email"], [F.desc("play_count"), "genre"], 1
    )
    accounts = (
        listening_metrics.join(favorite_genres, "user_email", "left")
        .join(playlist_analytics(playlists), "user_email", "full")
        .join(registered_users, "user_email", "full")
    )
    return accounts.filter(F.isnotnull("user_email")).select(
        "user_email",
        F.isnotnull("registered").alias("registered"),
        "country",
        zero_if_null("total_plays").alias("total_plays"),
        zero_if_null("unique_songs").alias("unique_songs"),
        "avg_duration",
        zero_if_null("total_playlists").alias("total_playlists"),
        "total_playlist_duration",
        F.col("genre").alias("favorite_genre"),
        "last_played_at",
    )


def compute_signup_cohorts(
    users: DataFrame, user_replays: DataFrame, playlists: DataFrame
) -> DataFrame:
    """Count accounts, listeners, playlist owners and plays per signup month.

    Each account uses its earliest parseable signup date. Accounts without one are grouped under a null month.
    """
    signup_month = F.trunc(F.min(clean_date("signup_date")), "month").alias(
        "signup_month"
    )
    accounts = (
        users.filter(all_not_null("user_email")).groupBy("user_email").agg(signup_month)
    )
    play_counts = user_replays.groupBy("user_email").agg(F.count("*").alias("plays"))
    playlist_counts = playlists.groupBy("user_email").agg(
        F.count("*").alias("playlists")
    )
    return (
        accounts.join(play_counts, "user_email", "left")
        .join(playlist_counts, "user_email", "left")
        .groupBy("signup_month")
        .agg(
            F.count("*").alias("accounts"),
            F.count("plays").alias("listeners"),
            F.count("playlists").alias("playlist_owners"),
            F.sum(zero_if_null("plays")).alias("plays"),
        )
    )
