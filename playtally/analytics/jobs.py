"""Job entry points that run each analysis on the tables in ``source``."""

from pyspark.sql import DataFrame, SparkSession

from playtally.analytics import (
    accounts,
    activity,
    audiences,
    charts,
    genres,
    payouts,
    sessions,
    sketches,
)
from playtally.sinks.table_set import Table, TableSet
from playtally.sources.tables import PLAYS_AND_CATALOG, read_table, read_tables
from playtally.summaries.snapshots import read_snapshot
from playtally.summaries.tables import ARTIST
from playtally.workspace import new_output_path

DAILY_REACH = Table(
    "daily_genre_reach", "genre string, play_date date, listeners binary"
)


def fair_share_genre_plays(spark: SparkSession, source: str) -> DataFrame:
    """Compute plays per listener and genre without double counting."""
    return genres.allocate_plays_to_genres(
        **read_tables(spark, source, *PLAYS_AND_CATALOG)
    )


def top_genres_per_user(spark: SparkSession, source: str) -> DataFrame:
    """Return each listener's three most played genres."""
    return genres.get_top_genres(**read_tables(spark, source, *PLAYS_AND_CATALOG))


def top_songs_per_genre(spark: SparkSession, source: str) -> DataFrame:
    """Return each genre's ten most played titles."""
    return genres.get_top_songs(**read_tables(spark, source, *PLAYS_AND_CATALOG))


def genre_tag_popularity(spark: SparkSession, source: str) -> DataFrame:
    """Compute popularity and play counts for each individual genre tag."""
    return genres.compute_tag_popularity(
        **read_tables(spark, source, *PLAYS_AND_CATALOG)
    )


def genre_country_totals(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate listening metrics by genre and country, with subtotals and a grand total."""
    return genres.compute_genre_country_totals(
        **read_tables(spark, source, *PLAYS_AND_CATALOG, "users")
    )


def artist_audience(spark: SparkSession, source: str) -> DataFrame:
    """Compute play and listener metrics per artist."""
    return audiences.compute_artist_audiences(
        **read_tables(spark, source, "songs", "user_replays")
    )


def album_listening_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each album's catalog coverage and the number of listeners who played every title."""
    return audiences.compute_album_audiences(
        **read_tables(spark, source, "songs", "albums", "user_replays")
    )


def artist_payout_shares(spark: SparkSession, source: str) -> DataFrame:
    """Compute each artist's share of a royalty pool under the pro rata and user-centric models."""
    return payouts.compute_payout_shares(
        **read_tables(spark, source, "user_replays", "songs")
    )


def signup_cohort_activity(spark: SparkSession, source: str) -> DataFrame:
    """Count listeners and playlist owners in each monthly signup cohort."""
    return accounts.compute_signup_cohorts(
        **read_tables(spark, source, "users", "user_replays", "playlists")
    )


def listener_profile(spark: SparkSession, source: str) -> DataFrame:
    """Build a denormalized profile with one row per account."""
    return accounts.build_account_profiles(
        **read_tables(spark, source, *PLAYS_AND_CATALOG, "users", "playlists")
    )


def artist_rank_changes(spark: SparkSession, source: str) -> DataFrame:
    """Compute the change in each artist's popularity rank since the stored summary snapshot."""
    return charts.compute_rank_changes(
        read_table(spark, source, "songs"), read_snapshot(spark, source, ARTIST)
    )


def weekly_song_chart(spark: SparkSession, source: str) -> DataFrame:
    """Build a weekly chart of the top 50 titles."""
    return charts.build_weekly_chart(read_table(spark, source, "user_replays"))


def listening_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize each listener's plays, splitting where start times are more than 30 minutes apart."""
    return sessions.sessions(read_table(spark, source, "user_replays"))


def next_song_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Return the five titles most often played immediately after each title."""
    return sessions.likely_next_titles(read_table(spark, source, "user_replays"))


def listener_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly listener retention, with cohorts defined by week of first play."""
    return activity.compute_weekly_retention(read_table(spark, source, "user_replays"))


def rolling_active_listeners(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active listener counts."""
    return activity.count_rolling_listeners(read_table(spark, source, "user_replays"))


def approx_listening_patterns(spark: SparkSession, source: str) -> DataFrame:
    """Build the listening report with approximate distinct title counts."""
    return sketches.estimate_listening_patterns(
        read_table(spark, source, "user_replays")
    )


def approx_genre_reach(
    spark: SparkSession, source: str, output_path: str | None = None
) -> DataFrame:
    """Write an HLL sketch per genre and day, then estimate monthly and overall listeners from the sketches alone."""
    tables = TableSet(spark, output_path or new_output_path(spark, "reach"))
    with tables.transaction() as txn:
        txn.replace(
            DAILY_REACH,
            sketches.build_daily_reach_sketches(
                **read_tables(spark, source, *PLAYS_AND_CATALOG)
            ),
        )
    return sketches.estimate_reach_from_sketches(tables.read(DAILY_REACH))


def approx_duration_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate listening duration percentiles per genre, which are more robust to misparsed values than the mean."""
    return sketches.estimate_duration_percentiles(
        **read_tables(spark, source, *PLAYS_AND_CATALOG)
    )


def approx_hit_songs(spark: SparkSession, source: str) -> DataFrame:
    """Find titles with at least 0.1% of all plays, without computing a count for every title."""
    return sketches.find_frequent_songs(read_table(spark, source, "user_replays"))
