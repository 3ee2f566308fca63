"""Backfill the streaming jobs from the tables in ``source``.

Each table is replayed in several deliveries. After each one, the job resumes from its checkpoint, processes the
new data and stops, as it would under a scheduler. Each function returns the job's result after the last delivery.
"""

from pyspark.sql import DataFrame, SparkSession

from playtally.sources.inbox import Inbox
from playtally.sources.tables import read_table, read_tables, scan_table
from playtally.streaming.dedup import PlayDeduplication
from playtally.streaming.feeds import FeedIngest
from playtally.streaming.genres import LiveGenrePopularity
from playtally.streaming.replay import (
    Replay,
    split_evenly,
    split_by_arrival_time,
    split_by_file,
    run_replays,
)
from playtally.streaming.reports import LiveFavoriteGenres, LiveListeningPatterns
from playtally.streaming.sessions import LiveSessions
from playtally.streaming.windows import HourlyGenrePlays, TrendingSongs
from playtally.workspace import new_output_path, create_scratch_folder


def stream_feed_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Ingest all feeds as their files arrive and return the good, bad and skipped line counts per file."""
    inbox = Inbox(spark, create_scratch_folder(spark, "inbox"))
    job = FeedIngest(inbox, new_output_path(spark, "feed-ingest"))
    for lines in split_by_file(scan_table(spark, source, "feed_lines")):
        inbox.deliver(lines)
        job.catch_up()
    return job.result()


def stream_listening_patterns(spark: SparkSession, source: str) -> DataFrame:
    """Update the listening patterns report incrementally from a stream of plays."""
    plays = _create_play_replay(spark, source)
    return run_replays(
        LiveListeningPatterns(
            plays.stream, new_output_path(spark, "listening-patterns")
        ),
        plays,
    )


def stream_user_favorite_genres(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate streaming plays per user and genre, joining against a static catalog."""
    plays = _create_play_replay(spark, source)
    job = LiveFavoriteGenres(
        plays.stream,
        *_read_catalog_and_plays(spark, source),
        new_output_path(spark, "favorite-genres")
    )
    return run_replays(job, plays)


def stream_genre_popularity(spark: SparkSession, source: str) -> DataFrame:
    """Update the genre popularity report incrementally from independent artist and song streams."""
    artists, songs = (
        Replay(name, split_evenly(read_table(spark, source, name)))
        for name in ("artists", "songs")
    )
    job = LiveGenrePopularity(
        artists.stream, songs.stream, new_output_path(spark, "genre-popularity")
    )
    return run_replays(job, artists, songs)


def stream_dedup_plays(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate a stream of plays into a table with one row per play."""
    plays = _create_play_replay(spark, source)
    return run_replays(
        PlayDeduplication(plays.stream, new_output_path(spark, "unique-plays")), plays
    )


def stream_hourly_genre_plays(spark: SparkSession, source: str) -> DataFrame:
    """Count on-time plays per genre in hourly event-time windows."""
    plays = _create_play_replay(spark, source)
    job = HourlyGenrePlays(
        plays.stream,
        *_read_catalog_and_plays(spark, source),
        new_output_path(spark, "hourly-plays")
    )
    return run_replays(job, plays)


def stream_listening_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Sessionize on-time plays, including those that arrive out of order."""
    plays = _create_play_replay(spark, source)
    return run_replays(
        LiveSessions(plays.stream, new_output_path(spark, "sessions")), plays
    )


def stream_trending_songs(spark: SparkSession, source: str) -> DataFrame:
    """Rank the top ten song titles in 24-hour windows that slide every six hours."""
    plays = _create_play_replay(spark, source)
    return run_replays(
        TrendingSongs(plays.stream, new_output_path(spark, "trending")), plays
    )


def _create_play_replay(spark: SparkSession, source: str) -> Replay:
    return Replay(
        "user_replays", split_by_arrival_time(read_table(spark, source, "user_replays"))
    )


def _read_catalog_and_plays(spark: SparkSession, source: str) -> list[DataFrame]:
    return list(read_tables(spark, source, "songs", "artists", "user_replays").values())
