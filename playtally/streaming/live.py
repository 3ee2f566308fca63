"""Create streaming jobs by name and connect them to their input directories."""

from pyspark.sql import SparkSession

from playtally.sources.inbox import Inbox
from playtally.sources.tables import (
    BATCH_BYTES,
    create_file_stream_reader,
    read_tables,
    stream_table,
)
from playtally.streaming.base import StreamJob
from playtally.streaming.dedup import PlayDeduplication
from playtally.streaming.feeds import FeedIngest
from playtally.streaming.genres import LiveGenrePopularity
from playtally.streaming.reports import LiveFavoriteGenres, LiveListeningPatterns
from playtally.streaming.sessions import LiveSessions
from playtally.streaming.windows import HourlyGenrePlays, TrendingSongs

_PLAYS = ("user_replays",)
_CATALOG_AND_TYPICAL_PLAYS = ("songs", "artists", "user_replays")

# Job name -> (job class, streaming input tables, static input tables).
LIVE_JOBS = {
    "feeds": (FeedIngest, (), ()),
    "listening_patterns": (LiveListeningPatterns, _PLAYS, ()),
    "favorite_genres": (LiveFavoriteGenres, _PLAYS, _CATALOG_AND_TYPICAL_PLAYS),
    "genre_popularity": (LiveGenrePopularity, ("artists", "songs"), ()),
    "unique_plays": (PlayDeduplication, _PLAYS, ()),
    "hourly_genre_plays": (HourlyGenrePlays, _PLAYS, _CATALOG_AND_TYPICAL_PLAYS),
    "sessions": (LiveSessions, _PLAYS, ()),
    "trending_songs": (TrendingSongs, _PLAYS, ()),
}


def create_live_job(
    spark: SparkSession,
    name: str,
    input_folder: str,
    output_folder: str,
    source: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamJob:
    """Create the named job, streaming from ``<input_folder>/<table>``. For feeds, ``input_folder`` is the inbox."""
    job_class, streaming_tables, static_tables = LIVE_JOBS[name]
    if static_tables and source is None:
        raise ValueError(
            f"the job {name} needs a source with the tables {static_tables}"
        )
    if job_class is FeedIngest:
        return FeedIngest(Inbox(spark, input_folder), output_folder, batch_bytes)
    streams = [
        stream_table(
            create_file_stream_reader(spark, batch_bytes),
            f"{input_folder}/{table}",
            table,
        )
        for table in streaming_tables
    ]
    if job_class is LiveGenrePopularity:
        return LiveGenrePopularity(*streams, output_folder, batch_bytes)
    return job_class(
        *streams, *read_tables(spark, source, *static_tables).values(), output_folder
    )
