"""Typed fact table joining plays, songs and artists for ad hoc analysis."""

from pyspark.sql import DataFrame

from playtally.functions.dates import utc_month
from playtally.reports.catalog import join_artists_to_songs, genre_plays
from playtally.sinks.table_set import Table, TableSet

PLAY_FACTS = Table(
    "genre_plays",
    "user_email string, song_title string, artist_name string, album_name string, genre string, "
    "duration double, song_popularity double, artist_popularity double, played_at timestamp, play_month date",
    split_by="play_month",
)


def build_play_facts(
    user_replays: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Return one row per matching combination of play, song and artist rows, with numeric columns cleaned."""
    joined_df = genre_plays(
        user_replays,
        join_artists_to_songs(artists, songs),
        "user_email",
        "duration",
        "played_at",
    )
    return joined_df.withColumn("play_month", utc_month("played_at"))


def write_play_facts(facts_df: DataFrame, tables: TableSet) -> None:
    """Overwrite the fact table. Use ``tables.read(PLAY_FACTS, ["2024-02-01"])`` to read one monthly partition.

    The data is not repartitioned by month because a month is too large for a single task to write. There are
    few months, so each task still writes only a few files.
    """
    with tables.transaction() as version:
        version.replace(PLAY_FACTS, facts_df)
