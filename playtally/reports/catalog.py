"""Joins between plays, songs and artists on exact display names, where duplicate keys multiply rows.

Names are not unique, so joining the tables directly causes many-to-many fan-out. The aggregating
reports instead pre-aggregate duplicates into a weight, which gives the same counts and means.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.numbers import clean_number, weighted_count, weighted_sum
from playtally.functions.predicates import all_not_null
from playtally.operators.skew import skew_join

# Plays shorter than this count as skips.
SKIP_THRESHOLD_SECONDS = 30


def with_duration(user_replays: DataFrame) -> DataFrame:
    """Replace the raw ``replay_duration`` string with a cleaned numeric ``duration`` column."""
    return user_replays.withColumn("duration", clean_number("replay_duration")).drop(
        "replay_duration"
    )


def get_title_artists(songs: DataFrame) -> DataFrame:
    """Return the distinct ``song_title`` and ``artist_name`` pairs where both are non-null."""
    return _select_title_artist_rows(songs).distinct()


def get_primary_genres(artists: DataFrame) -> DataFrame:
    """Return each artist's lexicographically first non-empty ``genres`` as ``genre``, omitting artists with none."""
    return (
        artists.filter(F.col("genres") != "")
        .groupBy("artist_name")
        .agg(F.min("genres").alias("genre"))
    )


def count_plays_by_title(user_replays: DataFrame) -> DataFrame:
    """Count ``plays`` for each non-null ``song_title`` in ``user_replays``."""
    return (
        user_replays.filter(all_not_null("song_title"))
        .groupBy("song_title")
        .agg(F.count("*").alias("plays"))
    )


def join_artists_to_songs(artists: DataFrame, songs: DataFrame) -> DataFrame:
    """Join songs to artists on ``artist_name``, keeping duplicates and cleaning both popularity columns."""
    clean_songs = songs.select(
        "song_title",
        "artist_name",
        "album_name",
        clean_number("popularity").alias("song_popularity"),
    )
    clean_artists = artists.select(
        "artist_name",
        F.col("genres").alias("genre"),
        clean_number("popularity").alias("artist_popularity"),
    )
    return skew_join(clean_songs, clean_artists, "artist_name").select(
        "song_title",
        "artist_name",
        "album_name",
        "genre",
        "song_popularity",
        "artist_popularity",
    )


def join_song_genres(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Join songs with a non-null title to each artist ``genre``, with its source row count in ``artist_rows``."""
    artist_genres = artists.groupBy("artist_name", F.col("genres").alias("genre")).agg(
        F.count("*").alias("artist_rows")
    )
    return skew_join(_select_title_artist_rows(songs), artist_genres, "artist_name")


def get_title_genres(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Return one row per ``song_title`` and ``genre``; ``match_rows`` counts the matching song-artist row pairs."""
    return (
        join_song_genres(songs, artists)
        .groupBy("song_title", "genre")
        .agg(F.sum("artist_rows").alias("match_rows"))
    )


def genre_plays(
    user_replays: DataFrame, title_genres: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join plays to ``title_genres`` on ``song_title``. ``extra_columns`` may include the cleaned ``duration``.

    Pre-aggregating plays by listener and title would add a shuffle for little gain, since most such
    pairs occur once. Callers aggregate directly after the join, in the same stage.
    """
    plays = with_duration(user_replays).select("song_title", *extra_columns)
    return skew_join(plays, title_genres, "song_title")


def aggregate_plays(matched_plays: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate the output of ``genre_plays`` into additive measures for each group.

    ``play_count``, ``duration_sum`` and ``duration_count`` all weight each play by its number of matching
    song-artist row pairs.
    """
    return matched_plays.groupBy(*group_columns).agg(
        F.sum("match_rows").alias("play_count"),
        weighted_sum("duration", "match_rows").alias("duration_sum"),
        weighted_count("duration", "match_rows").alias("duration_count"),
    )


def with_mean_duration(totals: DataFrame, output_column: str) -> DataFrame:
    """Replace ``duration_sum`` and ``duration_count`` with the mean duration, or null if there are no values."""
    mean = F.try_divide("duration_sum", "duration_count")
    return totals.withColumn(output_column, mean).drop("duration_sum", "duration_count")


def _select_title_artist_rows(songs: DataFrame) -> DataFrame:
    return songs.filter(all_not_null("song_title", "artist_name")).select(
        "song_title", "artist_name"
    )
