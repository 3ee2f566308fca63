"""Audits of joins on display names, covering silently dropped rows and join fan-out."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.numbers import zero_if_null
from playtally.functions.text import fill_key, tidy
from playtally.operators.keyed import flag_missing_keys
from playtally.operators.skew import skew_join
from playtally.operators.stacking import union_by_name
from playtally.reports.catalog import (
    join_song_genres,
    genre_plays,
    get_title_genres,
    count_plays_by_title,
)

# Foreign key name -> (child table, parent table, join key).
FOREIGN_KEYS = {
    "play_song": ("user_replays", "songs", "song_title"),
    "song_artist": ("songs", "artists", "artist_name"),
    "song_album": ("songs", "albums", "album_name"),
    "play_user": ("user_replays", "users", "user_email"),
    "playlist_user": ("playlists", "users", "user_email"),
}


def find_unmatched_names(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find unmatched values per foreign key, marked ``repairable`` if they match after normalizing case and spaces."""
    return union_by_name(
        _find_unmatched_values(tables[child], tables[parent], join_key).select(
            F.lit(fk_name).alias("link"), "*"
        )
        for fk_name, (child, parent, join_key) in FOREIGN_KEYS.items()
    )


def find_ambiguous_titles(
    user_replays: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Find titles with multiple catalog matches and count the ``extra_rows`` they add to the genre report."""
    matches_df = (
        join_song_genres(songs, artists)
        .groupBy("song_title")
        .agg(
            F.sum("artist_rows").alias("match_rows"),
            F.count_distinct("artist_name").alias("artist_count"),
            F.count_distinct("genre").alias("genre_count"),
        )
    )
    return (
        matches_df.filter(F.col("match_rows") > 1)
        .join(count_plays_by_title(user_replays), "song_title", "left")
        .withColumn("plays", zero_if_null("plays"))
        .withColumn("extra_rows", F.col("plays") * (F.col("match_rows") - 1))
    )


def reconcile_plays(
    user_replays: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Count each user's plays dropped for a missing song or artist, and the joined rows that matched plays produce."""
    artist_counts_df = artists.groupBy("artist_name").agg(
        F.count("*").alias("artist_rows")
    )
    matches_df = (
        skew_join(
            songs.select("song_title", "artist_name"),
            artist_counts_df,
            "artist_name",
            "left",
        )
        .groupBy("song_title")
        .agg(F.sum(zero_if_null("artist_rows")).alias("match_rows"))
    )
    plays_df = skew_join(
        user_replays.select("user_email", "song_title"),
        matches_df,
        "song_title",
        "left",
    )
    return plays_df.groupBy("user_email").agg(
        F.count("*").alias("total_plays"),
        F.count_if(F.isnull("match_rows")).alias("no_song_plays"),
        F.count_if(F.col("match_rows") == 0).alias("no_artist_plays"),
        F.count_if(F.col("match_rows") > 0).alias("matched_plays"),
        F.sum(zero_if_null("match_rows")).alias("genre_rows"),
    )


def find_orphan_pairs(
    user_replays: DataFrame,
    songs: DataFrame,
    artists: DataFrame,
    listeners: DataFrame,
    genres: DataFrame,
) -> DataFrame:
    """Find user-genre pairs with no parent row in the stored ``listeners`` or ``genres`` table."""
    matched_df = genre_plays(
        user_replays, get_title_genres(songs, artists), "user_email"
    )
    pairs_df = matched_df.select(
        *(fill_key(key).alias(key) for key in ("user_email", "genre"))
    ).distinct()
    flagged_df = flag_missing_keys(pairs_df, genres, "genre", "genre_missing")
    # Each user has at most one row per genre, so this second join has no hot key.
    known_users_df = listeners.select("user_email", F.lit(True).alias("known"))
    return (
        flagged_df.join(known_users_df, "user_email", "left")
        .select(
            "user_email",
            "genre",
            F.isnull("known").alias("user_missing"),
            "genre_missing",
        )
        .filter(F.col("user_missing") | F.col("genre_missing"))
    )


def _find_unmatched_values(
    child_df: DataFrame, parent_df: DataFrame, join_key: str
) -> DataFrame:
    key_counts_df = (
        child_df.filter(F.isnotnull(join_key))
        .groupBy(join_key)
        .agg(F.count("*").alias("row_count"))
    )
    parent_keys_df = parent_df.filter(F.isnotnull(join_key)).select(join_key).distinct()
    normalized_keys_df = parent_keys_df.select(tidy(join_key).alias("form")).distinct()
    missing_df = key_counts_df.join(
        parent_keys_df, join_key, "left_anti"
    ).withColumnRenamed(join_key, "missing_value")
    return missing_df.join(
        normalized_keys_df, tidy("missing_value") == F.col("form"), "left"
    ).select("missing_value", "row_count", F.isnotnull("form").alias("repairable"))
