"""The five report definitions. Null and '' are separate grouping keys, and input rows are not deduplicated."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.numbers import clean_number, pooled_mean, weighted_mean
from playtally.operators.partitioning import estimate_shuffle_partitions
from playtally.operators.ranking import ascending, descending
from playtally.operators.skew import skew_join, split_by_hot_keys
from playtally.operators.stacking import union_by_name
from playtally.reports.catalog import (
    genre_plays,
    aggregate_plays,
    get_title_genres,
    with_mean_duration,
)


def top_artists(songs: DataFrame) -> DataFrame:
    """Compute the mean song popularity and distinct title and album counts for each artist."""
    return songs.groupBy("artist_name").agg(
        F.avg(clean_number("popularity")).alias("avg_popularity"),
        F.count_distinct("song_title").alias("total_songs"),
        F.count_distinct("album_name").alias("total_albums"),
    )


def listening_measures() -> list[Column]:
    """Return aggregate expressions for play count, distinct title count and mean duration."""
    return [
        F.count("*").alias("total_plays"),
        F.count_distinct("song_title").alias("unique_songs"),
        F.avg(clean_number("replay_duration")).alias("avg_duration"),
    ]


def user_listening_patterns(user_replays: DataFrame) -> DataFrame:
    """Compute the play count, distinct title count and mean duration for each listener.

    Non-skewed keys are shuffled once. Only hot keys are distributed by title and then re-aggregated by listener.
    """
    non_skewed, skewed = split_by_hot_keys(
        user_replays.select("user_email", "song_title", "replay_duration"), "user_email"
    )
    splits = [
        non_skewed.repartition(estimate_shuffle_partitions(user_replays), "user_email")
    ]
    if skewed is not None:
        splits.append(skewed)
    return union_by_name(
        df.groupBy("user_email").agg(*listening_measures()) for df in splits
    )


def playlist_analytics(playlists: DataFrame) -> DataFrame:
    """Compute each owner's distinct playlist name count, and the mean size and total time over all their rows."""
    return playlists.groupBy("user_email").agg(
        F.count_distinct("playlist_name").alias("total_playlists"),
        F.avg(clean_number("songs_number")).alias("avg_songs_per_playlist"),
        F.sum(clean_number("total_time")).alias("total_playlist_duration"),
    )


def genre_popularity(artists: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute distinct counts and mean popularity of titles and artists for each unsplit ``genres`` value.

    Both means are taken over all artist-song row pairs that match on ``artist_name``, so each artist
    is weighted by its number of rows in ``songs``.
    """
    popularity = clean_number("popularity")
    artist_totals = artists.groupBy("artist_name", F.col("genres").alias("genre")).agg(
        F.count("*").alias("artist_rows"),
        F.sum(popularity).alias("artist_sum"),
        F.count(popularity).alias("artist_count"),
    )
    clean_songs = songs.select(
        "artist_name", "song_title", popularity.alias("song_popularity")
    )
    return (
        skew_join(clean_songs, artist_totals, "artist_name")
        .groupBy("genre")
        .agg(
            F.count_distinct("song_title").alias("total_songs"),
            F.count_distinct("artist_name").alias("total_artists"),
            weighted_mean("song_popularity", "artist_rows").alias(
                "avg_song_popularity"
            ),
            pooled_mean("artist_sum", "artist_count").alias("avg_artist_popularity"),
        )
    )


def aggregate_listener_genres(
    user_replays: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Compute the ``aggregate_plays`` measures for each listener and genre."""
    matched_plays = genre_plays(
        user_replays, get_title_genres(songs, artists), "user_email", "duration"
    )
    return aggregate_plays(matched_plays, "user_email", "genre")


def user_favorite_genres(
    user_replays: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Compute the play count and mean duration for each listener and genre.

    Plays are joined to songs on title alone, so a play counts once per matching song-artist row pair.
    Unmatched plays are excluded.
    """
    return with_mean_duration(
        aggregate_listener_genres(user_replays, songs, artists), "avg_listen_duration"
    )


@dataclass(frozen=True)
class Report:
    """A report's transformation, export file name, source tables and output schema."""

    name: str
    file_name: str
    definition: Callable[..., DataFrame]
    tables: tuple[str, ...]
    keys: tuple[str, ...]
    measures: str
    ranked_by: str | None = None

    @property
    def schema(self) -> str:
        """The output schema as a DDL string."""
        return ", ".join([*(f"{key} string" for key in self.keys), self.measures])

    def compute(self, sources: Mapping[str, DataFrame]) -> DataFrame:
        """Compute the report from its source tables. Row order is not guaranteed."""
        return self.definition(**{name: sources[name] for name in self.tables})

    def order(self) -> list[Column]:
        """Return sort expressions for a total order: ``ranked_by`` descending, if set, then keys; nulls last."""
        rank_order = descending(self.ranked_by) if self.ranked_by else []
        return rank_order + [
            sort_expr for key in self.keys for sort_expr in ascending(key)
        ]

    def presented(self, df: DataFrame) -> DataFrame:
        """Sort a ranked report for output. Unranked reports are returned unchanged to avoid the cost of a sort."""
        return df.orderBy(*self.order()) if self.ranked_by else df


TOP_ARTISTS = Report(
    "top_artists",
    "top_artists.csv",
    top_artists,
    tables=("songs",),
    keys=("artist_name",),
    measures="avg_popularity double, total_songs bigint, total_albums bigint",
    ranked_by="avg_popularity",
)
USER_LISTENING_PATTERNS = Report(
    "user_listening_patterns",
    "user_patterns.csv",
    user_listening_patterns,
    tables=("user_replays",),
    keys=("user_email",),
    measures="total_plays bigint, unique_songs bigint, avg_duration double",
)
PLAYLIST_ANALYTICS = Report(
    "playlist_analytics",
    "playlist_analytics.csv",
    playlist_analytics,
    tables=("playlists",),
    keys=("user_email",),
    measures="total_playlists bigint, avg_songs_per_playlist double, total_playlist_duration double",
)
GENRE_POPULARITY = Report(
    "genre_popularity",
    "genre_popularity.csv",
    genre_popularity,
    tables=("artists", "songs"),
    keys=("genre",),
    measures=(
        "total_songs bigint, total_artists bigint, avg_song_popularity double, avg_artist_popularity double"
    ),
)
USER_FAVORITE_GENRES = Report(
    "user_favorite_genres",
    "user_favorite_genres.csv",
    user_favorite_genres,
    tables=("user_replays", "songs", "artists"),
    keys=("user_email", "genre"),
    measures="play_count bigint, avg_listen_duration double",
)

REPORTS = (
    TOP_ARTISTS,
    USER_LISTENING_PATTERNS,
    PLAYLIST_ANALYTICS,
    GENRE_POPULARITY,
    USER_FAVORITE_GENRES,
)
REPORT_SOURCES = ("songs", "artists", "user_replays", "playlists")

# Number of key and measure columns needed to union all reports, or their summary tables.
MOST_KEYS, MOST_MEASURES = 2, 4
