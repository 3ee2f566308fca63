"""Artist and album audience metrics. Plays identify only a title, so they count for every matching artist or album."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.numbers import clean_number, zero_if_null
from playtally.functions.predicates import all_not_null
from playtally.operators.skew import skew_join
from playtally.reports.catalog import with_duration
from playtally.workspace import materialize


def compute_artist_audiences(songs: DataFrame, user_replays: DataFrame) -> DataFrame:
    """Compute plays, listeners, repeat listeners (two or more plays), listening time and top title per artist."""
    titles = (
        songs.filter(all_not_null("artist_name"))
        .select("artist_name", "song_title")
        .distinct()
    )
    return compute_audience_metrics(titles, ["artist_name"], user_replays).select(
        "artist_name",
        "plays",
        "listeners",
        "repeat_listeners",
        "total_duration",
        "top_song",
    )


def compute_album_audiences(
    songs: DataFrame, albums: DataFrame, user_replays: DataFrame
) -> DataFrame:
    """Compute each album's catalog and declared song counts, plays, listeners, and listeners who played every title."""
    album_keys = ["artist_name", "album_name"]
    titles = (
        songs.filter(all_not_null(*album_keys, "song_title"))
        .select(*album_keys, "song_title")
        .distinct()
    )
    declared_counts = albums.groupBy(*album_keys).agg(
        F.max(clean_number("songs_number")).alias("declared_songs")
    )
    return (
        compute_audience_metrics(titles, album_keys, user_replays)
        .join(declared_counts, album_keys, "left")
        .select(
            *album_keys,
            "catalog_songs",
            "declared_songs",
            "plays",
            "listeners",
            "complete_listeners",
        )
    )


def compute_audience_metrics(
    titles: DataFrame, group_cols: Sequence[str], user_replays: DataFrame
) -> DataFrame:
    """Compute exact audience metrics per group, given distinct rows of ``group_cols`` and ``song_title``.

    Joining a title's listeners to every group that contains it would cause quadratic fan-out for a hit with many
    covers. Instead, each group starts from the metrics of its most played title, computed once for all groups.
    Only the listeners of its other titles are joined, to compute their incremental contribution.
    """
    plays = with_duration(user_replays).filter(all_not_null("song_title"))
    listens = plays.groupBy("song_title", "user_email").agg(
        F.count("*").alias("plays"), F.sum("duration").alias("duration")
    )
    listens = materialize(listens, "listens")
    base_metrics = materialize(
        _compute_top_title_metrics(titles, group_cols, listens), "top-titles"
    )
    deltas = _count_incremental_listeners(
        titles, base_metrics, group_cols, listens.filter(all_not_null("user_email"))
    )

    top_listeners = zero_if_null("top_listeners")
    complete_count = F.when(F.col("catalog_songs") == 1, top_listeners).otherwise(
        zero_if_null("complete_listeners")
    )
    return base_metrics.join(deltas, list(group_cols), "left").select(
        *group_cols,
        "catalog_songs",
        "plays",
        (top_listeners + zero_if_null("new_listeners")).alias("listeners"),
        (zero_if_null("top_repeaters") + zero_if_null("new_repeaters")).alias(
            "repeat_listeners"
        ),
        complete_count.alias("complete_listeners"),
        "total_duration",
        "top_song",
    )


def _compute_top_title_metrics(
    titles: DataFrame, group_cols: Sequence[str], listens: DataFrame
) -> DataFrame:
    title_metrics = listens.groupBy("song_title").agg(
        F.sum("plays").alias("plays"),
        F.sum("duration").alias("duration"),
        F.count("user_email").alias("listeners"),
        F.count_if(F.isnotnull("user_email") & (F.col("plays") > 1)).alias("repeaters"),
    )
    sort_key = F.struct(-F.col("plays"), "song_title", "listeners", "repeaters")
    top_title = F.min(F.when(F.isnotnull("plays"), sort_key))
    return (
        skew_join(titles, title_metrics, "song_title", "left")
        .groupBy(*group_cols)
        .agg(
            F.count("song_title").alias("catalog_songs"),
            F.sum(zero_if_null("plays")).alias("plays"),
            F.sum("duration").alias("total_duration"),
            top_title["song_title"].alias("top_song"),
            top_title["listeners"].alias("top_listeners"),
            top_title["repeaters"].alias("top_repeaters"),
        )
    )


def _count_incremental_listeners(
    titles: DataFrame,
    base_metrics: DataFrame,
    group_cols: Sequence[str],
    listens: DataFrame,
) -> DataFrame:
    base_cols = [*group_cols, "top_song", "catalog_songs"]
    other_titles = skew_join(
        titles, base_metrics.select(*base_cols), group_cols
    ).filter(F.col("song_title") != F.col("top_song"))
    other_listens = (
        skew_join(listens.drop("duration"), other_titles, "song_title")
        .groupBy(*base_cols, "user_email")
        .agg(F.sum("plays").alias("other_plays"), F.count("*").alias("other_titles"))
    )
    top_listens = listens.select(
        F.col("song_title").alias("top_song"),
        "user_email",
        F.col("plays").alias("top_plays"),
    )
    top_plays = zero_if_null("top_plays")
    played_all_titles = (top_plays > 0) & (
        F.col("other_titles") == F.col("catalog_songs") - 1
    )
    return (
        other_listens.join(top_listens, ["top_song", "user_email"], "left")
        .groupBy(*group_cols)
        .agg(
            F.count_if(top_plays == 0).alias("new_listeners"),
            F.count_if((top_plays < 2) & (top_plays + F.col("other_plays") >= 2)).alias(
                "new_repeaters"
            ),
            F.count_if(played_all_titles).alias("complete_listeners"),
        )
    )
