"""Genre analytics that supplement the core genre reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.analytics.accounts import get_account_countries
from playtally.analytics.charts import with_listener_counts
from playtally.functions.numbers import (
    clean_number,
    zero_if_null,
    pooled_mean,
    weighted_sum,
)
from playtally.functions.text import tidy
from playtally.operators.ranking import take_top_n_per_group
from playtally.operators.skew import skew_join
from playtally.reports.catalog import (
    genre_plays,
    get_title_genres,
    count_plays_by_title,
)
from playtally.reports.definitions import aggregate_listener_genres


def allocate_plays_to_genres(
    user_replays: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Sum plays and listening time per listener and genre, splitting each play equally across its title's genres."""
    weight = 1 / F.count("*").over(Window.partitionBy("song_title"))
    genre_weights = get_title_genres(songs, artists).select(
        "song_title", "genre", weight.alias("share")
    )
    return (
        genre_plays(user_replays, genre_weights, "user_email", "duration")
        .groupBy("user_email", "genre")
        .agg(
            F.sum("share").alias("plays"),
            weighted_sum("duration", "share").alias("listen_duration"),
        )
    )


def compute_genre_mix(
    user_replays: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Compute ``play_count`` and its ``share`` of the listener's ``genre_plays`` per non-null listener and genre."""
    plays = user_replays.filter(F.isnotnull("user_email"))
    counts = aggregate_listener_genres(plays, songs, artists).select(
        "user_email", "genre", "play_count"
    )
    total = F.sum("play_count").over(Window.partitionBy("user_email"))
    valid_counts = counts.filter(F.isnotnull("genre"))
    return valid_counts.withColumn("genre_plays", total).withColumn(
        "share", F.col("play_count") / F.col("genre_plays")
    )


def get_top_genres(
    user_replays: DataFrame, songs: DataFrame, artists: DataFrame, places: int = 3
) -> DataFrame:
    """Return each listener's most played genres, with their share of that listener's total plays."""
    genre_mix = compute_genre_mix(user_replays, songs, artists).drop("genre_plays")
    return take_top_n_per_group(
        genre_mix, ["user_email"], [F.desc("play_count"), "genre"], places
    )


def get_top_songs(
    user_replays: DataFrame, songs: DataFrame, artists: DataFrame, places: int = 10
) -> DataFrame:
    """Return the most played titles per genre. A title's plays count in full toward each of its genres."""
    title_genres = (
        get_title_genres(songs, artists).filter(F.isnotnull("genre")).drop("match_rows")
    )
    play_counts = title_genres.join(count_plays_by_title(user_replays), "song_title")
    top_songs = take_top_n_per_group(
        play_counts, ["genre"], [F.desc("plays"), "song_title"], places
    )
    return with_listener_counts(top_songs, user_replays, ["song_title"])


def extract_artist_tags(artists: DataFrame) -> DataFrame:
    """Explode genre lists into distinct (``artist_name``, ``tag``) pairs with normalized, non-empty tags."""
    raw_tags = artists.select(
        "artist_name", F.explode(F.split("genres", ",")).alias("tag")
    )
    return raw_tags.withColumn("tag", tidy("tag")).filter(F.col("tag") != "").distinct()


def compute_tag_popularity(
    user_replays: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Compute mean song popularity and artist, title and play counts per genre tag, counting each once per tag."""
    tags = extract_artist_tags(artists)
    popularity = clean_number("popularity")
    artist_metrics = (
        songs.groupBy("artist_name")
        .agg(F.sum(popularity).alias("total"), F.count(popularity).alias("known"))
        .join(tags, "artist_name")
        .groupBy("tag")
        .agg(
            F.count("*").alias("total_artists"),
            pooled_mean("total", "known").alias("avg_song_popularity"),
        )
    )
    tag_titles = skew_join(
        songs.select("artist_name", "song_title"), tags, "artist_name"
    ).drop("artist_name")
    title_metrics = (
        tag_titles.distinct()
        .join(count_plays_by_title(user_replays), "song_title", "left")
        .groupBy("tag")
        .agg(
            F.count("song_title").alias("total_songs"),
            F.sum(zero_if_null("plays")).alias("plays"),
        )
    )
    return artist_metrics.join(title_metrics, "tag").select(
        "tag", "total_artists", "total_songs", "avg_song_popularity", "plays"
    )


def compute_genre_country_totals(
    user_replays: DataFrame, songs: DataFrame, artists: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute plays, listeners and mean duration by genre and country, with subtotals and a grand total.

    ``grain`` distinguishes subtotal nulls from actual null genres or countries. Plays are pre-aggregated per
    listener and genre, so the four grouping sets expand the aggregates instead of raw plays. Each listener has
    one row per genre and exactly one row flagged as first, so counting listeners needs no count-distinct shuffle.
    """
    totals = aggregate_listener_genres(user_replays, songs, artists).join(
        get_account_countries(users), "user_email", "left"
    )
    grain_labels = F.lit(["genre_country", "genre", "country", "total"])
    is_first_row = (
        F.row_number().over(Window.partitionBy("user_email").orderBy("genre")) == 1
    )
    flagged_totals = totals.withColumn(
        "first_mention", F.when(is_first_row, F.col("user_email"))
    )
    listener_count = F.when(F.grouping("genre") == 0, F.count("user_email")).otherwise(
        F.count("first_mention")
    )
    cube = flagged_totals.cube("genre", "country").agg(
        F.get(grain_labels, F.grouping_id().cast("int")).alias("grain"),
        F.sum("play_count").alias("play_count"),
        listener_count.alias("listeners"),
        pooled_mean("duration_sum", "duration_count").alias("avg_listen_duration"),
    )
    return cube.select(
        "grain", "genre", "country", "play_count", "listeners", "avg_listen_duration"
    )
