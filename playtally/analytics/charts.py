"""Weekly song charts and artist rank changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.dates import utc_week
from playtally.functions.predicates import all_not_null
from playtally.functions.text import MISSING_KEY
from playtally.operators.ranking import add_running_total, take_top_n_per_group
from playtally.operators.skew import skew_join
from playtally.reports.definitions import top_artists
from playtally.workspace import materialize


def build_weekly_chart(user_replays: DataFrame, places: int = 50) -> DataFrame:
    """Return the most played titles per UTC week, with their previous week's rank and total weeks on the chart."""
    plays = user_replays.filter(all_not_null("song_title", "played_at")).withColumn(
        "week_start", utc_week("played_at")
    )
    weekly_counts = plays.groupBy("week_start", "song_title").agg(
        F.count("*").alias("plays")
    )
    top_songs = take_top_n_per_group(
        weekly_counts, ["week_start"], [F.desc("plays"), "song_title"], places
    )
    chart = with_listener_counts(top_songs, plays, ["week_start", "song_title"])
    title_window = Window.partitionBy("song_title").orderBy("week_start")
    charted_last_week = F.lag("week_start").over(title_window) == F.date_sub(
        "week_start", 7
    )
    return chart.select(
        "*",
        F.when(charted_last_week, F.lag("place").over(title_window)).alias(
            "previous_place"
        ),
        F.row_number().over(title_window).alias("weeks_on_chart"),
    )


def with_listener_counts(
    chart: DataFrame, plays: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Add a distinct ``listeners`` count to each chart entry. Counting after ranking shuffles only charted plays."""
    chart = materialize(chart, "chart")
    charted_plays = skew_join(
        plays.select(*join_keys, "user_email"),
        chart.select(*join_keys),
        join_keys,
        "left_semi",
    )
    listener_counts = charted_plays.groupBy(*join_keys).agg(
        F.count_distinct("user_email").alias("listeners")
    )
    return chart.join(listener_counts, list(join_keys)).select(
        *chart.columns, "listeners"
    )


def compute_rank_changes(songs: DataFrame, stored_artists: DataFrame) -> DataFrame:
    """Compare each named artist's current popularity rank with its rank in the stored summary. Ties share a rank.

    New scores are cast to float to match the stored precision, so ties are consistent on both sides.
    """
    new_scores = top_artists(songs).select(
        "artist_name", F.col("avg_popularity").cast("float").alias("score")
    )
    old_scores = stored_artists.select(
        "artist_name", F.col("popularity_score").alias("score")
    )
    ranks = _rank_by_score(materialize(new_scores, "scores"), "new_place").join(
        _rank_by_score(old_scores, "old_place"), "artist_name", "full"
    )
    return ranks.withColumn("places_gained", F.col("old_place") - F.col("new_place"))


def _rank_by_score(scores: DataFrame, rank_col: str) -> DataFrame:
    valid_scores = scores.filter(
        F.isnotnull("score") & ~F.col("artist_name").isin("", MISSING_KEY)
    )
    counts = add_running_total(
        valid_scores.groupBy("score").count(),
        [F.desc("score")],
        F.col("count"),
        "at_or_above",
    )
    ranks = counts.select(
        "score", (F.col("at_or_above") - F.col("count") + 1).alias(rank_col)
    )
    return skew_join(valid_scores, ranks, "score").drop("score")
