"""Rebuild the history that upserts overwrite: each listener's favorite genre as of each weekly refresh."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.dates import utc_week
from playtally.functions.predicates import all_not_null
from playtally.reports.catalog import genre_plays, get_title_genres
from playtally.sinks.table_set import Table

GENRE_HISTORY = Table(
    "favorite_genre_history",
    "user_email string, version int, genre string, play_count bigint, valid_from date, valid_to date",
)


def build_genre_history(
    user_replays: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history of each listener's most played genre, breaking ties by genre name.

    Each run is on Monday at 00:00 UTC and includes plays received before it. Counts never decrease, so the favorite
    at a run is given by the running maximum, and weeks without plays need no row. Windows hold one row per
    listener, week and genre, regardless of the number of plays.
    """
    first_run = F.date_add(utc_week("received_at"), 7)
    valid_plays = user_replays.filter(
        all_not_null("user_email", "received_at")
    ).withColumn("run", first_run)
    plays = genre_plays(
        valid_plays,
        get_title_genres(songs, artists).filter(all_not_null("genre")),
        "user_email",
        "run",
    )
    weekly = plays.groupBy("user_email", "genre", "run").agg(
        F.sum("match_rows").alias("plays")
    )

    user_window = Window.partitionBy("user_email").orderBy("run")
    running_total = F.sum("plays").over(
        Window.partitionBy("user_email", "genre").orderBy("run")
    )
    scored = weekly.repartition("user_email").withColumn(
        "standing", F.struct((-running_total).alias("behind"), "genre")
    )
    top_genres = scored.select(
        "user_email", "run", F.min("standing").over(user_window).alias("leader")
    ).distinct()
    top_genres = top_genres.withColumn(
        "previous", F.lag("leader.genre").over(user_window)
    )
    return top_genres.filter(
        ~F.col("previous").eqNullSafe(F.col("leader.genre"))
    ).select(
        "user_email",
        F.row_number().over(user_window).alias("version"),
        "leader.genre",
        (-F.col("leader.behind")).alias("play_count"),
        F.col("run").alias("valid_from"),
        F.lead("run").over(user_window).alias("valid_to"),
    )
