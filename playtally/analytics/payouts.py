"""Artist royalty allocation under the pro rata and user-centric payout models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.numbers import clean_number
from playtally.functions.predicates import all_not_null
from playtally.operators.skew import skew_join
from playtally.reports.catalog import SKIP_THRESHOLD_SECONDS, get_title_artists
from playtally.sources.tables import PLAY_KEY_COLUMNS
from playtally.workspace import materialize, materialize_with_metrics


def compute_payout_shares(user_replays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute royalty pool shares for each artist with ``paid_plays``. Shares sum to 1 under each model.

    Plays are deduplicated, and are payable if they have a listener, a timestamp and a credited title and were
    not skipped. Each play is split equally among the title's artists. The pro rata model weights all plays equally,
    so a venue or a looping account can shift much of the pool. The user-centric model weights all listeners
    equally. An artist with a much higher pro rata share depends on a few high-volume accounts.
    """
    credits = get_title_artists(songs)
    artist_counts = credits.groupBy("song_title").agg(F.count("*").alias("artists"))
    earnings, pool_totals = materialize_with_metrics(
        _compute_title_earnings(_get_paid_listens(user_replays, artist_counts)),
        "earnings",
        plays=F.sum("plays"),
        fees=F.sum("fees"),
    )
    paid_plays, fees = (
        F.sum(F.col(metric) / F.col("artists")) for metric in ("plays", "fees")
    )
    return (
        skew_join(
            credits,
            earnings.join(artist_counts, "song_title"),
            "song_title",
            profile=songs,
        )
        .groupBy("artist_name")
        .agg(
            paid_plays.alias("paid_plays"),
            (paid_plays / pool_totals["plays"]).alias("pro_rata_share"),
            (fees / pool_totals["fees"]).alias("user_centric_share"),
        )
    )


def _get_paid_listens(user_replays: DataFrame, titles: DataFrame) -> DataFrame:
    meets_min_duration = clean_number("replay_duration") >= SKIP_THRESHOLD_SECONDS
    plays = (
        user_replays.filter(all_not_null(*PLAY_KEY_COLUMNS) & meets_min_duration)
        .select(*PLAY_KEY_COLUMNS)
        .distinct()
    )
    listens = plays.groupBy("user_email", "song_title").agg(F.count("*").alias("plays"))
    credited_listens = skew_join(
        listens, titles.select("song_title"), "song_title", profile=user_replays
    )
    return materialize(credited_listens, "paid-listens")


def _compute_title_earnings(listens: DataFrame) -> DataFrame:
    """Sum paid ``plays`` and ``fees`` per title, splitting a fee of 1 per listener equally across their plays."""
    listener_totals = listens.groupBy("user_email").agg(
        F.sum("plays").alias("own_plays")
    )
    return (
        skew_join(listens, listener_totals, "user_email")
        .groupBy("song_title")
        .agg(
            F.sum("plays").alias("plays"),
            F.sum(F.col("plays") / F.col("own_plays")).alias("fees"),
        )
    )
