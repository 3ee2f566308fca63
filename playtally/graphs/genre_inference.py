"""Infer missing artist genres by label propagation between artists and listeners.

Votes are propagated through titles and aggregated by title and genre. Joining listeners directly to artists
would fan out all listeners of a popular title to every artist that covers it.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtally.functions.numbers import zero_if_null
from playtally.functions.predicates import all_not_null
from playtally.operators.ranking import take_top_n_per_group
from playtally.operators.skew import skew_join
from playtally.reports.catalog import get_primary_genres, get_title_artists
from playtally.workspace import materialize


def infer_genres(
    user_replays: DataFrame, songs: DataFrame, artists: DataFrame, iterations: int = 5
) -> DataFrame:
    """Return the ``inferred_genre`` of each unlabelled artist, or null if no label propagates to it.

    Each iteration assigns listeners their most played genre, then assigns unlabelled artists the genre whose
    listeners play them most; ``support`` is that play count. Seed votes, from artists with a known genre,
    never change and are computed once. The iterations only process plays of titles that have an
    unlabelled artist.
    """
    known_genres = get_primary_genres(artists)
    credits = materialize(
        skew_join(
            get_title_artists(songs), known_genres, "artist_name", "left", profile=songs
        ),
        "credits",
    )
    unlabelled_credits = credits.filter(F.isnull("genre")).drop("genre")
    seed_votes, listens = _get_seed_votes_and_unlabelled_listens(user_replays, credits)

    def assign_artist_labels(listener_votes: DataFrame) -> DataFrame:
        artist_votes = _propagate_votes_to_artists(
            listens, _select_top_genre(listener_votes, "user_email"), unlabelled_credits
        )
        return materialize(_select_top_genre(artist_votes, "artist_name"), "labels")

    labels = assign_artist_labels(seed_votes)
    for _ in range(iterations - 1):
        new_votes = _propagate_votes_to_listeners(
            listens, skew_join(unlabelled_credits, labels, "artist_name")
        )
        labels = assign_artist_labels(
            seed_votes.union(new_votes.select(*seed_votes.columns))
        )

    names = songs.filter(all_not_null("artist_name")).select("artist_name").distinct()
    return (
        names.join(known_genres, "artist_name", "left_anti")
        .join(labels, "artist_name", "left")
        .select(
            "artist_name",
            F.col("genre").alias("inferred_genre"),
            zero_if_null("weight").alias("support"),
        )
    )


def _get_seed_votes_and_unlabelled_listens(
    user_replays: DataFrame, credits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Compute each listener's seed votes and play counts for unlabelled artists' titles in one scan of the plays.

    A genre is pruned if it could not rank first even with all of the listener's unlabelled votes.
    """
    is_unlabelled = F.isnull("genre")
    plays = user_replays.filter(all_not_null("user_email")).select(
        "user_email", "song_title", F.lit(1).alias("plays")
    )
    vote_totals = (
        _propagate_votes_to_listeners(plays, credits)
        .groupBy(
            "user_email",
            "genre",
            F.when(is_unlabelled, F.col("song_title")).alias("song_title"),
        )
        .agg(F.sum("plays").alias("plays"), F.sum("weight").alias("weight"))
    )
    vote_totals = materialize(vote_totals, "tallies")

    unlabelled_weights = (
        vote_totals.filter(is_unlabelled)
        .groupBy("user_email")
        .agg(F.sum("weight").alias("at_stake"))
    )
    gap_to_top = F.max("weight").over(Window.partitionBy("user_email")) - F.col(
        "weight"
    )
    candidates = (
        vote_totals.filter(~is_unlabelled)
        .join(unlabelled_weights, "user_email")
        .withColumn("behind", gap_to_top)
    )
    seed_votes = candidates.filter(F.col("behind") <= F.col("at_stake")).select(
        "user_email", "genre", "weight"
    )
    return materialize(seed_votes, "votes"), materialize(
        vote_totals.filter(is_unlabelled).select(*plays.columns), "listens"
    )


def _propagate_votes_to_listeners(listens: DataFrame, credits: DataFrame) -> DataFrame:
    """Give listeners one vote per play and credited artist, for that artist's ``genre``."""
    title_genres = credits.groupBy("song_title", "genre").agg(
        F.count("*").alias("artists")
    )
    return skew_join(listens, title_genres, "song_title").withColumn(
        "weight", F.col("plays") * F.col("artists")
    )


def _propagate_votes_to_artists(
    listens: DataFrame, listener_genres: DataFrame, credits: DataFrame
) -> DataFrame:
    """Give each artist credited on a title one vote per play, for the listener's ``genre``."""
    votes = skew_join(
        listens, listener_genres.drop("weight"), "user_email"
    ).withColumnRenamed("plays", "weight")
    return skew_join(credits, _sum_votes(votes, "song_title"), "song_title")


def _sum_votes(votes: DataFrame, key_col: str) -> DataFrame:
    return votes.groupBy(key_col, "genre").agg(F.sum("weight").alias("weight"))


def _select_top_genre(votes: DataFrame, key_col: str) -> DataFrame:
    return take_top_n_per_group(
        _sum_votes(votes, key_col), [key_col], [F.desc("weight"), "genre"], 1
    ).drop("place")
