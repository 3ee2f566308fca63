"""Predict a song's popularity without using its own popularity values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.numbers import clean_number, zero_if_null
from playtally.functions.predicates import all_not_null
from playtally.learning.models import fit_ridge_regression
from playtally.operators.skew import skew_join
from playtally.reports.catalog import count_plays_by_title
from playtally.session import map_concurrently
from playtally.workspace import materialize

MAX_POPULARITY = 100
_DEFAULT_POPULARITY = MAX_POPULARITY / 2

_FEATURES = (
    "artist_rating",
    "artist_level",
    "album_level",
    "plays",
    "artist_plays",
    "namesakes",
)


def predict_popularity(
    user_replays: DataFrame, songs: DataFrame, artists: DataFrame, folds: int = 4
) -> DataFrame:
    """Return the catalog popularity, if any, and an out-of-fold prediction for each artist and title.

    Artists are hashed into folds, and each fold is scored by a model trained on the others. A song's features
    only use the labels of other songs by the same artist, so its own label leaks into neither its features
    nor its model. The error on labelled songs is therefore a valid held-out estimate.
    """
    features = _build_song_features(user_replays, songs, artists)
    features = materialize(
        features.withColumn("fold", F.pmod(F.hash("artist_name"), F.lit(folds))),
        "songs",
    )
    labelled = features.filter(F.isnotnull("known_popularity"))

    def fit_excluding_fold(fold: int) -> Column:
        return fit_ridge_regression(
            labelled.filter(F.col("fold") != fold),
            _FEATURES,
            "known_popularity",
            _DEFAULT_POPULARITY,
        )

    prediction = F.get(
        F.array(*map_concurrently(fit_excluding_fold, range(folds)).values()), "fold"
    )
    clipped = F.greatest(F.lit(0.0), F.least(F.lit(float(MAX_POPULARITY)), prediction))
    return features.select(
        "artist_name",
        "song_title",
        "known_popularity",
        clipped.alias("predicted_popularity"),
    )


def evaluate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Return the count and RMSE of labelled songs, with the label standard deviation as a mean-predictor baseline."""
    error = F.col("predicted_popularity") - F.col("known_popularity")
    metrics = predictions.agg(
        F.count("known_popularity").alias("held_out_songs"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.stddev_pop("known_popularity").alias("standard_deviation"),
    )
    return metrics.first().asDict()


def _mean_catalog_popularity() -> Column:
    popularity = clean_number("popularity")
    return F.avg(F.when(popularity <= MAX_POPULARITY, popularity))


def _build_song_features(
    user_replays: DataFrame, songs: DataFrame, artists: DataFrame
) -> DataFrame:
    tracks = (
        songs.filter(all_not_null("artist_name", "song_title"))
        .groupBy("artist_name", "song_title")
        .agg(
            _mean_catalog_popularity().alias("known_popularity"),
            F.min(F.xxhash64("album_name")).alias("album"),
        )
    )
    titles = (
        tracks.groupBy("song_title")
        .count()
        .join(count_plays_by_title(user_replays), "song_title", "left")
    )
    titles = titles.select(
        "song_title",
        F.log1p(zero_if_null("plays")).alias("plays"),
        F.log("count").alias("namesakes"),
    )
    tracks = materialize(
        skew_join(tracks, titles, "song_title", profile=songs), "tracks"
    )

    # Decimal sums are exact, so subtracting a song's own label leaves no rounding error that could leak it.
    label = F.col("known_popularity").cast("decimal(12, 8)")

    def build_label_aggs(level: str) -> list[Column]:
        return [
            F.sum(label).alias(f"{level}_sum"),
            F.count(label).alias(f"{level}_count"),
        ]

    def leave_one_out_mean(level: str, prior: Column) -> Column:
        total = (zero_if_null(f"{level}_sum") - zero_if_null(label)).cast("double")
        return (total + prior) / (
            F.col(f"{level}_count") - label.isNotNull().cast("int") + 1
        )

    ratings = artists.groupBy("artist_name").agg(
        _mean_catalog_popularity().alias("rating")
    )
    artist_stats = tracks.groupBy("artist_name").agg(
        *build_label_aggs("artist"), F.avg("plays").alias("artist_plays")
    )
    album_stats = tracks.groupBy("artist_name", "album").agg(*build_label_aggs("album"))
    joined = skew_join(
        tracks, artist_stats.join(ratings, "artist_name", "left"), "artist_name"
    )
    return (
        skew_join(joined, album_stats, ["artist_name", "album"], profile=tracks)
        .withColumn("artist_rating", F.coalesce("rating", F.lit(_DEFAULT_POPULARITY)))
        .withColumn(
            "artist_level", leave_one_out_mean("artist", F.col("artist_rating"))
        )
        .withColumn("album_level", leave_one_out_mean("album", F.col("artist_level")))
        .select("artist_name", "song_title", "known_popularity", *_FEATURES)
    )
