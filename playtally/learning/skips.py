"""Predict the probability that a listener skips a title."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions.dates import timestamp_literal
from playtally.functions.numbers import zero_if_null
from playtally.functions.predicates import all_not_null
from playtally.learning.models import fit_logistic_regression
from playtally.operators.skew import skew_join
from playtally.reports.catalog import SKIP_THRESHOLD_SECONDS, with_duration
from playtally.workspace import materialize, materialize_with_metrics

# Smoothing prior per feature key: the number of pseudo-plays added at the global skip rate.
_PRIOR_PLAYS = {"user_email": 8, "song_title": 20, "artist_name": 100}


def predict_skips(
    user_replays: DataFrame,
    songs: DataFrame,
    cutoff: datetime,
    train_window: timedelta = timedelta(days=30),
) -> DataFrame:
    """Return each valid play from ``cutoff`` on, with its skip label and a probability predicted from earlier data.

    The features are the historical skip odds of the play's listener, title and artist relative to the global odds.
    The model is trained on the ``train_window`` before the cutoff, with features computed from before that window,
    so the training data also includes cold-start listeners and titles.
    """
    columns = ("user_email", "song_title", "played_at")
    artists = songs.groupBy("song_title").agg(F.min("artist_name").alias("artist_name"))
    plays = with_duration(user_replays).filter(all_not_null(*columns, "duration"))
    plays = plays.select(
        *columns, (F.col("duration") < SKIP_THRESHOLD_SECONDS).alias("skipped")
    )

    before_cutoff, before_train = (
        F.col("played_at") < timestamp_literal(ts)
        for ts in (cutoff, cutoff - train_window)
    )
    base_rate = (F.count_if(before_cutoff & F.col("skipped")) + 1) / (
        F.count_if(before_cutoff) + 2
    )
    plays, metrics = materialize_with_metrics(
        skew_join(plays, artists, "song_title", "left"), "skips", usual=base_rate
    )

    recent = plays.filter(before_cutoff & ~before_train)
    train_df = materialize(
        _with_skip_log_odds_ratios(
            recent, plays.filter(before_train), metrics["usual"]
        ),
        "skip-examples",
    )
    probability = fit_logistic_regression(
        train_df, [f"{key}_record" for key in _PRIOR_PLAYS], "skipped"
    )
    test_df = _with_skip_log_odds_ratios(
        plays.filter(~before_cutoff), plays.filter(before_cutoff), metrics["usual"]
    )
    return test_df.select(*columns, "skipped", probability.alias("skip_score"))


def _with_skip_log_odds_ratios(
    plays: DataFrame, history: DataFrame, base_rate: float
) -> DataFrame:
    """Add each key's smoothed skip log odds ratio against ``base_rate``; 0 for values not seen in ``history``."""
    features = plays
    skip_count = F.count_if("skipped")
    non_skip_count = F.count_if(~F.col("skipped"))
    for key, prior in _PRIOR_PLAYS.items():
        odds_ratio = (skip_count / base_rate + prior) / (
            non_skip_count / (1 - base_rate) + prior
        )
        log_odds_ratios = history.groupBy(key).agg(
            F.log(odds_ratio).alias(f"{key}_record")
        )
        features = skew_join(features, log_odds_ratios, key, "left", profile=plays)
    return features.withColumns(
        {f"{key}_record": zero_if_null(f"{key}_record") for key in _PRIOR_PLAYS}
    )
