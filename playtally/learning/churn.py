"""Listener churn prediction."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.functions.dates import timestamp_literal
from playtally.functions.predicates import all_not_null
from playtally.learning.models import fit_logistic_regression
from playtally.workspace import materialize

_RECENT_SPANS = (7, 14, 28)
_FEATURES = (
    "idle_days",
    "age",
    "active_days",
    "plays",
    "missed_visits",
    *(f"active_in_{span}" for span in _RECENT_SPANS),
)


def predict_churn(
    user_replays: DataFrame, cutoff: datetime, horizon_days: int = 28
) -> DataFrame:
    """Return the churn label and predicted probability for each listener with a play before the cutoff.

    The model is trained as of one horizon earlier, so all training labels are known by the cutoff. Plays
    at or after the cutoff only determine the ``churned`` label.
    """
    micros_since_cutoff = F.unix_micros("played_at") - F.unix_micros(
        timestamp_literal(cutoff)
    )
    day = F.floor(
        micros_since_cutoff / (timedelta(days=1) / timedelta(microseconds=1))
    ).alias("day")
    plays = user_replays.filter(all_not_null("user_email", "played_at"))
    daily_plays = materialize(
        plays.groupBy("user_email", day).agg(F.count("*").alias("plays")), "active-days"
    )

    training_data = materialize(
        _build_churn_features(daily_plays, -horizon_days, horizon_days),
        "churn-examples",
    )
    probability = fit_logistic_regression(training_data, _FEATURES, "churned")
    return _build_churn_features(daily_plays, 0, horizon_days).select(
        "user_email", "churned", probability.alias("churn_score")
    )


def _build_churn_features(
    daily_plays: DataFrame, cutoff_day: int, horizon_days: int
) -> DataFrame:
    """Build features from plays before ``cutoff_day``; label listeners as churned if inactive for the next horizon."""
    days_ago = cutoff_day - F.col("day")

    def mask_future(value: Column) -> Column:
        return F.when(days_ago > 0, value)

    idle_days = F.min(mask_future(days_ago))
    tenure_days = F.max(mask_future(days_ago))
    active_days = F.count(mask_future(days_ago))
    # Expected number of visits during the idle period at the listener's historical visit rate.
    missed_visits = idle_days * active_days / (tenure_days - idle_days + 7)
    features = daily_plays.groupBy("user_email").agg(
        (F.count_if((days_ago <= 0) & (days_ago > -horizon_days)) == 0).alias(
            "churned"
        ),
        F.log(idle_days).alias("idle_days"),
        F.log(tenure_days).alias("age"),
        F.log1p(active_days).alias("active_days"),
        F.log1p(F.sum(mask_future(F.col("plays")))).alias("plays"),
        F.log1p(missed_visits).alias("missed_visits"),
        *(
            F.log1p(F.count_if(mask_future(days_ago) <= span)).alias(
                f"active_in_{span}"
            )
            for span in _RECENT_SPANS
        ),
    )
    return features.filter(F.isnotnull("age"))
