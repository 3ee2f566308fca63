"""Predict which accounts a manual review would label shared or automated, using past reviews as training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.learning.anomalies import ANOMALY_SIGNALS
from playtally.learning.models import area_under_roc, fit_logistic_regression
from playtally.session import map_concurrently
from playtally.workspace import materialize

VERDICT_LABELS = ("shared", "automated")

_FEATURES = ("total_plays", *(feature for feature, _ in ANOMALY_SIGNALS.values()))
_NUM_FOLDS = 4


def predict_verdict_probabilities(
    accounts: DataFrame, account_reviews: DataFrame
) -> DataFrame:
    """Return the ``verdict``, if any, and label probabilities for each account from ``compute_suspicion_scores``.

    The latest conclusive review is used, with ties broken by the highest id. A quarter of the accounts are
    ``held_out`` and excluded from training. Anomalous accounts are reviewed more often, so the probabilities
    are suitable for ranking a review queue but overestimate each label's prevalence.
    """
    conclusive = account_reviews.filter(
        F.col("verdict").isin("ordinary", *VERDICT_LABELS)
    )
    latest_verdict = F.max(F.struct("reviewed_at", "review_id", "verdict"))[
        "verdict"
    ].alias("verdict")
    features = accounts.select(
        "user_email", *(F.log1p(feature).alias(feature) for feature in _FEATURES)
    )
    dataset = features.join(
        conclusive.groupBy("user_email").agg(latest_verdict), "user_email", "left"
    )
    dataset = materialize(
        dataset.withColumn("held_out", F.xxhash64("user_email") % _NUM_FOLDS == 0),
        "judged-accounts",
    )

    train_df = _with_verdict_labels(dataset).filter(~F.col("held_out"))
    probabilities = map_concurrently(
        lambda label: fit_logistic_regression(train_df, _FEATURES, label),
        VERDICT_LABELS,
    )
    return dataset.select(
        "user_email",
        "verdict",
        "held_out",
        *(prob.alias(f"{label}_chance") for label, prob in probabilities.items()),
    )


def evaluate_holdout_auc(predictions: DataFrame) -> dict[str, float | None]:
    """Compute each label's ROC AUC on the reviewed accounts in the holdout set."""
    holdout_df = _with_verdict_labels(predictions).filter("held_out")
    return map_concurrently(
        lambda label: area_under_roc(holdout_df, f"{label}_chance", label),
        VERDICT_LABELS,
    )


def _with_verdict_labels(accounts: DataFrame) -> DataFrame:
    return accounts.filter(F.isnotnull("verdict")).withColumns(
        {label: F.col("verdict") == label for label in VERDICT_LABELS}
    )
