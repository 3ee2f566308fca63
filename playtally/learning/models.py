"""Train and evaluate linear models with MLlib.

Fitted models are returned as column expressions, so scoring stays within Spark's generated code.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally import files
from playtally.workspace import get_application_folder

log = logging.getLogger(__name__)

# Just enough regularization to keep the fit stable with constant or collinear features.
_L2_REG_PARAM = 0.001


def fit_logistic_regression(
    training_data: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression and return the positive-class probability; smoothed base rate if a class is absent."""
    total, positives = training_data.agg(F.count("*"), F.count_if(label_col)).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    model = LogisticRegression(regParam=_L2_REG_PARAM, tol=1e-4).fit(
        _assemble_features(training_data, feature_cols, label_col)
    )
    return 1 / (1 + F.exp(-_build_linear_predictor(model, feature_cols)))


def fit_ridge_regression(
    training_data: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    default: float,
) -> Column:
    """Fit a ridge regression in one pass and return its prediction, or ``default`` if there is no training data."""
    if training_data.isEmpty():
        return F.lit(float(default))
    regression = LinearRegression(regParam=_L2_REG_PARAM, solver="normal")
    return _build_linear_predictor(
        regression.fit(_assemble_features(training_data, feature_cols, label_col)),
        feature_cols,
    )


def area_under_roc(
    predictions: DataFrame, score_col: str, label_col: str
) -> float | None:
    """Compute the ROC AUC, counting ties as half. Return None unless both classes are present."""
    total, positives = predictions.agg(F.count("*"), F.count_if(label_col)).first()
    if positives in (0, total):
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, numBins=0
    )
    return evaluator.evaluate(
        predictions.select(score_col, F.col(label_col).cast("double"))
    )


def record_model_metrics(
    spark: SparkSession,
    model_name: str,
    metrics: Mapping[str, float | None],
    folder: str | None = None,
) -> None:
    """Log a model's metrics and write them to a JSON file in ``folder``, by default in the shared workspace."""
    folder = folder or f"{get_application_folder(spark)}/model-quality"
    files.create_json(
        spark,
        f"{folder}/{model_name}-{uuid.uuid4().hex}.json",
        {"model": model_name, **metrics},
    )
    log.info(
        "%s: %s",
        model_name,
        ", ".join(f"{name} {value}" for name, value in metrics.items()),
    )


def _assemble_features(
    training_data: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    values = F.array(*(F.col(name).cast("double") for name in feature_cols))
    return training_data.select(
        array_to_vector(values).alias("features"),
        F.col(label_col).cast("double").alias("label"),
    )


def _build_linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, feature_cols: Sequence[str]
) -> Column:
    terms = (
        float(weight) * F.col(name)
        for weight, name in zip(model.coefficients.toArray(), feature_cols)
    )
    return sum(terms, F.lit(model.intercept))
