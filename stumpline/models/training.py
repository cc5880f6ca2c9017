"""Shared forecasting utilities: train/test split by season, model fitting and evaluation."""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stumpline.functions.numeric import logistic
from stumpline.operators.matches import match_seasons
from stumpline.operators.skew import join_summary
from stumpline.sources.export import import_pandas

_log = logging.getLogger(__name__)

FIRST_HELD_OUT_SEASON = 2023
# Minimal regularization to keep coefficients finite under collinearity or perfect separation.
_RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class Evaluation:
    """Held-out error of a model and of a baseline that always predicts the training mean."""

    model: str
    metric: str
    training_rows: int
    held_out_rows: int
    model_error: float | None
    baseline_error: float | None


@dataclass(frozen=True)
class Forecast:
    """Predictions for all rows, with the evaluation on the held-out set."""

    predictions: DataFrame
    evaluation: Evaluation


@dataclass(frozen=True)
class Metric:
    """An error metric, computed as ``finish`` of the mean ``loss(outcome, prediction)``."""

    name: str
    loss: Callable[[Column, Column], Column]
    finish: Callable[[float], float] = float


def _squared_loss(outcome: Column, prediction: Column) -> Column:
    return F.pow(outcome - prediction, 2)


def _log_loss(outcome: Column, chance: Column) -> Column:
    return -outcome * F.log(chance) - (1 - outcome) * F.log1p(-chance)


MEAN_SQUARED_ERROR = Metric("mean squared error", _squared_loss)
ROOT_MEAN_SQUARED_ERROR = Metric("root mean squared error", _squared_loss, math.sqrt)
LOG_LOSS = Metric("log loss", _log_loss)


def mark_held_out(df: DataFrame, matches: DataFrame, from_season: int) -> DataFrame:
    """Add ``held_out``, true if any record of the row's match is in ``from_season`` or later."""
    with_season = join_summary(df, match_seasons(matches), ["match_id"], "left")
    is_held_out = F.coalesce(F.col("season_year") >= from_season, F.lit(False))
    return with_season.withColumn("held_out", is_held_out).drop("season_year")


def fit_linear_model(
    examples: DataFrame, features: Sequence[Column], family: str
) -> Column:
    """Fit a GLM for ``outcome`` on the rows that are not ``held_out``, weighted by ``weight``.

    ``family`` is ``gaussian``, or ``binomial`` if the outcome is a proportion. The model is
    returned as a column expression over the features, so scoring needs no model object or UDF. If
    the training set is empty or all its labels are equal, the expression is a constant.
    """
    train_df = examples.filter(~F.col("held_out")).select(
        array_to_vector(F.array(*features).cast("array<double>")).alias("features"),
        F.col("outcome").cast("double").alias("label"),
        F.col("weight").cast("double"),
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        default_prediction = 0.5 if family == "binomial" else 0.0
        return F.lit(default_prediction if min_label is None else min_label)
    model = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_RIDGE_PENALTY, tol=1e-3
    ).fit(train_df)
    terms = (
        feature * float(coef) for feature, coef in zip(features, model.coefficients)
    )
    score = sum(terms, F.lit(model.intercept))
    return logistic(score) if family == "binomial" else score


def evaluate(model_name: str, predictions: DataFrame, metric: Metric) -> Evaluation:
    """Compute and log held-out errors from rows with ``outcome, prediction, weight, held_out``."""
    outcome = F.col("outcome").cast("double")
    weight = F.col("weight")

    def compute_weighted_stats(df: DataFrame, *values: Column) -> tuple:
        means = (F.try_divide(F.sum(weight * value), F.sum(weight)) for value in values)
        return tuple(df.agg(F.sum(weight), *means).first())

    training_rows, training_mean = compute_weighted_stats(
        predictions.filter(~F.col("held_out")), outcome
    )
    held_out_rows, *losses = compute_weighted_stats(
        predictions.filter("held_out"),
        metric.loss(outcome, F.col("prediction")),
        metric.loss(outcome, F.lit(training_mean).cast("double")),
    )
    errors = [None if loss is None else metric.finish(loss) for loss in losses]
    evaluation = Evaluation(
        model_name, metric.name, training_rows or 0, held_out_rows or 0, *errors
    )
    _log.info("%s", evaluation)
    return evaluation


def evaluation_table(
    spark: SparkSession, evaluations: Sequence[Evaluation]
) -> DataFrame:
    """Return a DataFrame with one row per evaluation."""
    schema = StructType.fromDDL(
        "model string, metric string, training_rows bigint, held_out_rows bigint,"
        " model_error double, baseline_error double"
    )
    return import_pandas(spark, pd.DataFrame(evaluations), schema)
