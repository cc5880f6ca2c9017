"""Linear regression of innings totals on powerplay runs, and arithmetic on delivery columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.functions.cricket import INNINGS_KEY, DELIVERY_KEY, is_powerplay
from stumpline.functions.nulls import all_not_null
from stumpline.operators.prepare import filter_legal_deliveries
from stumpline.operators.regression import (
    add_arithmetic_columns,
    add_fitted_line,
    linear_fit,
)
from stumpline.sources.archive import Archive
from stumpline.sources.workspace import checkpoint


def powerplay_points(deliveries: DataFrame) -> DataFrame:
    """Return one data point per innings, with powerplay runs as ``x`` and total runs as ``y``."""
    runs = F.col("runs_scored")
    return (
        filter_legal_deliveries(deliveries)
        .filter(all_not_null(*INNINGS_KEY))
        .groupBy(*INNINGS_KEY)
        .agg(F.sum(F.when(is_powerplay(), runs)).alias("x"), F.sum(runs).alias("y"))
    )


def linear_fit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line that predicts an innings' total from its powerplay runs."""
    return linear_fit(powerplay_points(Archive(spark, data_dir).deliveries), "x", "y")


def fitted_line_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter-plot data: each innings with its fitted total, residual and the equation."""
    points = checkpoint(powerplay_points(Archive(spark, data_dir).deliveries))
    return add_fitted_line(points, "x", "y")


def column_math_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive arithmetic columns from each delivery's runs off the bat (``a``) and extras (``b``)."""
    operands = Archive(spark, data_dir).deliveries.select(
        *DELIVERY_KEY, F.col("runs_scored").alias("a"), F.col("extra_runs").alias("b")
    )
    return add_arithmetic_columns(operands, "a", "b")
