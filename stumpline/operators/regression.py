"""Arithmetic and least-squares linear regression on pairs of columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.functions.text import format_decimal


def add_arithmetic_columns(rows: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Add basic arithmetic results for two ``int`` columns. Undefined results are null.

    The quotient is truncated toward zero and the remainder has the sign of ``left_col``. The
    square root and square are computed from ``left_col``.
    """
    left = F.col(left_col).cast("bigint")
    right = F.col(right_col).cast("bigint")
    divisor = F.nullifzero(right)
    return rows.withColumns(
        {
            "total": left + right,
            "difference": left - right,
            "product": left * right,
            "quotient": F.call_function("div", left, divisor),
            "remainder": left % divisor,
            "square_root": F.when(left >= 0, F.sqrt(left)),
            "square": (left * left).cast("double"),
        }
    )


def linear_fit(points: DataFrame, x: str, y: str) -> DataFrame:
    """Fit a line and return one row with the non-null ``points`` count, ``intercept`` and ``slope``.

    Both coefficients are null unless ``x`` has at least two distinct values.
    """
    # Floating-point error can give a constant x a tiny variance, so check its range instead.
    has_distinct_x = F.min(x) < F.max(x)
    return points.dropna(subset=[x, y]).agg(
        F.count("*").alias("points"),
        F.when(has_distinct_x, F.regr_intercept(y, x)).alias("intercept"),
        F.when(has_distinct_x, F.regr_slope(y, x)).alias("slope"),
    )


def add_fitted_line(points: DataFrame, x: str, y: str) -> DataFrame:
    """Eagerly fit a line and add the ``fitted``, ``residual`` and ``equation`` columns.

    The equation is a chart label rounded to two decimals, such as ``y = 31 + -0.5 x``. The input
    is evaluated twice, so checkpoint it if it is expensive to compute.
    """
    fit = linear_fit(points, x, y).first()
    intercept = F.lit(fit.intercept).cast("double")
    slope = F.lit(fit.slope).cast("double")
    fitted = intercept + slope * F.col(x)
    label = F.format_string(
        "y = %s + %s x", format_decimal(intercept, 2), format_decimal(slope, 2)
    )
    return points.withColumns(
        {
            "fitted": fitted,
            "residual": F.col(y) - fitted,
            "equation": F.when(slope.isNotNull(), label),
        }
    )
