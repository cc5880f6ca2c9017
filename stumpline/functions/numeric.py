"""Numeric expressions that avoid overflow on 32-bit inputs and division-by-zero errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def coalesce_to_zero(value: Column | str) -> Column:
    """Cast an integer column to ``bigint``, replacing null with 0."""
    return F.coalesce(value, F.lit(0)).cast("bigint")


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null when the denominator is 0."""
    return F.try_divide(numerator, denominator)


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``. Null becomes ``low``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def wilson_interval(
    successes: Column, trials: Column, z: float
) -> tuple[Column, Column]:
    """Return the Wilson score interval. One bound is exactly 0 or 1 if all trials agree."""
    centre = successes + z**2 / 2
    margin = z * F.sqrt(successes * (1 - successes / trials) + z**2 / 4)
    low = F.when(successes == 0, 0.0).otherwise((centre - margin) / (trials + z**2))
    high = F.when(successes == trials, 1.0).otherwise(
        (centre + margin) / (trials + z**2)
    )
    return low, high
