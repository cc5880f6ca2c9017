"""Innings progression by over, partnership and ball.

All deliveries and their extras are included. Rows are aggregated per over or ball position before
any window function is applied, so duplicate rows do not increase the size of a window partition.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from stumpline.functions import cricket
from stumpline.functions.cricket import (
    INNINGS_KEY,
    OVER_KEY,
    DELIVERY_KEY,
    runs_per_over,
    scoring_aggregates,
)
from stumpline.functions.nulls import all_not_null
from stumpline.sources.archive import Archive


def _cumulative_window(keys: tuple[str, ...], *order_cols: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def over_progression(deliveries: DataFrame) -> DataFrame:
    """Return each over's runs and wickets, with the cumulative score, wickets and run rate."""
    running_window = _cumulative_window(INNINGS_KEY, "over_id")
    score = F.sum("runs").over(running_window)
    overs = (
        deliveries.filter(all_not_null(*OVER_KEY))
        .groupBy(*OVER_KEY)
        .agg(*scoring_aggregates())
    )
    return overs.select(
        *OVER_KEY,
        "runs",
        "wickets",
        score.alias("score"),
        F.sum("wickets").over(running_window).alias("wickets_down"),
        runs_per_over(score, F.sum("balls").over(running_window)).alias("run_rate"),
    )


def partnerships(deliveries: DataFrame) -> DataFrame:
    """Split each innings into partnerships. A dismissal belongs to the partnership that it ends."""
    ball_totals = (
        deliveries.filter(all_not_null(*DELIVERY_KEY))
        .groupBy(*DELIVERY_KEY)
        .agg(
            *scoring_aggregates(),
            F.min(F.least("striker", "non_striker")).alias("batter_a"),
            F.max(F.greatest("striker", "non_striker")).alias("batter_b"),
        )
    )
    wicket_flag = (F.col("wickets") > 0).cast("int")
    prior_wickets = (
        F.sum(wicket_flag).over(_cumulative_window(INNINGS_KEY, "over_id", "ball_id"))
        - wicket_flag
    )
    return (
        ball_totals.withColumn("wicket_no", (prior_wickets + 1).cast("int"))
        .groupBy(*INNINGS_KEY, "wicket_no")
        .agg(
            F.min("batter_a").alias("batter_a"),
            F.max("batter_b").alias("batter_b"),
            F.sum("runs").alias("runs"),
            F.sum("balls").alias("balls"),
            (F.sum("wickets") == 0).alias("unbroken"),
        )
    )


def chase_states(deliveries: DataFrame, *step_cols: str) -> DataFrame:
    """Compute the state of each chase after every step, i.e. each distinct value of ``step_cols``.

    Returns ``match_id``, the step columns, ``target, runs_needed, balls_left, wickets_down``, the
    step's earliest ``bowled_at`` and ``final_runs``, the second innings total. Matches without a
    first innings have no target and are excluded. Second-innings rows with a null step column
    count only toward ``final_runs``.
    """
    is_chase = F.col("innings_no") == 2
    is_step = is_chase & all_not_null(*step_cols)
    # Aggregate non-step rows to one row per innings so one window per match covers both innings.
    step_totals = (
        deliveries.filter(all_not_null("match_id") & cricket.is_regulation_innings())
        .groupBy(
            *INNINGS_KEY,
            *(F.when(is_step, F.col(name)).alias(name) for name in step_cols),
        )
        .agg(*scoring_aggregates(), F.min("bowled_at").alias("bowled_at"))
    )
    running_window = _cumulative_window(("match_id",), *step_cols)
    match_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    target = F.sum(F.when(~is_chase, F.col("runs"))).over(match_window) + 1
    runs, balls, wickets = (
        F.sum(F.when(is_step, F.col(c))).over(running_window)
        for c in ("runs", "balls", "wickets")
    )
    states = step_totals.select(
        "match_id",
        *step_cols,
        target.alias("target"),
        (target - runs).alias("runs_needed"),
        (cricket.BALLS_PER_INNINGS - balls).alias("balls_left"),
        wickets.alias("wickets_down"),
        "bowled_at",
        F.sum(F.when(is_chase, F.col("runs"))).over(match_window).alias("final_runs"),
    )
    return states.filter(all_not_null("target", *step_cols))


def chase_progress(deliveries: DataFrame) -> DataFrame:
    """Return the chase state after each ball, with the required rate until the chase ends."""
    runs_needed = F.col("runs_needed")
    balls_left = F.col("balls_left")
    required_rate = F.when(
        (runs_needed > 0) & (balls_left > 0), runs_per_over(runs_needed, balls_left)
    )
    states = chase_states(deliveries, "over_id", "ball_id").drop(
        "bowled_at", "final_runs"
    )
    return states.withColumn("required_rate", required_rate)


def over_progression_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs, wickets and run rate by over."""
    return over_progression(Archive(spark, data_dir).deliveries)


def partnerships_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting partnerships of every innings."""
    return partnerships(Archive(spark, data_dir).deliveries)


def chase_progress_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs needed, balls left and required rate after each ball of every chase."""
    return chase_progress(Archive(spark, data_dir).deliveries)
