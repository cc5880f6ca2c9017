"""Par scores for interrupted chases, based on Duckworth and Lewis (1998).

A batting side has two resources, balls and wickets. Their combined value is fitted on complete
first innings. The par score of an interrupted chase is the first-innings total multiplied by the
fraction of resources used.
"""

from dataclasses import dataclass
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stumpline.functions.cricket import (
    BALLS_PER_INNINGS,
    BALLS_PER_OVER,
    INNINGS_KEY,
    OVERS_PER_INNINGS,
    WICKETS_PER_INNINGS,
)
from stumpline.functions.numeric import clamp
from stumpline.functions.text import normalize_label
from stumpline.plans.innings import chase_states, over_progression
from stumpline.sources.archive import Archive
from stumpline.sources.schemas import extend_schema, empty_dataframe

# Lowercase outcome types of matches that were not completed.
UNFINISHED_OUTCOMES = ("no result", "abandoned", "awarded")


@dataclass(frozen=True)
class ResourceCurve:
    """Model of remaining runs, given a fraction ``b`` of balls and ``w`` of wickets in hand.

    Runs are proportional to ``f * (1 - exp(-decay * b / f))``, where ``f = w ** wicket_power``.
    """

    decay: float
    wicket_power: float

    def share_left(self, balls_left: Column, wickets_down: Column) -> Column:
        """Return the fraction of a full innings' resources remaining, from 0 to 1."""
        ball_fraction = clamp(balls_left / BALLS_PER_INNINGS, 0.0, 1.0)
        wicket_factor = F.pow(
            clamp(1 - wickets_down / WICKETS_PER_INNINGS, 0.0, 1.0), self.wicket_power
        )
        share = (
            wicket_factor
            * F.expm1(-self.decay * ball_fraction / wicket_factor)
            / F.expm1(F.lit(-self.decay))
        )
        return F.when(wicket_factor > 0, F.abs(share)).otherwise(0.0)


def _mean_remaining_runs(deliveries: DataFrame) -> DataFrame:
    """Average the remaining runs in complete first innings by over and wickets down at its start.

    The result has at most 200 rows (20 overs by 10 wicket counts).
    """
    is_first_innings_over = (F.col("innings_no") == 1) & F.col("over_id").between(
        1, OVERS_PER_INNINGS
    )
    innings_window = Window.partitionBy(*INNINGS_KEY)
    is_complete = (F.max("over_id").over(innings_window) == OVERS_PER_INNINGS) | (
        F.sum("wickets").over(innings_window) >= WICKETS_PER_INNINGS
    )
    total_runs = F.sum("runs").over(innings_window)
    over_starts = over_progression(deliveries.filter(is_first_innings_over)).select(
        "over_id",
        (F.col("wickets_down") - F.col("wickets")).alias("wickets_down"),
        (total_runs - F.col("score") + F.col("runs")).alias("to_come"),
        is_complete.alias("is_example"),
    )
    return (
        over_starts.filter(
            F.col("is_example") & (F.col("wickets_down") < WICKETS_PER_INNINGS)
        )
        .groupBy("over_id", "wickets_down")
        .agg(F.avg("to_come").alias("to_come"), F.count("*").alias("innings"))
    )


def fit_resource_curve(deliveries: DataFrame) -> ResourceCurve | None:
    """Fit the curve to complete first innings with a weighted least-squares grid search.

    Return None if there are no complete first innings.
    """
    state_stats = np.array(_mean_remaining_runs(deliveries).collect(), dtype=float)
    if not state_stats.size:
        return None
    over, wickets_down, remaining_runs, innings_counts = state_stats.T
    decay, power = (
        axis.reshape(-1, 1)
        for axis in np.meshgrid(np.geomspace(0.01, 5, 100), np.linspace(0.1, 4, 100))
    )
    wicket_factor = (1 - wickets_down / WICKETS_PER_INNINGS) ** power
    curves = -wicket_factor * np.expm1(
        -decay * (1 - (over - 1) / OVERS_PER_INNINGS) / wicket_factor
    )
    # Reduction in squared error for each candidate curve at its optimal scale.
    error_reduction = (curves @ (innings_counts * remaining_runs)) ** 2 / (
        curves**2 @ innings_counts
    )
    best_index = error_reduction.argmax()
    return ResourceCurve(decay[best_index].item(), power[best_index].item())


def find_interruptions(
    deliveries: DataFrame, matches: DataFrame, gap_threshold: timedelta
) -> DataFrame:
    """Return the state of each in-progress chase at every interruption.

    ``kind`` is ``stoppage`` if the gap to the next ball exceeds ``gap_threshold``, and
    ``abandonment`` if there is no next ball. An abandonment also requires the match to be recorded
    as unfinished, because it is otherwise indistinguishable from missing deliveries.
    """
    match_window = Window.partitionBy("match_id").orderBy("over_id", "ball_id")
    candidates = (
        chase_states(deliveries, "over_id", "ball_id")
        .withColumnRenamed("bowled_at", "stopped_at")
        .withColumn("resumed_at", F.lead("stopped_at").over(match_window))
        .withColumn("is_last", F.lead("ball_id").over(match_window).isNull())
        .filter(
            F.col("is_last")
            | (F.col("resumed_at") > F.col("stopped_at") + F.lit(gap_threshold))
        )
    )
    is_unfinished = F.bool_or(
        normalize_label("outcome_type").isin(*UNFINISHED_OUTCOMES)
    )
    outcomes = matches.groupBy("match_id").agg(is_unfinished.alias("is_unfinished"))
    is_in_progress = (
        (F.col("runs_needed") > 0)
        & (F.col("balls_left") > 0)
        & (F.col("wickets_down") < WICKETS_PER_INNINGS)
    )
    return (
        candidates.filter(is_in_progress)
        .join(outcomes, "match_id", "left")
        .filter(~F.col("is_last") | F.col("is_unfinished"))
        .select(
            "match_id",
            "over_id",
            "ball_id",
            F.when(F.col("is_last"), "abandonment").otherwise("stoppage").alias("kind"),
            "stopped_at",
            "resumed_at",
            (F.col("target") - 1).alias("first_total"),
            (F.col("target") - F.col("runs_needed")).alias("chase_runs"),
            "wickets_down",
            "balls_left",
        )
    )


def rain_adjusted_targets(
    deliveries: DataFrame,
    matches: DataFrame,
    gap_threshold: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Return each chase interruption with the ``par_score`` that applies if play does not resume.

    The chasing side is ``ahead`` with ``revised_target`` runs or more, ``level`` with exactly the
    par score and otherwise ``behind``. The derived columns are null if there are no complete
    first innings to fit on.
    """
    resources_left = F.lit(None).cast("double")
    if curve := fit_resource_curve(deliveries):
        resources_left = curve.share_left(F.col("balls_left"), F.col("wickets_down"))
    margin = F.col("chase_runs") - F.col("par_score")
    standing = (
        F.when(margin > 0, "ahead")
        .when(margin == 0, "level")
        .when(margin < 0, "behind")
    )
    return (
        find_interruptions(deliveries, matches, gap_threshold)
        .withColumn("resources_used", 1 - resources_left)
        .withColumn(
            "par_score", F.floor(F.col("first_total") * F.col("resources_used"))
        )
        .withColumns({"revised_target": F.col("par_score") + 1, "standing": standing})
    )


def resource_table(deliveries: DataFrame) -> DataFrame:
    """Build a lookup table of the remaining resource fraction by overs left and wickets down.

    The table is empty if there are no complete first innings to fit on.
    """
    states = deliveries.sparkSession.range(1, OVERS_PER_INNINGS + 1).select(
        F.col("id").cast("int").alias("overs_left"),
        F.explode(F.lit(list(range(WICKETS_PER_INNINGS)))).alias("wickets_down"),
    )
    curve = fit_resource_curve(deliveries)
    if curve is None:
        schema = extend_schema(states.schema, "resources_left double")
        return empty_dataframe(deliveries.sparkSession, schema)
    resources_left = curve.share_left(
        BALLS_PER_OVER * F.col("overs_left"), F.col("wickets_down")
    )
    return states.withColumn("resources_left", resources_left)


def rain_adjusted_targets_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the par score at every stoppage or abandonment of a chase."""
    archive = Archive(spark, data_dir)
    return rain_adjusted_targets(archive.deliveries, archive.matches)


def resource_table_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate remaining resources by overs and wickets from complete first innings."""
    return resource_table(Archive(spark, data_dir).deliveries)
