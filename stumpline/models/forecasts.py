"""In-play forecasts, trained on earlier seasons and evaluated on later ones.

To avoid leakage, each prediction uses only what was known at that point in the match: no later
deliveries and no final result. Training seasons are scored too, but those scores are in-sample.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.functions import cricket
from stumpline.functions.cricket import (
    OVER_KEY,
    OVERS_PER_INNINGS,
    DELIVERY_KEY,
    ROLES,
    WICKETS_PER_INNINGS,
)
from stumpline.functions.nulls import all_not_null
from stumpline.functions.numeric import clamp
from stumpline.models import training
from stumpline.models.training import FIRST_HELD_OUT_SEASON, Forecast, fit_linear_model
from stumpline.models.winners import match_winner_forecast
from stumpline.operators.prepare import filter_legal_deliveries
from stumpline.operators.skew import salted_join
from stumpline.plans.innings import chase_states, over_progression
from stumpline.sources.archive import Archive
from stumpline.sources.workspace import checkpoint, write_scratch

HALFWAY_OVER = OVERS_PER_INNINGS // 2
# Prior strength: the wickets needed for a player's own record to weigh as much as the average.
_PRIOR_WICKETS = {"striker": 8, "bowler": 20}
_MIN_PROBABILITY = 1e-4


def chase_win_probability(
    deliveries: DataFrame,
    matches: DataFrame,
    held_out_from: int = FIRST_HELD_OUT_SEASON,
) -> Forecast:
    """Predict the chasing team's win probability after each over with logistic regression.

    The standard deviation of the remaining runs grows with the square root of the balls left, so
    the features express the shortfall on that scale. A chase that has reached its target bypasses
    the model and gets probability 1.
    """
    states = checkpoint(
        training.mark_held_out(
            chase_states(deliveries, "over_id"), matches, held_out_from
        )
    ).withColumns(
        {"outcome": F.col("final_runs") >= F.col("target"), "weight": F.lit(1)}
    )
    runs_needed = F.col("runs_needed")
    wickets = F.col("wickets_down")
    overs_left = OVERS_PER_INNINGS - clamp("over_id", 0, OVERS_PER_INNINGS)
    scale = F.sqrt(overs_left + 0.25)
    run_rate = (F.col("target") - runs_needed) / (OVERS_PER_INNINGS - overs_left + 2)
    features = [
        runs_needed / scale,
        scale,
        overs_left,
        wickets,
        scale * wickets,
        scale * wickets * wickets,
        scale * run_rate,
    ]
    is_below_target = runs_needed > 0
    win_prob = fit_linear_model(states.filter(is_below_target), features, "binomial")
    scored = states.withColumn(
        "prediction", F.when(is_below_target, win_prob).otherwise(1.0)
    )
    return Forecast(
        scored.select(
            "match_id",
            "over_id",
            "runs_needed",
            F.col("outcome").alias("won"),
            "held_out",
            F.col("prediction").alias("probability"),
        ),
        training.evaluate("chase_win_probability", scored, training.MEAN_SQUARED_ERROR),
    )


def innings_score_forecast(
    deliveries: DataFrame,
    matches: DataFrame,
    held_out_from: int = FIRST_HELD_OUT_SEASON,
) -> Forecast:
    """Predict each first-innings total from the score after ten overs with linear regression."""
    in_first_half = F.col("over_id") <= HALFWAY_OVER
    innings = (
        deliveries.filter(all_not_null("match_id") & (F.col("innings_no") == 1))
        .groupBy("match_id")
        .agg(
            F.sum(F.when(in_first_half, cricket.team_runs())).alias("runs_at_ten"),
            F.count_if(in_first_half & cricket.is_dismissal()).alias("wickets_at_ten"),
            F.sum(cricket.team_runs()).alias("final_runs"),
            F.bool_or(~in_first_half).alias("went_on"),
        )
        .filter(all_not_null("runs_at_ten") & F.col("went_on"))
        .drop("went_on")
    )
    innings = checkpoint(training.mark_held_out(innings, matches, held_out_from))
    halfway_runs = F.col("runs_at_ten")
    final_runs = F.col("final_runs")
    examples = innings.withColumns(
        {"outcome": final_runs - halfway_runs, "weight": F.lit(1)}
    )
    features = [halfway_runs, clamp("wickets_at_ten", 0, WICKETS_PER_INNINGS)]
    remaining_runs = fit_linear_model(examples, features, "gaussian")
    forecast = halfway_runs + F.greatest(remaining_runs, F.lit(0.0))
    scored = examples.withColumns({"outcome": final_runs, "prediction": forecast})
    return Forecast(
        innings.withColumn("forecast", forecast),
        training.evaluate(
            "innings_score_forecast", scored, training.ROOT_MEAN_SQUARED_ERROR
        ),
    )


def _get_over_states(deliveries: DataFrame) -> DataFrame:
    """Return ``wickets_down`` at the start of each over."""
    wickets_before = clamp(
        F.col("wickets_down") - F.col("wickets"), 0, WICKETS_PER_INNINGS - 1
    )
    return over_progression(deliveries).select(
        *OVER_KEY, wickets_before.alias("wickets_down")
    )


def _compute_player_factors(matchups: DataFrame, role: str) -> DataFrame:
    """Compute each player's smoothed ratio of actual to expected wickets on the training set."""
    prior = _PRIOR_WICKETS[role]
    actual, expected = (
        F.sum(F.col("weight") * F.col(name)) for name in ("outcome", "base_chance")
    )
    by_player = matchups.filter(~F.col("held_out")).groupBy(role)
    return by_player.agg(
        ((actual + prior) / (expected + prior)).alias(f"{role}_factor")
    )


def wicket_probability(
    deliveries: DataFrame,
    matches: DataFrame,
    held_out_from: int = FIRST_HELD_OUT_SEASON,
) -> Forecast:
    """Predict the probability of a wicket on each legal delivery.

    A logistic regression on the over and the wickets down gives a base probability, which is scaled
    by learned batter and bowler factors. Each factor is shrunk toward 1 and is 1 for unseen players.
    """
    columns = [*DELIVERY_KEY, *ROLES, "bowler_wicket"]
    balls = (
        filter_legal_deliveries(deliveries)
        .filter(all_not_null(*columns))
        .select(*columns)
    )
    # A matchup is one batter against one bowler in one over; its balls share the same probability.
    matchups = balls.groupBy(*OVER_KEY, *ROLES).agg(
        F.count("*").alias("weight"),
        F.avg(F.col("bowler_wicket").cast("int")).alias("outcome"),
    )
    overs = training.mark_held_out(_get_over_states(deliveries), matches, held_out_from)
    matchups = checkpoint(matchups.join(overs, list(OVER_KEY)))
    over = clamp("over_id", 1, OVERS_PER_INNINGS)
    wickets = F.col("wickets_down")
    states = matchups.groupBy("held_out", over.alias("over_id"), wickets).agg(
        F.sum("weight").alias("weight"),
        (F.sum(F.col("weight") * F.col("outcome")) / F.sum("weight")).alias("outcome"),
    )
    features = [over, over * over, wickets, wickets * wickets]
    base_prob = fit_linear_model(checkpoint(states), features, "binomial")

    scored = base_scored = matchups.withColumn("base_chance", base_prob)
    wicket_prob = F.col("base_chance")
    for role in ROLES:
        scored = salted_join(
            scored, _compute_player_factors(base_scored, role), [role], "left"
        )
        wicket_prob *= F.coalesce(f"{role}_factor", F.lit(1.0))
    prediction = clamp(wicket_prob, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY).alias(
        "prediction"
    )
    scored = write_scratch(
        scored.select(*OVER_KEY, *ROLES, "held_out", "weight", "outcome", prediction),
        "duels",
    )

    predictions = salted_join(balls, scored, [*OVER_KEY, *ROLES]).select(
        *columns, "held_out", F.col("prediction").alias("probability")
    )
    return Forecast(
        predictions, training.evaluate("wicket_probability", scored, training.LOG_LOSS)
    )


def chase_win_probability_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win probability of every chase after each over."""
    archive = Archive(spark, data_dir)
    return chase_win_probability(archive.deliveries, archive.matches).predictions


def innings_score_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each first-innings total as predicted at the halfway point."""
    archive = Archive(spark, data_dir)
    return innings_score_forecast(archive.deliveries, archive.matches).predictions


def wicket_probability_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wicket probability for every legal delivery."""
    archive = Archive(spark, data_dir)
    return wicket_probability(archive.deliveries, archive.matches).predictions


def forecast_accuracy_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each forecasting model's error with its baseline's on the held-out seasons."""
    archive = Archive(spark, data_dir)
    models = (chase_win_probability, innings_score_forecast, wicket_probability)
    evaluations = [
        model(archive.deliveries, archive.matches).evaluation for model in models
    ]
    evaluations.append(match_winner_forecast(archive.matches).evaluation)
    return training.evaluation_table(spark, evaluations)
