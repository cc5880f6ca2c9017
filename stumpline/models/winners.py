"""Pre-match winner prediction.

Features use only the toss and the team and venue results from strictly earlier dates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.functions.nulls import all_not_null
from stumpline.functions.text import normalize_label, lower_and_remove_spaces
from stumpline.models import training
from stumpline.models.training import FIRST_HELD_OUT_SEASON, Forecast, fit_linear_model
from stumpline.operators.matches import unpivot_teams, get_consistent_matches
from stumpline.operators.ordered import RunningSum, with_running
from stumpline.operators.skew import salted_join
from stumpline.sources.archive import Archive
from stumpline.sources.workspace import write_scratch

SIDES = ("team1", "team2")
# Pseudocounts added to both wins and losses to smooth small samples.
_TEAM_PRIOR, _VENUE_PRIOR = 3, 10


def _games(matches: DataFrame, held_out_from: int) -> DataFrame:
    """Return consistent matches with a date and a winner, averaging conflicting toss values."""
    toss_winner = F.col("toss_winner")
    toss_sign = F.when(toss_winner == F.col("team1"), 1).when(
        toss_winner == F.col("team2"), -1
    )
    decision_sign = F.when(normalize_label("toss_name") == "bat", 1).when(
        normalize_label("toss_name") == "field", -1
    )
    agg_exprs = [
        (F.count_if(F.col("season_year") >= held_out_from) > 0).alias("held_out"),
        F.zeroifnull(F.avg(toss_sign)).alias("won_toss"),
        F.zeroifnull(F.avg(toss_sign * decision_sign)).alias("bats_first"),
        F.coalesce(F.min(lower_and_remove_spaces("venue_name")), F.lit("")).alias(
            "venue"
        ),
    ]
    return (
        get_consistent_matches(matches, ["match_date"], agg_exprs)
        .filter(
            all_not_null("match_date") & F.col("match_winner").isin(*map(F.col, SIDES))
        )
        .withColumn("team1_won", F.col("match_winner") == F.col("team1"))
    )


def _compute_prior_records(results: DataFrame, key: str, won_col: str) -> DataFrame:
    """Return cumulative games and wins per key and match date, excluding that date."""
    daily_totals = results.groupBy(key, "match_date").agg(
        F.count("*").alias("games"), F.count_if(won_col).alias("wins")
    )
    running_sums = {
        f"all_{name}": RunningSum(F.col(name)) for name in ("games", "wins")
    }
    records = with_running(daily_totals, [key], ["match_date"], **running_sums)
    return records.selectExpr(key, "match_date", "all_games - games", "all_wins - wins")


def _log_odds(side: str, prior: int) -> Column:
    games = F.col(f"{side}_games")
    wins = F.col(f"{side}_wins")
    return F.log((wins + prior) / (games - wins + prior))


def match_winner_forecast(
    matches: DataFrame, held_out_from: int = FIRST_HELD_OUT_SEASON
) -> Forecast:
    """Predict ``team1``'s win probability with a logistic regression fitted on earlier seasons."""
    enriched_games = games = write_scratch(_games(matches, held_out_from), "games")
    records = dict.fromkeys(
        SIDES, _compute_prior_records(unpivot_teams(games), "team", "won")
    )
    records["venue"] = _compute_prior_records(games, "venue", "team1_won")
    for key, prior_records in records.items():
        prior_records = prior_records.toDF(
            key, "match_date", f"{key}_games", f"{key}_wins"
        )
        enriched_games = salted_join(enriched_games, prior_records, [key, "match_date"])
    examples = write_scratch(enriched_games, "game-records")
    examples = examples.withColumns({"outcome": F.col("team1_won"), "weight": F.lit(1)})
    features = [
        *(_log_odds(side, _TEAM_PRIOR) for side in SIDES),
        _log_odds("venue", _VENUE_PRIOR),
        F.col("won_toss"),
        F.col("bats_first"),
    ]
    predictions = examples.withColumn(
        "prediction", fit_linear_model(examples, features, "binomial")
    )
    return Forecast(
        predictions.select(
            "match_id",
            "match_date",
            *SIDES,
            *(f"{side}_{stat}" for side in SIDES for stat in ("games", "wins")),
            "team1_won",
            "held_out",
            F.col("prediction").alias("probability"),
        ),
        training.evaluate(
            "match_winner_forecast", predictions, training.MEAN_SQUARED_ERROR
        ),
    )


def match_winner_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each match's winner from information available before the first ball."""
    return match_winner_forecast(Archive(spark, data_dir).matches).predictions
