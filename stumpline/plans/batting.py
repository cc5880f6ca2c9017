"""Batting statistics. Players are keyed by id, so those who share a name are not merged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.functions import cricket
from stumpline.functions.cricket import INNINGS_KEY, ROLES, bat_runs, strike_rate
from stumpline.functions.nulls import all_not_null
from stumpline.functions.numeric import safe_divide
from stumpline.functions.planning import with_pushdown_barrier
from stumpline.operators.matches import match_dates
from stumpline.operators.ordered import RunningSum, TrailingValues, with_running
from stumpline.operators.prepare import (
    classify_batting_style,
    flag_veterans,
    filter_legal_deliveries,
)
from stumpline.operators.skew import join_summary
from stumpline.operators.tally import Tally
from stumpline.plans.analyses import APPEARANCE_KEY, tally_by_appearance
from stumpline.sources.archive import Archive


def _aggregate_batter_innings(deliveries: DataFrame) -> DataFrame:
    """Aggregate to one row per innings and player who was on strike or was dismissed.

    ``runs`` is null for a player who was run out without ever being on strike.
    """
    runs = F.col("runs_scored")
    is_striker = F.col("role") == "striker"
    return (
        deliveries.filter(all_not_null(*INNINGS_KEY))
        .unpivot(
            [*INNINGS_KEY, "runs_scored", "wides"],
            ["striker", "player_out"],
            "role",
            "player_id",
        )
        .filter(all_not_null("player_id"))
        .groupBy(*INNINGS_KEY, "player_id")
        .agg(
            F.sum(F.when(is_striker, bat_runs())).alias("runs"),
            F.count_if(is_striker & cricket.is_faced()).alias("balls"),
            F.count_if(is_striker & (runs == 4)).alias("fours"),
            F.count_if(is_striker & (runs == 6)).alias("sixes"),
            F.bool_or(~is_striker).alias("dismissed"),
        )
    )


def batting_scorecards(deliveries: DataFrame) -> DataFrame:
    """Return one scorecard row for each batter who faced a ball in an innings.

    ``dismissed`` also covers being run out at the non-striker's end.
    """
    scorecards = _aggregate_batter_innings(deliveries).filter(all_not_null("runs"))
    strike_rate_col = strike_rate(F.col("runs"), F.col("balls")).alias("strike_rate")
    return scorecards.select(
        *scorecards.drop("dismissed").columns, strike_rate_col, "dismissed"
    )


def career_batting(deliveries: DataFrame, players: DataFrame) -> DataFrame:
    """Return each batter's career statistics, using the spelling of their name that sorts first.

    ``average`` is runs per dismissal, and null for a batter who was never out.
    """
    careers = (
        _aggregate_batter_innings(deliveries.filter(all_not_null("striker")))
        .groupBy("player_id")
        .agg(
            F.count("runs").alias("innings"),
            F.sum("runs").alias("runs"),
            F.max("runs").alias("highest"),
            F.count_if(F.col("runs").between(50, 99)).alias("fifties"),
            F.count_if(F.col("runs") >= 100).alias("hundreds"),
            F.count_if("dismissed").alias("dismissals"),
        )
        .filter(F.col("innings") > 0)
    )
    names = players.groupBy("player_id").agg(F.min("player_name").alias("player_name"))
    average = safe_divide("runs", "dismissals").alias("average")
    with_names = careers.join(names, "player_id", "left")
    return with_names.select("player_id", "player_name", *careers.columns[1:], average)


def batter_form(
    deliveries: DataFrame, matches: DataFrame, lookback_matches: int = 5
) -> DataFrame:
    """Number each batter's dated matches in order, with cumulative runs and pre-match form.

    ``form`` is the rolling mean of runs over up to ``lookback_matches`` preceding matches.
    """
    runs = (
        deliveries.filter(all_not_null("striker"))
        .groupBy(F.col("striker").alias("player_id"), "match_id")
        .agg(F.sum(bat_runs()).alias("runs"))
    )
    history = with_running(
        join_summary(runs, match_dates(matches), ["match_id"]),
        keys=["player_id"],
        order=["match_date", "match_id"],
        match_no=RunningSum(F.lit(1)),
        career_runs=RunningSum(F.col("runs")),
        last_scores=TrailingValues(F.col("runs"), lookback_matches + 1),
        last_dates=TrailingValues(F.col("match_date"), 2),
    )
    prior_runs = F.aggregate(
        "last_scores", -F.col("runs"), lambda acc, score: acc + score
    )
    days_since_last = F.datediff(F.get("last_dates", 1), F.get("last_dates", 0))
    return history.select(
        "player_id",
        "match_id",
        "match_date",
        F.col("match_no").cast("int"),
        "runs",
        "career_runs",
        safe_divide(prior_runs, F.size("last_scores") - 1).alias("form"),
        days_since_last.alias("days_since_last"),
    )


def batter_bowler_matchups(deliveries: DataFrame) -> DataFrame:
    """Aggregate legal deliveries per batter-bowler pair.

    ``other_strike_rate`` is the batter's strike rate against all other bowlers.
    """
    per_match = Tally.of(
        filter_legal_deliveries(deliveries).filter(all_not_null(*ROLES)),
        [*ROLES, "match_id"],
        balls=F.count("*"),
        dots=F.count_if(F.col("runs_scored") == 0),
        wickets=F.count_if("bowler_wicket"),
        runs=F.sum(bat_runs()),
    )
    matchups = per_match.rows.groupBy(*ROLES).agg(
        F.sum("balls").alias("balls"),
        F.count("match_id").alias("matches"),
        *(F.sum(name).alias(name) for name in ("dots", "wickets", "runs")),
    )
    measures = {name: F.col(name) for name in matchups.drop(*ROLES).columns}
    matchups = matchups.select(*ROLES, with_pushdown_barrier(**measures))
    batter_totals = matchups.groupBy("striker").agg(
        F.sum("runs").alias("all_runs"), F.sum("balls").alias("all_balls")
    )
    runs, balls = F.col("runs"), F.col("balls")
    other_strike_rate = strike_rate(
        F.col("all_runs") - runs, F.col("all_balls") - balls
    )
    return join_summary(matchups, batter_totals, ["striker"]).select(
        *matchups.columns,
        strike_rate(runs, balls).alias("strike_rate"),
        other_strike_rate.alias("other_strike_rate"),
    )


def veteran_performance(
    deliveries: DataFrame, appearances: DataFrame, players: DataFrame
) -> DataFrame:
    """Aggregate batting on legal deliveries by season, veteran status and batting style."""
    group_keys = ["season_year", "veteran_status"]
    batters = (
        tally_by_appearance(
            deliveries,
            "striker",
            balls=F.count("*"),
            runs=F.sum("runs_scored"),
            scored_balls=F.count("runs_scored"),
            high_impact_balls=F.count_if(cricket.is_high_impact()),
        )
        .join(flag_veterans(appearances), on=APPEARANCE_KEY, bring=group_keys)
        .by("player_id", *group_keys)
        .join(
            classify_batting_style(players), on=["player_id"], bring=["batting_style"]
        )
    )
    return batters.rows.groupBy(*group_keys, "batting_style").agg(
        F.count("*").alias("players"),
        F.sum("balls").alias("balls"),
        safe_divide(F.sum("runs"), F.sum("scored_balls")).alias("avg_runs"),
        F.sum("high_impact_balls").alias("high_impact_balls"),
    )


def batting_scorecards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batting scorecard for every innings."""
    return batting_scorecards(Archive(spark, data_dir).deliveries)


def career_batting_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's career statistics."""
    archive = Archive(spark, data_dir)
    return career_batting(archive.deliveries, archive.players)


def batter_form_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's cumulative runs and recent form at every match."""
    archive = Archive(spark, data_dir)
    return batter_form(archive.deliveries, archive.matches)


def batter_bowler_matchups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return head-to-head statistics for each batter against each bowler they have faced."""
    return batter_bowler_matchups(Archive(spark, data_dir).deliveries)


def veteran_performance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare veterans with younger batters by season and batting style."""
    archive = Archive(spark, data_dir)
    return veteran_performance(archive.deliveries, archive.appearances, archive.players)
