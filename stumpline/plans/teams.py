"""Team records and player team history. Team names are compared without normalization."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.functions import cricket
from stumpline.functions.nulls import all_not_null
from stumpline.functions.numeric import coalesce_to_zero
from stumpline.operators.components import connected_components
from stumpline.operators.matches import (
    unpivot_teams,
    match_dates,
    get_consistent_matches,
)
from stumpline.operators.ordered import collapse_consecutive_rows
from stumpline.operators.skew import join_summary
from stumpline.sources.archive import Archive

POINTS_FOR_WIN = 2
POINTS_FOR_NO_RESULT = 1


def _runs_for_and_against(deliveries: DataFrame) -> DataFrame:
    """Aggregate batting and bowling runs and legal balls per match and team."""
    innings = (
        deliveries.filter(cricket.is_regulation_innings())
        .groupBy("match_id", "team_batting", "team_bowling")
        .agg(*cricket.scoring_aggregates())
    )
    team_innings = innings.unpivot(
        ["match_id", "runs", "balls"], ["team_batting", "team_bowling"], "side", "team"
    )
    return team_innings.groupBy("match_id", "team").agg(
        *(
            F.sum(F.when(F.col("side") == f"team_{side}", F.col(metric))).alias(
                f"{side}_{metric}"
            )
            for side in ("batting", "bowling")
            for metric in ("runs", "balls")
        )
    )


def season_standings(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compute each team's results, points and net run rate per season.

    Matches with conflicting records are excluded.
    """

    def compute_run_rate(side: str) -> Column:
        return cricket.runs_per_over(F.sum(f"{side}_runs"), F.sum(f"{side}_balls"))

    results = get_consistent_matches(matches, ["season_year"]).filter(
        all_not_null("season_year")
    )
    points = (
        F.when(F.col("won"), POINTS_FOR_WIN)
        .when(F.col("lost"), 0)
        .otherwise(POINTS_FOR_NO_RESULT)
    )
    return (
        unpivot_teams(results)
        .join(_runs_for_and_against(deliveries), ["match_id", "team"], "left")
        .groupBy("season_year", "team")
        .agg(
            F.count("*").alias("played"),
            F.count_if("won").alias("won"),
            F.count_if("lost").alias("lost"),
            F.sum(points).alias("points"),
            (compute_run_rate("batting") - compute_run_rate("bowling")).alias(
                "net_run_rate"
            ),
        )
    )


def head_to_head(matches: DataFrame) -> DataFrame:
    """Compute head-to-head results per team pair, excluding matches with conflicting records."""
    results = get_consistent_matches(
        matches, summaries=[F.max("match_date").alias("match_date")]
    )
    a_wins = F.count_if(F.col("match_winner") == F.col("team_a"))
    b_wins = F.count_if(F.col("match_winner") == F.col("team_b"))
    return (
        results.withColumn("team_a", F.least("team1", "team2"))
        .withColumn("team_b", F.greatest("team1", "team2"))
        .groupBy("team_a", "team_b")
        .agg(
            F.count("*").alias("played"),
            a_wins.alias("a_wins"),
            b_wins.alias("b_wins"),
            (F.count("*") - a_wins - b_wins).alias("undecided"),
            F.max("match_date").alias("last_met"),
        )
    )


def team_win_streaks(matches: DataFrame) -> DataFrame:
    """Find each team's longest win streak (the earliest on a tie) and its current streak.

    Any result but a win ends a streak. Matches with conflicting records or no date are excluded.
    """
    results = get_consistent_matches(matches, ["match_date"]).filter(
        all_not_null("match_date")
    )
    streaks = collapse_consecutive_rows(
        unpivot_teams(results), ["team"], ["match_date", "match_id"], label="won"
    )
    streak = F.struct(
        "length", (-F.col("stretch_no")).alias("earliness"), "first", "last"
    )
    longest_streak = F.max(F.when(F.col("won"), streak))
    current_length = F.max(F.when(F.col("won") & F.col("is_last"), F.col("length")))
    return streaks.groupBy("team").agg(
        F.sum("length").alias("played"),
        coalesce_to_zero(longest_streak["length"]).alias("longest_streak"),
        longest_streak["first"].alias("streak_start"),
        longest_streak["last"].alias("streak_end"),
        coalesce_to_zero(current_length).alias("current_streak"),
    )


def player_team_spells(appearances: DataFrame, matches: DataFrame) -> DataFrame:
    """Group each player's consecutive appearances for the same team into spells.

    Returning to a former team starts a new spell. Appearances with no match date are excluded.
    """
    columns = ["player_id", "match_id", "player_team"]
    deduplicated = (
        appearances.filter(all_not_null(*columns)).select(*columns).distinct()
    )
    spells = collapse_consecutive_rows(
        join_summary(deduplicated, match_dates(matches), ["match_id"]),
        keys=["player_id"],
        order=["match_date", "match_id", "player_team"],
        label="player_team",
    )
    return spells.select(
        "player_id",
        F.col("stretch_no").cast("int").alias("spell_no"),
        "player_team",
        F.col("first").alias("first_date"),
        F.col("last").alias("last_date"),
        F.col("length").alias("appearances"),
        F.col("is_last").alias("is_current"),
    )


def teammate_groups(appearances: DataFrame) -> DataFrame:
    """Assign each player to a connected component of the teammate graph.

    Each player is linked only to the smallest player id in the lineup. This gives the same
    components as linking every pair, with just one edge per appearance.
    """
    lineup_key = ["match_id", "player_team"]
    lineups = appearances.filter(all_not_null("player_id", *lineup_key)).select(
        "player_id", *lineup_key
    )
    min_player_ids = lineups.groupBy(*lineup_key).agg(
        F.min("player_id").alias("anchor")
    )
    edges = join_summary(lineups, min_player_ids, lineup_key).select(
        "player_id", "anchor"
    )
    vertices = appearances.filter(all_not_null("player_id")).select("player_id")
    return connected_components(vertices, edges).toDF(
        "player_id", "group_id", "group_size"
    )


def season_standings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points table for every season."""
    archive = Archive(spark, data_dir)
    return season_standings(archive.matches, archive.deliveries)


def head_to_head_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time head-to-head record for each pair of teams."""
    return head_to_head(Archive(spark, data_dir).matches)


def team_win_streaks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest and current win streaks."""
    return team_win_streaks(Archive(spark, data_dir).matches)


def player_team_spells_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's team history, with one row per spell."""
    archive = Archive(spark, data_dir)
    return player_team_spells(archive.appearances, archive.matches)


def teammate_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of players who are connected through teammates."""
    return teammate_groups(Archive(spark, data_dir).appearances)
