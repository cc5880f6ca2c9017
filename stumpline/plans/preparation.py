"""Queries for the prepared tables and for inspecting each preparation step in isolation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stumpline.functions.cricket import DELIVERY_KEY, ROLES
from stumpline.operators import prepare
from stumpline.operators.skew import salted_join
from stumpline.sources.archive import Archive
from stumpline.sources.workspace import write_scratch


def delivery_context(
    deliveries: DataFrame,
    matches: DataFrame,
    appearances: DataFrame,
    players: DataFrame,
) -> DataFrame:
    """Unpivot legal deliveries into striker and bowler rows, enriched with player and match data.

    Rows without a matching appearance, player or match are dropped; duplicate join keys fan out.
    The three smaller tables are joined first, so the deliveries are shuffled only once.
    """
    delivery_roles = (
        prepare.filter_legal_deliveries(deliveries)
        .unpivot([*DELIVERY_KEY, "runs_scored"], list(ROLES), "role", "player_id")
        .dropna(subset=["match_id", "player_id"])
    )
    lineups = prepare.flag_veterans(appearances).select(
        "match_id", "player_id", "player_team", "veteran_status"
    )
    player_names = prepare.normalize_names(players).select("player_id", "player_name")
    context = salted_join(lineups, player_names, ["player_id"]).join(
        matches.select("match_id", "season_year", "venue_name"), "match_id"
    )
    # Materialize for accurate size statistics. Otherwise Spark estimates that the deliveries are
    # the smaller side of the join.
    context = write_scratch(context, "context")
    return salted_join(delivery_roles, context, ["match_id", "player_id"]).select(
        *DELIVERY_KEY,
        "role",
        "player_id",
        "player_name",
        "player_team",
        "veteran_status",
        "season_year",
        "venue_name",
        "runs_scored",
    )


def delivery_context_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a denormalized table of deliveries with match and player details for each role."""
    archive = Archive(spark, data_dir)
    return delivery_context(
        archive.deliveries, archive.matches, archive.appearances, archive.players
    )


def prepare_deliveries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legal deliveries with their running total and high-impact flag."""
    return prepare.prepare_deliveries(
        Archive(spark, data_dir).deliveries, keep_partitions=True
    )


def prepare_matches_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches with date parts, win margin category and toss result."""
    return prepare.prepare_matches(Archive(spark, data_dir).matches)


def prepare_players_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players with normalized names, missing skills filled in and batting style."""
    return prepare.prepare_players(Archive(spark, data_dir).players)


def prepare_appearances_query(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return appearances with veteran status and years from their season to ``as_of`` or today."""
    return prepare.prepare_appearances(Archive(spark, data_dir).appearances, as_of)


def lbw_deliveries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all deliveries flagged as leg before wicket, including wides and no-balls."""
    return prepare.lbw_deliveries(Archive(spark, data_dir).deliveries)


def legal_deliveries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries that are neither wides nor no-balls."""
    return prepare.filter_legal_deliveries(Archive(spark, data_dir).deliveries)


def powerplay_deliveries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return legal deliveries from the first six overs."""
    return prepare.filter_powerplay_deliveries(legal_deliveries_query(spark, data_dir))


def running_total_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each legal delivery's runs with the innings total at the end of its over."""
    runs = legal_deliveries_query(spark, data_dir).select(*DELIVERY_KEY, "runs_scored")
    return prepare.running_total(runs, keep_partitions=True)


def flag_high_impact_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each legal delivery's high-impact flag with the columns it is derived from."""
    flagged = prepare.flag_high_impact(legal_deliveries_query(spark, data_dir))
    return flagged.select(
        *DELIVERY_KEY, "runs_scored", "extra_runs", "bowler_wicket", "high_impact"
    )


def date_parts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches with the year, month and day of the match date."""
    return prepare.add_date_parts(Archive(spark, data_dir).matches)


def band_win_margin_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches with their win margin categorized as high, medium or low."""
    return prepare.categorize_win_margin(Archive(spark, data_dir).matches)


def label_toss_result_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches labeled by whether the toss winner won the match."""
    return prepare.label_toss_result(Archive(spark, data_dir).matches)


def normalize_names_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players with normalized names."""
    return prepare.normalize_names(Archive(spark, data_dir).players)


def fill_missing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players with missing batting hand and bowling skill values filled as unknown."""
    return prepare.fill_missing(Archive(spark, data_dir).players)


def classify_batting_style_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players classified as left-handed or right-handed."""
    return prepare.classify_batting_style(Archive(spark, data_dir).players)


def flag_veterans_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appearances with the player's veteran status on the match date."""
    return prepare.flag_veterans(Archive(spark, data_dir).appearances)


def years_since_season_query(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return appearances with the number of years since their season."""
    return prepare.add_years_since_season(Archive(spark, data_dir).appearances, as_of)
