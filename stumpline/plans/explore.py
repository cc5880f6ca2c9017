"""Simple exploratory queries over an archive, intended as starting points for ad hoc analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.functions import cricket
from stumpline.functions.cricket import INNINGS_KEY, DELIVERY_KEY
from stumpline.functions.nulls import all_not_null
from stumpline.operators.ordered import top_rows
from stumpline.operators.prepare import filter_legal_deliveries, prepare_deliveries
from stumpline.operators.skew import salted_join, sort_skewed
from stumpline.operators.tally import Tally
from stumpline.plans.analyses import innings_totals
from stumpline.plans.views import list_columns
from stumpline.sources.archive import Archive
from stumpline.sources.export import export_pandas, import_pandas


def recorded_dismissals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries with a non-null dismissal type."""
    dismissals = Archive(spark, data_dir).deliveries.filter(
        F.col("out_type").isNotNull()
    )
    return dismissals.select(
        *DELIVERY_KEY, "out_type", "player_out", "bowler", "fielder"
    )


def home_wins_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matches won by the home team."""
    home_wins = Archive(spark, data_dir).matches.filter(
        F.col("match_winner") == F.col("team1")
    )
    return home_wins.select(
        "match_id", "team1", "team2", "venue_name", "win_type", "win_margin"
    )


def delivery_runs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batter runs, team runs and runs conceded by the bowler for each delivery."""
    return Archive(spark, data_dir).deliveries.select(
        *DELIVERY_KEY,
        cricket.bat_runs().alias("bat_runs"),
        cricket.team_runs().alias("team_runs"),
        cricket.conceded_runs().alias("conceded_runs"),
    )


def deliveries_with_match_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join legal deliveries to their match's season and venue. Duplicate match rows fan out."""
    archive = Archive(spark, data_dir)
    return salted_join(
        filter_legal_deliveries(archive.deliveries).select(
            *DELIVERY_KEY, "runs_scored"
        ),
        archive.matches.select("match_id", "season_year", "venue_name"),
        ["match_id"],
    )


def deliveries_with_appearance_query(
    spark: SparkSession, data_dir: str, role: str = "striker"
) -> DataFrame:
    """Join legal deliveries to the team and age of the player in a role (striker by default)."""
    archive = Archive(spark, data_dir)
    player_id = F.col(role).alias("player_id")
    return salted_join(
        filter_legal_deliveries(archive.deliveries).select(
            *DELIVERY_KEY, player_id, "runs_scored"
        ),
        archive.appearances.select(
            "match_id", "player_id", "player_team", "age_as_on_match"
        ),
        ["match_id", "player_id"],
    )


def country_season_runs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum runs off legal deliveries by host country and season."""
    archive = Archive(spark, data_dir)
    keys = ["country_name", "season_year"]
    runs = Tally.of(
        filter_legal_deliveries(archive.deliveries),
        ["match_id"],
        runs=F.sum("runs_scored"),
    )
    return runs.join(archive.matches, on=["match_id"], bring=keys).by(*keys).rows


def scoring_by_over_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean runs per legal delivery and the underlying ball counts for each over number."""
    by_over = filter_legal_deliveries(Archive(spark, data_dir).deliveries).groupBy(
        "over_id"
    )
    return by_over.agg(
        F.avg("runs_scored").alias("avg_runs"),
        F.count("runs_scored").alias("scored_balls"),
        F.count("*").alias("balls"),
    )


def outcome_frequency_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches by outcome type, such as decided, tied or abandoned."""
    by_outcome = Archive(spark, data_dir).matches.groupBy("outcome_type")
    return by_outcome.agg(F.count("*").alias("matches"))


def regular_bowlers_query(
    spark: SparkSession, data_dir: str, min_balls: int = 120
) -> DataFrame:
    """Return mean runs per legal delivery for bowlers who meet a minimum sample size."""
    return (
        filter_legal_deliveries(Archive(spark, data_dir).deliveries)
        .filter(F.col("bowler").isNotNull())
        .groupBy("bowler")
        .agg(F.avg("runs_scored").alias("avg_runs"), F.count("*").alias("balls"))
        .filter(F.col("balls") >= min_balls)
        .drop("balls")
    )


def team_boundaries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fours and sixes hit by each team."""
    by_team = Archive(spark, data_dir).deliveries.groupBy("team_batting")
    return by_team.agg(
        F.count_if(F.col("runs_scored") == 4).alias("fours"),
        F.count_if(F.col("runs_scored") == 6).alias("sixes"),
    )


def _load_valid_innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return innings totals, excluding null keys so that unrelated rows are not grouped."""
    return innings_totals(
        Archive(spark, data_dir).deliveries.filter(all_not_null(*INNINGS_KEY))
    )


def typical_innings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and highest total for first innings, second innings and tie-breakers."""
    by_innings_no = _load_valid_innings_totals(spark, data_dir).groupBy("innings_no")
    return by_innings_no.agg(
        F.avg("total_runs").alias("average_total"),
        F.max("total_runs").alias("highest_total"),
    )


def innings_by_total_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all innings, sorted by total runs descending."""
    return sort_skewed(
        _load_valid_innings_totals(spark, data_dir), F.desc("total_runs")
    )


def highest_innings_query(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the highest innings totals (top 20 by default)."""
    sort_order = [F.desc("total_runs"), *map(F.asc_nulls_last, INNINGS_KEY)]
    return top_rows(_load_valid_innings_totals(spark, data_dir), limit, sort_order)


def results_by_season_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all match results, sorted by season, then by win margin descending."""
    results = Archive(spark, data_dir).matches.select(
        "season_year", "match_id", "match_winner", "win_type", "win_margin"
    )
    return sort_skewed(results, "season_year", F.desc("win_margin"))


def delivery_columns_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of the prepared deliveries in schema order, with the table's size."""
    return list_columns(prepare_deliveries(Archive(spark, data_dir).deliveries))


def phase_scoring_export_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs, balls and wickets per innings phase, round-tripped through pandas."""
    by_phase = Archive(spark, data_dir).deliveries.groupBy(
        cricket.phase().alias("phase")
    )
    summary = by_phase.agg(*cricket.scoring_aggregates())
    return import_pandas(spark, export_pandas(summary), summary.schema)
