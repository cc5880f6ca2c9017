"""The standard analyses: seven reports, innings totals and the top-N lists derived from them.

They count legal deliveries only and group players by normalised name, so players who share a
name are merged. Joins drop unmatched rows, and duplicate join keys fan out; ``quality`` measures
the impact of both. Raw and prepared tables give the same results.

A job that runs several analyses can compute their shared aggregates once, with
``materialize_scoring_totals`` and ``materialize_batting_totals``. An analysis given precomputed
aggregates does not scan the deliveries. Callers that apply their own ordering can pass
``ordered=False`` to skip the report's sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.functions.cricket import (
    INNINGS_KEY,
    LAST_POWERPLAY_OVER,
    toss_winner_won,
)
from stumpline.functions.numeric import safe_divide
from stumpline.operators.ordered import top_rows
from stumpline.operators.prepare import (
    filter_legal_deliveries,
    normalize_names,
    filter_powerplay_deliveries,
)
from stumpline.operators.skew import sort_skewed
from stumpline.operators.tally import Tally
from stumpline.sources.archive import Archive
from stumpline.sources.workspace import write_scratch

APPEARANCE_KEY = ("match_id", "player_id")


def tally_by_appearance(deliveries: DataFrame, role: str, **measures: Column) -> Tally:
    """Aggregate legal deliveries to one row per match and player in the given role."""
    keys = ["match_id", F.col(role).alias("player_id")]
    return Tally.of(filter_legal_deliveries(deliveries), keys, **measures)


def _scoring_measures() -> dict[str, Column]:
    return {
        "runs": F.sum("runs_scored"),
        "scored_balls": F.count("runs_scored"),
        "balls": F.count("*"),
    }


def _aggregate_scoring(deliveries: DataFrame, keys: Sequence[str]) -> Tally:
    return Tally.of(filter_legal_deliveries(deliveries), keys, **_scoring_measures())


def _join_batter_appearances(
    deliveries: DataFrame, appearances: DataFrame, bring: Sequence[str] = ()
) -> Tally:
    batters = tally_by_appearance(deliveries, "striker", **_scoring_measures())
    return batters.join(appearances, on=APPEARANCE_KEY, bring=bring)


def materialize_scoring_totals(
    deliveries: DataFrame, keys: Sequence[str]
) -> tuple[Tally, Tally]:
    """Materialize run and legal ball totals by ``keys`` and by ``out_type`` in a single pass."""
    measures = _scoring_measures()
    agg_exprs = [expr.alias(name) for name, expr in measures.items()]
    grouped = filter_legal_deliveries(deliveries).groupingSets(
        [keys, ["out_type"]], *keys, "out_type"
    )
    is_by_type = (F.grouping("out_type") == 0).alias("is_by_type")
    totals = write_scratch(grouped.agg(is_by_type, *agg_exprs), "scoring")
    by_keys = totals.filter(~F.col("is_by_type")).select(*keys, *measures)
    by_type = totals.filter(F.col("is_by_type")).select("out_type", *measures)
    return Tally(by_keys, tuple(measures)), Tally(by_type, tuple(measures))


def materialize_batting_totals(deliveries: DataFrame, appearances: DataFrame) -> Tally:
    """Materialize run and legal ball totals per batter appearance, with the batter's team."""
    batting = _join_batter_appearances(deliveries, appearances, bring=["player_team"])
    return Tally(write_scratch(batting.rows, "batting"), batting.measures)


def _aggregate_by_player_name(
    tally: Tally, players: DataFrame, *keys: str
) -> DataFrame:
    # Pre-aggregate by id to avoid join skew: each player contributes a single row per key.
    with_names = tally.by("player_id", *keys).join(
        normalize_names(players), on=["player_id"], bring=["player_name"]
    )
    return with_names.by("player_name", *keys).rows


def innings_totals(
    deliveries: DataFrame, *, by_innings: Tally | None = None
) -> DataFrame:
    """Return total runs off the bat and mean runs per delivery for each innings."""
    by_innings = by_innings or _aggregate_scoring(deliveries, INNINGS_KEY)
    avg_runs = safe_divide("runs", "scored_balls").alias("average_runs")
    return by_innings.rows.select(
        *INNINGS_KEY, F.col("runs").alias("total_runs"), avg_runs
    )


def season_runs(
    deliveries: DataFrame,
    matches: DataFrame,
    appearances: DataFrame,
    players: DataFrame,
    *,
    batting: Tally | None = None,
) -> DataFrame:
    """Return total runs per batter and season, unsorted."""
    batting = batting or _join_batter_appearances(deliveries, appearances)
    with_season = batting.join(matches, on=["match_id"], bring=["season_year"])
    return _aggregate_by_player_name(with_season, players, "season_year").select(
        "player_name", "season_year", F.col("runs").alias("total_runs")
    )


def _season_sort_order() -> list[Column]:
    return [F.asc("season_year"), F.desc("total_runs"), F.asc_nulls_last("player_name")]


def season_run_scorers(
    deliveries: DataFrame,
    matches: DataFrame,
    appearances: DataFrame,
    players: DataFrame,
    *,
    batting: Tally | None = None,
) -> DataFrame:
    """Return total runs per batter and season, sorted by season, then by runs descending."""
    runs = season_runs(deliveries, matches, appearances, players, batting=batting)
    return runs.orderBy(*_season_sort_order())


def season_scorers_preview(scorers: DataFrame, limit: int = 30) -> DataFrame:
    """Return the first ``limit`` rows of ``season_run_scorers``, numbered, without a full sort."""
    return top_rows(scorers, limit, _season_sort_order())


def powerplay_economy(
    deliveries: DataFrame,
    appearances: DataFrame,
    players: DataFrame,
    *,
    last_over: int = LAST_POWERPLAY_OVER,
    min_balls: int = 1,
    true_wickets: bool = False,
) -> DataFrame:
    """Return each bowler's mean runs off the bat per ball in the powerplay, lowest first.

    As in the published report, ``total_wickets`` counts balls with a non-null wicket flag, even
    if the flag is false. Set ``true_wickets`` to count only actual wickets.
    """
    count_wickets = F.count_if if true_wickets else F.count
    bowling = tally_by_appearance(
        filter_powerplay_deliveries(deliveries, last_over),
        "bowler",
        runs=F.sum("runs_scored"),
        scored_balls=F.count("runs_scored"),
        balls=F.count("*"),
        total_wickets=count_wickets("bowler_wicket"),
    ).join(appearances, on=APPEARANCE_KEY)
    avg_runs = safe_divide("runs", "scored_balls").alias("avg_runs_per_ball")
    return (
        _aggregate_by_player_name(bowling, players)
        .filter(F.col("balls") >= min_balls)
        .select("player_name", avg_runs, "total_wickets")
        .orderBy("avg_runs_per_ball", F.desc("total_wickets"), "player_name")
    )


def most_economical_bowlers(economy: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``powerplay_economy`` bowlers with the fewest runs per ball, nulls last."""
    sort_order = [
        F.asc_nulls_last("avg_runs_per_ball"),
        F.desc("total_wickets"),
        F.asc_nulls_last("player_name"),
    ]
    return top_rows(economy, limit, sort_order)


def _toss_results(matches: DataFrame) -> DataFrame:
    return (
        matches.filter(F.col("toss_name").isNotNull())
        .select("match_id", "toss_winner", "toss_name", "match_winner")
        .withColumn("match_outcome", F.when(toss_winner_won(), "Won").otherwise("Lost"))
    )


def toss_impact(matches: DataFrame) -> DataFrame:
    """Return whether the toss winner ``Won`` or ``Lost`` each match, sorted by match id.

    Only matches with a recorded toss choice are included. A match without a winner counts as lost.
    """
    return sort_skewed(_toss_results(matches), "match_id")


def toss_outcome_counts(matches: DataFrame) -> DataFrame:
    """Count ``toss_impact`` rows by toss winner and outcome, excluding null toss winners."""
    toss_results = _toss_results(matches).filter(F.col("toss_winner").isNotNull())
    return toss_results.groupBy("toss_winner", "match_outcome").agg(
        F.count("*").alias("matches")
    )


def runs_in_wins(
    deliveries: DataFrame,
    matches: DataFrame,
    appearances: DataFrame,
    players: DataFrame,
    *,
    batting: Tally | None = None,
) -> DataFrame:
    """Return each batter's mean runs per ball in matches their team won, lowest first.

    Despite its name, ``innings_played`` counts deliveries.
    """
    batting = batting or _join_batter_appearances(
        deliveries, appearances, bring=["player_team"]
    )
    winners = matches.withColumnRenamed("match_winner", "player_team")
    batting_in_wins = batting.join(winners, on=["match_id", "player_team"])
    avg_runs = safe_divide("runs", "scored_balls").alias("avg_runs_in_wins")
    balls_faced = F.col("balls").alias("innings_played")
    averages = _aggregate_by_player_name(batting_in_wins, players).select(
        "player_name", avg_runs, balls_faced
    )
    return averages.orderBy("avg_runs_in_wins", "player_name")


def top_scorers_in_wins(averages: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``runs_in_wins`` batters with the most runs per ball, nulls last."""
    return top_rows(
        averages, limit, [F.desc("avg_runs_in_wins"), F.asc_nulls_last("player_name")]
    )


def match_runs(deliveries: DataFrame, *, scoring: Tally | None = None) -> DataFrame:
    """Return ``match_id, score``, summing runs off the bat across all innings of each match.

    Precomputed ``scoring`` may be at match grain or finer.
    """
    by_match = (
        scoring.by("match_id")
        if scoring
        else _aggregate_scoring(deliveries, ["match_id"])
    )
    return by_match.rows.select("match_id", F.col("runs").alias("score"))


def join_venues(runs: DataFrame, matches: DataFrame) -> DataFrame:
    """Join ``match_runs`` to each match's listed venues; return ``match_id, venue_name, score``."""
    with_venue = Tally(runs, ("score",)).join(
        matches, on=["match_id"], bring=["venue_name"]
    )
    return with_venue.rows.select("match_id", "venue_name", "score")


def summarize_venues(scores: DataFrame) -> DataFrame:
    """Aggregate ``join_venues`` output into match count, mean and highest score per venue."""
    return scores.groupBy("venue_name").agg(
        F.count("*").alias("matches"),
        F.avg("score").alias("average_score"),
        F.max("score").alias("highest_score"),
    )


def venue_scores(
    deliveries: DataFrame,
    matches: DataFrame,
    *,
    scoring: Tally | None = None,
    ordered: bool = True,
) -> DataFrame:
    """Return the mean and highest match score at each venue, highest mean first."""
    runs = match_runs(deliveries, scoring=scoring)
    venues = summarize_venues(join_venues(runs, matches)).drop("matches")
    return venues.orderBy(F.desc("average_score"), "venue_name") if ordered else venues


def dismissal_types(
    deliveries: DataFrame, *, by_out_type: Tally | None = None, ordered: bool = True
) -> DataFrame:
    """Count each non-null ``out_type``, most frequent first. Placeholder values are included."""
    by_out_type = by_out_type or _aggregate_scoring(deliveries, ["out_type"])
    non_null_types = by_out_type.rows.filter(F.col("out_type").isNotNull())
    type_counts = non_null_types.select("out_type", F.col("balls").alias("frequency"))
    return (
        type_counts.orderBy(F.desc("frequency"), "out_type") if ordered else type_counts
    )


def team_toss_performance(matches: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Count each home team's wins after winning the toss, most wins first.

    ``matches_played`` counts only the home matches in which the team won the toss.
    """
    teams = (
        matches.filter(F.col("toss_winner") == F.col("team1"))
        .groupBy("team1")
        .agg(
            F.count("*").alias("matches_played"),
            F.count_if(toss_winner_won()).alias("wins_after_toss"),
        )
    )
    return teams.orderBy(F.desc("wins_after_toss"), "team1") if ordered else teams


def innings_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and mean runs off the bat for each innings."""
    return innings_totals(Archive(spark, data_dir).deliveries)


def season_run_scorers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total runs per batter and season, highest first within each season."""
    archive = Archive(spark, data_dir)
    return season_run_scorers(
        archive.deliveries, archive.matches, archive.appearances, archive.players
    )


def season_scorers_preview_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 30 rows of the season run scorers report."""
    return season_scorers_preview(season_run_scorers_query(spark, data_dir))


def powerplay_economy_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bowler's mean runs per ball in the powerplay."""
    archive = Archive(spark, data_dir)
    return powerplay_economy(archive.deliveries, archive.appearances, archive.players)


def most_economical_bowlers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most economical powerplay bowlers."""
    return most_economical_bowlers(powerplay_economy_query(spark, data_dir))


def toss_impact_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether the toss winner won each match."""
    return toss_impact(Archive(spark, data_dir).matches)


def toss_outcome_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's wins and losses after winning the toss."""
    return toss_outcome_counts(Archive(spark, data_dir).matches)


def runs_in_wins_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batter's mean runs per ball in matches their team won."""
    archive = Archive(spark, data_dir)
    return runs_in_wins(
        archive.deliveries, archive.matches, archive.appearances, archive.players
    )


def top_scorers_in_wins_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten batters with the most runs per ball in matches their team won."""
    return top_scorers_in_wins(runs_in_wins_query(spark, data_dir))


def venue_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and highest match score per venue."""
    archive = Archive(spark, data_dir)
    return venue_scores(archive.deliveries, archive.matches)


def dismissal_types_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dismissals by type, most frequent first."""
    return dismissal_types(Archive(spark, data_dir).deliveries)


def team_toss_performance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each home team's wins after winning the toss."""
    return team_toss_performance(Archive(spark, data_dir).matches)
