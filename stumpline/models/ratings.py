"""Team and player ratings adjusted for opponent strength."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stumpline.functions.cricket import ROLES
from stumpline.functions.nulls import all_not_null
from stumpline.functions.numeric import logistic
from stumpline.operators.fixed_point import PlacedEdges, solve
from stumpline.operators.matches import unpivot_teams, get_decided_games
from stumpline.operators.prepare import filter_legal_deliveries
from stumpline.operators.skew import Salting, salted_join
from stumpline.operators.tally import Tally
from stumpline.sources.archive import Archive
from stumpline.sources.schemas import empty_dataframe
from stumpline.sources.workspace import LoopState, checkpoint

ELO_START = 1500.0
# Rating difference at which a team is ten times as likely to win as to lose.
ELO_SCALE = 400
_ELO_SCHEMA = "team string, season_year int, games bigint, opening_rating double, closing_rating double"

# Relative rounding error of a long sum of doubles, used as a floor for convergence tolerances.
_FLOAT_TOLERANCE = 1e-12
_HOPS_PER_STEP = 4


def _aggregate_head_to_head(games: DataFrame, *keys: str) -> DataFrame:
    """Return ``team, opponent, games, wins`` for each pairing, in both directions."""
    grouped = unpivot_teams(games).groupBy(*keys, "team", "opponent")
    return checkpoint(
        grouped.agg(F.count("*").alias("games"), F.count_if("won").alias("wins"))
    )


def team_strength_ratings(
    matches: DataFrame, prior_wins: float = 2, tolerance: float = 0.002
) -> DataFrame:
    """Fit Bradley-Terry strengths, where strength s beats strength t with probability s / (s + t).

    Every team is also credited with ``prior_wins`` wins and as many losses against a team of
    strength 1, which fixes the scale and keeps an unbeaten team's strength finite. ``tolerance``
    is the maximum relative error.
    """
    pairings = _aggregate_head_to_head(get_decided_games(matches))
    teams = (
        Tally(pairings, ("games", "wins"))
        .by("team")
        .rows.withColumnRenamed("team", "node")
    )
    # Node values are log-strengths. At the solution, wins weighted by loss probability equal losses
    # weighted by win probability. Updating by their ratio is the iteration of Newman (2023).
    log_odds = F.col("team_value") - F.col("opponent_value")
    log_strength = F.max("team_value")
    weighted_wins = F.sum(F.col("wins") * logistic(-log_odds)) + prior_wins * logistic(
        -log_strength
    )
    weighted_losses = F.sum(
        (F.col("games") - F.col("wins")) * logistic(log_odds)
    ) + prior_wins * logistic(log_strength)
    # Bound the error from the residual using only the prior; observed games can only reduce it.
    residual = F.abs(weighted_wins - weighted_losses) - _FLOAT_TOLERANCE * weighted_wins
    error = residual / (
        2 * prior_wins * logistic(log_strength) * logistic(-log_strength)
    )
    agg_exprs = [
        (log_strength + F.log(weighted_wins / weighted_losses)).alias("proposal"),
        error.alias("error"),
    ]

    team_salting = Salting.measure(pairings, ["team"])
    with PlacedEdges(pairings, "opponent") as by_opponent:

        def update_strengths(values: DataFrame) -> DataFrame:
            team_values = values.toDF("team", "team_value")
            rated_pairings = team_salting.join(
                by_opponent.with_values(values), team_values
            )
            return rated_pairings.groupBy(F.col("team").alias("node")).agg(*agg_exprs)

        solution = solve(
            teams.withColumn("value", F.lit(0.0)),
            update_strengths,
            is_settled=F.col("error") <= tolerance,
            weight=F.col("games") + 2 * prior_wins,
            max_leap=1.0,
        )
    return solution.select(
        F.col("node").alias("team"), "games", "wins", F.exp("value").alias("strength")
    )


def _update_season_elo(
    rated_pairings: DataFrame, k_factor: float, prior_games: float
) -> DataFrame:
    """Compute each team's opening and closing Elo from a season's pairings with both ratings."""
    rating_diff = F.col("opponent_rating") - F.col("team_rating")
    expected_wins = F.col("games") / (1 + F.pow(F.lit(10), rating_diff / ELO_SCALE))
    opening_rating = F.max("team_rating")
    games = F.sum("games")
    rating_change = (
        k_factor * F.sum(F.col("wins") - expected_wins) / (games + prior_games)
    )
    return rated_pairings.groupBy("team", "season_year").agg(
        games.alias("games"),
        opening_rating.alias("opening_rating"),
        (opening_rating + rating_change).alias("closing_rating"),
    )


def team_season_elo(
    matches: DataFrame, k_factor: float = 200, prior_games: float = 5
) -> DataFrame:
    """Compute Elo ratings updated once per season, so game order within a season is irrelevant.

    A team's rating changes by ``k_factor * (wins - expected_wins) / (games + prior_games)``.
    It is carried forward through seasons in which the team does not play.
    """
    pairings = _aggregate_head_to_head(
        get_decided_games(matches, "season_year"), "season_year"
    )
    seasons = sorted(
        row.season_year for row in pairings.select("season_year").distinct().collect()
    )
    salting_by_side = {
        side: Salting.measure(pairings, [side]) for side in ("opponent", "team")
    }
    # The state holds each team's row from the last season in which it played.
    latest = empty_dataframe(matches.sparkSession, StructType.fromDDL(_ELO_SCHEMA))
    history = [latest]
    with LoopState() as state:
        for season in seasons:
            is_current_season = F.col("season_year") == season
            rated_pairings = season_pairings = pairings.filter(is_current_season)
            for side, salting in salting_by_side.items():
                ratings = latest.selectExpr(
                    f"team AS {side}", f"closing_rating AS {side}_rating"
                )
                rated_pairings = salting.join(rated_pairings, ratings, "left").fillna(
                    ELO_START, f"{side}_rating"
                )
            inactive_teams = latest.join(
                season_pairings.select("team").distinct(), "team", "anti"
            )
            latest = state.advance(
                _update_season_elo(rated_pairings, k_factor, prior_games).union(
                    inactive_teams
                )
            )
            history.append(latest.filter(is_current_season))
    return reduce(DataFrame.union, history)


def dismissal_network_rank(
    deliveries: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute PageRank over edges from dismissed batters to their bowlers, scaled to a mean of 1.

    A wicket is worth more when the batter ranks high or is rarely dismissed. ``tolerance`` is the
    maximum relative error in any score.
    """
    wickets = deliveries.filter(
        F.col("bowler_wicket") & (F.col("striker") != F.col("bowler"))
    )
    edges = checkpoint(wickets.groupBy(*ROLES).agg(F.count("*").alias("times")))
    count_exprs = (
        F.sum(F.when(F.col("role") == role, F.col("times")).otherwise(0)).alias(name)
        for name, role in (("wickets", "bowler"), ("dismissals", "striker"))
    )
    endpoints = edges.unpivot("times", list(ROLES), "role", "node")
    players = checkpoint(endpoints.groupBy("node").agg(*count_exprs))
    dismissal_counts = players.selectExpr("node AS striker", "dismissals")
    weighted_edges = salted_join(edges, dismissal_counts, ["striker"]).selectExpr(
        *ROLES, "times / dismissals AS share"
    )
    # Zero-weight self-loops keep nodes without incoming edges in each iteration's aggregation.
    weighted_edges = checkpoint(
        weighted_edges.union(players.selectExpr("node", "node", "0D")).hint("rebalance")
    )

    # Uniformly redistributing the rank of dangling nodes only rescales all scores, so skip it and
    # normalize at the end.
    next_value = (1 + damping * F.sum(F.col("share") * F.col("striker_value"))).alias(
        "value"
    )
    # The relative error is at most the relative residual times the effective walk length, and
    # normalization can double it.
    max_walk_length = math.log(
        max(players.count(), 1) / (1 - damping) ** 2, 1 / damping
    )
    max_residual = (
        F.col("proposal") * tolerance / (2 + 2 * max_walk_length / _HOPS_PER_STEP)
    )

    with PlacedEdges(weighted_edges, "striker") as by_striker:

        def update_ranks(values: DataFrame) -> DataFrame:
            for _ in range(_HOPS_PER_STEP):
                messages = by_striker.with_values(values)
                values = messages.groupBy(F.col("bowler").alias("node")).agg(next_value)
            return values.toDF("node", "proposal")

        solution = solve(
            players.withColumn("value", F.lit(1.0)),
            update_ranks,
            is_settled=F.abs(F.col("proposal") - F.col("value")) <= max_residual,
            weight=1 / (1 + F.col("wickets")),
        )
    score = F.col("value") / (solution.agg(F.avg("value")).first()[0] or 1.0)
    return solution.select(
        F.col("node").alias("player_id"), "wickets", "dismissals", score.alias("score")
    )


def opponent_adjusted_ratings(
    deliveries: DataFrame, prior_balls: float = 100, tolerance: float = 1e-6
) -> DataFrame:
    """Estimate each batter's and bowler's runs per legal ball against an average opponent.

    Runs are modelled as the overall mean plus a batter's and a bowler's effect, fitted by ridge
    regression. The penalty acts like ``prior_balls`` extra balls at the mean, which shrinks
    small-sample estimates. ``tolerance`` is the maximum error in any effect, in runs per ball.
    """
    valid_deliveries = filter_legal_deliveries(deliveries).filter(
        all_not_null(*ROLES, "runs_scored")
    )
    pairs = checkpoint(
        Tally.of(
            valid_deliveries, ROLES, balls=F.count("*"), runs=F.sum("runs_scored")
        ).rows
    )
    global_mean = pairs.agg(F.sum("runs") / F.sum("balls")).first()[0] or 0.0

    def fit_effects(rated_pairs: DataFrame, role: str, opponent_role: str) -> DataFrame:
        """Fit the effects for one role while holding the other role's effects fixed."""
        expected_runs = F.col("balls") * (global_mean + F.col(f"{opponent_role}_value"))
        return rated_pairs.groupBy(F.col(role).alias("node")).agg(
            F.sum("balls").alias("balls"),
            F.sum("runs").alias("runs"),
            (
                F.sum(F.col("runs") - expected_runs) / (F.sum("balls") + prior_balls)
            ).alias("value"),
        )

    # The normal equations are diagonally dominant by prior_balls, so a bound on the residuals
    # gives a bound on the errors.
    effective_balls = F.col("balls") + prior_balls
    max_residual = tolerance * prior_balls / effective_balls + _FLOAT_TOLERANCE

    with PlacedEdges(pairs, "bowler") as by_bowler, PlacedEdges(
        pairs, "striker"
    ) as by_striker:

        def fit_strikers(bowlers: DataFrame) -> DataFrame:
            return fit_effects(by_bowler.with_values(bowlers), "striker", "bowler")

        def update_bowlers(bowlers: DataFrame) -> DataFrame:
            rated_pairs = by_striker.with_values(fit_strikers(bowlers))
            return fit_effects(rated_pairs, "bowler", "striker").selectExpr(
                "node", "value AS proposal"
            )

        bowlers = solve(
            fit_effects(
                pairs.withColumn("striker_value", F.lit(0.0)), "bowler", "striker"
            ),
            update_bowlers,
            is_settled=F.abs(F.col("proposal") - F.col("value")) <= max_residual,
            weight=effective_balls,
        )
        # Materialize before the cached edges are unpersisted.
        strikers = checkpoint(fit_strikers(bowlers)).withColumn(
            "role", F.lit("striker")
        )
    return strikers.union(bowlers.withColumn("role", F.lit("bowler"))).select(
        "role",
        F.col("node").alias("player_id"),
        "balls",
        (F.col("runs") / F.col("balls")).alias("raw_mean"),
        (global_mean + F.col("value")).alias("adjusted_mean"),
    )


def team_strength_ratings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opponent-adjusted team strengths."""
    return team_strength_ratings(Archive(spark, data_dir).matches)


def team_season_elo_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating at the start and end of every season."""
    return team_season_elo(Archive(spark, data_dir).matches)


def dismissal_network_rank_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by the quality of the wickets they took."""
    return dismissal_network_rank(Archive(spark, data_dir).deliveries)


def opponent_adjusted_ratings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute batters' and bowlers' runs per ball, adjusted for opponents and sample size."""
    return opponent_adjusted_ratings(Archive(spark, data_dir).deliveries)
