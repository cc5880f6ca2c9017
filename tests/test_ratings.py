"""Validate iterative ratings against direct solutions of their equations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from stumpline.models import ratings
from stumpline.operators.fixed_point import ConvergenceError, solve
from tests.support import (
    assert_same_rows,
    make_delivery,
    make_records,
    run_sql,
    collect_tuples,
    write_archive,
)

GAMES_SQL = """
SELECT DISTINCT match_id, team1, team2, match_winner {season}
FROM match_info
WHERE match_id IS NOT NULL AND team1 <> team2 AND match_winner IN (team1, team2)
"""


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory):
    """Write an archive of the slowest cases to converge: long chains and one pair with most rows."""
    rng = random.Random(3)
    games = [("A", "B", "A" if rng.random() < 0.99 else "B") for _ in range(5_000)]
    games += [(f"T{n}", f"T{n + 1}", f"T{n}") for n in range(12) for _ in range(20)]
    games += [("T12", "A", "T12"), ("X", "Y", "X")]
    matches = make_records(
        "match_id season_year team1 team2 match_winner",
        *(
            (match_id, 1990 + match_id % 7 * 5, *game)
            for match_id, game in enumerate(games)
        ),
    )
    deliveries = [make_delivery(runs_scored=4, bowler_wicket=True)] * 20_000
    deliveries += [make_delivery(striker=2, bowler=1, bowler_wicket=True)]
    deliveries += [
        make_delivery(
            striker=n + 1,
            bowler=n,
            runs_scored=rng.choice([0, 1, 6]),
            bowler_wicket=True,
        )
        for n in range(2, 14)
        for _ in range(40)
    ]
    tables = {"match_info": matches, "ball_by_ball": deliveries}
    return write_archive(tmp_path_factory.mktemp("lopsided"), tables)


@pytest.fixture(params=["sample_dir", "messy_dir", "lopsided_dir"])
def archive(request):
    if request.param == "messy_dir":
        request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(request.param)


def index_distinct_values(values):
    return {value: index for index, value in enumerate(sorted(set(values)))}


def test_team_strengths_match_newtons_method(spark, archive):
    games = collect_tuples(run_sql(GAMES_SQL.format(season=""), archive))
    index = index_distinct_values(team for game in games for team in game[1:3])
    win_counts = np.zeros((len(index), len(index)))
    for _, home, away, winner in games:
        win_counts[index[winner], index[away if winner == home else home]] += 1
    game_counts = win_counts + win_counts.T
    log_strengths = np.zeros(len(index))
    for _ in range(200):
        win_prob = 1 / (1 + np.exp(log_strengths - log_strengths[:, None]))
        prior = 1 / (1 + np.exp(-log_strengths))
        gradient = win_counts.sum(1) + 2 - (game_counts * win_prob).sum(1) - 4 * prior
        win_variance = game_counts * win_prob * (1 - win_prob)
        neg_hessian = (
            np.diag(win_variance.sum(1) + 4 * prior * (1 - prior)) - win_variance
        )
        log_strengths += np.linalg.solve(neg_hessian, gradient) / 2

    actual = collect_tuples(ratings.team_strength_ratings_query(spark, archive))

    assert sorted(row[0] for row in actual) == list(index)
    for team, played, wins, strength in actual:
        assert (played, wins) == (
            game_counts[index[team]].sum(),
            win_counts[index[team]].sum(),
        )
        assert strength == pytest.approx(np.exp(log_strengths[index[team]]), rel=0.005)


def test_elo_matches_python_reference(spark, archive):
    games_by_season = defaultdict(list)
    for _, *game, season in collect_tuples(
        run_sql(GAMES_SQL.format(season=", season_year"), archive)
    ):
        if season is not None:
            games_by_season[season].append(game)
    rating, expected = defaultdict(lambda: 1500.0), []
    for season in sorted(games_by_season):
        residuals_by_team = defaultdict(list)
        for home, away, winner in games_by_season[season]:
            for team, opponent in ((home, away), (away, home)):
                win_prob = 1 / (1 + 10 ** ((rating[opponent] - rating[team]) / 400))
                residuals_by_team[team].append((winner == team) - win_prob)
        for team, residuals in residuals_by_team.items():
            closing_rating = rating[team] + 200 * sum(residuals) / (len(residuals) + 5)
            expected.append(
                (team, season, len(residuals), rating[team], closing_rating)
            )
            rating[team] = closing_rating

    assert_same_rows(ratings.team_season_elo_query(spark, archive), expected)


def test_network_rank_matches_linear_system_solution(spark, archive):
    sql = "SELECT striker, bowler FROM ball_by_ball WHERE bowler_wicket AND striker <> bowler"
    wickets = collect_tuples(run_sql(sql, archive))
    index = index_distinct_values(player for wicket in wickets for player in wicket)
    num_players = len(index)
    adjacency = np.zeros((num_players, num_players))
    for striker, bowler in wickets:
        adjacency[index[bowler], index[striker]] += 1
    transition = np.where(
        adjacency.sum(0) > 0,
        adjacency / np.maximum(adjacency.sum(0), 1),
        1 / num_players,
    )
    scores = np.linalg.solve(
        np.eye(num_players) - 0.85 * transition, np.full(num_players, 0.15)
    )

    actual = collect_tuples(ratings.dismissal_network_rank_query(spark, archive))

    assert sorted(row[0] for row in actual) == list(index)
    for player, wickets_taken, times_out, score in actual:
        assert (wickets_taken, times_out) == (
            adjacency[index[player]].sum(),
            adjacency[:, index[player]].sum(),
        )
        assert score == pytest.approx(scores[index[player]], rel=0.001)


def test_adjusted_ratings_match_normal_equations(spark, archive):
    sql = """
        SELECT striker, bowler, runs_scored FROM ball_by_ball
        WHERE wides = 0 AND noballs = 0 AND striker + bowler + runs_scored IS NOT NULL
    """
    balls = collect_tuples(run_sql(sql, archive))
    mean = np.mean([runs for *_, runs in balls])
    index = index_distinct_values(
        node for s, b, _ in balls for node in (("striker", s), ("bowler", b))
    )
    gram = np.zeros((len(index), len(index)))
    totals = np.zeros(len(index))
    for (striker, bowler, runs), frequency in Counter(balls).items():
        pair_indices = [index["striker", striker], index["bowler", bowler]]
        gram[np.ix_(pair_indices, pair_indices)] += frequency
        totals[pair_indices] += frequency * runs
    counts = np.diag(gram)
    effects = np.linalg.solve(gram + 100 * np.eye(len(index)), totals - mean * counts)

    actual = collect_tuples(ratings.opponent_adjusted_ratings_query(spark, archive))

    assert sorted(row[:2] for row in actual) == list(index)
    for role, player, ball_count, raw_mean, adjusted_mean in actual:
        i = index[role, player]
        assert (ball_count, raw_mean) == (
            counts[i],
            pytest.approx(totals[i] / counts[i]),
        )
        assert adjusted_mean == pytest.approx(mean + effects[i], abs=1e-6)


@pytest.mark.parametrize(
    "query",
    [
        ratings.team_strength_ratings_query,
        ratings.team_season_elo_query,
        ratings.dismissal_network_rank_query,
        ratings.opponent_adjusted_ratings_query,
    ],
)
def test_empty_archive_returns_no_ratings(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0


def test_non_convergence_raises_without_leaking_cached_rdds(spark):
    nodes = spark.range(3).select(F.col("id").alias("node"), F.lit(0.0).alias("value"))
    cached_before = len(spark.sparkContext._jsc.getPersistentRDDs())

    def increment_values(values):
        return values.selectExpr("node", "value + 1 AS proposal")

    with pytest.raises(ConvergenceError):
        solve(
            nodes,
            increment_values,
            F.col("proposal") == F.col("value"),
            F.lit(1),
            max_steps=3,
        )

    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
