"""Test that sketch estimates stay within their documented error bounds."""

import pytest
from pyspark.sql import functions as F

from stumpline.plans import estimates
from tests.support import run_sql, collect_tuples


@pytest.fixture(params=["large", "messy_dir", "empty_dir"])
def archive(request, data_root):
    if request.param == "large":
        return str(data_root / "sf0.1")
    request.getfixturevalue("as_on_a_cluster")
    return request.getfixturevalue(request.param)


def test_participation_is_within_five_percent(spark, archive):
    sql = """
        WITH balls AS (
            SELECT season, striker, bowler, striker || '/' || bowler AS pairing
            FROM ball_by_ball
            JOIN (SELECT match_id, max(season_year) AS season FROM match_info GROUP BY 1)
                USING (match_id)
            WHERE season IS NOT NULL
        )
        SELECT season, count(*), count(DISTINCT striker), count(DISTINCT bowler),
               count(DISTINCT pairing),
               (SELECT count(DISTINCT pairing) FROM balls AS b WHERE b.season <= balls.season)
        FROM balls GROUP BY season ORDER BY season
    """
    estimated = sorted(
        collect_tuples(estimates.approx_season_participation_query(spark, archive))
    )
    for actual, expected in zip(
        estimated, collect_tuples(run_sql(sql, archive)), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_quantiles_are_observed_scores_within_rank_tolerance(spark, archive):
    sql = """
        SELECT venue_name, list(score)
        FROM (
            SELECT match_id, coalesce(sum(runs_scored), 0)::BIGINT AS score FROM ball_by_ball
            WHERE wides = 0 AND noballs = 0 AND innings_no IN (1, 2) GROUP BY match_id, innings_no
        )
        JOIN (SELECT DISTINCT match_id, venue_name FROM match_info) USING (match_id)
        WHERE venue_name IS NOT NULL
        GROUP BY venue_name
    """
    scores_by_venue = dict(collect_tuples(run_sql(sql, archive)))
    estimated = collect_tuples(
        estimates.approx_venue_score_quantiles_query(spark, archive)
    )

    assert sorted(row[0] for row in estimated) == sorted(scores_by_venue)
    for venue, innings_count, *quantiles in estimated:
        scores = scores_by_venue[venue]
        assert innings_count == len(scores)
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            assert value in scores
            assert (
                sum(score < value for score in scores)
                <= (probability + 0.01) * innings_count
            )
            assert (
                sum(score <= value for score in scores)
                >= (probability - 0.01) * innings_count
            )


def assert_heavy_hitters(rows: list[tuple], exact_counts: dict[int, int]) -> None:
    total = sum(exact_counts.values())
    assert {p for p, count in exact_counts.items() if count >= 0.005 * total} <= {
        row[1] for row in rows
    }
    for _, player, estimate, role_total in rows:
        assert role_total == total
        assert exact_counts[player] >= 0.004 * total
        assert abs(estimate - exact_counts[player]) <= 0.0005 * total


def test_frequent_players_are_found(spark, archive):
    rows = collect_tuples(estimates.frequent_players_query(spark, archive))
    for role in ("striker", "bowler"):
        sql = f"SELECT {role}, count(*) FROM ball_by_ball WHERE {role} IS NOT NULL GROUP BY 1"
        exact_counts = dict(collect_tuples(run_sql(sql, archive)))
        assert_heavy_hitters([row for row in rows if row[0] == role], exact_counts)


def test_frequent_players_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1_000
    player = (
        F.when(bucket < 333, -1)
        .when(bucket < 338, -2)
        .when(bucket < 341, -3)
        .otherwise(F.col("id"))
    )
    deliveries = spark.range(300_000, numPartitions=12).select(
        player.alias("striker"), F.lit(None).cast("bigint").alias("bowler")
    )
    rows = collect_tuples(estimates.frequent_players(deliveries))

    assert sorted(row[:2] for row in rows) == [("striker", -2), ("striker", -1)]
    assert_heavy_hitters(
        rows, dict(collect_tuples(deliveries.groupBy("striker").count()))
    )
