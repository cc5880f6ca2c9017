"""Tests for nearest-neighbour search against a brute-force reference, and for style cluster quality."""

from collections import defaultdict

import numpy as np
import pytest

from stumpline.models import styles
from stumpline.operators.neighbours import nearest_neighbours
from stumpline.sources import schemas
from tests.support import (
    assert_same_rows,
    make_delivery,
    make_dataframe,
    run_sql,
    collect_tuples,
)


def brute_force_neighbours(points: dict[int, list[float]], k: int) -> list[tuple]:
    ids = np.array(sorted(points))
    coordinates = np.array([points[id_] for id_ in ids])
    neighbours = []
    for id_, point in zip(ids, coordinates):
        distances = np.sqrt(sum(diffs * diffs for diffs in (point - coordinates).T))
        nearest_indices = [
            idx for idx in np.argsort(distances, kind="stable") if ids[idx] != id_
        ][:k]
        neighbours += [
            (int(id_), rank, int(ids[idx]), float(distances[idx]))
            for rank, idx in enumerate(nearest_indices, start=1)
        ]
    return neighbours


def reference_profiles(
    archive_dir: str, bin_edges: list[int]
) -> dict[int, tuple[int, list[float]]]:
    sql = """
        SELECT striker, list(runs_scored) FROM ball_by_ball
        WHERE wides = 0 AND noballs = 0 AND runs_scored >= 0 AND striker IS NOT NULL
        GROUP BY striker HAVING count(*) >= 60
    """
    return {
        player_id: (
            len(runs),
            (np.histogram(runs, [*bin_edges, np.inf])[0] / len(runs)).tolist(),
        )
        for player_id, runs in collect_tuples(run_sql(sql, archive_dir))
    }


def batters(spark, *six_counts: int):
    """Build 60 deliveries per batter, with the given number of sixes and the rest dot balls."""
    rows = [
        make_delivery(striker=player_id, runs_scored=6 * (ball_index < six_count))
        for player_id, six_count in enumerate(six_counts)
        for ball_index in range(60)
    ]
    return make_dataframe(spark, schemas.DELIVERY, rows)


@pytest.mark.parametrize("archive", ["sample_dir", "messy_dir", "empty_dir"])
def test_similar_batters_match_brute_force_neighbours(spark, request, archive):
    archive_dir = request.getfixturevalue(archive)
    points = {
        player_id: shares
        for player_id, (_, shares) in reference_profiles(
            archive_dir, [0, 1, 2, 4, 6]
        ).items()
    }
    assert_same_rows(
        styles.similar_batters_query(spark, archive_dir),
        brute_force_neighbours(points, 5),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_nearest_neighbours_handles_duplicates_dense_regions_ties_and_outliers(spark):
    rng = np.random.default_rng(5)
    coordinates = np.vstack(
        [
            np.full((400, 3), 0.5),
            0.25 + rng.normal(0, 1e-5, (300, 3)),
            rng.integers(0, 5, (200, 3)) / 4,
            rng.random((300, 3)) ** 4,
        ]
    )
    points = dict(zip(rng.permutation(len(coordinates)).tolist(), coordinates.tolist()))
    rows = [{"id": id_, **dict(zip("xyz", point))} for id_, point in points.items()]
    points_df = make_dataframe(spark, "id bigint, x double, y double, z double", rows)

    neighbours_df = nearest_neighbours(points_df, ["x", "y", "z"], 4)

    assert_same_rows(neighbours_df, brute_force_neighbours(points, 4))


def test_small_input_returns_all_other_batters_as_neighbours(spark):
    assert styles.find_similar_batters(batters(spark, 0, 0, 60)).count() == 6
    assert styles.find_similar_batters(batters(spark, 3)).count() == 0


def test_clusters_explain_most_of_the_variance(spark, sample_dir):
    rows = collect_tuples(styles.batter_style_clusters_query(spark, sample_dir))
    expected = reference_profiles(sample_dir, [0, 1, 4])
    assert_same_rows(
        [row[:-1] for row in rows], [(p, n, *s) for p, (n, s) in expected.items()]
    )

    shares_by_cluster = defaultdict(list)
    for *_, dot_share, running_share, boundary_share, cluster_id in rows:
        shares_by_cluster[cluster_id].append([dot_share, running_share, boundary_share])
    within_sum_of_squares = sum(
        np.var(shares, axis=0).sum() * len(shares)
        for shares in shares_by_cluster.values()
    )
    total_sum_of_squares = np.var([row[2:5] for row in rows], axis=0).sum() * len(rows)
    assert sorted(shares_by_cluster) == [0, 1, 2, 3]
    assert within_sum_of_squares <= 0.45 * total_sum_of_squares


@pytest.mark.parametrize(
    ("sixes", "clusters"),
    [
        ((), 0),
        ((5, 5, 5), 1),
        ((0, 1, 1, 2), 3),
        ((0, 1, 2, 60), 4),
        ((0,) * 40 + (1, 2, 3, 60), 4),
    ],
)
def test_clusters_are_non_empty_and_identical_profiles_share_a_cluster(
    spark, sixes, clusters
):
    rows = collect_tuples(styles.batter_style_clusters(batters(spark, *sixes)))
    assert {row[-1] for row in rows} == set(range(clusters))
    assert len({row[2:] for row in rows}) == len(set(sixes))
