"""Batter similarity and clustering based on shares of dot balls, singles and boundaries."""

from collections.abc import Mapping

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.functions.nulls import all_not_null
from stumpline.operators.neighbours import nearest_neighbours
from stumpline.operators.prepare import filter_legal_deliveries
from stumpline.sources.archive import Archive
from stumpline.sources.workspace import checkpoint

MIN_REGULAR_BATTER_BALLS = 60

# Band name to inclusive lower bound in runs. Each band ends where the next one starts.
_PROFILE_BANDS = {"dots": 0, "singles": 1, "twos": 2, "fours": 4, "sixes": 6}
_STYLE_BANDS = {"dot_share": 0, "running_share": 1, "boundary_share": 4}


def build_scoring_profiles(
    deliveries: DataFrame,
    bands: Mapping[str, int],
    min_balls: int = MIN_REGULAR_BATTER_BALLS,
) -> DataFrame:
    """Return ``player_id, balls`` and each band's share of legal deliveries per regular batter."""
    runs = F.col("runs_scored")
    cumulative_counts = [
        F.count_if(runs >= lower_bound) for lower_bound in bands.values()
    ]
    share_exprs = [
        ((count - next_count) / F.count("*")).alias(name)
        for name, count, next_count in zip(
            bands, cumulative_counts, [*cumulative_counts[1:], F.lit(0)]
        )
    ]
    return (
        filter_legal_deliveries(deliveries)
        .filter(all_not_null("striker") & (runs >= 0))
        .groupBy(F.col("striker").alias("player_id"))
        .agg(F.count("*").alias("balls"), *share_exprs)
        .filter(F.col("balls") >= min_balls)
    )


def find_similar_batters(deliveries: DataFrame, k: int = 5) -> DataFrame:
    """Find each regular batter's exact ``k`` nearest neighbours by scoring profile."""
    bands = list(_PROFILE_BANDS)
    profiles = build_scoring_profiles(deliveries, _PROFILE_BANDS)
    points = checkpoint(profiles.select(F.col("player_id").alias("id"), *bands))
    # The shares sum to 1, so one dimension is redundant in the grid.
    grid_axes = [band for band in bands if band != "twos"]
    return nearest_neighbours(points, bands, k, grid_axes).withColumnRenamed(
        "id", "player_id"
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return a struct of the nearest centroid's squared distance (``gap``) and ``cluster`` id."""

    def build_candidate(cluster: int, centroid: list[float]) -> Column:
        squared_distance = sum(
            F.pow(F.col(band) - value, 2) for band, value in zip(_STYLE_BANDS, centroid)
        )
        return F.struct(squared_distance.alias("gap"), F.lit(cluster).alias("cluster"))

    return F.array_min(
        F.array(*(build_candidate(*entry) for entry in enumerate(centroids)))
    )


def _fit_centroids(
    profiles: DataFrame, num_clusters: int, seed: int
) -> list[list[float]]:
    """Fit k-means centroids with no empty clusters.

    Return fewer than ``num_clusters`` only if there are fewer distinct profiles.
    """
    distinct_profiles = checkpoint(
        profiles.groupBy(*_STYLE_BANDS).agg(F.count("*").alias("players"))
    )
    sample = distinct_profiles.select(*_STYLE_BANDS).take(num_clusters + 1)
    if len(sample) <= num_clusters:
        return [list(shares) for shares in sample]
    points = distinct_profiles.select(
        array_to_vector(F.array(*_STYLE_BANDS)).alias("features"), "players"
    )
    model = KMeans(k=num_clusters, seed=seed, weightCol="players", tol=1e-3).fit(points)
    centroids = np.array(model.clusterCenters()).tolist()
    # K-means can leave a cluster empty. Reseed it with the profile farthest from its centroid.
    while True:
        nearest = _nearest_centroid(centroids)
        farthest = F.max(F.struct(nearest["gap"], *_STYLE_BANDS))
        farthest_by_cluster = dict(
            distinct_profiles.groupBy(nearest["cluster"]).agg(farthest).collect()
        )
        if len(farthest_by_cluster) == num_clusters:
            return centroids
        _, *farthest_profile = max(farthest_by_cluster.values())
        centroids = [
            *(centroids[cluster] for cluster in sorted(farthest_by_cluster)),
            farthest_profile,
        ]


def batter_style_clusters(
    deliveries: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Assign each regular batter to a scoring-style cluster using k-means.

    Clusters are numbered from 0 in ascending order of boundary share.
    """
    profiles = checkpoint(build_scoring_profiles(deliveries, _STYLE_BANDS))
    centroids = sorted(
        _fit_centroids(profiles, num_clusters, seed),
        key=lambda centroid: centroid[::-1],
    )
    cluster = _nearest_centroid(centroids)["cluster"] if centroids else F.lit(0)
    return profiles.withColumn("cluster", cluster)


def similar_batters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five batters with the most similar scoring profile to each regular batter."""
    return find_similar_batters(Archive(spark, data_dir).deliveries)


def batter_style_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster regular batters into four scoring styles."""
    return batter_style_clusters(Archive(spark, data_dir).deliveries)
