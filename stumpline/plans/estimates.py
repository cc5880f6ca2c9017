"""Approximate distinct counts, quantiles and heavy hitters using fixed-size mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stumpline.functions import cricket
from stumpline.functions.cricket import INNINGS_KEY, ROLES
from stumpline.functions.nulls import all_not_null
from stumpline.operators.matches import match_seasons
from stumpline.operators.prepare import filter_legal_deliveries
from stumpline.sources.archive import Archive

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_HLL_BITS = 14
# A quantile's relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
_SKETCH_BUCKETS = 1_024


def approx_season_participation(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Estimate distinct batters, bowlers and pairings per season, plus cumulative pairings.

    Per-match sketches are built map-side and merged by season. The season sketches, one row per
    season, are then merged into the cumulative estimate.
    """
    pairing_hash = F.when(all_not_null(*ROLES), F.xxhash64(*ROLES))
    sketch_cols = {
        "batters": F.col("striker"),
        "bowlers": F.col("bowler"),
        "pairings": pairing_hash,
    }
    per_match = deliveries.groupBy("match_id").agg(
        F.count("*").alias("deliveries"),
        *(
            F.hll_sketch_agg(expr, _HLL_BITS).alias(name)
            for name, expr in sketch_cols.items()
        ),
    )
    sketches = (
        per_match.join(match_seasons(matches), "match_id")
        .groupBy("season_year")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            *(F.hll_union_agg(name, True).alias(name) for name in sketch_cols),
        )
    )
    cumulative_sketch = F.hll_union_agg("pairings", True).over(
        Window.orderBy("season_year")
    )
    return sketches.select(
        "season_year",
        "deliveries",
        *(F.hll_sketch_estimate(name).alias(name) for name in sketch_cols),
        F.hll_sketch_estimate(cumulative_sketch).alias("pairings_to_date"),
    )


def approx_venue_score_quantiles(
    deliveries: DataFrame, matches: DataFrame
) -> DataFrame:
    """Estimate p10, p50 and p90 innings scores per venue. Each value is an observed score."""
    scores = (
        filter_legal_deliveries(deliveries)
        .filter(cricket.is_regulation_innings())
        .groupBy(*INNINGS_KEY)
        .agg(F.sum(cricket.bat_runs()).alias("score"))
    )
    venues = matches.select("match_id", "venue_name").dropna().distinct()
    quantiles = F.percentile_approx(
        "score", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        scores.join(venues, "match_id")
        .groupBy("venue_name")
        .agg(
            F.count("*").alias("innings"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def frequent_players(deliveries: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return players who faced, or bowled, at least ``min_share`` of the deliveries.

    Counts come from a frequent-items sketch, with an error of at most a tenth of that share.
    There are no false negatives, and no player below ``0.8 * min_share`` is returned.
    """
    max_error = min_share / 10
    # A sketch that tracks k items has a count error of at most 2.625 / k of all rows.
    max_items_tracked = int(2.625 / max_error) + 1
    top_k = int(1 / (min_share - 2 * max_error)) + 1
    return (
        deliveries.unpivot([], list(ROLES), "role", "player_id")
        .filter(all_not_null("player_id"))
        # Merge in two stages, by bucket first, so that no single task merges every sketch.
        .groupBy("role", F.spark_partition_id() % _SKETCH_BUCKETS)
        .agg(
            F.expr(f"approx_top_k_accumulate(player_id, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("rows"),
        )
        .groupBy("role")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("rows").alias("rows"),
        )
        .selectExpr("role", f"inline(approx_top_k_estimate(sketch, {top_k}))", "rows")
        .toDF("role", "player_id", "deliveries", "role_deliveries")
        .filter(
            F.col("deliveries") >= (min_share - max_error) * F.col("role_deliveries")
        )
    )


def approx_season_participation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct batters, bowlers and pairings per season."""
    archive = Archive(spark, data_dir)
    return approx_season_participation(archive.deliveries, archive.matches)


def approx_venue_score_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p10, p50 and p90 innings scores per venue."""
    archive = Archive(spark, data_dir)
    return approx_venue_score_quantiles(archive.deliveries, archive.matches)


def frequent_players_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players who faced or bowled at least 0.5% of the deliveries."""
    return frequent_players(Archive(spark, data_dir).deliveries)
