"""Curation pipeline: correct, validate and store raw deliveries, then aggregate by season."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.functions import cricket
from stumpline.operators.corrections import apply_corrections, unusable_corrections
from stumpline.operators.matches import match_seasons
from stumpline.operators.skew import join_summary
from stumpline.operators.tally import Tally
from stumpline.plans.validation import validate_deliveries
from stumpline.sources.archive import Archive
from stumpline.sources.store import IncrementalTable
from stumpline.sources.workspace import new_scratch_path, write_scratch


def player_seasons(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate batting and bowling totals per player and season, including a null season."""
    is_striker = F.col("role") == "striker"
    id_cols = ["match_id", "runs_scored", "wides", "noballs", "bowler_wicket"]
    per_match = Tally.of(
        deliveries.unpivot(id_cols, list(cricket.ROLES), "role", "player_id"),
        ["match_id", "player_id"],
        matches=F.lit(1),
        runs=F.sum(F.when(is_striker, cricket.bat_runs()).otherwise(0)),
        balls_faced=F.count_if(is_striker & cricket.is_faced()),
        balls_bowled=F.count_if(~is_striker & cricket.is_legal()),
        runs_conceded=F.sum(F.when(~is_striker, cricket.conceded_runs()).otherwise(0)),
        wickets=F.count_if(~is_striker & F.col("bowler_wicket")),
    )
    with_season = join_summary(
        per_match.rows, match_seasons(matches), ["match_id"], "left"
    )
    return Tally(with_season, per_match.measures).by("season_year", "player_id").rows


def curate_player_seasons(
    deliveries: DataFrame,
    corrections: DataFrame,
    matches: DataFrame,
    players: DataFrame,
    store_dir: str,
) -> DataFrame:
    """Correct and validate the deliveries, and return ``player_seasons`` for the accepted rows.

    Overwrites three tables: ``deliveries`` (split by ``validate_deliveries``),
    ``unusable_corrections`` and ``player_seasons``.
    """

    def overwrite_table(name: str, df: DataFrame) -> DataFrame:
        return IncrementalTable(
            df.sparkSession, f"{store_dir}/{name}", df.schema
        ).replace(df)

    overwrite_table("unusable_corrections", unusable_corrections(corrections))
    # Materialize first: validation scans its input several times, mostly for a few columns.
    corrected = write_scratch(apply_corrections(deliveries, corrections), "corrected")
    validated = validate_deliveries(
        corrected, matches, players, f"{store_dir}/deliveries"
    )
    accepted = validated.filter(F.col("destination") == "accepted")
    return overwrite_table("player_seasons", player_seasons(accepted, matches))


def curate_player_seasons_query(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build each player's season statistics from corrected and validated deliveries."""
    archive = Archive(spark, data_dir)
    store_dir = store_dir or new_scratch_path(spark, "curated")
    return curate_player_seasons(
        archive.deliveries,
        archive.corrections,
        archive.matches,
        archive.players,
        store_dir,
    )
