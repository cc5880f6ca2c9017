"""Parse the landed CSV files into typed rows without dropping lines that have malformed values."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.functions.cricket import DELIVERY_KEY, SCORING_COLUMNS
from stumpline.sources import landed, schemas
from stumpline.sources.archive import Archive


def load_deliveries_csv_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the key and scoring columns of the landed delivery files, with inferred types."""
    lines = Archive(spark, data_dir).read("ball_csv")
    return landed.load_inferred(lines, schemas.DELIVERY).select(
        *DELIVERY_KEY, *SCORING_COLUMNS
    )


def load_players_csv_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ids, names and skills from the landed player files, leaving text values unchanged."""
    lines = Archive(spark, data_dir).read("player_csv")
    players = landed.load_inferred(lines, schemas.PLAYER)
    return players.select("player_id", "player_name", "batting_hand", "bowling_skill")


def load_matches_csv_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed match files using the declared schema."""
    return landed.load_declared(
        Archive(spark, data_dir).read("match_csv"), schemas.MATCH
    )


def load_appearances_csv_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed appearance files using the declared schema."""
    lines = Archive(spark, data_dir).read("player_match_csv")
    return landed.load_declared(lines, schemas.APPEARANCE)


def infer_csv_schemas_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column names and inferred types for the landed delivery, match and player files."""
    archive = Archive(spark, data_dir)
    reports = [
        landed.infer_column_types(archive.read(source)).select(
            F.lit(source).alias("source"), "*"
        )
        for source in ("ball_csv", "match_csv", "player_csv")
    ]
    return reduce(DataFrame.union, reports)
