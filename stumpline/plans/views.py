"""Temporary views over the prepared tables, for analysts who work in SQL."""

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.functions.cricket import DELIVERY_KEY
from stumpline.functions.numeric import coalesce_to_zero
from stumpline.operators.prepare import prepare_tables
from stumpline.sources.archive import Archive, Tables

# The expected unique key of each view.
VIEW_KEYS = {
    "ball_by_ball": DELIVERY_KEY,
    "match": ("match_id",),
    "player": ("player_id",),
    "player_match": ("match_id", "player_id"),
    "team": ("team_id",),
}

# Veterans' contribution to each league's batting. This example uses all five views and shows how
# to avoid join fan-out: aggregate each view to one row per key before joining it.
LEAGUE_BATTING_SQL = """
WITH batting AS (
    SELECT match_id, striker AS player_id, count(*) AS balls, sum(runs_scored) AS runs,
           count_if(high_impact) AS high_impact_balls
    FROM ball_by_ball
    GROUP BY match_id, striker
),
line_ups AS (
    SELECT match_id, player_id, min(player_team) AS team_name,
           bool_or(veteran_status = 'Veteran') AS is_veteran
    FROM player_match
    GROUP BY match_id, player_id
),
seasons AS (SELECT match_id, max(season_year) AS season_year FROM match GROUP BY match_id),
styles AS (SELECT player_id, min(batting_style) AS batting_style FROM player GROUP BY player_id),
leagues AS (SELECT team_name, min(league_name) AS league_name FROM team GROUP BY team_name),
by_player AS (
    SELECT player_id, team_name, season_year, sum(balls) AS balls, sum(runs) AS runs,
           sum(runs) FILTER (WHERE is_veteran) AS veteran_runs,
           sum(high_impact_balls) AS high_impact_balls
    FROM batting JOIN line_ups USING (match_id, player_id) JOIN seasons USING (match_id)
    GROUP BY player_id, team_name, season_year
)
SELECT league_name, season_year, batting_style,
       CAST(sum(balls) AS BIGINT) AS balls,
       CAST(coalesce(sum(runs), 0) AS BIGINT) AS runs,
       CAST(coalesce(sum(veteran_runs), 0) AS BIGINT) AS veteran_runs,
       CAST(sum(high_impact_balls) AS BIGINT) AS high_impact_balls
FROM by_player JOIN styles USING (player_id) LEFT JOIN leagues USING (team_name)
GROUP BY league_name, season_year, batting_style
"""


def register_views(tables: Tables) -> list[str]:
    """Create or replace a temporary view for each table and return the view names."""
    views = {
        "ball_by_ball": tables.deliveries,
        "match": tables.matches,
        "player": tables.players,
        "player_match": tables.appearances,
        "team": tables.teams,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def list_columns(df: DataFrame) -> DataFrame:
    """Return each column's ``position`` and ``column_name``, with the table's ``row_count``."""
    column_names = F.lit([name.lower() for name in df.columns])
    return (
        df.agg(F.count("*").alias("row_count"))
        .select(
            F.posexplode(column_names).alias("position", "column_name"), "row_count"
        )
        .withColumn("position", F.col("position") + 1)
    )


def describe_views(spark: SparkSession, view_names: Iterable[str]) -> DataFrame:
    """Return the combined ``list_columns`` output for the given views."""
    descriptions = [
        list_columns(spark.table(name)).select(F.lit(name).alias("view_name"), "*")
        for name in view_names
    ]
    return reduce(DataFrame.union, descriptions)


def count_view_keys(spark: SparkSession) -> DataFrame:
    """Count the rows and distinct keys in each registered view. Null counts as a key value.

    If a view has more rows than keys, joining to it duplicates rows.
    """
    counts = [
        spark.table(name)
        .groupBy(*keys)
        .count()
        .agg(
            F.lit(name).alias("view_name"),
            F.lit(", ".join(keys)).alias("key_columns"),
            coalesce_to_zero(F.sum("count")).alias("row_count"),
            F.count("*").alias("key_count"),
        )
        for name, keys in VIEW_KEYS.items()
    ]
    return reduce(DataFrame.union, counts)


def publish_archive(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> list[str]:
    """Register an archive's prepared tables as views without triggering a Spark job.

    ``as_of`` is the reference date and defaults to today.
    """
    return register_views(prepare_tables(Archive(spark, data_dir).tables, as_of))


def publish_views_query(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Register the five prepared views and list their columns and row counts."""
    return describe_views(spark, publish_archive(spark, data_dir, as_of))


def view_keys_query(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Register the five prepared views and report which have duplicate keys."""
    publish_archive(spark, data_dir, as_of)
    return count_view_keys(spark)


def sql_over_views_query(
    spark: SparkSession,
    data_dir: str,
    statement: str = LEAGUE_BATTING_SQL,
    as_of: date | None = None,
) -> DataFrame:
    """Run a SQL statement against the prepared views; by default, batting by league and season."""
    publish_archive(spark, data_dir, as_of)
    return spark.sql(statement)
