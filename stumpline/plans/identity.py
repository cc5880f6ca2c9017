"""Player identity checks: names shared by several players and possible duplicate players."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.functions.numeric import coalesce_to_zero
from stumpline.functions.text import normalize_name
from stumpline.operators.fuzzy import find_similar_names
from stumpline.operators.prepare import filter_legal_deliveries, normalize_names
from stumpline.operators.skew import salted_join
from stumpline.sources.archive import Archive
from stumpline.sources.workspace import checkpoint


def namesake_players(players: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return player ids that share a normalized name, with runs per player and per name."""
    runs_by_player = (
        filter_legal_deliveries(deliveries)
        .groupBy(F.col("striker").alias("player_id"))
        .agg(F.sum("runs_scored").alias("runs"))
    )
    players_with_runs = checkpoint(
        normalize_names(players)
        .select("player_name", "player_id")
        .dropna()
        .distinct()
        .join(runs_by_player, "player_id", "left")
        .withColumn("runs", coalesce_to_zero("runs"))
    )
    shared_names = (
        players_with_runs.groupBy("player_name")
        .agg(F.count("player_id").alias("players"), F.sum("runs").alias("name_runs"))
        .filter(F.col("players") > 1)
    )
    namesakes = salted_join(players_with_runs, shared_names, ["player_name"])
    return namesakes.select("player_name", "player_id", "players", "runs", "name_runs")


def duplicate_player_candidates(players: DataFrame) -> DataFrame:
    """Return all player id pairs with the same date of birth and names within edit distance 2.

    Names are matched before ids are joined, so the cost of a skewed date of birth, such as a
    default value, depends only on the pairs that are actually similar.
    """
    name = F.trim(normalize_name("player_name")).alias("name")
    player_records = (
        players.select("dob", name, "player_id")
        .dropna()
        .filter(F.col("name") != "")
        .distinct()
    )
    exact_name_pairs = (
        player_records.groupBy("dob", "name")
        .count()
        .filter(F.col("count") > 1)
        .select("dob", "name", "name", F.lit(0))
    )
    pairs = find_similar_names(player_records, "dob").union(exact_name_pairs)
    for side in "ab":
        id_lookup = player_records.toDF("dob", f"name_{side}", f"id_{side}")
        pairs = pairs.join(id_lookup, ["dob", f"name_{side}"])
    return (
        pairs.filter(F.col("id_a") != F.col("id_b"))
        .groupBy(
            F.least("id_a", "id_b").alias("player_a"),
            F.greatest("id_a", "id_b").alias("player_b"),
        )
        .agg(F.min("edits").alias("edits"))
    )


def namesake_players_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct players that the analyses group under the same name."""
    archive = Archive(spark, data_dir)
    return namesake_players(archive.players, archive.deliveries)


def duplicate_player_candidates_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of player ids that may belong to the same person."""
    return duplicate_player_candidates(Archive(spark, data_dir).players)
