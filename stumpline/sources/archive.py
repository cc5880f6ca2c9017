"""Access to the archive, which stores each table as a ``<name>.parquet`` file or directory.

The tables are raw exports. Every job must allow for nulls in any column, duplicate rows or
keys, and orphaned foreign keys.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stumpline.sources import schemas

TABLE_SCHEMAS = {
    "ball_by_ball": schemas.DELIVERY,
    "match_info": schemas.MATCH,
    "player": schemas.PLAYER,
    "player_match": schemas.APPEARANCE,
    "team": schemas.TEAM,
    "ball_corrections": schemas.CORRECTION,
    "ball_csv": schemas.LANDED_LINE,
    "match_csv": schemas.LANDED_LINE,
    "player_match_csv": schemas.LANDED_LINE,
    "player_csv": schemas.LANDED_LINE,
}

# Archive table names, in the same order as the fields of ``Tables``.
CORE_TABLES = ("ball_by_ball", "match_info", "player", "player_match", "team")

MICRO_BATCH_BYTES = 256 * 2**30


@dataclass(frozen=True)
class Tables:
    """The five core tables, raw or prepared."""

    deliveries: DataFrame
    matches: DataFrame
    players: DataFrame
    appearances: DataFrame
    teams: DataFrame


@dataclass(frozen=True)
class Archive:
    """Reads the tables in an archive directory using their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read a table by name."""
        reader = self.spark.read.schema(TABLE_SCHEMAS[table])
        return reader.parquet(f"{self.folder}/{table}.parquet")

    def stream(self, table: str, batch_bytes: int = MICRO_BATCH_BYTES) -> DataFrame:
        """Read a table as a file stream, with at most ``batch_bytes`` per micro-batch."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[table])
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        path_glob = f"{self.folder}/{{{table}.parquet}}"
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path_glob)

    @property
    def deliveries(self) -> DataFrame:
        """One row per ball bowled."""
        return self.read("ball_by_ball")

    @property
    def matches(self) -> DataFrame:
        """One row per match."""
        return self.read("match_info")

    @property
    def players(self) -> DataFrame:
        """One row per registered player."""
        return self.read("player")

    @property
    def appearances(self) -> DataFrame:
        """One row per player and match."""
        return self.read("player_match")

    @property
    def teams(self) -> DataFrame:
        """One row per team."""
        return self.read("team")

    @property
    def corrections(self) -> DataFrame:
        """One row per delivery correction submitted by a scorer."""
        return self.read("ball_corrections")

    @property
    def tables(self) -> Tables:
        """All five core tables."""
        return Tables(
            self.deliveries, self.matches, self.players, self.appearances, self.teams
        )
