"""Streaming aggregations by innings, season, sliding window and play session."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stumpline.functions.cricket import INNINGS_KEY, team_runs
from stumpline.functions.nulls import all_not_null
from stumpline.operators.matches import in_match_range
from stumpline.operators.prepare import filter_legal_deliveries
from stumpline.plans.analyses import season_runs
from stumpline.sources.archive import Archive
from stumpline.sources.store import latest_by, sum_by
from stumpline.sources.workspace import new_scratch_path
from stumpline.streaming.job import StreamJob


class InningsTotals(StreamJob):
    """Aggregate legal balls, total and mean runs off the bat, and the latest over per innings."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._totals = self._table(
            "totals",
            "match_id bigint, innings_no int, balls bigint, total_runs bigint,"
            " average_runs double, last_over int",
            latest_by(*INNINGS_KEY),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        by_innings = filter_legal_deliveries(stream).groupBy(*INNINGS_KEY)
        return by_innings.agg(
            F.count("*").alias("balls"),
            F.sum("runs_scored").alias("total_runs"),
            F.avg("runs_scored").alias("average_runs"),
            F.max("over_id").alias("last_over"),
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self._totals.add(batch)

    def result(self) -> DataFrame:
        return self._totals.read()


class SeasonRunScorers(StreamJob):
    """Aggregate runs per batter and season from a delivery stream and three static tables.

    Each micro-batch reuses the batch query, which aggregates before joining, and its runs are
    added to the stored totals. A stream-static join would shuffle every delivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        matches: DataFrame,
        appearances: DataFrame,
        players: DataFrame,
    ):
        super().__init__(spark, folder)
        self._matches = matches
        self._appearances = appearances
        self._players = players
        self._seasons = self._table(
            "seasons",
            "player_name string, season_year int, total_runs bigint",
            sum_by("player_name", "season_year"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("match_id", "striker", "runs_scored", "wides", "noballs")

    def store(self, batch: DataFrame, label: str) -> None:
        in_range = in_match_range(batch)
        matches = self._matches.filter(in_range)
        appearances = self._appearances.filter(in_range)
        self._seasons.add(
            season_runs(batch, matches, appearances, self._players), label
        )

    def result(self) -> DataFrame:
        return self._seasons.read()


class ScoringWindows(StreamJob):
    """Aggregate deliveries, runs and wickets per match over sliding event-time windows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "30 minutes",
        step: str = "15 minutes",
    ):
        super().__init__(spark, folder)
        self._window = F.window("bowled_at", length, step)
        self._windows = self._table(
            "windows",
            "match_id bigint, window_start timestamp_ntz, window_end timestamp_ntz,"
            " deliveries bigint, runs bigint, wickets bigint",
            latest_by("match_id", "window_start"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(all_not_null("match_id", "bowled_at"))
            .groupBy("match_id", self._window)
            .agg(
                F.count("*").alias("deliveries"),
                F.sum(team_runs()).alias("runs"),
                F.count_if("bowler_wicket").alias("wickets"),
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self._windows.add(batch)

    def result(self) -> DataFrame:
        return self._windows.read()


class PlaySessions(StreamJob):
    """Sessionize each match's deliveries, splitting on inactivity longer than ``gap``.

    Spark's session windows must either drop late rows or rewrite every session in every batch.
    This job aggregates over tumbling windows (slots) of length ``gap``, which cannot contain a
    session boundary, and merges adjacent slots on read. A late delivery updates one slot and may
    merge sessions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=10)
    ):
        super().__init__(spark, folder)
        self._gap = gap
        self._slots = self._table(
            "slots",
            "match_id bigint, slot timestamp_ntz, first_ball_at timestamp_ntz,"
            " last_ball_at timestamp_ntz, deliveries bigint, runs bigint",
            latest_by("match_id", "slot"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(all_not_null("match_id", "bowled_at"))
            .groupBy(
                "match_id",
                F.window("bowled_at", f"{self._gap.total_seconds()} seconds"),
            )
            .agg(
                F.min("bowled_at").alias("first_ball_at"),
                F.max("bowled_at").alias("last_ball_at"),
                F.count("*").alias("deliveries"),
                F.sum(team_runs()).alias("runs"),
            )
            .withColumn("slot", F.col("window.start"))
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self._slots.add(batch)

    def result(self) -> DataFrame:
        window = Window.partitionBy("match_id").orderBy("slot")
        after_gap = F.col("first_ball_at") > F.lag("last_ball_at").over(window) + F.lit(
            self._gap
        )
        return (
            self._slots.read()
            .withColumn("resumes", after_gap)
            .withColumn("session", F.count_if("resumes").over(window))
            .groupBy("match_id", "session")
            .agg(
                F.min("first_ball_at").alias("first_ball_at"),
                F.max("last_ball_at").alias("last_ball_at"),
                F.sum("deliveries").alias("deliveries"),
                F.sum("runs").alias("runs"),
            )
            .drop("session")
        )


def stream_innings_totals_query(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Process available deliveries and return the updated innings totals."""
    job = InningsTotals(spark, store_dir or new_scratch_path(spark, "innings-totals"))
    return job.catch_up(Archive(spark, data_dir).stream("ball_by_ball"))


def stream_season_run_scorers_query(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Process available deliveries and return the updated runs per batter and season."""
    archive = Archive(spark, data_dir)
    job_dir = store_dir or new_scratch_path(spark, "season-run-scorers")
    job = SeasonRunScorers(
        spark, job_dir, archive.matches, archive.appearances, archive.players
    )
    return job.catch_up(archive.stream("ball_by_ball"))


def stream_scoring_windows_query(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Process available deliveries and return totals per match and 30-minute sliding window."""
    job = ScoringWindows(spark, store_dir or new_scratch_path(spark, "scoring-windows"))
    return job.catch_up(Archive(spark, data_dir).stream("ball_by_ball"))


def stream_play_sessions_query(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Process available deliveries and return the updated play sessions for each match."""
    job = PlaySessions(spark, store_dir or new_scratch_path(spark, "play-sessions"))
    return job.catch_up(Archive(spark, data_dir).stream("ball_by_ball"))
