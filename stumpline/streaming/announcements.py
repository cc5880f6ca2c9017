"""Streaming jobs for high-impact delivery alerts and batter milestones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stumpline.functions import cricket
from stumpline.functions.cricket import INNINGS_KEY, DELIVERY_KEY
from stumpline.functions.nulls import all_not_null
from stumpline.functions.numeric import coalesce_to_zero
from stumpline.operators.matches import in_match_range, match_venues
from stumpline.operators.prepare import filter_legal_deliveries
from stumpline.operators.skew import salted_join
from stumpline.operators.tally import Tally
from stumpline.sources.archive import Archive
from stumpline.sources.store import latest_by
from stumpline.sources.workspace import checkpoint, new_scratch_path, write_scratch
from stumpline.streaming.job import StreamJob

_POSITION_SCHEMA = "match_id bigint, innings_no int, over_id int, ball_id int"
_BATTER_KEY = [*INNINGS_KEY, "striker"]


class HighImpactAlerts(StreamJob):
    """Emits one alert per delivery key and reason for high-impact legal deliveries.

    Alerts are deduplicated by a stateful aggregation that tracks their first and last batch times.
    Unlike ``dropDuplicates``, it collapses large numbers of duplicates before the shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str, matches: DataFrame):
        super().__init__(spark, folder)
        self._venues = match_venues(matches)
        self._alerts = self._table(
            "alerts", f"{_POSITION_SCHEMA}, reason string, venue_name string"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_legal_deliveries(stream_df)
            .withColumns(
                {"reason": cricket.impact_reason(), "batch_time": F.current_timestamp()}
            )
            .filter(all_not_null(*DELIVERY_KEY, "reason"))
            .groupBy(*DELIVERY_KEY, "reason")
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .filter("is_new")
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        # Materialize every batch, even on replay, or Spark will not commit the aggregation state.
        alerts = checkpoint(batch_df)
        venues = self._venues.filter(in_match_range(alerts))
        self._alerts.add(alerts.join(venues, "match_id", "left"), label)

    def result(self) -> DataFrame:
        return self._alerts.read()


class BatterMilestones(StreamJob):
    """Tracks the delivery on which a batter's score first reached each milestone.

    Runs are stored per delivery on arrival. Each micro-batch then recomputes the innings of its
    batters who have enough runs for a milestone, and upserts their announcements. Late-arriving
    data can therefore move or retract a milestone.
    """

    def __init__(
        self, spark: SparkSession, folder: str, milestones: Sequence[int] = (50, 100)
    ):
        super().__init__(spark, folder)
        self._milestones = milestones
        self._scored = self._table(
            "scored", f"{_POSITION_SCHEMA}, striker bigint, runs bigint, balls bigint"
        )
        self._announced = self._table(
            "announced",
            "match_id bigint, innings_no int, striker bigint, reached array<struct<"
            "milestone: int, over_id: int, ball_id: int, runs: bigint, balls: bigint>>",
            latest_by(*_BATTER_KEY),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        balls_faced = coalesce_to_zero(cricket.is_faced().cast("int"))
        return stream_df.filter(all_not_null(*DELIVERY_KEY, "striker")).select(
            *DELIVERY_KEY,
            "striker",
            cricket.bat_runs().alias("runs"),
            balls_faced.alias("balls"),
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        self._scored.add(batch_df, label)
        batters = checkpoint(batch_df.select(*_BATTER_KEY).distinct())
        history = self._scored.read().filter(in_match_range(batters))
        # Exclude negative runs so that this total never decreases. Previously announced batters
        # then remain candidates and can be corrected.
        candidates = (
            history.filter(F.col("runs") > 0)
            .groupBy(*_BATTER_KEY)
            .agg(F.sum("runs").alias("hit"))
            .filter(F.col("hit") >= min(self._milestones))
            .join(batters, _BATTER_KEY, "semi")
        )
        candidate_history = salted_join(
            history, write_scratch(candidates, "contenders"), _BATTER_KEY, "semi"
        )
        ball_totals = (
            Tally(candidate_history, ("runs", "balls"))
            .by(*DELIVERY_KEY, "striker")
            .rows
        )
        self._announced.add(self._reached(ball_totals), label)

    def _reached(self, ball_totals: DataFrame) -> DataFrame:
        running_window = Window.partitionBy(*_BATTER_KEY).orderBy("over_id", "ball_id")
        scores = ball_totals.withColumns(
            {name: F.sum(name).over(running_window) for name in ("runs", "balls")}
        )
        milestone_aggs = [
            F.min(
                F.when(
                    F.col("runs") >= runs,
                    F.struct(
                        F.lit(runs).alias("milestone"),
                        "over_id",
                        "ball_id",
                        "runs",
                        "balls",
                    ),
                )
            )
            for runs in self._milestones
        ]
        return scores.groupBy(*_BATTER_KEY).agg(
            F.array_compact(F.array(*milestone_aggs)).alias("reached")
        )

    def result(self) -> DataFrame:
        return self._announced.read().select(*_BATTER_KEY, F.inline("reached"))


def stream_high_impact_alerts_query(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Emit alerts for new high-impact deliveries and return all stored alerts."""
    archive = Archive(spark, data_dir)
    job = HighImpactAlerts(
        spark, store_dir or new_scratch_path(spark, "alerts"), archive.matches
    )
    return job.catch_up(archive.stream("ball_by_ball"))


def stream_batter_milestones_query(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Process new deliveries and return the updated 50- and 100-run milestones."""
    job = BatterMilestones(spark, store_dir or new_scratch_path(spark, "milestones"))
    return job.catch_up(Archive(spark, data_dir).stream("ball_by_ball"))
