"""Update innings totals from a stream of scorer corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.functions.cricket import INNINGS_KEY, DELIVERY_KEY, is_legal
from stumpline.functions.numeric import coalesce_to_zero
from stumpline.operators.corrections import (
    is_upsert,
    is_valid_correction,
    winning_corrections,
)
from stumpline.operators.matches import in_match_range
from stumpline.operators.prepare import filter_legal_deliveries
from stumpline.operators.skew import salted_join
from stumpline.sources import schemas
from stumpline.sources.archive import Archive
from stumpline.sources.store import latest_by
from stumpline.sources.workspace import checkpoint, new_scratch_path, write_scratch
from stumpline.streaming.job import StreamJob


def _corrected_totals(deliveries: DataFrame, corrections: DataFrame) -> DataFrame:
    """Total each innings' runs before and after replacing or deleting corrected deliveries."""

    def sum_runs(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy(*INNINGS_KEY).agg(F.sum("runs_scored").alias(output_col))

    upserted_runs = F.sum(F.when(is_upsert() & is_legal(), F.col("runs_scored")))
    return (
        corrections.groupBy(*INNINGS_KEY)
        .agg(F.count("*").alias("positions"), upserted_runs.alias("supplied"))
        .join(sum_runs(deliveries, "before"), list(INNINGS_KEY), "left")
        .join(
            sum_runs(
                salted_join(deliveries, corrections, DELIVERY_KEY, "semi"), "lost"
            ),
            list(INNINGS_KEY),
            "left",
        )
        .select(
            *INNINGS_KEY,
            "positions",
            coalesce_to_zero("before").alias("runs_before"),
            (
                coalesce_to_zero("before")
                - coalesce_to_zero("lost")
                + coalesce_to_zero("supplied")
            ).alias("runs_after"),
        )
    )


class CorrectedScores(StreamJob):
    """Tracks runs off legal deliveries in each corrected innings, before and after corrections.

    The latest correction per delivery key is stored, including deletes, to handle late, duplicate
    and out-of-order messages. Each micro-batch recomputes only the innings that it affects.
    """

    def __init__(self, spark: SparkSession, folder: str, deliveries: DataFrame):
        super().__init__(spark, folder)
        self._recorded = filter_legal_deliveries(deliveries).select(
            *DELIVERY_KEY, "runs_scored"
        )
        self._winners = self._table("winners", schemas.CORRECTION, winning_corrections)
        self._totals = self._table(
            "totals",
            "match_id bigint, innings_no int, positions bigint, runs_before bigint,"
            " runs_after bigint",
            latest_by(*INNINGS_KEY),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_valid_correction())

    def store(self, batch_df: DataFrame, label: str) -> None:
        self._winners.add(winning_corrections(batch_df), label)
        innings = checkpoint(batch_df.select(*INNINGS_KEY).distinct())
        in_range = in_match_range(innings)
        corrections = (
            self._winners.read()
            .filter(in_range)
            .join(innings, list(INNINGS_KEY), "semi")
        )
        deliveries = self._recorded.filter(in_range)
        self._totals.add(
            _corrected_totals(deliveries, write_scratch(corrections, "winners")), label
        )

    def result(self) -> DataFrame:
        return self._totals.read()


def stream_corrected_scores_query(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Process new corrections and return the updated innings totals."""
    archive = Archive(spark, data_dir)
    folder = store_dir or new_scratch_path(spark, "corrected-scores")
    return CorrectedScores(spark, folder, archive.deliveries).catch_up(
        archive.stream("ball_corrections")
    )
