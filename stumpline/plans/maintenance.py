"""Incrementally maintained tables. Every operation is idempotent."""

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.functions.cricket import DELIVERY_KEY, SCORING_COLUMNS, bat_runs
from stumpline.functions.numeric import clamp
from stumpline.operators.corrections import (
    is_upsert,
    is_valid_correction,
    get_uncorrected_deliveries,
    winning_corrections,
)
from stumpline.operators.matches import in_match_range, match_seasons
from stumpline.operators.prepare import prepare_deliveries
from stumpline.operators.skew import join_summary
from stumpline.plans.analyses import join_venues, match_runs, summarize_venues
from stumpline.sources import landed, schemas
from stumpline.sources.archive import Archive
from stumpline.sources.store import IncrementalTable, PartitionedTable, sum_by
from stumpline.sources.workspace import new_scratch_path, write_scratch


def _prepare_with_season(deliveries: DataFrame, seasons: DataFrame) -> DataFrame:
    add_season = partial(join_summary, summary=seasons, keys=["match_id"], how="left")
    return prepare_deliveries(deliveries, add_season, keep_partitions=True)


class SeasonDeliveries:
    """Prepared deliveries partitioned by season, with a separate partition for unknown seasons."""

    def __init__(self, spark: SparkSession, path: str):
        extra_fields = "running_total_runs bigint, high_impact boolean, season_year int"
        self._table = PartitionedTable(
            spark,
            path,
            schemas.extend_schema(schemas.DELIVERY, extra_fields),
            "season_year",
        )

    def publish(self, deliveries: DataFrame, matches: DataFrame) -> None:
        """Overwrite the table with the prepared deliveries for all seasons."""
        self._table.replace_all(
            _prepare_with_season(deliveries, match_seasons(matches))
        )

    def reload(self, season: int, deliveries: DataFrame, matches: DataFrame) -> None:
        """Recompute and overwrite one season's partition, leaving the others untouched."""
        season_matches = match_seasons(matches).filter(F.col("season_year") == season)
        in_range = deliveries.filter(in_match_range(season_matches))
        prepared = _prepare_with_season(in_range, season_matches).filter(
            F.col("season_year") == season
        )
        self._table.replace_parts(prepared, [season])

    def read(self) -> DataFrame:
        """Read the table. Filtering on ``season_year`` enables partition pruning."""
        return self._table.read()


class CorrectedDeliveries:
    """A stored copy of the deliveries into which the scorers' corrections are merged.

    The table is partitioned into match id ranges (bands) of about ``band_rows`` rows, regardless of
    table size, and a merge rewrites only the affected partitions. Winning corrections are retained,
    with deletes kept as tombstones, so that an older correction arriving in a later merge cannot
    undo them.
    """

    # Maximum bands per initially filled band, leaving capacity for new and outlier match ids.
    _ROOM_TO_GROW = 4

    def __init__(self, spark: SparkSession, path: str, band_rows: int = 50_000_000):
        self._band_rows = band_rows
        extra_fields = "correction_id bigint, issued_at timestamp_ntz, change_type string, band int"
        self._schema = schemas.extend_schema(schemas.DELIVERY, extra_fields)
        self._table = PartitionedTable(
            spark, f"{path}/deliveries", self._schema, "band"
        )
        self._unusable = IncrementalTable(spark, f"{path}/unusable", schemas.CORRECTION)
        self._layout = IncrementalTable(
            spark, f"{path}/layout", "band_width bigint, bands int"
        )

    def _band(self) -> Column:
        layout = self._layout.read().first()
        if layout is None:
            raise ValueError("Initialize the table before merging corrections into it.")
        return F.expr(f"int(pmod(match_id DIV {layout.band_width}, {layout.bands}))")

    def initialize(self, deliveries: DataFrame) -> None:
        """Write the uncorrected deliveries unless the table already exists."""
        if self._table.exists():
            return
        num_initial_bands = max(math.ceil(deliveries.count() / self._band_rows), 1)
        # Use percentiles so that outlier ids do not inflate the band width.
        bounds = F.percentile_approx(
            F.col("match_id") / num_initial_bands, [0.01, 0.99]
        )
        width = clamp(F.ceil(bounds[1] - bounds[0]), 1, 2**62).alias("band_width")
        num_bands = F.lit(self._ROOM_TO_GROW * num_initial_bands).alias("bands")
        self._layout.add(
            deliveries.select("match_id").distinct().agg(width, num_bands), "initial"
        )
        with_band = deliveries.withColumn("band", self._band())
        self._table.replace_all(schemas.padded(with_band, self._schema))

    def merge(self, corrections: DataFrame) -> None:
        """Apply valid corrections and quarantine invalid ones."""
        self._unusable.add(corrections.filter(~is_valid_correction()))
        valid = corrections.filter(is_valid_correction()).withColumn(
            "band", self._band()
        )
        affected_bands = [row.band for row in valid.select("band").distinct().collect()]
        if not affected_bands:
            return
        existing = self._table.read().filter(F.col("band").isin(affected_bands))
        is_original = F.col("correction_id").isNull()
        prior_corrections = existing.filter(~is_original).select(*valid.columns)
        # Materialize for accurate size statistics, so that a small set of corrections can be
        # broadcast instead of shuffling the table.
        latest = write_scratch(
            winning_corrections(valid.union(prior_corrections)), "winners"
        )
        uncorrected = get_uncorrected_deliveries(existing.filter(is_original), latest)
        self._table.replace_parts(
            uncorrected.unionByName(latest, allowMissingColumns=True)
        )

    def read(self) -> DataFrame:
        """Return the current deliveries. ``corrected`` flags rows that came from a correction."""
        is_corrected = F.col("correction_id").isNotNull()
        deliveries = self._table.read().filter(~is_corrected | is_upsert())
        return deliveries.select(
            *schemas.DELIVERY.names, is_corrected.alias("corrected")
        )

    def unusable(self) -> DataFrame:
        """Return the distinct quarantined corrections."""
        return self._unusable.read().distinct()


class MatchUpsertTable:
    """A table with one row per match, upserted from landed CSV files.

    The latest record for a match supplies all its values. Each row tracks its source file and line
    number, so files can be reloaded or loaded out of order. A load writes only its own rows.
    """

    # Deduplication sort columns in priority order. The highest value wins; nulls rank lowest.
    _PRECEDENCE = (
        "landed_at",
        "file_name",
        "line_no",
        "match_sk",
        "match_date",
        "season_year",
        "team1",
        "team2",
        "venue_name",
        "match_winner",
        "win_margin",
    )

    def __init__(self, spark: SparkSession, path: str):
        extra_fields = "file_name string, line_no bigint, landed_at timestamp_ntz, was_listed boolean"
        schema = schemas.extend_schema(schemas.MATCH, extra_fields)
        self._schema = schema
        self._table = IncrementalTable(
            spark, f"{path}/matches", schema, self._best_per_match
        )
        self._unidentified = IncrementalTable(spark, f"{path}/unidentified", schema)

    def _best_per_match(self, df: DataFrame) -> DataFrame:
        handled_cols = ("match_id", "was_listed", *self._PRECEDENCE)
        other_cols = [name for name in self._schema.names if name not in handled_cols]
        latest = F.max(F.struct(*self._PRECEDENCE, *other_cols)).alias("best")
        per_match = df.groupBy("match_id").agg(
            latest, F.bool_or("was_listed").alias("was_listed")
        )
        return per_match.select("match_id", "best.*", "was_listed")

    def _upsert(self, df: DataFrame, label: str = "") -> None:
        has_id = F.col("match_id").isNotNull()
        self._unidentified.add(df.filter(~has_id), label)
        self._table.add(self._best_per_match(df.filter(has_id)), label)

    def initialize(self, matches: DataFrame) -> None:
        """Seed the table with the matches known before any file load. Later calls are no-ops."""
        initial_matches = matches.withColumn("was_listed", F.lit(True))
        self._upsert(schemas.padded(initial_matches, self._schema), "initial")

    def load(self, lines: DataFrame) -> None:
        """Upsert the matches parsed from landed CSV lines."""
        matches = landed.load_declared(lines, schemas.MATCH, with_origin=True)
        self._upsert(matches.withColumn("was_listed", F.lit(False)))

    def read(self) -> DataFrame:
        """Return the matches, each with a ``status`` of ``kept``, ``updated`` or ``inserted``."""
        status = (
            F.when(F.col("file_name").isNull(), "kept")
            .when(F.col("was_listed"), "updated")
            .otherwise("inserted")
        )
        return self._table.read().withColumn("status", status).drop("was_listed")

    def unidentified(self) -> DataFrame:
        """Return the distinct rows quarantined for having a null match id."""
        return self._unidentified.read().drop("was_listed").distinct()


class IncrementalVenueScores:
    """Venue scores updated incrementally from each new load of deliveries.

    Scores are stored per match, because a match may span loads and a venue's highest score cannot
    be updated without all of its match totals. Venues are joined at read time, so a match row may
    arrive after its deliveries.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "match_id bigint, score bigint"
        self._scores = IncrementalTable(spark, path, schema, sum_by("match_id"))

    def apply(self, load_id: str, deliveries: DataFrame) -> bool:
        """Apply a load unless ``load_id`` was already applied. Return whether it was new."""
        return self._scores.add(match_runs(deliveries), f"load-{load_id}")

    def read(self, matches: DataFrame, as_of_load_id: str | None = None) -> DataFrame:
        """Return the current venue scores, or the scores as of the given load."""
        as_of = None if as_of_load_id is None else f"load-{as_of_load_id}"
        return summarize_venues(join_venues(self._scores.read(as_of), matches))


def publish_season_deliveries_query(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the prepared deliveries by season, reload the latest and summarize each season."""
    archive = Archive(spark, data_dir)
    table = SeasonDeliveries(
        spark, store_dir or new_scratch_path(spark, "season-deliveries")
    )
    table.publish(archive.deliveries, archive.matches)
    latest_season = match_seasons(archive.matches).agg(F.max("season_year")).first()[0]
    if latest_season is not None:
        table.reload(latest_season, archive.deliveries, archive.matches)
    by_season = table.read().groupBy("season_year")
    return by_season.agg(
        F.count("*").alias("deliveries"),
        F.count_distinct("match_id").alias("matches"),
        F.sum(bat_runs()).alias("total_runs"),
        F.count_if("high_impact").alias("high_impact_balls"),
    )


def merge_delivery_corrections_query(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge the scorers' corrections into a stored copy of the deliveries and return the result."""
    archive = Archive(spark, data_dir)
    table = CorrectedDeliveries(
        spark, store_dir or new_scratch_path(spark, "corrected-deliveries")
    )
    table.initialize(archive.deliveries)
    table.merge(archive.corrections)
    return table.read().select(*DELIVERY_KEY, *SCORING_COLUMNS, "corrected")


def upsert_match_files_query(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the landed match files into a stored table and return each match with its status."""
    archive = Archive(spark, data_dir)
    table = MatchUpsertTable(
        spark, store_dir or new_scratch_path(spark, "match-register")
    )
    table.initialize(archive.matches)
    table.load(archive.read("match_csv"))
    return table.read().select(
        "match_id",
        "match_sk",
        "match_date",
        "season_year",
        "team1",
        "team2",
        "venue_name",
        "match_winner",
        "win_margin",
        "status",
    )


def incremental_venue_scores_query(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    middle_year: int = 2022,
) -> DataFrame:
    """Return venue scores after each of three incremental loads.

    The loads contain the deliveries received before, during and after ``middle_year``. Deliveries
    with a null ``received_at`` belong to the last load.
    """
    archive = Archive(spark, data_dir)
    table = IncrementalVenueScores(
        spark, store_dir or new_scratch_path(spark, "venue-scores")
    )
    received_at = F.col("received_at")
    start, end = (
        F.lit(f"{middle_year + n}-01-01").cast("timestamp_ntz") for n in (0, 1)
    )
    load_filters = {
        1: received_at < start,
        2: (received_at >= start) & (received_at < end),
        3: (received_at >= end) | received_at.isNull(),
    }
    snapshots = []
    for load_no, is_in_load in load_filters.items():
        table.apply(str(load_no), archive.deliveries.filter(is_in_load))
        scores = table.read(archive.matches, str(load_no))
        snapshots.append(scores.select(F.lit(load_no).alias("load_no"), "*"))
    return reduce(DataFrame.union, snapshots)
