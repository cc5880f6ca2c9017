"""Incremental loading of landed CSV files and refresh of the standard reports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.operators.skew import salted_join
from stumpline.plans.analyses import season_runs
from stumpline.plans.full_run import build_standard_reports
from stumpline.session import run_concurrently
from stumpline.sources import landed, schemas
from stumpline.sources.archive import TABLE_SCHEMAS, Archive, Tables
from stumpline.sources.store import IncrementalTable
from stumpline.sources.workspace import new_scratch_path, write_scratch

# Maps each incrementally loaded table to its landing table and loader function.
_FEEDS = {
    "ball_by_ball": ("ball_csv", landed.load_inferred),
    "match_info": ("match_csv", landed.load_declared),
    "player_match": ("player_match_csv", landed.load_declared),
    "player": ("player_csv", landed.load_inferred),
}


class RefreshedArchive:
    """A base archive combined with the rows from files that landed after it was created.

    New rows are stored in ``store_dir``; the base archive is neither copied nor modified. Each row
    records its source file, so loaded-file tracking stays consistent with the data after a crash.
    """

    def __init__(self, base: Archive, store_dir: str):
        metadata_ddl = "file_name string, line_no bigint, landed_at timestamp_ntz"
        self._base = base
        self._store_dir = store_dir
        self._schemas = {
            table: schemas.extend_schema(TABLE_SCHEMAS[table], metadata_ddl)
            for table in _FEEDS
        }
        self._added = {
            table: IncrementalTable(base.spark, f"{store_dir}/{table}", schema)
            for table, schema in self._schemas.items()
        }

    def load(self, landing: Archive) -> None:
        """Append rows from the four landing tables, skipping files that are already loaded."""

        def load_table(table: str) -> None:
            source, loader = _FEEDS[table]
            loaded_files = self._added[table].read().select("file_name").distinct()
            loaded_files = write_scratch(loaded_files, "loaded-files")
            new_lines = salted_join(
                landing.read(source), loaded_files, ["file_name"], "anti"
            )
            if not landed.filter_data_lines(new_lines).isEmpty():
                new_rows = loader(new_lines, TABLE_SCHEMAS[table], with_origin=True)
                self._added[table].add(schemas.padded(new_rows, self._schemas[table]))

        run_concurrently(
            self._base.spark, [partial(load_table, table) for table in _FEEDS]
        )

    def _appended(self, table: str) -> DataFrame:
        return self._base.read(table).union(
            self._added[table].read().drop(*landed.SOURCE_METADATA_COLUMNS)
        )

    def _matches(self) -> DataFrame:
        updates = self._added["match_info"].read().filter(F.col("match_id").isNotNull())
        latest_record = F.max_by(
            F.struct(*schemas.MATCH.names),
            F.struct("landed_at", *landed.SOURCE_METADATA_COLUMNS),
        )
        latest_updates = (
            updates.groupBy("match_id")
            .agg(latest_record.alias("newest"))
            .select("newest.*")
        )
        updated_ids = updates.select("match_id").distinct()
        return latest_updates.unionByName(
            salted_join(self._base.matches, updated_ids, ["match_id"], "anti")
        )

    @property
    def tables(self) -> Tables:
        """The current tables, with matches upserted and all other new rows appended.

        The latest landed record for a match replaces all existing rows with its ``match_id``.
        """
        return Tables(
            deliveries=self._appended("ball_by_ball"),
            matches=self._matches(),
            players=self._appended("player"),
            appearances=self._appended("player_match"),
            teams=self._base.teams,
        )

    def unidentified_matches(self) -> DataFrame:
        """Return match records excluded for a null ``match_id``, with source file and line."""
        return self._added["match_info"].read().filter(F.col("match_id").isNull())

    def renew_reports(self) -> dict[str, DataFrame]:
        """Rebuild the standard reports, overwrite them under ``reports`` and return them."""
        spark = self._base.spark
        reports = build_standard_reports(self.tables)

        def write_report(name: str) -> DataFrame:
            path = f"{self._store_dir}/reports/{name}"
            return IncrementalTable(spark, path, reports[name].schema).replace(
                reports[name]
            )

        return dict(
            zip(
                reports,
                run_concurrently(
                    spark, [partial(write_report, name) for name in reports]
                ),
            )
        )


def season_run_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two season run tables, marking rows ``added``, ``removed``, ``same`` or ``changed``."""
    combined = before.withColumn("is_new", F.lit(False)).unionByName(
        after.withColumn("is_new", F.lit(True))
    )
    is_new = F.col("is_new")
    runs_before, runs_after = (
        F.max(F.when(condition, F.col("total_runs"))) for condition in (~is_new, is_new)
    )
    status = (
        F.when(F.bool_and(is_new), "added")
        .when(F.bool_and(~is_new), "removed")
        .when(runs_before.eqNullSafe(runs_after), "same")
        .otherwise("changed")
    )
    return combined.groupBy("player_name", "season_year").agg(
        runs_before.alias("runs_before"),
        runs_after.alias("runs_after"),
        status.alias("status"),
    )


def refresh_from_landed_files_query(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Load the landed files, refresh the reports and return the changes in season run totals.

    Landing tables are read from ``landing_dir``, which defaults to ``data_dir``.
    """
    base = Archive(spark, data_dir)
    refreshed = RefreshedArchive(
        base, store_dir or new_scratch_path(spark, "refreshed-archive")
    )
    refreshed.load(Archive(spark, landing_dir or data_dir))
    before = season_runs(base.deliveries, base.matches, base.appearances, base.players)
    return season_run_changes(before, refreshed.renew_reports()["season_run_scorers"])
