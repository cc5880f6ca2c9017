"""Import the five CSV exports into an archive so that later runs do not need the CSV files."""

from collections.abc import Mapping
from dataclasses import astuple, dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.functions.numeric import coalesce_to_zero
from stumpline.plans.analyses import materialize_scoring_totals
from stumpline.plans.charts import ChartCallback, deliver_charts, log_bars
from stumpline.plans.views import publish_archive
from stumpline.session import run_concurrently
from stumpline.sources.archive import CORE_TABLES, TABLE_SCHEMAS, Archive, Tables
from stumpline.sources.csv_files import read_declared, read_inferred
from stumpline.sources.folders import get_total_bytes, write_once

_DECLARED_SCHEMA_TABLES = ("match_info", "player_match")


@dataclass(frozen=True)
class CsvExports:
    """Paths to the five exports. Each is a CSV file with a header, or a directory of such files."""

    deliveries: str
    matches: str
    players: str
    appearances: str
    teams: str


def import_exports(
    spark: SparkSession,
    exports: CsvExports,
    archive_dir: str,
    options: Mapping[str, str] | None = None,
) -> Tables:
    """Write the exports to an archive and return its tables. ``options`` go to the CSV reader.

    Matches and appearances use declared schemas; the other schemas are inferred. Existing tables
    are skipped, so the import is resumable and idempotent. Raises an error if an existing table
    was imported from an export of a different size or with different options.
    """
    options = dict(options or {})

    def import_table(table: str, path: str) -> DataFrame:
        read_csv = read_declared if table in _DECLARED_SCHEMA_TABLES else read_inferred
        return write_once(
            spark,
            f"{archive_dir}/{table}.parquet",
            partial(read_csv, spark, path, TABLE_SCHEMAS[table], **options),
            origin=f"{get_total_bytes(spark, path)} bytes read with {sorted(options.items())}",
        )

    tasks = [
        partial(import_table, *source) for source in zip(CORE_TABLES, astuple(exports))
    ]
    return Tables(*run_concurrently(spark, tasks))


def build_archive_overview(
    spark: SparkSession,
    archive_dir: str,
    as_of: date | None = None,
    on_chart: ChartCallback = log_bars,
) -> DataFrame:
    """Summarize an imported archive as of the given date, which defaults to today.

    Publishes the views and passes the charts to ``on_chart``. Returns ``section, label, series,
    value`` for every bar, and row counts by ``stored`` table, ``view``, ``match_month`` and
    ``years_since_debut``. A large count for a null month suggests an incorrect date format.
    """
    archive = Archive(spark, archive_dir)
    views = publish_archive(spark, archive_dir, as_of)
    # Scan the largest view once to get both its row count and the data for two charts.
    by_match, by_out_type = materialize_scoring_totals(
        spark.table("ball_by_ball"), ["match_id"]
    )
    other_views = [view for view in views if view != "ball_by_ball"]

    def count_rows(
        section: str, name: str, df: DataFrame, count_expr: Column
    ) -> DataFrame:
        return df.agg(F.lit(section), F.lit(name), F.lit(None), count_expr)

    def count_rows_by(section: str, label: Column, view: str) -> DataFrame:
        counts = spark.table(view).groupBy(label.cast("string").alias("label")).count()
        return counts.select(F.lit(section), "label", F.lit(None), "count")

    month = F.when(
        F.col("year").isNotNull(), F.format_string("%04d-%02d", "year", "month")
    )
    bars = deliver_charts(archive.tables, on_chart, (by_match, by_out_type))
    sections = [
        bars.drop("position").withColumnRenamed("chart", "section"),
        *(
            count_rows("stored", table, archive.read(table), F.count("*"))
            for table in CORE_TABLES
        ),
        count_rows(
            "view", "ball_by_ball", by_out_type.rows, coalesce_to_zero(F.sum("balls"))
        ),
        *(
            count_rows("view", view, spark.table(view), F.count("*"))
            for view in other_views
        ),
        count_rows_by("match_month", month, "match"),
        count_rows_by("years_since_debut", F.col("years_since_debut"), "player_match"),
    ]
    return reduce(DataFrame.union, sections)
