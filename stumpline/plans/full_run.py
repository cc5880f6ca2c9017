"""End-to-end pipeline that builds an archive, views and reports from the five CSV exports."""

from collections.abc import Collection, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.functions.cricket import INNINGS_KEY
from stumpline.operators.prepare import prepare_tables
from stumpline.plans import analyses
from stumpline.plans.importing import CsvExports, import_exports
from stumpline.plans.views import register_views
from stumpline.session import run_concurrently
from stumpline.sources.archive import Tables
from stumpline.sources.folders import exists, write_once

_SUMMARY_TYPES = {
    "label": "string",
    "detail": "string",
    "value1": "double",
    "value2": "double",
}
# Each report's source columns for the digest, in _SUMMARY_TYPES order.
_SUMMARY_COLUMNS = {
    "season_run_scorers": ("player_name", "season_year", "total_runs", None),
    "powerplay_economy": ("player_name", None, "avg_runs_per_ball", "total_wickets"),
    "toss_impact": ("match_id", "match_outcome", None, None),
    "runs_in_wins": ("player_name", None, "avg_runs_in_wins", "innings_played"),
    "venue_scores": ("venue_name", None, "average_score", "highest_score"),
    "dismissal_types": ("out_type", None, "frequency", None),
    "team_toss_performance": ("team1", None, "matches_played", "wins_after_toss"),
}
# Groups of reports that can share materialized aggregates.
_SCORING_REPORTS = {"innings_totals", "venue_scores", "dismissal_types"}
_BATTING_REPORTS = {"season_run_scorers", "runs_in_wins"}


def build_standard_reports(
    tables: Tables, due: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Return the innings totals and seven analyses by name, each with its own schema and ordering.

    ``due`` names the reports that are about to run. Aggregates they share are materialized
    eagerly so that each report does not rescan the deliveries.
    """
    deliveries = tables.deliveries
    matches = tables.matches
    player_dfs = (tables.appearances, tables.players)
    by_innings = by_out_type = batting = None
    if len(_SCORING_REPORTS.intersection(due)) > 1:
        by_innings, by_out_type = analyses.materialize_scoring_totals(
            deliveries, INNINGS_KEY
        )
    if len(_BATTING_REPORTS.intersection(due)) > 1:
        batting = analyses.materialize_batting_totals(deliveries, tables.appearances)
    return {
        "innings_totals": analyses.innings_totals(deliveries, by_innings=by_innings),
        "season_run_scorers": analyses.season_run_scorers(
            deliveries, matches, *player_dfs, batting=batting
        ),
        "powerplay_economy": analyses.powerplay_economy(deliveries, *player_dfs),
        "toss_impact": analyses.toss_impact(matches),
        "runs_in_wins": analyses.runs_in_wins(
            deliveries, matches, *player_dfs, batting=batting
        ),
        "venue_scores": analyses.venue_scores(deliveries, matches, scoring=by_innings),
        "dismissal_types": analyses.dismissal_types(
            deliveries, by_out_type=by_out_type
        ),
        "team_toss_performance": analyses.team_toss_performance(matches),
    }


def run_analysis(
    spark: SparkSession,
    exports: CsvExports,
    output_dir: str,
    as_of: date | None = None,
    options: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Import the exports, register the prepared views, then write and return the standard reports.

    The tables are read with the CSV reader ``options`` and stored in ``<output_dir>/archive``. Each
    report is written as Parquet to ``<output_dir>/<name>``, with file names following its sort
    order. Rerunning with the same directory writes only the missing outputs.
    """
    tables = import_exports(spark, exports, f"{output_dir}/archive", options)
    register_views(prepare_tables(tables, as_of))
    shared_agg_reports = _SCORING_REPORTS | _BATTING_REPORTS
    missing = [
        name for name in shared_agg_reports if not exists(spark, f"{output_dir}/{name}")
    ]
    reports = build_standard_reports(tables, due=missing)

    def write(name: str) -> DataFrame:
        return write_once(spark, f"{output_dir}/{name}", lambda: reports[name])

    return dict(
        zip(
            reports, run_concurrently(spark, [partial(write, name) for name in reports])
        )
    )


def digest(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the seven analyses into ``analysis, label, detail, value1, value2`` rows.

    A single long-format table is easy to load into a dashboard and to compare between runs.
    """

    def to_long_format(name: str) -> DataFrame:
        columns = [
            (F.col(source) if source else F.lit(None)).cast(dtype).alias(target)
            for source, (target, dtype) in zip(
                _SUMMARY_COLUMNS[name], _SUMMARY_TYPES.items()
            )
        ]
        return reports[name].select(F.lit(name).alias("analysis"), *columns)

    return reduce(DataFrame.union, map(to_long_format, _SUMMARY_COLUMNS))
