"""Data for the six standard bar charts.

Ranking, aggregation and sorting run in Spark. Only the final bars are collected for the plotting
tool, one bounded batch at a time.
"""

import logging
from collections.abc import Callable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.operators.ordered import RunningSum, with_running
from stumpline.operators.tally import Tally
from stumpline.plans import analyses
from stumpline.sources.archive import Archive, Tables
from stumpline.sources.export import MAX_LOCAL_ROWS
from stumpline.sources.workspace import write_scratch

_log = logging.getLogger(__name__)

ChartCallback = Callable[[str, pd.DataFrame], object]

# Maps each chart to its (label, series, value) source columns.
CHARTS = {
    "most_economical_bowlers": ("player_name", None, "avg_runs_per_ball"),
    "toss_outcome_counts": ("toss_winner", "match_outcome", "matches"),
    "top_scorers_in_wins": ("player_name", None, "avg_runs_in_wins"),
    "venue_scores": ("venue_name", None, "average_score"),
    "dismissal_types": ("out_type", None, "frequency"),
    "team_toss_performance": ("team1", None, "wins_after_toss"),
}
_ASCENDING_CHART = "most_economical_bowlers"


def _to_chart_bars(chart: str, df: DataFrame) -> DataFrame:
    label_col, series_col, value_col = CHARTS[chart]
    return df.select(
        F.lit(chart).alias("chart"),
        F.col(label_col).alias("label"),
        (F.col(series_col) if series_col else F.lit(None))
        .cast("string")
        .alias("series"),
        F.col(value_col).cast("double").alias("value"),
    )


def chart_bars(
    deliveries: DataFrame,
    matches: DataFrame,
    appearances: DataFrame,
    players: DataFrame,
    scoring: tuple[Tally, Tally] | None = None,
) -> DataFrame:
    """Return ``chart, position, label, series, value`` for every bar, numbered best first.

    Rows with a null label or value are dropped. Passing ``scoring``, the result of
    ``analyses.materialize_scoring_totals`` by match, avoids a deliveries scan for two charts.
    """
    by_match, by_out_type = scoring or (None, None)
    economy = analyses.powerplay_economy(deliveries, appearances, players)
    averages_in_wins = analyses.runs_in_wins(deliveries, matches, appearances, players)
    # Skip per-report sorts: all bars are sorted below, and Spark keeps sorts under a union.
    venues = analyses.venue_scores(deliveries, matches, scoring=by_match, ordered=False)
    dismissals = analyses.dismissal_types(
        deliveries, by_out_type=by_out_type, ordered=False
    )
    results = {
        "most_economical_bowlers": analyses.most_economical_bowlers(economy),
        "toss_outcome_counts": analyses.toss_outcome_counts(matches),
        "top_scorers_in_wins": analyses.top_scorers_in_wins(averages_in_wins),
        "venue_scores": venues,
        "dismissal_types": dismissals,
        "team_toss_performance": analyses.team_toss_performance(matches, ordered=False),
    }
    bars = reduce(
        DataFrame.union, (_to_chart_bars(chart, df) for chart, df in results.items())
    )
    sort_key = F.when(F.col("chart") == _ASCENDING_CHART, F.col("value")).otherwise(
        -F.col("value")
    )
    numbered = with_running(
        bars.dropna(subset=["label", "value"]),
        keys=["chart"],
        order=[sort_key, "label", "series"],
        position=RunningSum(F.lit(1)),
    )
    return numbered.select(
        "chart", F.col("position").cast("int"), "label", "series", "value"
    )


def export_charts(
    bars: DataFrame, batch_size: int = MAX_LOCAL_ROWS
) -> Iterator[tuple[str, pd.DataFrame]]:
    """Yield materialized ``chart_bars`` as pandas DataFrames, by chart and in position order.

    Each batch has at most ``batch_size`` rows and is collected lazily. A chart with no bars
    yields one empty DataFrame.
    """
    bar_counts = dict(bars.groupBy("chart").count().collect())
    for chart in CHARTS:
        for offset in range(0, bar_counts.get(chart, 1), batch_size):
            in_batch = F.col("position").between(offset + 1, offset + batch_size)
            batch = bars.filter((F.col("chart") == chart) & in_batch)
            yield chart, batch.toArrow().sort_by("position").to_pandas()


def log_bars(chart: str, bars: pd.DataFrame) -> None:
    """Log a chart's bars. This is the default callback for callers without a plotting tool."""
    _log.info("%s\n%s", chart, bars)


def deliver_charts(
    tables: Tables,
    receive: ChartCallback = log_bars,
    scoring: tuple[Tally, Tally] | None = None,
) -> DataFrame:
    """Call ``receive`` with each batch from ``export_charts`` and return the materialized bars."""
    player_tables = (tables.appearances, tables.players)
    bars = chart_bars(tables.deliveries, tables.matches, *player_tables, scoring)
    bars = write_scratch(bars, "chart-bars")
    for chart, batch in export_charts(bars):
        receive(chart, batch)
    return bars


def chart_data_export_query(
    spark: SparkSession, data_dir: str, receive: ChartCallback = log_bars
) -> DataFrame:
    """Export the bars of the six standard charts to a plotting callback and return them."""
    return deliver_charts(Archive(spark, data_dir).tables, receive)
