"""Cleaning and enrichment steps applied between loading and analysis.

Each step is idempotent and leaves unrelated columns unchanged. Steps that assign labels fall
back to the last label when the input is null.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stumpline.functions import cricket
from stumpline.functions.text import normalize_name
from stumpline.operators.skew import (
    SALT_BUCKETS_COL,
    join_summary_by_key,
    with_salt_buckets,
)
from stumpline.sources.archive import Tables

Step = Callable[[DataFrame], DataFrame]

# Narrow columns that vary within an over, hashed to compute the salt.
_SALT_HASH_COLUMNS = ("ball_id", "striker", "runs_scored", "received_at")


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def lbw_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return deliveries flagged as leg before wicket, regardless of ``out_type``."""
    return deliveries.filter(F.col("lbw"))


def filter_legal_deliveries(deliveries: DataFrame) -> DataFrame:
    """Drop wides and no-balls, including any runs or dismissals recorded on them."""
    return deliveries.filter(cricket.is_legal())


def filter_powerplay_deliveries(
    deliveries: DataFrame, last_over: int = cricket.LAST_POWERPLAY_OVER
) -> DataFrame:
    """Return deliveries up to and including ``last_over``."""
    return deliveries.filter(cricket.is_powerplay(last_over))


def running_total(
    deliveries: DataFrame,
    enrich_overs: Step = _identity,
    *,
    keep_partitions: bool = False
) -> DataFrame:
    """Add ``running_total_runs``, the innings' cumulative runs off the bat at the end of each over.

    Null match or innings keys are grouped like any other value, and null overs sort first. A
    normal-sized innings is summed in a single task. A skewed innings is salted, with its per-over
    totals replicated to each salt bucket. The plan is lazy and independent of data size.

    ``enrich_overs`` may add columns to the per-over aggregates; these are joined in the same shuffle.
    ``keep_partitions`` is for callers that always use the total; see ``join_summary_by_key``.
    """
    running_window = (
        Window.partitionBy(*cricket.INNINGS_KEY)
        .orderBy("over_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    runs_sum = F.sum("runs_scored")
    rows = with_salt_buckets(deliveries.drop("running_total_runs"), cricket.INNINGS_KEY)
    overs = rows.groupBy(*cricket.OVER_KEY, SALT_BUCKETS_COL).agg(
        runs_sum.alias("runs"), F.count("*").alias("balls")
    )
    enriched = enrich_overs(overs)
    if enriched.columns == overs.columns:
        # Without enrichment columns, only salted innings need the per-over aggregates.
        enriched = enriched.filter(F.col(SALT_BUCKETS_COL) > 1)
    totals = enriched.withColumn(
        "running_total_runs", F.sum("runs").over(running_window)
    )
    with_totals = join_summary_by_key(
        rows,
        totals.drop("runs", "balls"),
        group=cricket.INNINGS_KEY,
        key="over_id",
        telling=[name for name in _SALT_HASH_COLUMNS if name in deliveries.columns],
        running={"running_total_runs": runs_sum},
        keep_partitions=keep_partitions,
    )
    return with_totals.select(
        *dict.fromkeys([*deliveries.columns, *with_totals.columns])
    )


def flag_high_impact(
    deliveries: DataFrame, runs_threshold: int = cricket.HIGH_IMPACT_RUNS
) -> DataFrame:
    """Add ``high_impact``: a bowler's wicket, or more than ``runs_threshold`` runs including extras."""
    return deliveries.withColumn("high_impact", cricket.is_high_impact(runs_threshold))


def add_date_parts(matches: DataFrame) -> DataFrame:
    """Add ``year``, ``month`` and ``day`` from the match date, regardless of the season."""
    extractors = {"year": F.year, "month": F.month, "day": F.dayofmonth}
    return matches.withColumns(
        {name: extract("match_date") for name, extract in extractors.items()}
    )


def categorize_win_margin(
    matches: DataFrame, medium: int = 50, high: int = 100
) -> DataFrame:
    """Add ``win_margin_category``, using the same thresholds for run and wicket margins."""
    margin = F.col("win_margin")
    category = (
        F.when(margin >= high, "High").when(margin >= medium, "Medium").otherwise("Low")
    )
    return matches.withColumn("win_margin_category", category)


def label_toss_result(matches: DataFrame) -> DataFrame:
    """Add ``toss_match_winner``: ``Yes`` if the toss winner won the match, else ``No``."""
    label = F.when(cricket.toss_winner_won(), "Yes").otherwise("No")
    return matches.withColumn("toss_match_winner", label)


def normalize_names(players: DataFrame) -> DataFrame:
    """Normalize ``player_name`` to lower-case ASCII letters, digits and spaces."""
    return players.withColumn("player_name", normalize_name("player_name"))


def fill_missing(players: DataFrame, default: str = "unknown") -> DataFrame:
    """Fill nulls in ``batting_hand`` and ``bowling_skill``. Placeholders such as ``N/A`` are kept."""
    return players.fillna(default, subset=["batting_hand", "bowling_skill"])


def classify_batting_style(
    players: DataFrame, *, ignore_case: bool = False
) -> DataFrame:
    """Add ``batting_style``: ``Left-Handed`` if the hand mentions ``left``, else ``Right-Handed``.

    The published tables match case, which makes ``Left-hand bat`` right-handed. Pass
    ``ignore_case`` for the sensible reading.
    """
    hand = F.lower("batting_hand") if ignore_case else F.col("batting_hand")
    style = F.when(hand.contains("left"), "Left-Handed").otherwise("Right-Handed")
    return players.withColumn("batting_style", style)


def flag_veterans(appearances: DataFrame, min_age: int = 35) -> DataFrame:
    """Add ``veteran_status``: ``Veteran`` if at least ``min_age`` on match day, else ``Non-Veteran``."""
    is_veteran = F.col("age_as_on_match") >= min_age
    status = F.when(is_veteran, "Veteran").otherwise("Non-Veteran")
    return appearances.withColumn("veteran_status", status)


def add_years_since_season(
    appearances: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Add ``years_since_debut`` relative to ``as_of``, which defaults to the current date.

    Despite its name, the column counts from the row's season, not the player's debut season.
    """
    reference_date = F.lit(as_of) if as_of else F.current_date()
    return appearances.withColumn(
        "years_since_debut", F.try_subtract(F.year(reference_date), "season_year")
    )


def prepare_deliveries(
    deliveries: DataFrame,
    enrich_overs: Step = _identity,
    *,
    keep_partitions: bool = False
) -> DataFrame:
    """Filter to legal deliveries and add the running total and high-impact flag."""
    legal = filter_legal_deliveries(deliveries)
    return flag_high_impact(
        running_total(legal, enrich_overs, keep_partitions=keep_partitions)
    )


def prepare_matches(matches: DataFrame) -> DataFrame:
    """Add date parts, win margin category and toss result to the matches."""
    return label_toss_result(categorize_win_margin(add_date_parts(matches)))


def prepare_players(players: DataFrame) -> DataFrame:
    """Normalize player names, fill missing skills and add batting style."""
    return classify_batting_style(fill_missing(normalize_names(players)))


def prepare_appearances(appearances: DataFrame, as_of: date | None = None) -> DataFrame:
    """Add veteran status and years since the season to each appearance."""
    return add_years_since_season(flag_veterans(appearances), as_of)


def prepare_tables(tables: Tables, as_of: date | None = None) -> Tables:
    """Prepare all five tables for analysis. Teams pass through unchanged."""
    return Tables(
        deliveries=prepare_deliveries(tables.deliveries),
        matches=prepare_matches(tables.matches),
        players=prepare_players(tables.players),
        appearances=prepare_appearances(tables.appearances, as_of),
        teams=tables.teams,
    )
