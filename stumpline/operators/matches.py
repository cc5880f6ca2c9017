"""Resolve per-match values from a match table that may have duplicate or conflicting rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _aggregate_by_match(matches: DataFrame, agg_expr: Column) -> DataFrame:
    return (
        matches.filter(F.col("match_id").isNotNull()).groupBy("match_id").agg(agg_expr)
    )


def match_seasons(matches: DataFrame) -> DataFrame:
    """``match_id, season_year``: the latest recorded season of each match that has one."""
    non_null = matches.filter(F.col("season_year").isNotNull())
    return _aggregate_by_match(non_null, F.max("season_year").alias("season_year"))


def match_dates(matches: DataFrame) -> DataFrame:
    """Return ``match_id, match_date`` with the latest date of each match that has one."""
    non_null = matches.filter(F.col("match_date").isNotNull())
    return _aggregate_by_match(non_null, F.max("match_date").alias("match_date"))


def match_venues(matches: DataFrame) -> DataFrame:
    """Return ``match_id, venue_name`` with each match's first non-null venue in code point order."""
    non_null = matches.filter(F.col("venue_name").isNotNull())
    return _aggregate_by_match(non_null, F.min("venue_name").alias("venue_name"))


def get_consistent_matches(
    matches: DataFrame,
    extra_check_cols: Sequence[str] = (),
    summaries: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per match that has two different teams and no conflicting records.

    A match's rows must agree on ``team1``, ``team2``, ``match_winner`` and ``extra_check_cols``.
    Null conflicts with any non-null value. ``summaries`` are additional per-match aggregates.
    """
    checked_fields = F.struct("team1", "team2", "match_winner", *extra_check_cols)
    return (
        matches.filter(F.col("match_id").isNotNull())
        .groupBy("match_id")
        .agg(
            F.min(checked_fields).alias("_story"),
            F.max(checked_fields).alias("_other_story"),
            *summaries
        )
        .filter(F.col("_story") == F.col("_other_story"))
        .select("*", "_story.*")
        .drop("_story", "_other_story")
        .filter(F.col("team1") != F.col("team2"))
    )


def get_decided_games(matches: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct, null-free results where the teams differ and one of them is the winner."""
    is_decided = (F.col("team1") != F.col("team2")) & (
        F.col("match_winner").isin(F.col("team1"), F.col("team2"))
    )
    results = matches.select("match_id", "team1", "team2", "match_winner", *extra_cols)
    return results.filter(is_decided).dropna().distinct()


def unpivot_teams(matches: DataFrame) -> DataFrame:
    """Unpivot each match into two ``team, opponent`` rows with non-null ``won`` and ``lost`` flags."""

    def build_team_struct(team_col: str, opponent_col: str) -> Column:
        return F.struct(
            F.col(team_col).alias("team"), F.col(opponent_col).alias("opponent")
        )

    unpivoted = matches.select(
        "*",
        F.inline(
            F.array(
                build_team_struct("team1", "team2"), build_team_struct("team2", "team1")
            )
        ),
    )
    return unpivoted.drop("team1", "team2").withColumns(
        {
            "won": F.col("team").eqNullSafe(F.col("match_winner")),
            "lost": F.col("opponent").eqNullSafe(F.col("match_winner")),
        }
    )


def in_match_range(rows: DataFrame) -> Column:
    """Return a range predicate on ``match_id``, eagerly computing its bounds from ``rows``.

    Ids increase over time and tables are stored in ingestion order, so applying this filter
    before an exact join lets the scan skip most historical data.
    """
    min_id, max_id = rows.agg(F.min("match_id"), F.max("match_id")).first()
    return F.col("match_id").between(
        F.lit(min_id).cast("bigint"), F.lit(max_id).cast("bigint")
    )
