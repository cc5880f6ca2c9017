"""Season, venue and calendar summaries."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stumpline.functions import cricket
from stumpline.functions.nulls import all_not_null
from stumpline.functions.numeric import coalesce_to_zero, safe_divide, wilson_interval
from stumpline.functions.text import normalize_label
from stumpline.operators.matches import match_seasons
from stumpline.operators.prepare import categorize_win_margin, filter_legal_deliveries
from stumpline.operators.skew import join_summary
from stumpline.operators.tally import Tally
from stumpline.sources.archive import Archive

CATCHES = ("caught", "caught and bowled")
TOSS_DECISIONS = ("bat", "field")


def season_leaders(
    deliveries: DataFrame, matches: DataFrame, places: int = 10
) -> DataFrame:
    """Rank each season's top run scorers, wicket takers and catchers. Ties share a rank."""

    def build_metric_struct(
        leaderboard: str, player_column: str, amount: Column
    ) -> Column:
        return F.struct(
            F.lit(leaderboard).alias("board"),
            F.col(player_column).alias("player_id"),
            amount.cast("int").alias("amount"),
        )

    metrics = F.array(
        build_metric_struct("runs", "striker", F.col("runs_scored")),
        build_metric_struct("wickets", "bowler", F.col("bowler_wicket")),
        build_metric_struct(
            "catches", "fielder", normalize_label("out_type").isin(*CATCHES)
        ),
    )
    per_match = (
        deliveries.select("match_id", F.inline(metrics))
        .filter(all_not_null("player_id") & (F.col("amount") != 0))
        .groupBy("match_id", "board", "player_id")
        .agg(F.sum("amount").alias("total"))
    )
    # The rank filter lets each task send only its local top rows to this window's shuffle.
    rank_window = Window.partitionBy("season_year", "board").orderBy(F.desc("total"))
    return (
        join_summary(per_match, match_seasons(matches), ["match_id"])
        .groupBy("season_year", "board", "player_id")
        .agg(F.sum("total").alias("total"))
        .filter(F.col("total") > 0)
        .withColumn("place", F.rank().over(rank_window))
        .filter(F.col("place") <= places)
    )


def fielding_records(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Count catches, stumpings and run-outs for each fielder and season with at least one."""
    out_type = normalize_label("out_type")
    per_match = Tally.of(
        deliveries.filter(
            all_not_null("fielder") & out_type.isin(*CATCHES, "stumped", "run out")
        ),
        ["match_id", F.col("fielder").alias("player_id")],
        catches=F.count_if(out_type.isin(*CATCHES)),
        stumpings=F.count_if(out_type == "stumped"),
        run_outs=F.count_if(out_type == "run out"),
    )
    with_season = join_summary(per_match.rows, match_seasons(matches), ["match_id"])
    return Tally(with_season, per_match.measures).by("season_year", "player_id").rows


def scoring_rollup(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Roll up scoring on legal deliveries by season, country and venue, with subtotals.

    ``level`` is the number of grouping columns for the row, which distinguishes a subtotal
    from a group with a null key.
    """
    hierarchy = ["season_year", "country_name", "venue_name"]
    per_match = Tally.of(
        filter_legal_deliveries(deliveries),
        ["match_id"],
        balls=F.count("*"),
        runs=F.sum(cricket.bat_runs()),
        boundaries=F.count_if(F.col("runs_scored").isin(4, 6)),
        wickets=F.count_if("bowler_wicket"),
    ).join(matches, on=["match_id"], bring=hierarchy)
    totals = per_match.rows.rollup(*hierarchy).agg(
        (len(hierarchy) - F.bit_count(F.grouping_id())).alias("level"),
        F.count_distinct("match_id").alias("matches"),
        *(F.sum(name).alias(name) for name in per_match.measures),
    )
    return totals.select(
        "level", *hierarchy, "balls", "matches", "runs", "boundaries", "wickets"
    )


def toss_decision_by_venue(matches: DataFrame, z: float = 1.96) -> DataFrame:
    """Compute the win rate of each toss decision per venue and across all venues.

    ``rate_low`` and ``rate_high`` are the Wilson interval bounds, which remain reliable for
    venues with few matches.
    """
    tosses = (
        matches.withColumn("decision", normalize_label("toss_name"))
        .filter(F.col("decision").isin(*TOSS_DECISIONS))
        .select("match_id", "venue_name", "decision", "toss_winner", "match_winner")
        .dropna()
        .distinct()
    )
    per_venue = Tally.of(
        tosses,
        ["venue_name", "decision"],
        matches=F.count("*"),
        wins=F.count_if(cricket.toss_winner_won()),
    )
    win_rate = safe_divide("wins", "matches")
    # At most two rows, one per toss decision, so this is safe to broadcast.
    overall_rates = per_venue.by("decision").rows.select(
        "decision", win_rate.alias("overall_rate")
    )
    low, high = wilson_interval(F.col("wins"), F.col("matches"), z)
    return per_venue.rows.join(F.broadcast(overall_rates), "decision").select(
        *per_venue.rows.columns,
        win_rate.alias("win_rate"),
        low.alias("rate_low"),
        high.alias("rate_high"),
        "overall_rate",
    )


def margin_calendar(matches: DataFrame) -> DataFrame:
    """Count win margin categories and toss-winner wins for every month in the match date range.

    The unpartitioned windows process only one row per month, regardless of the match count.
    """
    count_exprs = {
        "matches": F.count("*"),
        **{
            f"{category.lower()}_margin": F.count_if(
                F.col("win_margin_category") == category
            )
            for category in ("High", "Medium", "Low")
        },
        "toss_wins": F.count_if(cricket.toss_winner_won()),
    }
    month_index = (12 * F.year("match_date") + F.month("match_date") - 1).alias(
        "played_in"
    )
    dated_matches = categorize_win_margin(matches).filter(all_not_null("match_date"))
    monthly_counts = Tally.of(dated_matches, [month_index], **count_exprs).rows

    # Fill gaps by exploding each month with matches into itself and the empty months after it.
    gap_end = F.lead("played_in").over(Window.orderBy("played_in")) - 1
    has_matches = F.col("month_no") == F.col("played_in")
    calendar = (
        monthly_counts.withColumn("until", F.coalesce(gap_end, "played_in"))
        .withColumn("month_no", F.explode(F.sequence("played_in", "until")))
        .withColumns(
            {
                name: coalesce_to_zero(F.when(has_matches, F.col(name)))
                for name in count_exprs
            }
        )
    )
    window_12m = Window.orderBy("month_no").rowsBetween(-11, 0)
    rolling_rate = safe_divide(
        F.sum("toss_wins").over(window_12m), F.sum("matches").over(window_12m)
    )
    return calendar.select(
        F.floor(F.col("month_no") / 12).cast("int").alias("year"),
        (F.pmod("month_no", 12) + 1).alias("month"),
        *count_exprs,
        rolling_rate.alias("toss_win_rate_12m"),
    )


def season_leaders_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top ten for runs, wickets and catches."""
    archive = Archive(spark, data_dir)
    return season_leaders(archive.deliveries, archive.matches)


def fielding_records_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catches, stumpings and run-outs per fielder and season."""
    archive = Archive(spark, data_dir)
    return fielding_records(archive.deliveries, archive.matches)


def scoring_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scoring by season, country and venue, with subtotals for drilling down."""
    archive = Archive(spark, data_dir)
    return scoring_rollup(archive.deliveries, archive.matches)


def toss_decision_by_venue_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the win rates for choosing to bat or field first at each venue."""
    return toss_decision_by_venue(Archive(spark, data_dir).matches)


def margin_calendar_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trend in win margins and toss advantage."""
    return margin_calendar(Archive(spark, data_dir).matches)
