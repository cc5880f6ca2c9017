"""Bowling statistics. Wides and no-balls count towards runs conceded but not balls bowled."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.functions import cricket
from stumpline.functions.cricket import INNINGS_KEY
from stumpline.functions.nulls import all_not_null
from stumpline.functions.text import normalize_label
from stumpline.operators.ordered import RunningSum, with_running
from stumpline.operators.skew import salted_join
from stumpline.operators.tally import Tally
from stumpline.sources.archive import Archive
from stumpline.sources.workspace import checkpoint

MAIN_DISMISSALS = ("caught", "bowled", "lbw", "stumped")


def _aggregate_bowling_figures(deliveries: DataFrame, *keys: Column | str) -> DataFrame:
    return deliveries.groupBy(*keys, F.col("bowler").alias("player_id")).agg(
        F.count_if(cricket.is_legal()).alias("balls"),
        F.sum(cricket.conceded_runs()).alias("runs_conceded"),
        F.count_if("bowler_wicket").alias("wickets"),
    )


def _economy_rate() -> Column:
    return cricket.runs_per_over(F.col("runs_conceded"), F.col("balls"))


def bowling_scorecards(deliveries: DataFrame) -> DataFrame:
    """Return one row per innings and bowler. A maiden is a full over with no runs conceded."""
    overs = _aggregate_bowling_figures(
        deliveries.filter(all_not_null(*INNINGS_KEY, "bowler")), *cricket.OVER_KEY
    )
    is_maiden = (
        F.col("over_id").isNotNull()
        & (F.col("balls") >= cricket.BALLS_PER_OVER)
        & (F.col("runs_conceded") == 0)
    )
    scorecards = overs.groupBy(*INNINGS_KEY, "player_id").agg(
        F.sum("balls").alias("balls"),
        F.count_if(is_maiden).alias("maidens"),
        F.sum("runs_conceded").alias("runs_conceded"),
        F.sum("wickets").alias("wickets"),
    )
    return scorecards.withColumn("economy", _economy_rate())


def phase_bowling(deliveries: DataFrame, min_balls: int = 30) -> DataFrame:
    """Rank bowlers with at least ``min_balls`` in a phase by economy rate. Ties share a rank.

    There are only three phases, so a window partitioned by phase would use at most three tasks.
    Instead, ranks come from a blockwise running sum of the bowler count per economy rate.
    """
    eligible = deliveries.filter(
        cricket.is_regulation_innings() & all_not_null("bowler", "over_id")
    )
    bowlers = checkpoint(
        _aggregate_bowling_figures(eligible, cricket.phase().alias("phase"))
        .filter(F.col("balls") >= max(min_balls, 1))
        .withColumn("economy", _economy_rate())
    )
    tie_counts = bowlers.groupBy("phase", "economy").agg(F.count("*").alias("tied"))
    running_counts = with_running(
        tie_counts, ["phase"], ["economy"], so_far=RunningSum(F.col("tied"))
    )
    rank = (F.col("so_far") - F.col("tied") + 1).cast("int").alias("economy_rank")
    return salted_join(bowlers, running_counts, ["phase", "economy"]).select(
        *bowlers.columns, rank
    )


def dismissal_mix_by_skill(deliveries: DataFrame, players: DataFrame) -> DataFrame:
    """Count bowlers' wickets by bowling skill and dismissal type.

    Bowlers with no skill listed in ``players`` are grouped under ``unknown``.
    """
    dismissal_type = F.coalesce(normalize_label("out_type"), F.lit(""))
    by_bowler = Tally.of(
        deliveries.filter(F.col("bowler_wicket")),
        [F.col("bowler").alias("player_id")],
        wickets=F.count("*"),
        **{name: F.count_if(dismissal_type == name) for name in MAIN_DISMISSALS},
        other=F.count_if(~dismissal_type.isin(*MAIN_DISMISSALS)),
    )
    skills = players.groupBy("player_id").agg(
        F.min("bowling_skill").alias("bowling_skill")
    )
    with_skill = by_bowler.rows.join(skills, "player_id", "left").fillna(
        "unknown", "bowling_skill"
    )
    return Tally(with_skill, by_bowler.measures).by("bowling_skill").rows


def bowling_scorecards_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bowling scorecard for every innings."""
    return bowling_scorecards(Archive(spark, data_dir).deliveries)


def phase_bowling_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regular bowlers by economy rate in the powerplay, middle and death overs."""
    return phase_bowling(Archive(spark, data_dir).deliveries)


def dismissal_mix_by_skill_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wickets by bowling skill and dismissal type."""
    archive = Archive(spark, data_dir)
    return dismissal_mix_by_skill(archive.deliveries, archive.players)
