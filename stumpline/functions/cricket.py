"""Cricket rules and metrics as expressions over delivery and match columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stumpline.functions.numeric import coalesce_to_zero, safe_divide

INNINGS_KEY = ("match_id", "innings_no")
OVER_KEY = (*INNINGS_KEY, "over_id")
DELIVERY_KEY = (*OVER_KEY, "ball_id")
ROLES = ("striker", "bowler")
# Columns a scorer records for each delivery key, and therefore the ones a correction can update.
SCORING_COLUMNS = (
    *ROLES,
    "runs_scored",
    "extra_runs",
    "wides",
    "noballs",
    "out_type",
    "lbw",
    "bowler_wicket",
)

BALLS_PER_OVER = 6
OVERS_PER_INNINGS = 20
BALLS_PER_INNINGS = BALLS_PER_OVER * OVERS_PER_INNINGS
WICKETS_PER_INNINGS = 10
LAST_POWERPLAY_OVER = 6
LAST_MIDDLE_OVER = 15
HIGH_IMPACT_RUNS = 6


def is_legal() -> Column:
    """Check that the delivery is neither a wide nor a no-ball. Never true if a count is null."""
    return (F.col("wides") == 0) & (F.col("noballs") == 0)


def is_faced() -> Column:
    """Check whether the ball counts as faced by the striker: no-balls do, wides do not."""
    return F.col("wides") == 0


def is_dismissal() -> Column:
    """Check whether a player was dismissed, including wickets not credited to the bowler."""
    return F.col("player_out").isNotNull()


def is_regulation_innings() -> Column:
    """Check whether this is the first or second innings; later innings are tie-breakers."""
    return F.col("innings_no").isin(1, 2)


def is_powerplay(last_over: int = LAST_POWERPLAY_OVER) -> Column:
    """Check whether the delivery is in the powerplay overs."""
    return F.col("over_id") <= last_over


def phase() -> Column:
    """Return the innings phase: ``powerplay``, ``middle`` or ``death``. Null for a null over."""
    return (
        F.when(is_powerplay(), "powerplay")
        .when(F.col("over_id") <= LAST_MIDDLE_OVER, "middle")
        .when(F.col("over_id") > LAST_MIDDLE_OVER, "death")
    )


def bat_runs() -> Column:
    """Return the runs credited to the striker, treating null as 0."""
    return coalesce_to_zero("runs_scored")


def team_runs() -> Column:
    """Return the runs added to the batting team's score, treating null as 0."""
    return bat_runs() + coalesce_to_zero("extra_runs")


def conceded_runs() -> Column:
    """Return the runs conceded by the bowler (no byes or penalties), treating null as 0."""
    return bat_runs() + coalesce_to_zero("wides") + coalesce_to_zero("noballs")


def scoring_aggregates() -> list[Column]:
    """Return aggregates for ``runs`` (with extras), legal ``balls`` and ``wickets`` (all types)."""
    return [
        F.sum(team_runs()).alias("runs"),
        F.count_if(is_legal()).alias("balls"),
        F.count_if(is_dismissal()).alias("wickets"),
    ]


def impact_reason(runs_threshold: int = HIGH_IMPACT_RUNS) -> Column:
    """Classify a delivery's impact as ``wicket``, ``runs`` (above ``runs_threshold``) or null."""
    runs = F.col("runs_scored").cast("bigint") + F.col("extra_runs")
    return F.when(F.col("bowler_wicket"), "wicket").when(runs > runs_threshold, "runs")


def is_high_impact(runs_threshold: int = HIGH_IMPACT_RUNS) -> Column:
    """Check whether the delivery has an impact reason. Never null, and false for a plain six."""
    return impact_reason(runs_threshold).isNotNull()


def toss_winner_won() -> Column:
    """Check whether the toss winner won the match, by exact name. False if either is null."""
    return F.coalesce(F.col("toss_winner") == F.col("match_winner"), F.lit(False))


def runs_per_over(runs: Column, balls: Column) -> Column:
    """Compute a run rate or economy rate; null when ``balls`` is 0."""
    return safe_divide(BALLS_PER_OVER * runs, balls)


def strike_rate(runs: Column, balls: Column) -> Column:
    """Compute runs per 100 balls; null when ``balls`` is 0."""
    return safe_divide(100 * runs, balls)
