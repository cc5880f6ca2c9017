"""Data quality checks on the scorers' feed: gaps, late arrivals, conflicts and name variants.

Each report lists issues for the feed's maintainers to follow up.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stumpline.functions.cricket import INNINGS_KEY, OVERS_PER_INNINGS
from stumpline.functions.nulls import all_not_null
from stumpline.functions.text import lower_and_remove_spaces
from stumpline.operators.skew import join_summary
from stumpline.sources.archive import Archive, Tables

# Name columns of the match table, by entity type.
_NAME_COLUMNS = {
    "team": ("team1", "team2", "toss_winner", "match_winner"),
    "venue": ("venue_name",),
}


def delivery_gaps(deliveries: DataFrame) -> DataFrame:
    """Return the innings with numbering gaps and their counts of missing overs and balls.

    Deliveries missing from the end of an over or innings leave no gap and cannot be detected.
    """
    has_valid_position = F.col("over_id").between(1, OVERS_PER_INNINGS) & (
        F.col("ball_id") >= 1
    )
    # Encode the overs containing each ball number as a bitmask. Duplicates set the same bit,
    # so distinct deliveries can be counted without holding them in task memory.
    overs_by_ball = (
        deliveries.filter(all_not_null(*INNINGS_KEY) & has_valid_position)
        .groupBy(*INNINGS_KEY, "ball_id")
        .agg(
            F.bit_or(F.expr("shiftleft(1L, over_id)")).alias("overs"),
            F.max("over_id").cast("bigint").alias("last_over"),
        )
    )
    max_ball_ids = (
        F.max(F.col("ball_id").cast("bigint") * F.getbit("overs", F.lit(over)))
        for over in range(1, OVERS_PER_INNINGS + 1)
    )
    return (
        overs_by_ball.groupBy(*INNINGS_KEY)
        .agg(
            (F.max("last_over") - F.bit_count(F.bit_or("overs"))).alias(
                "missing_overs"
            ),
            (sum(max_ball_ids) - F.sum(F.bit_count("overs"))).alias("missing_balls"),
        )
        .filter(F.col("missing_overs") + F.col("missing_balls") > 0)
    )


def arrival_delays(deliveries: DataFrame) -> DataFrame:
    """Count deliveries by arrival delay bucket for each month of play.

    This shows how long late data keeps changing a live total. ``untimed`` counts deliveries whose
    ``received_at`` is null or earlier than ``bowled_at``.
    """
    delay = F.col("received_at") - F.col("bowled_at")
    zero, one_hour, one_day = (F.lit(timedelta(hours=hours)) for hours in (0, 1, 24))
    return (
        deliveries.filter(all_not_null("bowled_at"))
        .groupBy(F.trunc(F.col("bowled_at").cast("date"), "month").alias("month"))
        .agg(
            F.count_if(delay.between(zero, one_hour)).alias("within_hour"),
            F.count_if((delay > one_hour) & (delay <= one_day)).alias("within_day"),
            F.count_if(delay > one_day).alias("later"),
            F.count_if(delay.isNull() | (delay < zero)).alias("untimed"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def find_conflicting_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``record_key, column_name, row_count`` for each column that conflicts within a key.

    Null counts as a distinct value. Values are compared by hash to keep the shuffle small.
    """

    def name_if_conflicting(name: str) -> Column:
        return F.when(F.min(F.xxhash64(name)) != F.max(F.xxhash64(name)), name)

    conflicts = F.array_compact(
        F.array(*map(name_if_conflicting, df.drop(*keys).columns))
    )
    return (
        df.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(conflicts.alias("disputed"), F.count("*").alias("row_count"))
        .select(
            F.concat_ws("/", *keys).alias("record_key"),
            F.explode("disputed").alias("column_name"),
            "row_count",
        )
    )


def conflicting_records(tables: Tables) -> DataFrame:
    """Run ``find_conflicting_values`` on the tables that should have one row per key.

    The exports' surrogate keys are excluded because they always differ.
    """
    keyed_tables = {
        "match_info": (tables.matches.drop("match_sk"), ["match_id"]),
        "player": (tables.players, ["player_id"]),
        "player_match": (
            tables.appearances.drop("player_match_sk"),
            ["match_id", "player_id"],
        ),
        "team": (tables.teams, ["team_id"]),
    }
    conflicts = [
        find_conflicting_values(*df_and_keys).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df_and_keys in keyed_tables.items()
    ]
    return reduce(DataFrame.union, conflicts)


def name_variants(matches: DataFrame) -> DataFrame:
    """Find team and venue names that differ from a more common one only in ASCII case or spacing.

    Reports compare names exactly, so each variant splits a group or turns a win into a loss.
    The most frequent spelling is canonical, with ties going to the first in code point order.
    """
    name_structs = [
        F.struct(F.lit(entity_type).alias("kind"), F.col(column).alias("spelling"))
        for entity_type, columns in _NAME_COLUMNS.items()
        for column in columns
    ]
    spelling_counts = (
        matches.select(F.inline(F.array(*name_structs)))
        .filter(all_not_null("spelling"))
        .groupBy("kind", "spelling")
        .agg(F.count("*").alias("mentions"))
        .withColumn("name", lower_and_remove_spaces("spelling"))
    )
    most_frequent = F.min(F.struct(-F.col("mentions"), "spelling"))["spelling"]
    canonical = spelling_counts.groupBy("kind", "name").agg(
        most_frequent.alias("usual_spelling")
    )
    with_canonical = join_summary(spelling_counts, canonical, ["kind", "name"]).drop(
        "name"
    )
    return with_canonical.filter(F.col("spelling") != F.col("usual_spelling"))


def delivery_gaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the innings with missing overs or balls."""
    return delivery_gaps(Archive(spark, data_dir).deliveries)


def arrival_delays_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly delivery counts by arrival delay."""
    return arrival_delays(Archive(spark, data_dir).deliveries)


def conflicting_records_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conflicts between duplicate match, player, appearance and team records."""
    return conflicting_records(Archive(spark, data_dir).tables)


def name_variants_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team and venue name variants with their canonical spellings."""
    return name_variants(Archive(spark, data_dir).matches)
