"""Data quality checks for the loaded tables."""

from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from stumpline.functions import cricket
from stumpline.functions.nulls import all_not_null, is_placeholder
from stumpline.functions.numeric import coalesce_to_zero
from stumpline.plans.analyses import APPEARANCE_KEY
from stumpline.sources.archive import CORE_TABLES, Archive, Tables

# Maps each foreign key to its child and parent sides, each given as (table, *key_columns).
_FOREIGN_KEYS = {
    "delivery_match": (("deliveries", "match_id"), ("matches", "match_id")),
    "striker_appearance": (
        ("deliveries", "match_id", "striker"),
        ("appearances", *APPEARANCE_KEY),
    ),
    "bowler_appearance": (
        ("deliveries", "match_id", "bowler"),
        ("appearances", *APPEARANCE_KEY),
    ),
    "appearance_player": (("appearances", "player_id"), ("players", "player_id")),
    "appearance_match": (("appearances", "match_id"), ("matches", "match_id")),
    "match_team": (("matches", "team1"), ("teams", "team_name")),
}
_CHILD, _PARENT = 0, 1


def _sum_rows_where(condition: Column) -> Column:
    """Sum the ``rows`` column over the groups that meet the condition."""
    return coalesce_to_zero(F.sum(F.when(condition, F.col("rows"))))


def _count_join_keys(tables: Tables, side: int) -> DataFrame:
    """Count rows per join key on one side of every foreign key, scanning each table once.

    Returns the columns ``link, key, has_key, rows``.
    """
    keys_by_table = defaultdict(list)
    for fk_name, sides in _FOREIGN_KEYS.items():
        table, *columns = sides[side]
        key = F.struct(
            F.lit(fk_name).alias("link"),
            F.concat_ws("/", *columns).alias("key"),
            all_not_null(*columns).alias("has_key"),
        )
        keys_by_table[table].append(key)
    key_dfs = (
        getattr(tables, table).select(F.inline(F.array(*keys)))
        for table, keys in keys_by_table.items()
    )
    by_key = reduce(DataFrame.union, key_dfs).groupBy("link", "key", "has_key")
    return by_key.agg(F.count("*").alias("rows"))


def join_loss_audit(tables: Tables) -> DataFrame:
    """Count the rows an inner join would drop or duplicate for each of the six foreign keys.

    Joins pre-aggregated counts per key rather than the full rows.
    """
    parent_counts = (
        _count_join_keys(tables, _PARENT)
        .filter("has_key")
        .withColumnRenamed("rows", "parents")
    )
    joined = _count_join_keys(tables, _CHILD).join(
        parent_counts, ["link", "key", "has_key"], "left"
    )
    # Add a row with null counts for each foreign key so that empty tables are still reported.
    default_rows = joined.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(_FOREIGN_KEYS))).alias("link")
    )
    return (
        joined.unionByName(default_rows, allowMissingColumns=True)
        .groupBy("link")
        .agg(
            coalesce_to_zero(F.sum("rows")).alias("child_rows"),
            _sum_rows_where(~F.col("has_key")).alias("null_key_rows"),
            _sum_rows_where(F.col("has_key") & F.isnull("parents")).alias(
                "unmatched_rows"
            ),
            _sum_rows_where(F.col("parents") > 1).alias("repeated_rows"),
            coalesce_to_zero(F.sum(F.col("rows") * F.col("parents"))).alias(
                "joined_rows"
            ),
        )
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Return ``column_name, is_null, is_placeholder, rows`` per distinct value of each column.

    Columns of the same type are counted together, so each is read once without a cast to string.
    """

    def count_values_for_type(data_type: DataType, columns: list[str]) -> DataFrame:
        exploded = df.select(F.posexplode(F.array(*columns)).alias("index", "value"))
        placeholder_flag = (
            is_placeholder("value")
            if isinstance(data_type, StringType)
            else F.lit(False)
        )
        counts = exploded.groupBy("index", "value").count()
        return counts.select(
            F.get(F.lit(columns), "index"), F.isnull("value"), placeholder_flag, "count"
        )

    columns_by_type = defaultdict(list)
    for field in df.schema:
        columns_by_type[field.dataType].append(field.name)
    # Add a zero count for each column so that an empty table is still reported.
    zero_counts = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)), F.lit(True), F.lit(False), F.lit(0)
    )
    counts = reduce(
        DataFrame.union,
        starmap(count_values_for_type, columns_by_type.items()),
        zero_counts,
    )
    return counts.toDF("column_name", "is_null", "is_placeholder", "rows")


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact null, distinct, placeholder and most-frequent-value counts per column."""
    counts = [
        _value_counts(df).withColumn("table_name", F.lit(name))
        for name, df in tables.items()
    ]
    is_not_null = ~F.col("is_null")
    return (
        reduce(DataFrame.union, counts)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            _sum_rows_where(F.col("is_null")).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            _sum_rows_where(F.col("is_placeholder")).alias("placeholder_count"),
            coalesce_to_zero(F.max(F.when(is_not_null, F.col("rows")))).alias(
                "top_count"
            ),
        )
    )


def result_reconciliation(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare each recorded win margin (runs or wickets) with the one computed from deliveries.

    ``status`` is ``agrees`` or ``differs``, or ``unchecked`` if either margin is null.
    """
    recorded_margins = (
        matches.filter(
            all_not_null("match_id") & F.col("win_type").isin("runs", "wickets")
        )
        .select("match_id", "win_type", "win_margin")
        .distinct()
    )
    is_first_innings = F.col("innings_no") == 1
    is_second_innings = F.col("innings_no") == 2
    totals = deliveries.groupBy("match_id").agg(
        F.sum(F.when(is_first_innings, cricket.team_runs())).alias("first_total"),
        F.sum(F.when(is_second_innings, cricket.team_runs())).alias("second_total"),
        F.count_if(is_second_innings & cricket.is_dismissal()).alias("wickets_lost"),
    )
    margin = F.when(
        F.col("win_type") == "runs", F.col("first_total") - F.col("second_total")
    ).otherwise(cricket.WICKETS_PER_INNINGS - F.col("wickets_lost"))
    margins_agree = F.col("win_margin") == F.col("computed_margin")
    status = (
        F.when(margins_agree, "agrees")
        .when(~margins_agree, "differs")
        .otherwise("unchecked")
    )
    return (
        recorded_margins.join(totals, "match_id", "left")
        .withColumn(
            "computed_margin",
            F.when(all_not_null("first_total", "second_total"), margin),
        )
        .withColumn("status", status)
        .drop("wickets_lost")
    )


def join_loss_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows each foreign key join drops or duplicates."""
    return join_loss_audit(Archive(spark, data_dir).tables)


def column_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and placeholders in every column of the five core tables."""
    archive = Archive(spark, data_dir)
    return column_profile({name: archive.read(name) for name in CORE_TABLES})


def result_reconciliation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile recorded win margins against the deliveries."""
    archive = Archive(spark, data_dir)
    return result_reconciliation(archive.matches, archive.deliveries)
