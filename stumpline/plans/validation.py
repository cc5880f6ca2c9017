"""Validation checks that accept valid rows and quarantine the rest with a rejection reason."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from stumpline.functions.cricket import OVERS_PER_INNINGS, DELIVERY_KEY, ROLES
from stumpline.functions.nulls import all_not_null
from stumpline.functions.planning import with_pushdown_barrier
from stumpline.operators.skew import (
    Salting,
    join_summary,
    flag_first_per_key,
    salted_join,
)
from stumpline.sources import landed, schemas
from stumpline.sources.archive import Archive
from stumpline.sources.store import IncrementalTable, PartitionedTable
from stumpline.sources.workspace import new_scratch_path, write_scratch

_COUNTS = ("runs_scored", "extra_runs", "wides", "noballs")
_FOREIGN_KEY_COLUMNS = ["match_id", *ROLES]
# Deduplication order (descending, nulls last). The first valid row per delivery key is accepted.
_PRECEDENCE = (
    "received_at",
    "runs_scored",
    "wides",
    "noballs",
    *ROLES,
    "bowler_wicket",
)


def _find_foreign_key_violations(
    deliveries: DataFrame, matches: DataFrame, players: DataFrame
) -> DataFrame:
    """Return the (match, striker, bowler) combinations that lack a parent row, with their status.

    Joining only the distinct combinations avoids three shuffles of the full rows. Materializing
    the violations avoids a fourth whenever Spark finds the result small enough to broadcast.
    """
    foreign_keys = (
        deliveries.filter(all_not_null("match_id"))
        .select(*_FOREIGN_KEY_COLUMNS)
        .distinct()
    )
    parents = {"match_id": matches.select("match_id")}
    parents |= dict.fromkeys(ROLES, players.select("player_id"))
    for fk_column, parent_ids in parents.items():
        known_ids = (
            parent_ids.distinct()
            .toDF(fk_column)
            .withColumn(f"has_{fk_column}", F.lit(True))
        )
        foreign_keys = join_summary(foreign_keys, known_ids, [fk_column], "left")
    status = F.when(~all_not_null("has_match_id"), "unknown_match").when(
        ~all_not_null("has_striker", "has_bowler"), "unknown_player"
    )
    key_statuses = foreign_keys.select("match_id", _players(), status.alias("broken"))
    return write_scratch(key_statuses.filter(all_not_null("broken")), "broken-links")


def _players() -> Column:
    """Combine striker and bowler into a single null-safe join key."""
    return F.struct(*ROLES).alias("players")


def classify_deliveries(
    deliveries: DataFrame, matches: DataFrame, players: DataFrame
) -> DataFrame:
    """Label each delivery with the first ``status`` that applies to it.

    ``missing_key``: a delivery key column is null. ``bad_value``: the over is out of range, or a
    run count is null or negative. ``unknown_match``, ``unknown_player``: an id has no parent row.
    The remaining rows are deduplicated by delivery key: the latest received is ``accepted`` and
    the others are ``superseded``. Ties are broken by column values, so row order does not matter.
    """
    has_valid_values = (
        F.col("over_id").between(1, OVERS_PER_INNINGS)
        & all_not_null(*_COUNTS)
        & (F.least(*_COUNTS) >= 0)
    )
    rejection_reason = (
        F.when(~all_not_null(*DELIVERY_KEY), "missing_key")
        .when(~has_valid_values, "bad_value")
        .otherwise(F.col("broken"))
    )
    checked = salted_join(
        deliveries.select("*", _players()),
        _find_foreign_key_violations(deliveries, matches, players),
        ["match_id", "players"],
        "left",
    ).select(*deliveries.columns, rejection_reason.alias("fault"))
    dedup_order = [
        F.asc_nulls_first("fault"),
        *map(F.desc_nulls_last, _PRECEDENCE),
        F.xxhash64(*deliveries.columns),
    ]
    ranked = flag_first_per_key(
        checked, Salting.measure(deliveries, DELIVERY_KEY), dedup_order, "is_best"
    )
    status = F.coalesce(
        "fault", F.when(F.col("is_best"), "accepted").otherwise("superseded")
    )
    return ranked.select(*deliveries.columns, status.alias("status"))


def validate_deliveries(
    deliveries: DataFrame, matches: DataFrame, players: DataFrame, store_dir: str
) -> DataFrame:
    """Classify the deliveries, overwrite any previous output and return the stored table.

    The table is partitioned by ``destination``: ``accepted`` or ``quarantine``. A single write
    fills both partitions, so a tie between duplicates cannot put a row in both or in neither.
    """
    destination = F.when(F.col("status") == "accepted", "accepted").otherwise(
        "quarantine"
    )
    classified = classify_deliveries(deliveries, matches, players)
    with_destination = classified.withColumn("destination", destination)
    table = PartitionedTable(
        deliveries.sparkSession, store_dir, with_destination.schema, "destination"
    )
    table.replace_all(with_destination)
    return table.read()


def find_malformed_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the landed lines that would silently lose data when parsed with ``schema``.

    ``problems`` lists ``field_count`` with the line if it has too few or too many fields, and the
    name and raw text of each field that the loader's own parser cannot convert to its type.
    """

    def build_parse_error(name: str, condition: Column, raw_column: str) -> Column:
        details = F.struct(
            F.lit(name).alias("problem"), F.col(raw_column).alias("raw_text")
        )
        return F.when(condition, details)

    non_string_columns = [
        field.name for field in schema if not isinstance(field.dataType, StringType)
    ]
    parse_errors = F.array(
        build_parse_error("field_count", landed.field_count() != len(schema), "line"),
        *(
            build_parse_error(
                name,
                all_not_null(f"raw.{name}") & F.isnull(f"loaded.{name}"),
                f"raw.{name}",
            )
            for name in non_string_columns
        ),
    )
    record_structs = with_pushdown_barrier(
        raw=landed.parse_text_record(schema.names), loaded=landed.record(schema)
    )
    parsed = landed.filter_data_lines(lines).select(
        *landed.SOURCE_METADATA_COLUMNS, "line", record_structs
    )
    audited = parsed.select(
        *landed.SOURCE_METADATA_COLUMNS,
        "line",
        F.array_compact(parse_errors).alias("problems"),
    )
    return audited.filter(F.size("problems") > 0)


def audit_csv_parsing(
    match_lines: DataFrame, appearance_lines: DataFrame, quarantine_dir: str
) -> DataFrame:
    """Overwrite the quarantine table with the malformed lines and return one row per error."""
    malformed_by_source = {
        "match_csv": find_malformed_lines(match_lines, schemas.MATCH),
        "player_match_csv": find_malformed_lines(appearance_lines, schemas.APPEARANCE),
    }
    labelled_dfs = [
        lines.select(F.lit(name).alias("source"), "*")
        for name, lines in malformed_by_source.items()
    ]
    rejected = reduce(DataFrame.union, labelled_dfs)
    table = IncrementalTable(match_lines.sparkSession, quarantine_dir, rejected.schema)
    quarantine = table.replace(rejected)
    return quarantine.select("source", "file_name", "line_no", F.inline("problems"))


def validate_deliveries_query(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Split the deliveries into accepted and quarantined rows, and list every row's status."""
    archive = Archive(spark, data_dir)
    store_dir = store_dir or new_scratch_path(spark, "validated-deliveries")
    classified = validate_deliveries(
        archive.deliveries, archive.matches, archive.players, store_dir
    )
    return classified.select(*DELIVERY_KEY, "received_at", "status")


def csv_parse_audit_query(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report parse errors in the landed match and appearance files under the declared schemas."""
    archive = Archive(spark, data_dir)
    store_dir = store_dir or new_scratch_path(spark, "quarantined-lines")
    return audit_csv_parsing(
        archive.read("match_csv"), archive.read("player_match_csv"), store_dir
    )
