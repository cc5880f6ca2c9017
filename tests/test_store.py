"""Tests that stored tables are consistent across repeated, interrupted and out-of-order runs."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stumpline.catalog import get_reference_sql
from stumpline.operators import corrections
from stumpline.plans import curation, maintenance, refresh
from stumpline.session import settings
from stumpline.sources import schemas
from stumpline.sources.archive import Archive
from stumpline.sources.store import (
    IncrementalTable,
    PartitionedTable,
    latest_by,
    list_superseded_paths,
    sum_by,
)
from tests.messy_archive import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_delivery,
    make_dataframe,
    measured,
    make_records,
    run_sql,
    collect_tuples,
    write_archive,
)

KEY_VALUE_SCHEMA = "key string, value bigint"
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_key_value_df(spark, *rows):
    return make_dataframe(spark, KEY_VALUE_SCHEMA, make_records("key value", *rows))


def files(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def assert_matches_query(query, df, archive_dir: str) -> None:
    columns = run_sql(get_reference_sql(query), archive_dir).column_names
    assert_matches_sql(df.select(*columns), get_reference_sql(query), archive_dir)


@pytest.mark.parametrize("fan_in", [2, 3, 16])
@pytest.mark.parametrize(
    ("fold", "expected"),
    [
        (None, [("a", 1), (None, 2), ("a", 3), (None, 4), ("a", None), ("b", 5)]),
        (sum_by("key"), [("a", 4), (None, 6), ("b", 5)]),
        (latest_by("key"), [("a", None), (None, 4), ("b", 5)]),
    ],
)
def test_read_returns_same_rows_with_and_without_compaction(
    spark, tmp_path, fold, expected, fan_in
):
    table = IncrementalTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, fold, fan_in)
    assert table.read().count() == 0
    for rows in (
        [("a", 1), (None, 2)],
        [("a", 3)],
        [(None, 4)],
        [("a", None), ("b", 5)],
    ):
        table.add(make_key_value_df(spark, *rows))
    assert_same_rows(table.read(), expected)


def test_compaction_limits_directory_count_without_rewriting_old_rows(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, fan_in=2)
    for value in range(7):
        table.add(make_key_value_df(spark, ("a", value)))

    active_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert active_dirs == {
        "00000004-00000001-",
        "00000006-00000005-",
        "00000007-00000007-",
    }
    assert_same_rows(table.read(), [("a", value) for value in range(7)])


def test_labelled_writes_are_idempotent_after_compaction(spark, tmp_path):
    table = IncrementalTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, sum_by("key"), fan_in=2
    )
    write_results = [
        table.add(make_key_value_df(spark, ("a", 1)), label)
        for label in ("x", "y", "z", "x")
    ]

    assert write_results == [True, True, True, False]
    assert collect_tuples(table.read()) == [("a", 3)]
    assert collect_tuples(table.read(as_of="y")) == [("a", 2)]
    with pytest.raises(KeyError):
        table.read(as_of="w")
    with pytest.raises(ValueError):
        table.add(make_key_value_df(spark), "../elsewhere")


def test_failed_write_is_not_committed_and_can_be_retried(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    df = spark.range(4).select(F.lit("a").alias("key"), F.col("id").alias("value"))
    error_expr = F.raise_error("a failure made up for the test")
    with pytest.raises(PySparkException):
        table.add(df.filter((F.col("value") < 3) | error_expr.isNull()), "load")

    assert table.read().count() == 0
    assert table.add(df, "load")
    assert table.read().count() == 4


def test_season_reload_leaves_other_partitions_unchanged(spark, tmp_path):
    match_seasons = make_records(
        "match_id season_year", (1, 2022), (2, 2023), (2, 2021), (4, 2023)
    )
    matches_df = make_dataframe(spark, schemas.MATCH, match_seasons)

    def make_deliveries_df(runs: int, *match_ids):
        rows = [
            make_delivery(match_id=match_id, runs_scored=runs) for match_id in match_ids
        ]
        return make_dataframe(spark, schemas.DELIVERY, rows)

    def read_running_totals():
        return table.read().select("season_year", "match_id", "running_total_runs")

    table = maintenance.SeasonDeliveries(spark, str(tmp_path))
    table.publish(make_deliveries_df(1, 1, 2, 3, 4, None), matches_df)
    published_files = files(tmp_path)
    other_season_rows = [(2022, 1, 1), (None, 3, 1), (None, None, 1)]

    table.reload(2023, make_deliveries_df(6, 1, 2, 2, 3), matches_df)
    assert_same_rows(
        read_running_totals(), [*other_season_rows, (2023, 2, 12), (2023, 2, 12)]
    )
    table.reload(2023, make_deliveries_df(6, 1), matches_df)
    assert_same_rows(read_running_totals(), other_season_rows)
    assert published_files.items() <= files(tmp_path).items()


def test_correction_merge_is_idempotent_and_order_independent(
    spark, tmp_path, messy_dir
):
    archive = Archive(spark, messy_dir)
    for remainder in (2, 0, 1, 0):
        table = maintenance.CorrectedDeliveries(spark, str(tmp_path))
        table.initialize(archive.deliveries)
        table.merge(archive.corrections.filter(F.col("correction_id") % 3 == remainder))

    assert_matches_query(
        maintenance.merge_delivery_corrections_query, table.read(), messy_dir
    )
    invalid_corrections_sql = """
        SELECT DISTINCT * FROM ball_corrections
        WHERE match_id + innings_no + over_id + ball_id IS NULL
           OR coalesce(lower(change_type), '') NOT IN ('upsert', 'delete')
    """
    assert_matches_sql(table.unusable(), invalid_corrections_sql, messy_dir)


@pytest.mark.parametrize("spacing", [1_000, 10**12])
def test_merge_rewrites_only_affected_partitions(spark, tmp_path, spacing):
    match_ids = [i * spacing for i in range(200)] + [-(2**63)]
    table = maintenance.CorrectedDeliveries(spark, str(tmp_path), band_rows=3)
    table.initialize(
        make_dataframe(
            spark, schemas.DELIVERY, [make_delivery(match_id=id_) for id_ in match_ids]
        )
    )
    files_before = files(tmp_path / "deliveries")
    deleted_ids = match_ids[190:200]

    deletes = [
        make_delivery(match_id=id_, correction_id=id_, change_type="delete")
        for id_ in deleted_ids
    ]
    table.merge(make_dataframe(spark, schemas.CORRECTION, deletes))

    new_files = files(tmp_path / "deliveries").keys() - files_before.keys()
    assert len({path.parent.name for path in files_before}) >= 60
    rewritten_partitions = {path.parent.name for path in new_files}
    assert len(rewritten_partitions) <= 5
    superseded_paths = [
        Path(path)
        for path in list_superseded_paths(spark, str(tmp_path / "deliveries"))
    ]
    assert {(path.parent.name, path.name) for path in superseded_paths} == {
        ("00000001-00000001-", partition) for partition in rewritten_partitions
    }
    assert_same_rows(
        table.read().select("match_id"),
        [(m,) for m in match_ids if m not in deleted_ids],
    )


def test_partitioned_write_avoids_in_memory_sort(spark, tmp_path):
    df = spark.range(5_000, numPartitions=2).selectExpr("id", "int(id % 9) AS part")
    table = PartitionedTable(spark, str(tmp_path / "table"), df.schema, "part")

    with measured(spark, tmp_path / "log") as metrics:
        table.replace_all(df)

    assert metrics.disk_bytes > 0 and metrics.task_memory == 0
    assert_same_rows(table.read(), collect_tuples(df))


def test_merge_without_broadcast_shuffles_few_deliveries(spark, tmp_path):
    table = maintenance.CorrectedDeliveries(spark, str(tmp_path / "table"))
    table.initialize(
        make_dataframe(
            spark, schemas.DELIVERY, [make_delivery(match_id=n) for n in range(5_000)]
        )
    )
    deletes = [
        make_delivery(match_id=n, correction_id=n, change_type="delete")
        for n in range(50)
    ]

    with settings(spark, NO_BROADCAST_SETTINGS), measured(
        spark, tmp_path / "log"
    ) as metrics:
        table.merge(make_dataframe(spark, schemas.CORRECTION, deletes))

    assert 0 < metrics.shuffled_rows < 1_000
    assert_same_rows(table.read().select("match_id"), [(n,) for n in range(50, 5_000)])


def test_saturated_position_filter_preserves_uncorrected_deliveries(spark, monkeypatch):
    monkeypatch.setattr(corrections, "_FILTER_WORDS", 2)
    match_ids = [*range(200), None] * 2
    deliveries_df = make_dataframe(
        spark, schemas.DELIVERY, [make_delivery(match_id=n) for n in match_ids]
    )
    # The corrections use a narrower type for match_id than the deliveries.
    key_schema = "match_id int, innings_no int, over_id int, ball_id int"
    latest_corrections_df = make_dataframe(
        spark, key_schema, [make_delivery(match_id=n) for n in range(80)]
    )

    with settings(spark, NO_BROADCAST_SETTINGS):
        uncorrected_df = corrections.get_uncorrected_deliveries(
            deliveries_df, latest_corrections_df
        ).select("match_id")
        assert_same_rows(
            uncorrected_df, [(n,) for n in match_ids if n not in range(80)]
        )


def test_merge_requires_initialized_table(spark, tmp_path):
    with pytest.raises(ValueError, match="Initialize"):
        maintenance.CorrectedDeliveries(spark, str(tmp_path)).merge(
            make_dataframe(spark, schemas.CORRECTION, [])
        )


def test_match_file_load_is_idempotent_and_order_independent(
    spark, tmp_path, messy_dir
):
    archive = Archive(spark, messy_dir)
    for file_name in ("b.csv", "c d=1.csv", "a.csv", "c d=1.csv"):
        table = maintenance.MatchUpsertTable(spark, str(tmp_path))
        table.initialize(archive.matches)
        table.load(archive.read("match_csv").filter(F.col("file_name") == file_name))

    assert_matches_query(maintenance.upsert_match_files_query, table.read(), messy_dir)
    quarantined_rows = table.unidentified().collect()
    assert {row.match_id for row in quarantined_rows} == {None}
    assert {row.file_name for row in quarantined_rows} >= {None, "a.csv"}


def test_duplicate_load_is_applied_once(spark, tmp_path):
    match_venues = make_records("match_id venue_name", (1, "North"), (2, "North"))
    matches_df = make_dataframe(spark, schemas.MATCH, match_venues)

    def apply_load(load_id: str, *rows: dict) -> bool:
        venue_scores = maintenance.IncrementalVenueScores(spark, str(tmp_path))
        return venue_scores.apply(
            load_id, make_dataframe(spark, schemas.DELIVERY, rows)
        )

    assert apply_load(
        "mon", make_delivery(runs_scored=6), make_delivery(match_id=2, runs_scored=4)
    )
    assert apply_load("tue", make_delivery(runs_scored=-4))
    assert not apply_load(
        "mon", make_delivery(runs_scored=6), make_delivery(match_id=2, runs_scored=4)
    )

    venue_scores = maintenance.IncrementalVenueScores(spark, str(tmp_path))
    assert collect_tuples(venue_scores.read(matches_df, "mon")) == [
        ("North", 2, 5.0, 6)
    ]
    assert collect_tuples(venue_scores.read(matches_df.filter("match_id = 1"))) == [
        ("North", 1, 2.0, 2)
    ]
    # Late-arriving dimension: the second match's row arrives after its deliveries were loaded.
    assert collect_tuples(venue_scores.read(matches_df)) == [("North", 2, 3.0, 4)]


def test_small_upsert_writes_only_upserted_rows(spark, tmp_path, messy_dir):
    table = maintenance.MatchUpsertTable(spark, str(tmp_path))
    table.initialize(Archive(spark, messy_dir).matches)
    files_before = files(tmp_path)

    line = {"file_name": "a.csv", "line_no": 2, "line": "1,3,Owls"}
    table.load(make_dataframe(spark, schemas.LANDED_LINE, [line]))

    assert (
        spark.read.parquet(
            *map(str, files(tmp_path).keys() - files_before.keys())
        ).count()
        == 1
    )
    assert collect_tuples(
        table.read().filter("status != 'kept'").select("match_id")
    ) == [(3,)]


def test_superseded_paths_include_old_files_but_not_commit_markers(spark, tmp_path):
    table = IncrementalTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.add(make_key_value_df(spark, ("a", 1)), "first")
    old_files = {Path(file).name for file in table.read().inputFiles()}
    assert not list_superseded_paths(spark, str(tmp_path))

    assert collect_tuples(table.replace(make_key_value_df(spark, ("b", 2)))) == [
        ("b", 2)
    ]

    assert {
        Path(path).name for path in list_superseded_paths(spark, str(tmp_path))
    } == old_files | {"_SUCCESS"}


def test_refresh_from_landed_files_is_idempotent_and_order_independent(
    spark, tmp_path, messy_dir
):
    first_batch = {
        name: [line for line in lines if line["file_name"] == "b.csv"]
        for name, lines in generate_messy_tables().items()
        if name.endswith("_csv")
    }
    base_archive = Archive(spark, messy_dir)
    store_dir = tmp_path / "store"
    refreshed_archive = refresh.RefreshedArchive(base_archive, str(store_dir))
    refreshed_archive.load(
        Archive(spark, write_archive(tmp_path / "early", first_batch))
    )

    query = refresh.refresh_from_landed_files_query
    assert_matches_sql(
        query(spark, messy_dir, str(store_dir)), get_reference_sql(query), messy_dir
    )

    files_before = files(store_dir)
    refreshed_archive.load(base_archive)
    assert (
        files(store_dir) == files_before and len(list(store_dir.glob("reports/*"))) == 8
    )
    assert {
        row.match_id for row in refreshed_archive.unidentified_matches().collect()
    } == {None}


@pytest.mark.parametrize(
    "query",
    [
        maintenance.publish_season_deliveries_query,
        maintenance.merge_delivery_corrections_query,
        maintenance.upsert_match_files_query,
        maintenance.incremental_venue_scores_query,
        curation.curate_player_seasons_query,
    ],
)
def test_job_rerun_on_existing_store_is_idempotent(spark, tmp_path, messy_dir, query):
    query(spark, messy_dir, str(tmp_path))
    assert_matches_sql(
        query(spark, messy_dir, str(tmp_path)), get_reference_sql(query), messy_dir
    )
