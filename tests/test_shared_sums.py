"""Test that jobs running several analyses share delivery aggregates without changing results."""

import pytest

from stumpline import catalog
from stumpline.plans.full_run import run_analysis, build_standard_reports
from stumpline.plans.importing import CsvExports, build_archive_overview, import_exports
from stumpline.sources.archive import Archive
from stumpline.sources.csv_files import write_csv
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_delivery,
    measured,
    make_records,
    collect_tuples,
    write_archive,
)

QUERIES = catalog.get_queries()
DELIVERY_COUNT = 2_000
SHARED_AGGREGATE_REPORTS = (
    "innings_totals",
    "season_run_scorers",
    "runs_in_wins",
    "venue_scores",
    "dismissal_types",
)
SINGLE_MATCH_TABLES = {
    "match_info": make_records(
        "match_id season_year venue_name match_winner", (1, 2020, "N", "Owls")
    ),
    "player": make_records("player_id player_name", (1, "a"), (2, "b")),
    "player_match": make_records(
        "match_id player_id player_team", (1, 1, "Owls"), (1, 2, "Foxes")
    ),
    "team": [],
}


@pytest.fixture(scope="module")
def long_match_dir(tmp_path_factory):
    deliveries = [
        make_delivery(runs_scored=1, out_type="lbw"),
        make_delivery(wides=1),
    ] * (DELIVERY_COUNT // 2)
    return write_archive(
        tmp_path_factory.mktemp("long"),
        {**SINGLE_MATCH_TABLES, "ball_by_ball": deliveries},
    )


def test_reports_scan_deliveries_three_times_and_rerun_reads_no_rows(
    spark, long_match_dir, tmp_path
):
    tables = vars(Archive(spark, long_match_dir).tables)
    output_dir = str(tmp_path / "out")
    for name, df in tables.items():
        write_csv(df, str(tmp_path / name))
    exports = CsvExports(**{name: str(tmp_path / name) for name in tables})
    import_exports(spark, exports, f"{output_dir}/archive")

    with measured(spark, tmp_path / "first") as first_run_metrics:
        reports = run_analysis(spark, exports, output_dir)
    with measured(spark, tmp_path / "again") as rerun_metrics:
        run_analysis(spark, exports, output_dir)

    assert collect_tuples(reports["season_run_scorers"]) == [
        ("a", 2020, DELIVERY_COUNT // 2)
    ]
    assert (first_run_metrics.rows_read // DELIVERY_COUNT, rerun_metrics.rows_read) == (
        3,
        0,
    )


def test_single_use_aggregates_are_not_materialized(spark, long_match_dir, tmp_path):
    with measured(spark, tmp_path / "log") as metrics:
        build_standard_reports(
            Archive(spark, long_match_dir).tables, ["venue_scores", "runs_in_wins"]
        )
    assert metrics.rows_read == 0


def test_materialized_aggregates_preserve_null_keys_null_runs_and_duplicates(
    spark, tmp_path
):
    deliveries = [
        *[make_delivery(runs_scored=4)] * 2,
        make_delivery(runs_scored=None, out_type="lbw"),
        make_delivery(innings_no=2, runs_scored=None, striker=None, out_type=""),
        make_delivery(match_id=None, innings_no=None, runs_scored=3, out_type="lbw"),
        make_delivery(runs_scored=6, wides=None, out_type="stumped"),
    ]
    appearances = make_records(
        "match_id player_id player_team", *[(1, 1, "Owls")] * 2, (1, 1, None)
    )
    tables = {
        **SINGLE_MATCH_TABLES,
        "ball_by_ball": deliveries,
        "player_match": appearances,
    }

    reports = build_standard_reports(
        Archive(spark, write_archive(tmp_path, tables)).tables, SHARED_AGGREGATE_REPORTS
    )

    expected_innings = [(1, 1, 8, 4.0), (1, 2, None, None), (None, None, 3, 3.0)]
    assert_same_rows(reports["innings_totals"], expected_innings)
    assert collect_tuples(reports["season_run_scorers"]) == [("a", 2020, 24)]
    assert collect_tuples(reports["runs_in_wins"]) == [("a", 4.0, 6)]
    assert collect_tuples(reports["venue_scores"]) == [("N", 8.0, 8)]
    assert collect_tuples(reports["dismissal_types"]) == [("lbw", 2), ("", 1)]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("archive", ["messy_dir", "empty_dir"])
def test_reports_from_materialized_aggregates_match_reference_sql(
    spark, request, archive
):
    archive_dir = request.getfixturevalue(archive)
    reports = build_standard_reports(
        Archive(spark, archive_dir).tables, SHARED_AGGREGATE_REPORTS
    )
    for name in SHARED_AGGREGATE_REPORTS:
        assert_matches_sql(
            reports[name], catalog.get_reference_sql(QUERIES[name]), archive_dir
        )


def test_overview_shares_scan_between_charts_and_counts(
    spark, long_match_dir, tmp_path
):
    with measured(spark, tmp_path / "log") as metrics:
        overview = collect_tuples(build_archive_overview(spark, long_match_dir))
    assert ("view", "ball_by_ball", None, DELIVERY_COUNT / 2) in overview
    assert metrics.rows_read // DELIVERY_COUNT == 4


@pytest.mark.parametrize("copies", [0, 2])
def test_overview_counts_handle_null_keys_duplicates_and_empty_view(
    spark, tmp_path, copies
):
    legal_deliveries = [
        make_delivery(runs_scored=4),
        make_delivery(match_id=None, runs_scored=None, out_type="lbw"),
    ] * copies
    deliveries = [
        *legal_deliveries,
        make_delivery(noballs=None, runs_scored=6, out_type="run out"),
    ]
    archive_dir = write_archive(
        tmp_path, {**SINGLE_MATCH_TABLES, "ball_by_ball": deliveries}
    )

    overview = {
        row[:2]: row[3]
        for row in collect_tuples(build_archive_overview(spark, archive_dir))
    }

    assert overview["stored", "ball_by_ball"] == len(deliveries)
    assert (
        overview["view", "ball_by_ball"]
        == spark.table("ball_by_ball").count()
        == len(legal_deliveries)
    )
    assert overview.get(("venue_scores", "N"), 0) == 4 * copies
    assert overview.get(("dismissal_types", "lbw"), 0) == copies
    assert ("dismissal_types", "run out") not in overview
