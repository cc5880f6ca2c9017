"""End-to-end job tests using the CLI and real directories."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from stumpline import catalog
from stumpline.cli import main
from stumpline.functions.cricket import DELIVERY_KEY
from stumpline.plans import validation
from stumpline.plans.importing import build_archive_overview
from stumpline.session import settings
from stumpline.sources import schemas, workspace
from stumpline.sources.archive import Archive
from stumpline.sources.folders import FolderConflictError
from tests.support import assert_matches_sql, assert_same_rows, collect_tuples

QUERIES = catalog.get_queries()

# Sort order of each standard report; the order of tied rows is unspecified.
REPORT_ORDER = {
    "season_run_scorers": "season_year NULLS FIRST, total_runs DESC NULLS LAST",
    "powerplay_economy": "avg_runs_per_ball NULLS FIRST, total_wickets DESC",
    "toss_impact": "match_id NULLS FIRST",
    "runs_in_wins": "avg_runs_in_wins NULLS FIRST",
    "venue_scores": "average_score DESC NULLS LAST",
    "dismissal_types": "frequency DESC",
    "team_toss_performance": "wins_after_toss DESC",
}


def read_in_file_order(directory: Path) -> pa.Table:
    return pa.concat_tables(map(pq.read_table, sorted(directory.glob("*.parquet"))))


def test_list_describes_every_query(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(QUERIES)


def test_run_writes_result_and_fails_if_output_exists(spark, sample_dir, tmp_path):
    arguments = [
        "run",
        "head_to_head",
        "--data",
        sample_dir,
        "--output",
        str(tmp_path / "result"),
    ]
    main(arguments)
    with pytest.raises(AnalysisException, match="already exists"):
        main(arguments)
    result = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(
        result, catalog.get_reference_sql(QUERIES["head_to_head"]), sample_dir
    )


def test_sql_prints_result(spark, sample_dir, capsys):
    main(["sql", "SELECT DISTINCT batting_style FROM player", "--data", sample_dir])
    assert "Left-Handed" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments", [["no_such_query"], ["toss_impact", "--store", "somewhere"]]
)
def test_invalid_arguments_exit_with_error_message(arguments):
    with pytest.raises(SystemExit, match=arguments[0]):
        main(["run", *arguments, "--data", "anywhere"])


@pytest.mark.usefixtures("as_on_a_cluster")
def test_every_delivery_is_either_accepted_or_quarantined(
    spark, messy_dir, empty_dir, tmp_path
):
    for data_dir in (empty_dir, messy_dir):
        validation.validate_deliveries_query(spark, data_dir, str(tmp_path))
    accepted, quarantined = (
        spark.read.parquet(str(max(tmp_path.iterdir()) / f"destination={name}"))
        for name in ("accepted", "quarantine")
    )

    assert accepted.count() == accepted.select(*DELIVERY_KEY).distinct().count() > 0
    assert quarantined.filter("status = 'accepted'").count() == 0
    all_deliveries = accepted.union(quarantined).select(*schemas.DELIVERY.names)
    assert_same_rows(
        all_deliveries, collect_tuples(Archive(spark, messy_dir).deliveries)
    )


def test_line_with_multiple_parse_errors_is_quarantined_once(
    spark, messy_dir, tmp_path
):
    line_key = ["source", "file_name", "line_no"]
    first_run_errors = validation.csv_parse_audit_query(spark, messy_dir, str(tmp_path))
    errors = validation.csv_parse_audit_query(spark, messy_dir, str(tmp_path))
    quarantined = spark.read.parquet(str(max(tmp_path.iterdir())))

    assert first_run_errors.count() == errors.count() > quarantined.count()
    assert_same_rows(
        quarantined.select(*line_key), set(collect_tuples(errors.select(*line_key)))
    )


def test_analyse_resumes_csv_import_after_failure_and_supports_sql_and_charts(
    spark, tmp_path
):
    # Synthetic test data; the last date of birth is intentionally invalid.
    files = {
        "deliveries": (schemas.DELIVERY, ["7,1,1,1,Owls,Foxes,1,,2,4,0,0,0,,0,0"] * 2),
        "matches": (
            schemas.MATCH,
            ["1,7,Owls,Foxes,3/14/2015,2015,North,,,Owls,Owls,bat"],
        ),
        "players": (schemas.PLAYER, ["1,A. Rao,12/1/1990", "2,B Khan,tbc"]),
        "appearances": (
            schemas.APPEARANCE,
            ["1,1,7,1,,,,,,,Owls,,2015", "2,2,7,2,,,,,,,Foxes"],
        ),
        "teams": (schemas.TEAM, ["1,Owls,East"]),
    }
    command = [
        "analyse",
        "--output",
        str(tmp_path / "out"),
        "--option",
        "dateFormat=M/d/yyyy",
    ]
    for name, (schema, lines) in files.items():
        (tmp_path / name).write_text("\n".join([",".join(schema.names), *lines]))
        command += [f"--{name}", str(tmp_path / name)]
    archive_dir = tmp_path / "out" / "archive"

    def run_and_collect(*arguments: str) -> list[tuple]:
        main(
            [
                *arguments,
                "--data",
                str(archive_dir),
                "--output",
                str(tmp_path / arguments[0]),
            ]
        )
        return collect_tuples(pq.read_table(tmp_path / arguments[0]))

    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        main([*command, "--teams", str(tmp_path / "mistyped")])
    files_before_retry = set(archive_dir.glob("*.parquet/*"))
    main(command)

    assert files_before_retry and files_before_retry < set(
        archive_dir.glob("*.parquet/*")
    )
    assert collect_tuples(pq.read_table(tmp_path / "out" / "season_run_scorers")) == [
        ("a rao", 2015, 8)
    ]
    dates_sql = """
        SELECT match_date, player.dob, years_since_debut
        FROM match JOIN player_match USING (match_id) JOIN player USING (player_id)
    """
    match_date = date(2015, 3, 14)
    years_since_debut = date.today().year - 2015
    expected = [
        (match_date, date(1990, 12, 1), years_since_debut),
        (match_date, None, None),
    ]
    assert_same_rows(run_and_collect("sql", dates_sql), expected)
    assert ("venue_scores", 1, "North", None, 8.0) in run_and_collect(
        "run", "chart_data_export"
    )
    overview = build_archive_overview(spark, str(archive_dir), date(2020, 1, 1))
    assert_same_rows(
        overview.filter(
            "section RLIKE 'match_month|years_since' OR label = 'ball_by_ball'"
        ),
        [
            ("stored", "ball_by_ball", None, 2.0),
            ("view", "ball_by_ball", None, 2.0),
            ("match_month", "2015-03", None, 1.0),
            ("years_since_debut", "5", None, 1.0),
            ("years_since_debut", None, None, 1.0),
        ],
    )
    output_paths = set((tmp_path / "out").rglob("*"))
    main(command)
    with pytest.raises(FolderConflictError):
        main(["import", "--archive", str(archive_dir), *command[5:]])
    assert set((tmp_path / "out").rglob("*")) == output_paths


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path):
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_confs), settings(
        spark, {"spark.checkpoint.dir": str(tmp_path)}
    ):
        assert workspace.write_scratch(spark.range(3), "numbers").count() == 3
    assert list(tmp_path.glob("stumpline/numbers-*/*.parquet"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
