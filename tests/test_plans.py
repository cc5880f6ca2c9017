"""Test that physical plans include the optimisations needed for large datasets."""

import re

import pytest

from stumpline import catalog
from stumpline.operators.ordered import with_running
from stumpline.plans import charts
from stumpline.plans.maintenance import SeasonDeliveries
from stumpline.plans.views import sql_over_views_query
from stumpline.session import settings
from stumpline.sources.archive import Archive
from tests.support import physical_plan, count_scans

QUERIES = catalog.get_queries()


@pytest.fixture
def plan_of(spark, sample_dir):
    """Disable automatic broadcast joins and yield a function returning a query's physical plan."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with settings(spark, conf):
        yield lambda name: physical_plan(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "season_run_scorers",
        "powerplay_economy",
        "runs_in_wins",
        "venue_scores",
        "dismissal_types",
        "veteran_performance",
        "scoring_rollup",
        "season_leaders",
        "season_standings",
        "career_batting",
        "batter_bowler_matchups",
        "join_loss_audit",
        "partnerships",
        "chase_progress",
        "sql_over_views",
    ],
)
def test_deliveries_are_pruned_and_aggregated_before_first_shuffle(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Python|Pandas|Cartesian|Broadcast", plan)
    scan_stages = [
        stage for stage in plan.split("Exchange") if "ball_by_ball.parquet" in stage
    ]
    assert scan_stages
    for stage in scan_stages:
        assert "Aggregate" in stage.split("FileScan")[0]
        assert "commentary" not in stage


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("season_run_scorers", "EqualTo(wides,0), EqualTo(noballs,0)"),
        ("powerplay_economy", "LessThanOrEqual(over_id,6)"),
        ("dismissal_types", "IsNotNull(out_type)"),
        ("lbw_deliveries", "EqualTo(lbw,true)"),
    ],
)
def test_predicates_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    "name", ["most_economical_bowlers", "top_scorers_in_wins", "season_scorers_preview"]
)
def test_top_n_queries_avoid_global_sort(plan_of, name):
    plan = plan_of(name)
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.usefixtures("plan_of")
@pytest.mark.parametrize(
    ("name", "scans"),
    [
        ("season_leaders", 1),
        ("join_loss_audit", 1),
        ("batting_scorecards", 1),
        ("career_batting", 1),
        ("batter_bowler_matchups", 1),
        ("frequent_players", 1),
        ("running_total", 2),
    ],
)
def test_queries_avoid_redundant_delivery_scans(spark, data_root, name, scans):
    assert (
        count_scans("ball_by_ball", QUERIES[name](spark, str(data_root / "sf0.001")))
        == scans
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("season_run_scorers", 9),
        ("powerplay_economy", 6),
        ("runs_in_wins", 10),
        ("venue_scores", 4),
    ],
)
def test_lookup_aggregation_and_join_share_one_shuffle(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange") == shuffles


def test_chart_export_avoids_global_sort_before_row_numbering(
    spark, messy_dir, monkeypatch
):
    plans = []

    def spy_with_running(df, **kwargs):
        plans.append(physical_plan(df))
        return with_running(df, **kwargs)

    monkeypatch.setattr(charts, "with_running", spy_with_running)
    charts.chart_data_export_query(spark, messy_dir)
    assert len(plans) == 1 and "rangepartitioning" not in plans[0]


def test_season_leaders_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of("season_leaders"))


def test_csv_lines_are_parsed_once(plan_of):
    assert plan_of("load_appearances_csv").count("from_csv") == 1


def test_unused_running_total_adds_no_shuffle(spark, sample_dir):
    result = sql_over_views_query(spark, sample_dir, "SELECT striker FROM ball_by_ball")
    assert "Exchange" not in physical_plan(result)


def test_season_filter_prunes_partitions(spark, messy_dir, tmp_path):
    archive = Archive(spark, messy_dir)
    table = SeasonDeliveries(spark, str(tmp_path))
    table.publish(archive.deliveries, archive.matches)
    plan = physical_plan(table.read().filter("season_year = 2021"))
    assert re.search(r"PartitionFilters: \[[^]]*= 2021", plan)
