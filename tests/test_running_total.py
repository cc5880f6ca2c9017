"""Test that the running total uses a single lazy plan, even when an innings or over is skewed."""

import pytest
from pyspark.sql import functions as F

from stumpline.operators.prepare import prepare_tables, running_total
from stumpline.operators.skew import HOT_KEY_ROWS_SETTING
from stumpline.plans.full_run import build_standard_reports
from stumpline.plans.preparation import prepare_deliveries_query
from stumpline.plans.views import publish_archive
from stumpline.session import SHUFFLE_PARTITIONS_KEY, settings
from stumpline.sources.archive import CORE_TABLES, Archive
from tests.support import (
    assert_same_rows,
    make_delivery,
    make_dataframe,
    measured,
    physical_plan,
    make_records,
    collect_tuples,
    write_archive,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_view_is_lazy_and_reflects_rows_appended_to_skewed_innings(spark, tmp_path):
    initial_tables = {
        **dict.fromkeys(CORE_TABLES, []),
        "ball_by_ball": [make_delivery(runs_scored=1)] * 10,
    }
    archive = write_archive(tmp_path, initial_tables)
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup

    spark.sparkContext.setJobGroup(archive, "publishing views")
    publish_archive(spark, archive)
    assert not get_job_ids(archive)
    totals_sql = "SELECT over_id, running_total_runs FROM ball_by_ball"
    assert collect_tuples(spark.sql(totals_sql)) == [(1, 10)] * 10 and get_job_ids(
        archive
    )

    late_deliveries = [
        make_delivery(runs_scored=4),
        make_delivery(over_id=2, runs_scored=6),
    ]
    write_archive(tmp_path, {"ball_by_ball": late_deliveries}, "part-1")
    spark.sql("REFRESH TABLE ball_by_ball")
    assert_same_rows(spark.sql(totals_sql), [(1, 14)] * 11 + [(2, 20)])
    assert all(archive in file for file in spark.sql(totals_sql).inputFiles())


def test_reports_on_prepared_tables_scan_skewed_innings_once(spark, messy_dir):
    reports = build_standard_reports(prepare_tables(Archive(spark, messy_dir).tables))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plans = {name: physical_plan(report) for name, report in reports.items()}
    scan_counts = {
        name: plan.count("ball_by_ball.parquet") for name, plan in plans.items()
    }
    assert scan_counts == {name: 0 if "toss" in name else 1 for name in reports}
    assert "LessThanOrEqual(over_id,6)" in plans["powerplay_economy"]


@pytest.mark.parametrize(("files", "ball_id"), [(16, "1"), (1, "id")])
def test_skewed_over_is_distributed_across_partitions(spark, files, ball_id):
    deliveries = spark.range(6_000, numPartitions=files).selectExpr(
        "if(id % 3 = 0, NULL, id % 400) AS match_id",
        "1 AS innings_no",
        "1 AS over_id",
        f"{ball_id} AS ball_id",
        "1 AS runs_scored",
    )
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: "32", HOT_KEY_ROWS_SETTING: "50"}):
        by_partition = running_total(deliveries).groupBy(F.spark_partition_id())
        partition_stats = collect_tuples(
            by_partition.agg(
                F.count("*"), F.count_if(F.col("running_total_runs") == 2_000)
            )
        )
    _, row_counts, hot_over_counts = zip(*partition_stats)
    assert (sum(row_counts), sum(hot_over_counts)) == (6_000, 2_000) and max(
        row_counts
    ) < 0.12 * 6_000


def test_unskewed_innings_shuffle_rows_once_without_per_over_aggregates(
    spark, tmp_path
):
    deliveries = [
        make_delivery(match_id=n // 40, over_id=n % 20, runs_scored=1)
        for n in range(2_000)
    ]
    archive = write_archive(tmp_path, {"ball_by_ball": deliveries})
    with settings(spark, {HOT_KEY_ROWS_SETTING: "50"}), measured(
        spark, tmp_path / "log"
    ) as metrics:
        prepared = prepare_deliveries_query(spark, archive)
        totals = collect_tuples(prepared.select("over_id", "running_total_runs"))
    assert_same_rows(totals, [(over, 2 * (over + 1)) for over in range(20)] * 100)
    assert metrics.shuffled_rows < 1.1 * len(
        deliveries
    ) and metrics.rows_read == 2 * len(deliveries)


def test_aqe_does_not_coalesce_prepared_table_partitions(spark, messy_dir):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        num_partitions = prepare_deliveries_query(
            spark, messy_dir
        ).rdd.getNumPartitions()
    assert num_partitions == int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@pytest.mark.parametrize("hot_key_rows", ["1", "4", "100"])
def test_null_and_duplicate_handling_is_independent_of_hot_key_threshold(
    spark, hot_key_rows
):
    expected = [
        (1, 1, None, None, None),
        (1, 1, 1, None, None),
        *[(1, 1, 2, 4, 8)] * 2,
        (1, 1, 3, None, 8),
        (1, 1, 60, -9, -1),
        (None, 1, None, 2, 2),
        (None, 1, 0, 1, 3),
        (None, None, 1, 6, 6),
        (1, None, 1, 5, 5),
        (0, 0, 1, None, None),
    ]
    deliveries = make_dataframe(
        spark,
        "match_id bigint, innings_no int, over_id int, runs_scored int",
        make_records(
            "match_id innings_no over_id runs_scored", *(row[:4] for row in expected)
        ),
    )

    def mark_second_over(overs):
        return overs.withColumn("mark", F.when(F.col("over_id") == 2, F.col("balls")))

    with settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        assert_same_rows(running_total(deliveries), expected)
        assert_same_rows(running_total(running_total(deliveries)), expected)
        assert_same_rows(running_total(deliveries.limit(0)), [])
        expected_marked = [
            (*row[:4], 2 if row[2] == 2 else None, row[4]) for row in expected
        ]
        assert_same_rows(running_total(deliveries, mark_second_over), expected_marked)
