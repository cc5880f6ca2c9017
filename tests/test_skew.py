"""Test that a hot key with a third of the rows is split across partitions without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from stumpline.operators import components, fixed_point
from stumpline.operators.fixed_point import PlacedEdges
from stumpline.operators.ordered import (
    BLOCK_COL,
    LastNonNull,
    RunningSum,
    TrailingValues,
    split_into_blocks,
    collapse_consecutive_rows,
    with_running,
)
from stumpline.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    Salting,
    join_summary,
    flag_first_per_key,
    salted_join,
    sort_skewed,
)
from stumpline.session import settings
from stumpline.sources.workspace import checkpoint
from tests.support import assert_same_rows, measured, physical_plan, collect_tuples

ROW_COUNT = 6_000


@pytest.fixture
def skewed(spark, as_on_a_cluster):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 != 1, F.col("id") % 400)
    with settings(
        spark, {"spark.sql.shuffle.partitions": "32", HOT_KEY_ROWS_SETTING: "50"}
    ):
        yield spark.range(ROW_COUNT, numPartitions=16).withColumn("key", key)


def max_partition_share(df, partition_col) -> float:
    return (
        max(count for _, count in collect_tuples(df.groupBy(partition_col).count()))
        / ROW_COUNT
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    # The lookup has duplicate join keys and a narrower key type.
    lookup = spark.range(300).selectExpr("int(id % 200) AS key", "id AS detail")
    assert_same_rows(
        salted_join(skewed, lookup, ["key"], how),
        collect_tuples(skewed.join(lookup, "key", how)),
    )


def test_salted_join_distributes_duplicate_rows(spark, skewed):
    duplicates = skewed.select("key")
    lookup = spark.range(400).selectExpr("id AS key", "id AS detail")
    assert (
        max_partition_share(duplicates.join(lookup, "key"), F.spark_partition_id())
        > 0.33
    )
    assert (
        max_partition_share(
            salted_join(duplicates, lookup, ["key"]), F.spark_partition_id()
        )
        < 0.12
    )


def test_salted_join_distributes_hot_key_from_single_input_partition(spark, skewed):
    lookup = spark.range(400).selectExpr("id AS key", "id AS detail")
    joined = salted_join(skewed.coalesce(1), lookup, ["key"])
    assert max_partition_share(joined, F.spark_partition_id()) < 0.12


def test_aqe_does_not_coalesce_small_salted_partitions(spark, skewed):
    lookup = spark.range(400).selectExpr("id AS key", "id AS detail")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}):
        joined = salted_join(skewed.select("key"), lookup, ["key"])
        assert max_partition_share(joined, F.spark_partition_id()) < 0.12


def test_all_hot_keys_are_salted_regardless_of_key_count(spark, skewed):
    df = spark.range(1_500 * 51).selectExpr("id % 1500 AS key")
    assert df.filter(~Salting.measure(df, ["key"]).is_hot()).isEmpty()


def test_high_degree_node_does_not_skew_component_joins(spark, skewed, monkeypatch):
    partition_shares = []

    def salted_join_spy(*args):
        joined = salted_join(*args)
        partition_shares.append(
            max_partition_share(checkpoint(joined), F.spark_partition_id())
        )
        return joined

    monkeypatch.setattr(components, "salted_join", salted_join_spy)
    hub = F.when(F.col("id") % 3 == 0, -1).otherwise(-2 - F.col("id") % 400)
    roots = components.find_component_roots(skewed.select("id", hub))

    assert roots.filter("root = -1").count() == ROW_COUNT / 3 + 1
    assert len(partition_shares) >= 4 and max(partition_shares) < 0.12


def test_lookup_within_broadcast_threshold_is_joined_without_shuffle(spark, skewed):
    lookup = spark.range(400).selectExpr("id AS key", "id AS detail")
    for threshold, expect_shuffle in (("1m", False), ("1k", True)):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            plan = physical_plan(salted_join(skewed, lookup, ["key"]))
        assert ("hashpartitioning" in plan) == expect_shuffle


def test_salted_join_rejects_full_join_to_avoid_duplicating_unmatched_rows(skewed):
    with pytest.raises(ValueError):
        salted_join(skewed, skewed, ["key"], "full")


def test_aqe_splits_skewed_partition_in_summary_join(spark, skewed):
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_join_conf):
        joined = join_summary(skewed, skewed.groupBy("key").count(), ["key"])
        joined.collect()
    assert "skew=true" in physical_plan(joined)


def test_exactly_one_row_per_key_is_flagged_first_despite_ties(skewed):
    df = skewed.select("key", (F.col("id") % 7).alias("rank"))
    flagged = flag_first_per_key(
        df, Salting.measure(df, ["key"]), [F.desc("rank")], "is_first"
    )

    assert_same_rows(flagged.drop("is_first"), collect_tuples(df))
    max_ranks = df.groupBy("key").agg(F.max("rank"))
    assert_same_rows(
        flagged.filter("is_first").drop("is_first"), collect_tuples(max_ranks)
    )


def test_sort_skewed_distributes_ties_across_partitions(skewed):
    sorted_df = sort_skewed(skewed.select("key"), "key")
    assert collect_tuples(sorted_df) == collect_tuples(
        skewed.select("key").orderBy("key")
    )
    assert max_partition_share(checkpoint(sorted_df), F.spark_partition_id()) < 0.08


@pytest.mark.parametrize("end", ["key", "id"])
def test_prepartitioned_edges_are_not_reshuffled(spark, skewed, end):
    nodes = spark.range(400).selectExpr("id AS node", "1.0D AS value")
    with PlacedEdges(checkpoint(skewed), end) as edges:
        plan = physical_plan(edges.with_values(nodes))
    downstream_plan, cache_scan, _ = plan.partition("InMemoryTableScan")
    assert cache_scan and "Exchange" not in downstream_plan


def test_iteration_over_prepartitioned_edges_shuffles_only_aggregates(spark, tmp_path):
    pairs = spark.range(40_000, numPartitions=4).selectExpr(
        "id % 200 AS a", "id DIV 200 AS b"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        nodes = spark.range(200).groupBy((F.col("id") % 200).alias("node"))
        node_values = nodes.agg(F.count("*").alias("value"))
        with PlacedEdges(checkpoint(pairs), "a") as edges:
            with measured(spark, tmp_path / "log") as metrics:
                sums = collect_tuples(
                    edges.with_values(node_values).groupBy("b").sum("a_value")
                )

    assert_same_rows(sums, [(node, 200) for node in range(200)])
    assert 0 < metrics.shuffled_rows < 4_000


def test_edge_partition_count_scales_with_graph_size(spark, monkeypatch):
    monkeypatch.setattr(fixed_point, "_EDGES_PER_TASK", ROW_COUNT // 40)
    nodes = spark.range(ROW_COUNT).selectExpr("id AS node", "1.0D AS value")
    with PlacedEdges(
        checkpoint(spark.range(ROW_COUNT, numPartitions=1)), "id"
    ) as edges:
        assert (
            max_partition_share(edges.with_values(nodes), F.spark_partition_id()) < 0.05
        )


def test_skewed_group_is_split_into_blocks(skewed):
    blocks_df, _ = split_into_blocks(skewed, ["key"], ["id"])
    assert max_partition_share(blocks_df, BLOCK_COL) < 0.08


@pytest.mark.parametrize("size", [40, ROW_COUNT])
def test_running_aggregates_match_native_window_functions(skewed, size):
    df = skewed.filter(F.col("id") < size).withColumn("value", F.col("id") % 11 - 5)
    window = Window.partitionBy("key").orderBy("id")
    sparse_id = F.when(F.col("id") % 997 == 3, F.col("id"))
    expected = df.select(
        "*",
        F.sum("value").over(window),
        F.collect_list("value").over(window.rowsBetween(-5, 0)),
        F.last(sparse_id, ignorenulls=True).over(window),
    )

    value = F.col("value")
    actual = with_running(
        df,
        ["key"],
        ["id"],
        total=RunningSum(value),
        last=TrailingValues(value, 6),
        seen=LastNonNull(sparse_id),
    )

    assert_same_rows(actual, collect_tuples(expected))


@pytest.mark.parametrize("stretch", [1, 7, 2_000])
def test_consecutive_rows_are_collapsed_across_block_boundaries(skewed, stretch):
    df = skewed.withColumn("label", F.floor(F.col("id") / stretch) % 2)
    expected = {}
    for id_, key, label in sorted(collect_tuples(df), key=lambda row: row[0]):
        segments = expected.setdefault(key, [])
        if not segments or segments[-1][0] != label:
            segments.append((label, []))
        segments[-1][1].append(id_)

    actual = collapse_consecutive_rows(df, ["key"], ["id"], "label")

    assert_same_rows(
        actual,
        [
            (
                key,
                label,
                segment_no,
                len(ids),
                ids[0],
                ids[-1],
                segment_no == len(segments),
            )
            for key, segments in expected.items()
            for segment_no, (label, ids) in enumerate(segments, start=1)
        ],
    )
