"""Connected components by contraction (Boegeholz, Brand and Todor, ICDE 2020).

In each iteration, every node points to the lowest-ranked node in its neighbourhood, follows those
pointers for a few hops and merges into the node it reaches. Ranking by id contracts star graphs
immediately but is slow on long chains, so ranking switches to a hash once an iteration fails to
halve the edge count. That shrinks any graph by a constant factor on average, so the number of
iterations is logarithmic and the first one does most of the work.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stumpline.operators.skew import salted_join
from stumpline.sources.workspace import LoopState, checkpoint


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    pairs = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    return pairs.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int | None) -> DataFrame:
    """Return ``node, target`` for each endpoint, ranking by hash, or by id if ``seed`` is None."""
    rank_a, rank_b = (
        F.col(endpoint) if seed is None else F.xxhash64(endpoint, F.lit(seed))
        for endpoint in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b")).alias("target"),
        F.least(rank_a, rank_b).alias("rank"),
    )
    return candidates.groupBy("node").agg(F.min_by("target", "rank").alias("target"))


def _relabel_nodes(rows: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace the node ids in ``column`` with their merge targets.

    The join is salted because merging creates hot keys.
    """
    joined = salted_join(rows, merges.toDF(column, "_target"), [column], "left")
    return joined.withColumn(column, F.coalesce("_target", column)).select(
        *rows.columns
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for each non-isolated node, with one arbitrary root per component.

    ``edges`` has two columns of node ids and is treated as undirected.
    """
    merge_history = []
    with LoopState() as edge_state, LoopState() as merge_state:
        edges = edge_state.advance(_deduplicate_edges(edges))
        use_hash_order = False
        while edge_count := edge_state.metrics["rows"]:
            pointers = merge_state.advance(
                _choose_merge_targets(
                    edges, seed=len(merge_history) if use_hash_order else None
                )
            )
            two_hop_pointers = _relabel_nodes(pointers, "target", pointers)
            merges = merge_state.advance(
                _relabel_nodes(two_hop_pointers, "target", pointers)
            )
            merge_history.append(merges)
            edges = edge_state.advance(
                _deduplicate_edges(
                    _relabel_nodes(_relabel_nodes(edges, "a", merges), "b", merges)
                )
            )
            use_hash_order = (
                use_hash_order or 2 * edge_state.metrics["rows"] > edge_count
            )

    # Compose the merges in reverse order, starting with the smallest.
    roots = merge_history.pop() if merge_history else edges
    while merge_history:
        roots = _relabel_nodes(merge_history.pop(), "target", roots)
    return roots.toDF("node", "root")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node, component, size`` per distinct node; the component id is its smallest node.

    ``nodes`` has one column of non-null ids. ``edges`` has two and is treated as undirected.
    """
    labels = nodes.toDF("node").distinct().withColumn("root", F.col("node"))
    roots = checkpoint(_relabel_nodes(labels, "root", find_component_roots(edges)))
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_join(roots, components, ["root"]).drop("root")
