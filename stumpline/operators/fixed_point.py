"""Fixed-point solver for graphs in which each node's value depends on its neighbours' values.

Each iteration sends messages along the edges, sums them per node and proposes new values. Anderson
mixing (Walker and Ni, 2011) then combines recent proposals to minimize the residual. It converges
much faster than plain iteration, especially when a high-weight edge tightly couples two nodes.
Values and their history stay distributed; only a few inner products reach the driver per iteration.
"""

import logging
import math
import sys
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stumpline.operators.skew import Salting
from stumpline.sources.workspace import LoopState

_log = logging.getLogger(__name__)

_EDGES_PER_TASK = 2_000_000


class ConvergenceError(RuntimeError):
    """Raised when the solver does not converge within the iteration limit."""


def _choose_num_partitions(edges: DataFrame) -> int:
    """Return the smallest partition count that keeps the cores busy and the tasks small.

    Each task aggregates its messages per node before the shuffle. With too many partitions this
    map-side aggregation is ineffective, and every iteration shuffles about one message per edge.
    """
    cores = edges.sparkSession.sparkContext.defaultParallelism
    return max(
        min(cores, edges.rdd.getNumPartitions()),
        math.ceil(edges.count() / _EDGES_PER_TASK),
    )


class PlacedEdges:
    """Edges partitioned and sorted once by an endpoint, with hot keys salted, and then cached.

    Pass checkpointed edges so that partitions can be recomputed after executor loss. Use as a
    context manager.
    """

    def __init__(self, edges: DataFrame, endpoint_col: str):
        self._end = endpoint_col
        self._hubs = Salting.measure(edges, [endpoint_col])
        join_keys = self._hubs.salted_keys
        salted_edges = self._hubs.scatter(edges)
        self._partitions = _choose_num_partitions(edges)
        # Repartitioning has no benefit if the graph fits in a single partition.
        if self._partitions > 1:
            salted_edges = salted_edges.repartition(self._partitions, *join_keys)
            salted_edges = salted_edges.sortWithinPartitions(*join_keys).hint("merge")
        self._edges = salted_edges.persist()
        # Spark only uses a cached table's partitioning and sort order once it is materialized.
        self._edges.count()

    def with_values(self, nodes: DataFrame) -> DataFrame:
        """Join each node's ``value`` to the edges on the endpoint, as ``<endpoint_col>_value``."""
        values = nodes.selectExpr(f"node AS {self._end}", f"value AS {self._end}_value")
        values = self._hubs.replicate(values)
        join_keys = self._hubs.salted_keys
        # Co-partition with the edges, which Spark would reshuffle if values had more partitions.
        if self._partitions > 1:
            values = values.repartition(self._partitions, *join_keys)
        return self._edges.join(values, join_keys)

    def __enter__(self) -> "PlacedEdges":
        return self

    def __exit__(self, *_: object) -> None:
        self._edges.unpersist()


class _AndersonMixer:
    """Computes mixing coefficients for recent proposals from their residuals' inner products."""

    def __init__(self) -> None:
        self._products = np.zeros((0, 0))

    def blend(self, latest_products: list[float]) -> list[float]:
        """Return coefficients from the latest residual's inner products, both newest first."""
        size = len(latest_products)
        gram_matrix = np.empty((size, size))
        gram_matrix[1:, 1:] = self._products[: size - 1, : size - 1]
        gram_matrix[0, :] = gram_matrix[:, 0] = latest_products
        self._products = gram_matrix
        norms = np.sqrt(np.diag(gram_matrix))
        cosines = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(size)
        coefficients = np.linalg.solve(cosines, 1 / norms) / norms
        return (coefficients / coefficients.sum()).tolist()


def _mix_proposals(coefficients: list[float], max_leap: float) -> Column:
    """Return the weighted sum of recent proposals, clamped to within ``max_leap`` of the latest."""
    coefficients_sql = ", ".join(f"{coef!r}D" for coef in coefficients)
    terms_sql = f"zip_with(proposals, array({coefficients_sql}), (proposal, share) -> proposal * share)"
    delta_sql = f"aggregate({terms_sql}, -proposals[0], (total, term) -> total + term)"
    return F.expr(
        f"proposals[0] + greatest(least({delta_sql}, {max_leap}D), -{max_leap}D)"
    )


def solve(
    nodes: DataFrame,
    update_fn: Callable[[DataFrame], DataFrame],
    is_settled: Column,
    weight: Column,
    *,
    max_leap: float = sys.float_info.max,
    history_size: int = 12,
    max_steps: int = 1_000,
) -> DataFrame:
    """Iterate until all nodes converge and return them with their final ``value``.

    ``nodes`` has a unique ``node`` and an initial ``value``. Given those two columns, ``update_fn``
    returns a row for every ``node`` with its next value as ``proposal``. ``is_settled`` is the
    convergence condition and ``weight`` is the residual weight; both may use columns from either
    DataFrame. Anderson mixing assumes a linear system; for nonlinear ones, ``max_leap`` limits how
    far a mixed value may deviate from its latest proposal.
    """
    columns = nodes.columns
    # Store history in arrays, newest first, so that every iteration runs the same compiled plan.
    latest_exprs = {
        "proposals": F.col("proposal"),
        "residuals": (F.col("proposal") - F.col("value")) * F.sqrt(weight),
    }
    history_cols = [
        F.slice(F.array_prepend(name, expr), 1, history_size).alias(name)
        for name, expr in latest_exprs.items()
    ]
    state_cols = [*columns, *history_cols, is_settled.alias("is_settled")]
    inner_products = (
        F.sum(F.get("residuals", 0) * F.get("residuals", lag))
        for lag in range(history_size)
    )
    metrics = {
        "products": F.array_compact(F.array(*inner_products)),
        "unsettled": F.count_if(~F.col("is_settled")),
    }
    nodes = nodes.withColumns(
        dict.fromkeys(latest_exprs, F.array().cast("array<double>"))
    )
    mixer = _AndersonMixer()
    with LoopState(**metrics) as state:
        for step in range(max_steps):
            proposals = update_fn(nodes.select("node", "value")).hint("merge")
            nodes = state.advance(nodes.join(proposals, "node").select(*state_cols))
            _log.debug(
                "Step %d left %d nodes unsettled.", step, state.metrics["unsettled"]
            )
            if not state.metrics["unsettled"]:
                return nodes.select(*columns)
            coefficients = mixer.blend(state.metrics["products"])
            nodes = nodes.withColumn("value", _mix_proposals(coefficients, max_leap))
    raise ConvergenceError(f"Some values had not settled after {max_steps} steps.")
