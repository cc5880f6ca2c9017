"""Exact k-nearest-neighbour search for low-dimensional points, without a cross join.

Adjacent points on a Z-order curve give each point a search radius that is guaranteed to contain
its true neighbours. Each point then searches a grid whose cell width is close to that radius.
Dense regions use fine grids and sparse regions use coarse grids, so the number of candidates per
point stays roughly constant regardless of local density or dataset size.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stumpline.operators.ordered import split_into_blocks
from stumpline.operators.skew import Salting
from stumpline.session import get_fixed_partition_count
from stumpline.sources.workspace import checkpoint

# Points on each side along the Z-order curve used to bound the radius. Affects performance only.
_CURVE_NEIGHBOURS = 16
_MIN_BLOCK_POINTS = 500
_FLOAT_TOLERANCE = 1e-9


def _euclidean_distance(point_a: Sequence[Column], point_b: Sequence[Column]) -> Column:
    return F.sqrt(
        reduce(operator.add, ((a - b) * (a - b) for a, b in zip(point_a, point_b)))
    )


def _z_order(axes: Sequence[str]) -> Column:
    """Interleave the coordinate bits into a Z-order value (Morton code)."""
    bits = min(62 // len(axes), 30)
    terms = [
        f"shiftleft(bigint({axis} * {2**bits - 1}) & {2**bit}, {bit * (len(axes) - 1) + index})"
        for index, axis in enumerate(axes)
        for bit in range(bits)
    ]
    return F.expr(" | ".join(terms))


def _with_search_radius(
    points: DataFrame, coordinates: Sequence[str], axes: Sequence[str], k: int
) -> DataFrame:
    """Add a ``radius`` containing at least ``k`` points and the grid ``level`` whose cells span it."""
    with_z_order = points.withColumn("_z_order", _z_order(axes))
    # Points are small but CPU-intensive, so sizing blocks by bytes would leave most cores idle.
    num_blocks = min(
        1 + points.count() // _MIN_BLOCK_POINTS,
        get_fixed_partition_count(points.sparkSession),
    )
    partitioned, curve_window = split_into_blocks(
        with_z_order, [], ["_z_order", "id"], num_blocks
    )
    half_window = max(_CURVE_NEIGHBOURS, k)
    nearby = F.collect_list(F.struct(*coordinates)).over(
        curve_window.rowsBetween(-half_window, half_window)
    )
    point = [F.col(name) for name in coordinates]
    distances = F.transform(
        "nearby",
        lambda other: _euclidean_distance(point, [other[name] for name in coordinates]),
    )
    diagonal = F.lit(len(coordinates) ** 0.5)
    radius = (
        F.coalesce(F.get(F.sort_array(distances), k - 1), diagonal) + _FLOAT_TOLERANCE
    )
    return (
        partitioned.withColumn("nearby", nearby)
        .select(*points.columns, radius.alias("radius"))
        .withColumn("level", F.floor(-F.log2("radius")).cast("int"))
    )


def _grid_cell(coordinate: Column) -> Column:
    return F.floor(coordinate * F.pow(F.lit(2), "level")).cast("int")


def _explode_cells_in_radius(points: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Explode each point into one row per cell within its search radius, at its own grid level."""
    radius = F.col("radius")
    cell_width = F.pow(F.lit(0.5), "level")
    points = points.withColumn("gap", F.lit(0.0))
    for axis in axes:
        coordinate = F.col(axis)
        cell = F.col(f"cell_{axis}")
        cells = F.sequence(
            _grid_cell(coordinate - radius), _grid_cell(coordinate + radius)
        )
        axis_distance = F.greatest(
            cell * cell_width - coordinate,
            coordinate - (cell + 1) * cell_width,
            F.lit(0.0),
        )
        points = (
            points.withColumn(f"cell_{axis}", F.explode(cells))
            .withColumn("gap", F.col("gap") + axis_distance * axis_distance)
            .filter(F.col("gap") <= radius * radius)
        )
    return points.drop("gap")


def nearest_neighbours(
    points: DataFrame,
    coordinates: Sequence[str],
    k: int,
    axes: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``id, place, neighbour_id, distance`` for each point's ``k`` nearest other points.

    ``points`` must have a unique ``id`` and ``coordinates`` in [0, 1]. Distances are Euclidean and
    ties are broken by the smaller id. ``axes`` are the coordinates used for the grid, all by
    default; omitting one that is derived from the others improves performance.
    """
    axes = axes or coordinates
    # Among points with identical coordinates, only the first k + 1 can be neighbours, and a single
    # query serves them all. Each query fetches k + 1 points, as one may be the query point itself.
    duplicate_rank = F.row_number().over(Window.partitionBy(*coordinates).orderBy("id"))
    eligible = points.withColumn("copy", duplicate_rank).filter(F.col("copy") <= k + 1)
    eligible = checkpoint(_with_search_radius(eligible, coordinates, axes, k + 1))

    query_points = eligible.filter(F.col("copy") == 1).select(
        *coordinates, "radius", "level"
    )
    levels = [row.level for row in query_points.select("level").distinct().collect()]
    cell_cols = {f"cell_{axis}": _grid_cell(F.col(f"other_{axis}")) for axis in axes}
    candidates = eligible.select(
        F.col("id").alias("neighbour_id"),
        *(F.col(name).alias(f"other_{name}") for name in coordinates),
        F.explode(F.lit(levels).cast("array<int>")).alias("level"),
    ).withColumns(cell_cols)
    # Force a sort-merge join: the planner underestimates the exploded rows and might broadcast them.
    query_cells = _explode_cells_in_radius(query_points, axes).hint("merge")

    distance = _euclidean_distance(
        [F.col(name) for name in coordinates],
        [F.col(f"other_{name}") for name in coordinates],
    )
    within_radius = (
        Salting.measure(candidates, ["level", *cell_cols])
        .join(candidates, query_cells)
        .withColumn("distance", distance)
        .filter(F.col("distance") <= F.col("radius"))
        .select(*coordinates, "neighbour_id", "distance")
    )

    def select_nearest(rows: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy("distance", "neighbour_id")
        )
        return rows.withColumn("place", rank).filter(F.col("place") <= limit)

    top_candidates = select_nearest(within_radius, coordinates, k + 1).hint("rebalance")
    neighbour_pairs = points.join(top_candidates, list(coordinates)).filter(
        "id != neighbour_id"
    )
    return select_nearest(neighbour_pairs, ["id"], k).select(
        "id", "place", "neighbour_id", "distance"
    )
