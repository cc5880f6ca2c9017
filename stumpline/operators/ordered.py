"""Ordered window calculations that scale to groups of any size.

A standard window processes each group in a single task, regardless of its size. These operators
range-partition the rows into similarly sized blocks and run the window within each block. Only a
block's first and last groups can span a block boundary, so the state carried between blocks is
at most two rows per block, which makes it safe to broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stumpline.sources.workspace import checkpoint

BLOCK_COL = "_block"
_BLOCK_END_COL = "_ends_block"


@dataclass(frozen=True)
class RunningSum:
    """Cumulative sum of a non-null ``value`` within a group, including the current row."""

    value: Column

    def inside_block(self, rows: WindowSpec) -> Column:
        return F.sum(self.value).over(rows.rowsBetween(Window.unboundedPreceding, 0))

    def before_block(self, partial_col: str, block_window: WindowSpec) -> Column:
        return F.sum(partial_col).over(
            block_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, preceding: Column, current: Column) -> Column:
        return preceding + current


@dataclass(frozen=True)
class TrailingValues:
    """A group's last ``length`` non-null values up to and including the current row, oldest first."""

    value: Column
    length: int

    def inside_block(self, rows: WindowSpec) -> Column:
        return F.collect_list(self.value).over(rows.rowsBetween(1 - self.length, 0))

    def before_block(self, partial_col: str, block_window: WindowSpec) -> Column:
        return F.flatten(
            F.collect_list(partial_col).over(block_window.rowsBetween(-self.length, -1))
        )

    def combine(self, preceding: Column, current: Column) -> Column:
        return F.reverse(
            F.slice(F.reverse(F.concat(preceding, current)), 1, self.length)
        )


@dataclass(frozen=True)
class LastNonNull:
    """A group's last non-null value up to and including the current row (forward fill)."""

    value: Column

    def inside_block(self, rows: WindowSpec) -> Column:
        running_window = rows.rowsBetween(Window.unboundedPreceding, 0)
        return F.last(self.value, ignorenulls=True).over(running_window)

    def before_block(self, partial_col: str, block_window: WindowSpec) -> Column:
        preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(partial_col, ignorenulls=True).over(preceding_window)

    def combine(self, preceding: Column, current: Column) -> Column:
        return F.coalesce(current, preceding)


def split_into_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    num_blocks: int | None = None,
) -> tuple[DataFrame, WindowSpec]:
    """Range-partition the rows, add ``BLOCK_COL`` and return them with a per-block window spec.

    Block ids increase in sort order. If ``num_blocks`` is omitted, Spark chooses it from the data
    size. Block boundaries are non-deterministic, so use the result only once or checkpoint it.
    """
    repartition_args = [num_blocks, *keys, *order] if num_blocks else [*keys, *order]
    partitioned = rows.repartitionByRange(*repartition_args).withColumn(
        BLOCK_COL, F.spark_partition_id()
    )
    if num_blocks:
        partitioned = partitioned.repartitionById(num_blocks, BLOCK_COL)
    return partitioned, Window.partitionBy(BLOCK_COL, *keys).orderBy(*order)


def _block_order_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(BLOCK_COL)


def _carry_across_blocks(
    rows: DataFrame, keys: Sequence[str], carry_cols: Mapping[str, Column]
) -> DataFrame:
    """Add columns computed from each group's last row per block; null for single-block groups."""
    join_key = F.struct(BLOCK_COL, *keys).alias("_piece")
    boundary_state = (
        rows.filter(_BLOCK_END_COL)
        .select(
            join_key,
            F.count("*").over(Window.partitionBy(*keys)).alias("_blocks"),
            *(expr.alias(name) for name, expr in carry_cols.items()),
        )
        .filter(F.col("_blocks") > 1)
    )
    joined = rows.select("*", join_key).join(
        F.broadcast(boundary_state), "_piece", "left"
    )
    return joined.drop("_piece", "_blocks")


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **measures: RunningSum | TrailingValues | LastNonNull,
) -> DataFrame:
    """Add a column for each named running measure. ``order`` must have no ties within a group."""
    partitioned, window = split_into_blocks(rows, keys, order)
    partial_cols = {
        name: measure.inside_block(window) for name, measure in measures.items()
    }
    partial_results = checkpoint(
        partitioned.withColumns(
            {**partial_cols, _BLOCK_END_COL: F.lead(BLOCK_COL).over(window).isNull()}
        )
    )
    carry_cols, combined_cols = {}, {}
    for name, measure in measures.items():
        carry_cols[f"_before_{name}"] = measure.before_block(
            name, _block_order_window(keys)
        )
        combined_cols[name] = F.coalesce(
            measure.combine(F.col(f"_before_{name}"), F.col(name)), name
        )
    merged = _carry_across_blocks(partial_results, keys, carry_cols).withColumns(
        combined_cols
    )
    return merged.drop(BLOCK_COL, _BLOCK_END_COL, *carry_cols)


def collapse_consecutive_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], label: str
) -> DataFrame:
    """Collapse each group's consecutive rows with the same label into streaks (gaps and islands).

    Returns one row per streak with the keys, the label, ``stretch_no`` (1-based), ``length``, the
    ``first`` and ``last`` values of the leading order column, and ``is_last``, which flags the
    group's final streak. Labels must not be null.
    """
    partitioned, window = split_into_blocks(rows, keys, order)
    is_streak_start = ~F.col(label).eqNullSafe(F.lag(label).over(window))
    partial_streaks = checkpoint(
        partitioned.withColumns(
            {
                "_starts": is_streak_start.cast("int"),
                "_opening_label": F.first(label).over(window),
                _BLOCK_END_COL: F.lead(BLOCK_COL).over(window).isNull(),
            }
        )
        .withColumn("_local_no", F.sum("_starts").over(window))
        .groupBy(BLOCK_COL, *keys, "_opening_label", "_local_no", label)
        .agg(
            F.count("*").alias("length"),
            F.min(order[0]).alias("first"),
            F.max(order[0]).alias("last"),
            F.bool_or(_BLOCK_END_COL).alias(_BLOCK_END_COL),
        )
    )
    block_window = _block_order_window(keys)
    # A streak continues when a block's first label matches the previous block's last label.
    continues_streak = (
        F.col("_opening_label").eqNullSafe(F.lag(label).over(block_window)).cast("int")
    )
    carry_cols = {
        "_offset": F.sum(F.col("_local_no") - continues_streak).over(block_window)
        - F.col("_local_no"),
        "_next_block": F.lead(BLOCK_COL).over(block_window),
    }
    streak_number = F.col("_local_no") + F.coalesce("_offset", F.lit(0))
    return (
        _carry_across_blocks(partial_streaks, keys, carry_cols)
        .groupBy(*keys, label, streak_number.alias("stretch_no"))
        .agg(
            F.sum("length").alias("length"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.bool_or(F.col(_BLOCK_END_COL) & F.col("_next_block").isNull()).alias(
                "is_last"
            ),
        )
    )


def top_rows(rows: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task keeps only its local top ``n``."""
    top_n = rows.orderBy(*order).limit(n)
    return top_n.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "*"
    )
