"""Pre-aggregation for joins against tables that may have duplicate keys.

Joining deliveries to a table with duplicate rows and then summing counts every matching pair.
Aggregating first and multiplying by the duplicate count gives the same totals, without shuffling
individual deliveries or causing join fan-out.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stumpline.operators.skew import join_summary

_COPY_COUNT_COL = "_copies"


@dataclass(frozen=True)
class Tally:
    """Pre-aggregated rows with additive ``measures`` (sums or counts)."""

    rows: DataFrame
    measures: tuple[str, ...]

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[Column | str], **measures: Column
    ) -> "Tally":
        """Group the rows by ``keys`` and compute the named sums or counts."""
        totals = rows.groupBy(*keys).agg(
            *(expr.alias(name) for name, expr in measures.items())
        )
        return cls(totals, tuple(measures))

    def join(
        self, table: DataFrame, on: Sequence[str], bring: Sequence[str] = ()
    ) -> "Tally":
        """Inner-join with ``table``, scaling each measure by the number of matching rows.

        The ``bring`` columns of ``table`` become additional grouping keys.
        """
        if bring:
            # Repartition by the join key so the aggregation and the join share one shuffle.
            table = table.select(*on, *bring).repartition(*on)
        key_counts = table.groupBy(*on, *bring).agg(F.count("*").alias(_COPY_COUNT_COL))
        scaled_measures = {
            name: F.col(name) * F.col(_COPY_COUNT_COL) for name in self.measures
        }
        has_finer_grain = not set(self.rows.columns) <= {*on, *self.measures}
        if has_finer_grain and not bring:
            # The join key may be skewed here, and the counts are already partitioned by it.
            joined = join_summary(self.rows, key_counts, on)
        else:
            joined = self.rows.join(key_counts, list(on))
        return replace(
            self, rows=joined.withColumns(scaled_measures).drop(_COPY_COUNT_COL)
        )

    def by(self, *keys: str) -> "Tally":
        """Roll up the measures to a subset of the grouping keys."""
        return Tally.of(
            self.rows, keys, **{name: F.sum(name) for name in self.measures}
        )
