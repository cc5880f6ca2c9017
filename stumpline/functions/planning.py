"""Expressions that control query optimization without changing results."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap named columns for a ``select`` so that later filters are not pushed below them.

    Spark pushes a filter below a projection by inlining the projected expressions, so an expensive
    one is re-evaluated for every reference. A generator blocks this pushdown. Spark does not prune
    a generator's columns either, so branches that use different columns share one scan.
    """
    return F.inline(
        F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
    )
