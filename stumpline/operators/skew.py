"""Joins, sorts and rankings that keep partitions balanced under data skew.

Prefer aggregating before the shuffle. These operators cover the remaining cases: joins that must
preserve every row, and joins on a coarser key than the aggregation key.
"""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from stumpline.functions.planning import with_pushdown_barrier
from stumpline.session import SHUFFLE_PARTITIONS_KEY, fits_broadcast
from stumpline.sources.workspace import write_scratch

HOT_KEY_ROWS_SETTING = "spark.stumpline.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000
SALT_BUCKETS_COL = "_stumpline_pieces"
# Hot keys are tracked by hash slot, which bounds the metadata regardless of their number. A
# non-hot key that collides with a hot key is also salted, which is harmless.
_HASH_SLOTS = 2**16
# Salt buckets are hash-partitioned, so an even distribution needs several per partition.
_SALT_BUCKETS_PER_PARTITION = 4
# A window buffers a whole salt bucket, so its buckets are this many times smaller than the
# hot-key threshold.
_WINDOW_SALT_BUCKETS_PER_HOT_KEY = 10
_SALT_COL = "_stumpline_salt"
_SUMMARY_COL = "_stumpline_summary"
_EXACT_TYPES = (IntegralType, StringType, DateType, TimestampNTZType)


def _slot(*cols: Column | str) -> Column:
    return F.pmod(F.xxhash64(*cols), _HASH_SLOTS)


def _get_hot_key_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def _partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))


def _compute_salt(rows: DataFrame, num_buckets: Column) -> Column:
    """Compute a salt from the row hash plus the input partition id, which spreads exact duplicates.

    The salt must be deterministic across task retries. That rules out random numbers, as well as
    floating-point columns, whose sums depend on evaluation order.
    """
    hash_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, _EXACT_TYPES)
    ]
    row_hash = F.hash(
        F.lit(0), *("`{}`".format(name.replace("`", "``")) for name in hash_cols)
    )
    salt = F.pmod(row_hash.cast("bigint") + F.spark_partition_id(), num_buckets)
    return F.when(num_buckets > 1, salt.cast("int")).otherwise(0)


def _explode_salts(num_buckets: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_buckets - 1))


@dataclass(frozen=True)
class Salting:
    """A salting plan holding the hash slots of a table's hot keys, grouped by salt bucket count.

    If the table has no hot keys, the instance is falsy and its methods apply no salting.
    """

    keys: tuple[str, ...]
    key_types: tuple[DataType, ...]
    slots_by_pieces: Mapping[int, Sequence[int]]

    @classmethod
    def measure(cls, rows: DataFrame, keys: Sequence[str]) -> "Salting":
        """Eagerly detect all hot keys. Reads only the key columns, and usually just the first.

        A composite key can be hot only if its leading column value is, which is cheap to check.
        """
        key_types = tuple(rows.schema[key].dataType for key in keys)
        if len(keys) > 1:
            prefix_salting = cls.measure(rows, keys[:1])
            if not prefix_salting:
                return cls(tuple(keys), key_types, {})
            rows = rows.filter(prefix_salting.is_hot())
        hot_key_threshold = _get_hot_key_threshold(rows)
        sizes_by_slot = dict(
            rows.groupBy(F.xxhash64(*keys).alias("hash"))
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > hot_key_threshold)
            .groupBy(F.pmod("hash", _HASH_SLOTS))
            .agg(F.max("size"))
            .collect()
        )
        target_bucket_size = sum(sizes_by_slot.values()) / (
            _SALT_BUCKETS_PER_PARTITION * _partitions(rows)
        )
        slots_by_bucket_count = defaultdict(list)
        for slot, size in sorted(sizes_by_slot.items()):
            exponent = math.ceil(
                math.log2(size / max(hot_key_threshold, target_bucket_size))
            )
            slots_by_bucket_count[2 ** max(exponent, 1)].append(slot)
        return cls(tuple(keys), key_types, dict(slots_by_bucket_count))

    def __bool__(self) -> bool:
        return bool(self.slots_by_pieces)

    @property
    def salted_keys(self) -> list[str]:
        """The shuffle keys, including the salt column if there are hot keys."""
        return [*self.keys, _SALT_COL] if self else list(self.keys)

    def _pieces(self) -> Column:
        # Equal values of different types hash differently, hence the cast.
        slot = _slot(
            *(
                F.col(key).try_cast(dtype)
                for key, dtype in zip(self.keys, self.key_types)
            )
        )
        bucket_counts = (
            F.when(slot.isin(slots), count)
            for count, slots in self.slots_by_pieces.items()
        )
        return F.coalesce(*bucket_counts, F.lit(1))

    def is_hot(self) -> Column:
        """Return a predicate for rows whose key is split across multiple salt buckets."""
        return self._pieces() > 1

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Salt and repartition the rows, spreading each hot key across its salt buckets.

        The salt is a hash of the row, so pass only the columns needed.
        """
        if not self:
            return rows
        salted = rows.withColumn(_SALT_COL, _compute_salt(rows, self._pieces()))
        # Fix the partition count: duplicates compress so well that AQE would coalesce the buckets.
        return salted.repartition(_partitions(rows), *self.salted_keys)

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate the lookup rows of each hot key to all of its salt buckets."""
        return (
            lookup.withColumn(_SALT_COL, _explode_salts(self._pieces()))
            if self
            else lookup
        )

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join the rows profiled by ``measure`` with a lookup on the salted keys."""
        return (
            self.scatter(rows)
            .join(self.replicate(lookup), self.salted_keys, how)
            .drop(_SALT_COL)
        )


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, salting the hot keys of ``rows``.

    Salting is skipped if Spark will broadcast the lookup, because ``rows`` is then not shuffled.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(
            f"A salted join cannot keep unmatched lookup rows, as {how!r} would."
        )
    if fits_broadcast(lookup):
        return rows.join(lookup, list(keys), how)
    return Salting.measure(rows, keys).join(rows, lookup, how)


def with_salt_buckets(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add ``SALT_BUCKETS_COL``, the salt bucket count for the row's group (1 unless it is hot).

    Unlike ``Salting``, this triggers no job and materializes nothing, so it can back a view. The
    query plan counts the groups and broadcasts the hot groups' hash slots, which are bounded in
    number. The optimizer prunes this work from queries that do not use the column.
    """
    is_hot = F.col("count") > _get_hot_key_threshold(rows)
    target_buckets = F.ceil(
        _WINDOW_SALT_BUCKETS_PER_HOT_KEY * F.col("count") / _get_hot_key_threshold(rows)
    )
    num_buckets = F.least(
        target_buckets, F.lit(_SALT_BUCKETS_PER_PARTITION * _partitions(rows))
    ).cast("int")
    # Non-hot groups map to a sentinel slot that never matches. If the lookup were empty, the
    # executed plan would no longer show the scan that counted them.
    slot = F.when(is_hot, _slot(*group)).otherwise(-1)
    hot_slots = (
        rows.groupBy(*group)
        .count()
        .select(with_pushdown_barrier(_slot=slot, _pieces=F.when(is_hot, num_buckets)))
        .groupBy("_slot")
        .agg(F.max("_pieces").alias(SALT_BUCKETS_COL))
    )
    joined = rows.join(F.broadcast(hot_slots), _slot(*group) == F.col("_slot"), "left")
    return joined.withColumn(
        SALT_BUCKETS_COL, F.coalesce(SALT_BUCKETS_COL, F.lit(1))
    ).drop("_slot")


def join_summary_by_key(
    rows: DataFrame,
    summary: DataFrame,
    group: Sequence[str],
    key: str,
    telling: Sequence[str],
    running: Mapping[str, Column],
    *,
    keep_partitions: bool = False,
) -> DataFrame:
    """Add the value columns of ``summary``, which is unique by ``group`` and ``key``, to each row.

    Both inputs need the column added by ``with_salt_buckets``. The summary may omit entire unsalted
    groups: a missing value falls back to the ``running`` aggregate of the same name, computed over
    the group's rows up to and including the current key. Group and key matching is null-safe.

    The rows are shuffled once by group, with hot groups salted by a hash of ``key`` and the
    ``telling`` columns. Summary rows are replicated to each salt bucket in the same shuffle. The
    optimizer prunes that shuffle if no summary column is used, and may coalesce its partitions
    into fewer, larger sorts. ``keep_partitions`` disables both optimizations.
    """
    value_cols = [
        name for name in summary.columns if name not in (*group, key, SALT_BUCKETS_COL)
    ]
    salt = _compute_salt(rows.select(key, *telling), F.col(SALT_BUCKETS_COL))
    salted = rows.withColumn(_SALT_COL, salt).drop(SALT_BUCKETS_COL)
    replicated_summary = summary.select(
        *group,
        key,
        _explode_salts(F.col(SALT_BUCKETS_COL)).alias(_SALT_COL),
        F.struct(*value_cols).alias(_SUMMARY_COL),
    )
    if keep_partitions:
        unioned = salted.unionByName(replicated_summary, allowMissingColumns=True)
        unioned = unioned.repartition(_partitions(rows), *group, _SALT_COL)
    else:
        # Without the hint, a union of two single-partition inputs runs in one task regardless of skew.
        unioned = salted.unionByName(
            replicated_summary.hint("rebalance"), allowMissingColumns=True
        )
    running_window = Window.partitionBy(*group, _SALT_COL).orderBy(key)
    latest_summary = F.last(_SUMMARY_COL, ignorenulls=True).over(running_window)
    values = {name: latest_summary[name] for name in value_cols}
    for name, aggregate in running.items():
        values[name] = F.coalesce(values[name], aggregate.over(running_window))
    return (
        unioned.withColumns(values)
        .filter(F.col(_SUMMARY_COL).isNull())
        .drop(_SALT_COL, _SUMMARY_COL)
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a summary grouped by ``keys`` while preserving AQE skew join optimization.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle. A summary is already partitioned by its keys and would skip that shuffle, silently
    disabling the optimization. Rebalancing the summary, which is the smaller side, re-enables it.
    """
    return rows.join(summary.hint("rebalance"), list(keys), how)


def sort_skewed(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort the rows, breaking ties by input partition id so a hot sort key can span tasks."""
    return rows.orderBy(*order, F.spark_partition_id())


def flag_first_per_key(
    rows: DataFrame, salting: Salting, order: Sequence[Column], flag_col: str
) -> DataFrame:
    """Flag exactly one row per key: the first in the given order, with ties broken arbitrarily.

    Hot keys are ranked in two stages: within each salt bucket, then across the buckets' first rows.
    """

    def is_first(keys: Sequence[str]) -> Column:
        return F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) == 1

    ranked = (
        salting.scatter(rows)
        .withColumn(flag_col, is_first(salting.salted_keys))
        .drop(_SALT_COL)
    )
    if not salting:
        return ranked
    # Tie-breaking is non-deterministic, so materialize the ranking for both branches below to share.
    ranked = write_scratch(ranked, "ranked")
    is_candidate = salting.is_hot() & F.col(flag_col)
    candidates = ranked.filter(is_candidate).withColumn(
        flag_col, is_first(salting.keys)
    )
    return ranked.filter(~is_candidate).union(candidates)
