"""Size-bounded sharding with extendible hashing (Fagin et al., TODS 1979).

Each row is hashed by key, and a shard holds the rows whose hash starts with the shard's prefix. All
rows start in one bucket. Only buckets over the byte limit are split, on the next hash bit, until
every bucket fits. As the corpus grows, shards that still fit therefore keep their rows and ids.

Only built-in Spark functions are used. Bucket sizes are aggregated per prefix, eight bits per pass,
and the directory is a DataFrame that is never collected to the driver.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stumpline.llm.frames import (
    column,
    temp_column_name,
    read_table,
    with_struct_fields,
)
from stumpline.operators.skew import salted_join
from stumpline.session import SHUFFLE_PARTITIONS_KEY
from stumpline.sources.workspace import new_scratch_path, write_scratch

DEFAULT_SHARD_BYTES = 64 * 2**20
# Reserve two bits of a long: one for the sign and one for the shard id's leading marker bit.
HASH_BITS = 62

_BITS_PER_PASS = 8
# Beyond this many tasks, scheduling overhead outweighs the gain, so each task writes more shards.
_MAX_WRITE_TASKS = 2**17


def _hash_keys(*cols: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*cols), 64 - HASH_BITS)


def _shift(direction: str, value: Column, bits: Column) -> Column:
    return F.call_function(f"shift{direction}", value.cast("long"), bits)


def _split_buckets(
    sizes: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Return the leaf buckets in the depth range, plus those still ``open`` at ``max_depth``."""

    def aggregate_sizes(df: DataFrame, *keys: Column | str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in ("shard_bytes", "shard_rows")),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )

    def needs_split(size: Column, min_hash: Column, max_hash: Column) -> Column:
        return (size > max_bytes) & (min_hash != max_hash)

    prefix_sizes = aggregate_sizes(sizes, F.shiftright("lowest", HASH_BITS - max_depth))
    buckets = aggregate_sizes(
        prefix_sizes.withColumn(
            "depth", F.explode(F.sequence(F.lit(min_depth), F.lit(max_depth)))
        ),
        "depth",
        _shift("right", F.col("lowest"), HASH_BITS - F.col("depth")).alias("prefix"),
    )
    sibling_window = Window.partitionBy("depth", F.shiftright("prefix", 1))
    agg_exprs = (F.sum("shard_bytes"), F.min("lowest"), F.max("highest"))
    parent_stats = (expr.over(sibling_window) for expr in agg_exprs)
    return (
        buckets.withColumn("exists", (F.col("depth") == 0) | needs_split(*parent_stats))
        .withColumn(
            "open", needs_split(F.col("shard_bytes"), F.col("lowest"), F.col("highest"))
        )
        .filter(F.col("exists") & (~F.col("open") | (F.col("depth") == max_depth)))
    )


def _build_buckets(
    df: DataFrame, hash_col: str, size: Column, max_bytes: int
) -> DataFrame:
    """Return all non-empty leaf buckets: those that fit the limit or cannot be split further."""
    sizes = df.select(
        F.col(hash_col).alias("lowest"),
        F.greatest(size.cast("long"), F.lit(0)).alias("shard_bytes"),
    )
    sizes = write_scratch(sizes, "shard-sizes")
    sizes = sizes.withColumns({"highest": F.col("lowest"), "shard_rows": F.lit(1)})
    leaf_dfs, pending, min_depth = [], sizes, 0
    while True:
        max_depth = min(min_depth + _BITS_PER_PASS - 1, HASH_BITS)
        buckets = write_scratch(
            _split_buckets(pending, min_depth, max_depth, max_bytes), "shard-buckets"
        )
        leaf_dfs.append(buckets.filter(~F.col("open")))
        open_prefixes = buckets.filter("open").select("prefix")
        if open_prefixes.isEmpty():
            return reduce(DataFrame.union, leaf_dfs)
        matches_prefix = F.shiftright("lowest", HASH_BITS - max_depth) == F.col(
            "prefix"
        )
        pending = sizes.join(open_prefixes, matches_prefix, "semi")
        min_depth = max_depth + 1


def _assign_buckets(df: DataFrame, hash_col: str, buckets: DataFrame) -> DataFrame:
    """Join each row to its bucket through a directory indexed by the leading bits of its hash.

    The directory has a few slots per bucket. Shallow buckets span several slots, while the rare
    deep ones share a slot, so a single deep split does not double the directory size.
    """
    slot_shift = HASH_BITS - buckets.count().bit_length() - 1
    prefix_shift = HASH_BITS - F.col("depth")
    start = _shift("left", F.col("prefix"), prefix_shift)
    end = _shift("left", F.col("prefix") + 1, prefix_shift) - 1
    shard_id = _shift("left", F.lit(1), F.col("depth")) + F.col("prefix")
    slot_col = temp_column_name()
    range_col = temp_column_name()
    shard_col = temp_column_name()
    slots = F.sequence(F.shiftright(start, slot_shift), F.shiftright(end, slot_shift))
    directory = buckets.select(
        F.explode(slots).alias(slot_col),
        F.array(start, end).alias(range_col),
        F.struct(
            shard_id.alias("shard_id"),
            F.substr(F.bin(shard_id), F.lit(2)).alias("hash_prefix"),
            "shard_bytes",
            "shard_rows",
        ).alias(shard_col),
    )
    in_slot = F.shiftright(hash_col, slot_shift) == F.col(slot_col)
    joined = df.join(
        directory,
        in_slot & F.col(hash_col).between(F.col(range_col)[0], F.col(range_col)[1]),
    )
    return with_struct_fields(joined, F.col(shard_col)).drop(
        hash_col, slot_col, range_col, shard_col
    )


def assign_shards(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    size: Column | None = None,
    max_bytes: int = DEFAULT_SHARD_BYTES,
) -> DataFrame:
    """Add each row's ``shard_id`` and the shard's ``hash_prefix``, ``shard_bytes``, ``shard_rows``.

    ``size`` is the row size in bytes and defaults to the byte length of ``text``. A shard id is a
    leading 1 bit followed by the hash prefix. Rows with the same key, including null keys, share a
    shard unless they exceed the limit on their own, in which case their hash is salted with their
    position in the input.

    A null size or empty text counts as 0 bytes. A bucket exactly at the limit is not split. A
    single row over the limit is kept intact in its own shard, the only case in which a shard can be
    oversized. All rows are preserved, existing columns with the four output names are overwritten,
    and empty input returns no rows.
    """
    if max_bytes < 1:
        raise ValueError("A shard must be able to hold at least one byte.")
    size = F.octet_length("text") if size is None else size
    hash_col = temp_column_name()
    is_hot_col = temp_column_name()
    hashed = docs.withColumn(hash_col, _hash_keys(*map(column, keys)))
    buckets = _build_buckets(hashed, hash_col, size, max_bytes)

    hot_keys = buckets.filter(
        (F.col("shard_bytes") > max_bytes) & (F.col("shard_rows") > 1)
    )
    if not hot_keys.isEmpty():
        hot_keys = hot_keys.select(
            F.col("lowest").alias(hash_col), F.lit(True).alias(is_hot_col)
        )
        salted_hash = _hash_keys(F.col(hash_col), F.monotonically_increasing_id())
        new_hash = F.when(F.col(is_hot_col), salted_hash).otherwise(F.col(hash_col))
        hashed = salted_join(hashed, hot_keys, [hash_col], "left").withColumn(
            hash_col, new_hash
        )
        # Row positions can change between reads, so materialize the salted hashes.
        hashed = write_scratch(hashed.drop(is_hot_col), "shard-addresses")
        buckets = _build_buckets(hashed, hash_col, size, max_bytes)
    return _assign_buckets(hashed, hash_col, buckets)


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the output of ``assign_shards`` to a new directory, one Parquet file per ``shard_id``.

    Rows are shuffled once. The task count scales with the shard count so that each task sorts only
    a few shards. Returns the rows read back from the files, with the same columns. Empty input
    writes no shards and returns no rows.
    """
    spark = sharded.sparkSession
    n_shards = sharded.select("shard_id").distinct().count()
    n_tasks = max(
        min(n_shards, _MAX_WRITE_TASKS), int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))
    )
    sharded.repartition(n_tasks, "shard_id").write.partitionBy("shard_id").parquet(path)
    return (
        spark.read.schema(sharded.schema)
        .parquet(path)
        .select(*map(column, sharded.columns))
    )


def shards_query(
    spark: SparkSession, corpus_dir: str, path: str | None = None
) -> DataFrame:
    """Write the documents as shards of at most 64 MiB of text and return a manifest.

    Shards are written to ``path``, which defaults to a new path in the shared scratch directory.
    The manifest lists each document's shard and the size and CRC-32 of its stored text, both 0 for
    null text.
    """
    sharded = assign_shards(read_table(spark, corpus_dir, "documents"))
    text = F.coalesce("text", F.lit(""))
    return write_shards(sharded, path or new_scratch_path(spark, "shards")).select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        "shard_id",
        "hash_prefix",
        "shard_bytes",
        "shard_rows",
        F.crc32(text).alias("text_crc32"),
    )
