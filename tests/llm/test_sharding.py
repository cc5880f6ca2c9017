"""Test sharding by extendible hashing against a reference that splits buckets recursively."""

from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from stumpline.llm import sharding
from stumpline.llm.sharding import assign_shards
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, add_conflicting_columns
from tests.support import assert_same_rows, physical_plan, collect_tuples


def reference_shards(
    rows: list[tuple[int, str, int]], max_bytes: int, prefix: str = ""
) -> list[tuple]:
    """Assign ``(doc_id, hash_bits, size)`` rows to shards by splitting oversized buckets."""
    size = sum(row[2] for row in rows)
    if size <= max_bytes or len(rows) == 1:
        return [(row[0], int(f"1{prefix}", 2), prefix, size, len(rows)) for row in rows]
    buckets = {bit: [row for row in rows if row[1][len(prefix)] == bit] for bit in "01"}
    return [
        row
        for bit, bucket in buckets.items()
        for row in reference_shards(bucket, max_bytes, prefix + bit)
    ]


def make_sized_documents(spark, count: int):
    size = F.when(F.col("id") % 500 == 7, 900).otherwise(F.col("id") % 40)
    return spark.range(count, numPartitions=4).select(
        F.col("id").alias("doc_id"), size.alias("n")
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("limit", [150, 5_000])
def test_only_oversized_buckets_split(spark, limit):
    docs = make_sized_documents(spark, 2_000)
    hash_bits = F.lpad(F.bin(F.xxhash64("doc_id")), 64, "0")
    expected = reference_shards(
        collect_tuples(docs.select("doc_id", hash_bits, "n")), limit
    )

    sharded_df = assign_shards(docs, size=F.col("n"), max_bytes=limit)

    assert len({len(row[2]) for row in expected}) > 1
    assert_same_rows(sharded_df.drop("n"), expected)
    assert not any(
        node in physical_plan(sharded_df)
        for node in ("Python", "NestedLoop", "Cartesian")
    )


def test_bucket_at_limit_is_not_split_and_new_rows_only_extend_prefixes(spark):
    def get_prefixes(count: int, max_bytes: int) -> dict[int, str]:
        sharded_df = assign_shards(
            make_sized_documents(spark, count), size=F.col("n"), max_bytes=max_bytes
        )
        return dict(collect_tuples(sharded_df.select("doc_id", "hash_prefix")))

    assert set(get_prefixes(5, 10).values()) == {""}
    before = get_prefixes(400, 1_000)
    after = get_prefixes(480, 1_000)
    assert all(after[doc_id].startswith(prefix) for doc_id, prefix in before.items())
    assert 0 < sum(after[doc_id] != prefix for doc_id, prefix in before.items()) < 400


def test_hot_key_is_split_across_shards_and_each_row_is_written_once(spark, tmp_path):
    rows = (
        [(1, "é" * 50)] * 100
        + [(n, "x" * 30) for n in range(2, 200)]
        + EDGE_CASE_DOCUMENTS
    )
    docs = add_conflicting_columns(
        documents(spark, rows), "shard_id depth prefix lowest open"
    )

    sharded_df = assign_shards(docs, max_bytes=1_000)
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))

    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_same_rows([(row.doc_id, row.text) for row in written_rows], rows)
    shard_sizes = Counter()
    for row in written_rows:
        shard_sizes[row.shard_id] += len((row.text or "").encode())
    assert all(
        row.shard_bytes == shard_sizes[row.shard_id] and row.depth == "clutter"
        for row in written_rows
    )
    oversized = [
        (row.doc_id, row.shard_rows) for row in written_rows if row.shard_bytes > 1_000
    ]
    assert oversized == [(908, 1)]
    assert len({row.shard_id for row in written_rows if row.doc_id == 909}) == 1
    assert len(list(tmp_path.glob("shards/*/*.parquet"))) == len(shard_sizes)


def test_shards_sample_data_and_empty_table(spark, sample_dir):
    sharded_df = sharding.shards_query(spark, sample_dir)
    totals = sharded_df.groupBy("shard_id", "shard_bytes").sum("n_bytes")
    assert all(
        reported_bytes == summed_bytes > 0
        for _, reported_bytes, summed_bytes in collect_tuples(totals)
    )
    assert assign_shards(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []], ids=["odd", "empty"])
def test_shards_query_reads_back_written_files(spark, tmp_path, rows):
    docs = add_conflicting_columns(
        documents(spark, rows), "n_bytes text_crc32 shard_id hash_prefix"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    manifest_df = sharding.shards_query(spark, str(tmp_path), str(tmp_path / "shards"))

    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected_shard = (1, "", sum(len(text) for _, text in texts), len(rows))
    assert_same_rows(
        manifest_df,
        [(doc_id, len(text), *expected_shard, crc32(text)) for doc_id, text in texts],
    )
    assert [file.split("/")[-2] for file in manifest_df.inputFiles()] == [
        "shard_id=1"
    ] * bool(rows)
