"""Test that each pipeline stage removes exactly the expected documents from a synthetic corpus."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from stumpline.llm.frames import read_table
from stumpline.sources.workspace import write_scratch
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, generate_text, add_conflicting_columns
from tests.support import make_arrow_table, make_records

BENCHMARK_TEXT = generate_text(500, 30)


def write_corpus(output_dir, rows: list[tuple]) -> str:
    tables = {
        "documents": (
            "doc_id long, text string, lang string",
            make_records("doc_id text lang", *rows),
        ),
        "benchmark": (
            "item_id long, text string",
            [{"item_id": 1, "text": BENCHMARK_TEXT}, {}],
        ),
    }
    for name, (schema, records) in tables.items():
        pq.write_table(
            make_arrow_table(StructType.fromDDL(schema), records),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture
def corpus_dir(spark, tmp_path) -> str:
    rows = [(n, generate_text(n, 100 + 20 * n), "ka") for n in range(30)]
    rows += [
        (100, " | ".join(generate_text(100, 60).split()), "ka"),
        (101, generate_text(101, 60, "qx wy jh fb".split()), None),
        (102, generate_text(5, 200).replace("\n", " "), "ka"),
        (103, f"{generate_text(103, 60)}\n{BENCHMARK_TEXT}", "ka"),
    ]
    edge_case_rows = [(doc_id, text, None) for doc_id, text in EDGE_CASE_DOCUMENTS]
    return write_corpus(tmp_path, rows + edge_case_rows)


def test_each_stage_removes_expected_documents(spark, corpus_dir):
    docs = add_conflicting_columns(
        read_table(spark, corpus_dir, "documents"), "kept score root item_id"
    )
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = write_scratch(stage(spark, docs, corpus_dir), name)
        assert filtered_df.dtypes == docs.dtypes
        removed_ids[name] = {
            row.doc_id for row in docs.exceptAll(filtered_df).collect()
        }
        docs = filtered_df

    assert removed_ids == {
        "quality_rules": {100, *range(901, 908), None},
        "language_id": {101},
        "simhash_near_dedup": {102, 909},
        "benchmark_decontamination": {103},
    }


def test_end_to_end_run_packs_retained_documents(spark, corpus_dir):
    segments = corpus_pipeline.run(spark, corpus_dir).collect()
    assert {segment.doc_id for segment in segments} == {*range(30), 908, 909, None}
    assert sum(s.length for s in segments) == sum(
        s.doc_tokens for s in segments if s.start == 0
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
