"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. Every stage
except the last preserves the input schema.
"""

from pyspark.sql import DataFrame, SparkSession

from stumpline.llm import decontamination, language, packing, quality, simhash
from stumpline.llm.frames import read_table
from stumpline.sources.workspace import write_scratch


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or voted low quality by the rules."""
    return quality.keep_good_quality(docs)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text matches none of the languages labelled in the corpus."""
    return language.keep_known_languages(docs, language.train_language_filters(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return simhash.drop_near_duplicates(
        docs, settings=simhash.SimHashConfig(shingle_words=3, radius=3)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus directory's benchmark table."""
    items = decontamination.split_questions_and_answers(
        read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_leaks(docs, items)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token ids a position in a sequence."""
    return packing.with_checksums(packing.pack_examples(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_scratch(stage(spark, docs, sf_dir), name)
    return docs
