"""Corpus pipeline: filter out toxic, low-quality and duplicate documents, then pack the rest into training sequences.

Each stage takes a SparkSession, the previous stage's output and the table directory. The filtering stages
preserve all input columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from fieldmark.llm.columns import stash_columns, restore_columns
from fieldmark.llm.jaccard import drop_near_duplicates
from fieldmark.llm.jobs import (
    PACKING_TOKENIZER,
    train_corpus_toxicity_model,
    resolve_tokenizer_path,
)
from fieldmark.llm.packing import pack_documents
from fieldmark.llm.quality import evaluate_quality
from fieldmark.llm.tables import read_corpus_table
from fieldmark.runtime import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by models trained on the labelled corpus. Null and empty texts are kept."""
    scored = train_corpus_toxicity_model(spark, sf_dir).score(
        stash_columns(docs, "text")
    )
    return restore_columns(scored.filter(col("predicted") == 0), docs)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or outliers for their language. Duplicates get the same result."""
    return restore_columns(
        evaluate_quality(stash_columns(docs, "text", "lang")).filter("kept"), docs
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per cluster (five-word shingles, similarity threshold 0.8).

    Duplicate rows are collapsed to one. Null and empty texts never match other documents and are kept.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, treating null text as empty, and return the segments with their token ids and a CRC32 of those."""
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER)).withColumn(
        "ids_crc32", crc32("token_ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_poor),
    ("near_duplicates", drop_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
