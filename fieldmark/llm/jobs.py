"""Jobs that apply the corpus operators to stored tables. Each takes a Spark session and the data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws, crc32, inline, sha2, size

from fieldmark.llm import quality
from fieldmark.llm.bpe import BytePairCodec
from fieldmark.llm.jaccard import SimilaritySettings, cluster_similar_documents
from fieldmark.llm.packing import pack_documents
from fieldmark.llm.tables import read_corpus_table
from fieldmark.llm.toxicity import ToxicityModel, train_toxicity
from fieldmark.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls
from fieldmark.validation import InputError

# The crawl's allow list and block list.
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, falling back to this machine's ``TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise InputError("give the folder of the tokenizers or set TOKENIZER_DIR")
    return (
        f"{directory}/{name}"
        if tokenizer_dir or "://" in directory
        else f"file://{os.path.abspath(directory)}/{name}"
    )


def is_held_out() -> Column:
    """Flag the 25% holdout split, whose labels are reserved for evaluation and never used for training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity models on the stored documents, excluding held-out labels."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to character models trained on the URLs that match a rule."""
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    scored = train_corpus_toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "log_ratio"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and accept those typical of the corpus for their language."""
    return quality.evaluate_quality(
        read_corpus_table(spark, data_dir, "documents")
    ).select("doc_id", *quality.RESULT_COLUMNS)


def near_duplicate_components(
    spark: SparkSession,
    data_dir: str,
    similarity: SimilaritySettings = SimilaritySettings(shingle_words=3, threshold=0.9),
) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates."""
    return cluster_similar_documents(
        read_corpus_table(spark, data_dir, "documents"), similarity
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return each piece's position and token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    )
    return pieces.withColumn("token_ids", crc32("token_ids")).withColumnRenamed(
        "token_ids", "ids_crc32"
    )


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded bytes."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_BPE_RANKS, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select("doc_id", inline(array(codec.round_trip("text")))).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
