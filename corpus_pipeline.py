"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.corpus import deduplicate_documents_by_id, exclude_documents
from millwright.llm.decontamination import benchmark_overlaps
from millwright.llm.encoding import get_tokenizer_path
from millwright.llm.near_duplicates import near_duplicates
from millwright.llm.packing import tokenize_and_chunk, pack
from millwright.llm.quality import classify_quality
from millwright.llm.repeats import remove_repeated_spans
from millwright.llm.settings import (
    END_ID,
    SEQUENCE_TOKENS,
    TRAINING_TOKENIZER,
    read_corpus_table,
    training_labels,
)
from millwright.sources.scratch import new_scratch_dir, write_new_parquet


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null text is treated as empty. Rows with the same id (including null) are all dropped if any of them is rejected.
    Nothing is dropped unless the documents include both positive and negative labels.
    """
    return exclude_documents(
        docs,
        classify_quality(docs, training_labels(spark, sf_dir)).filter("predicted = 0"),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (five-word shingle similarity >= 0.8).

    Documents with no words never match and are kept. Rows with a null id are dropped; the rest are deduplicated by id.
    """
    docs = deduplicate_documents_by_id(docs)
    return exclude_documents(
        docs, near_duplicates(docs, shingle_words=5, threshold=0.8).filter("NOT kept")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 100-byte spans after their first occurrence, and drop documents that become empty.

    Null and empty input texts are unchanged. Rows with a null id are dropped; the rest are deduplicated by id.
    """
    deduped = remove_repeated_spans(docs, length=100)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in deduped.columns
        else deduped
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that overlap with a benchmark item.

    Null and empty texts are kept. Rows with the same id (including null) are all dropped if any is contaminated.
    """
    return exclude_documents(
        docs, benchmark_overlaps(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return chunks with their token ``ids`` and positions in the training sequences.

    Each row is treated as a separate document regardless of its id. Null or empty text yields only the end token.
    """
    chunks = tokenize_and_chunk(
        docs, get_tokenizer_path(TRAINING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    return pack(chunks.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output under ``location`` for the next to read."""
    location = location or new_scratch_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_new_parquet(stage(spark, docs, sf_dir), f"{location}/{name}")
    return docs
