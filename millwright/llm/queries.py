"""Queries that run each operator on its full input table in a data directory, using production parameters."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.corpus import is_held_out
from millwright.llm.decontamination import detect_contamination
from millwright.llm.encoding import get_tokenizer_path
from millwright.llm.extraction import extract_main_text
from millwright.llm.language_model import LanguageModel
from millwright.llm.near_duplicates import near_duplicates
from millwright.llm.packing import tokenize_and_chunk, pack
from millwright.llm.quality import classify_quality
from millwright.llm.repeats import remove_byte_spans, find_repeated_spans
from millwright.llm.search import quantise, top_k
from millwright.llm.settings import (
    COUNTING_TOKENIZER,
    END_ID,
    LABEL_FOLDS,
    SEQUENCE_TOKENS,
    TRAINING_TOKENIZER,
    read_corpus_table,
    training_labels,
)
from millwright.llm.tasks import Batches, list_values, map_batches
from millwright.llm.token_counts import count_tokens
from millwright.llm.token_store import write_tokens
from millwright.sources.scratch import new_scratch_dir


def token_id_files(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write each document's token ids to Parquet, then read them back and return its offset, length and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    token_store = write_tokens(
        docs,
        output_path or new_scratch_dir(spark, "tokens"),
        get_tokenizer_path(TRAINING_TOKENIZER),
        END_ID,
    )

    def compute_checksums(batches: Batches) -> Iterator[list]:
        for batch in batches:
            offsets, token_ids = list_values(batch["ids"])
            checksums = [
                zlib.crc32(token_ids[start:end].astype("<u4"))
                for start, end in zip(offsets, offsets[1:])
            ]
            yield [batch["doc_id"], batch["start"], batch["n_tokens"], checksums]

    return map_batches(
        token_store.documents(),
        compute_checksums,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and a hash of its remaining bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_byte_spans(docs, find_repeated_spans(docs, length=100)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing page-level and site-wide boilerplate."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a quality classifier trained on the labels outside the held-out fold."""
    scores = classify_quality(
        read_corpus_table(spark, data_dir, "documents"),
        training_labels(spark, data_dir),
    )
    return scores.select(
        "doc_id", is_held_out(LABEL_FOLDS).alias("held_out"), "score", "predicted"
    )


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 3-word shingles and a similarity threshold of 0.85."""
    return near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.85
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token training sequences and return each chunk's position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = tokenize_and_chunk(
        docs, get_tokenizer_path(TRAINING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    return pack(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding, by inner product over all quantised embeddings."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"), scale=64)
    return top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark item, allowing for some word substitutions."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return detect_contamination(docs, benchmark)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 90% of the corpus, and with a unigram baseline."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = is_held_out(10)
    model = LanguageModel.train(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents longer than 512 tokens."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        get_tokenizer_path(COUNTING_TOKENIZER),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)
