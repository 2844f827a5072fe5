"""Corpus table readers and the production parameters shared by the queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millwright.llm.corpus import is_held_out

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1
SEQUENCE_TOKENS = 4_096
LABEL_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's training labels, excluding the fold held out for evaluation."""
    return read_corpus_table(spark, data_dir, "labels").filter(
        ~is_held_out(LABEL_FOLDS)
    )
