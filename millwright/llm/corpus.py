"""Helpers to normalize, deduplicate and filter the operators' input documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.tasks import store


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` as non-null UTF-8 bytes, and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long"), to_utf8_bytes("text").alias("text"), *extra_cols
    )


def deduplicate_by_key(
    df: DataFrame, key: str, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Drop null keys and keep the maximum row per key, ordered by ``order_by`` (default: all other columns).

    Operators that compare rows reference them by key, so keys must be unique. In the common case with no duplicates,
    only the key column is shuffled.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").count() == 0:
        return df
    value_cols = [name for name in df.columns if name != key]
    sort_key = (
        F.struct(*order_by, F.to_json(F.struct(*value_cols)))
        if order_by
        else F.struct(*value_cols)
    )
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*value_cols), sort_key).alias("_row"))
        .select(key, "_row.*")
    )


def deduplicate_documents_by_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and keep the full row whose text sorts last for each ``doc_id``."""
    deduplicated = deduplicate_by_key(
        docs.select("doc_id", "text", F.struct("*").alias("row")), "doc_id", ["text"]
    )
    return deduplicated.select("row.*")


def is_held_out(num_folds: int) -> Column:
    """Flag a deterministic holdout of one in ``num_folds`` documents by id checksum. Null ids are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 0,
        F.lit(True),
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``rejected`` on ``doc_id``, preserving all document columns.

    The rejected ids are materialized first so Spark can tell whether to broadcast them and avoid shuffling the text.
    """
    rejected_ids = store(rejected.select("doc_id"), "rejected")
    return docs.join(
        rejected_ids, docs["doc_id"].eqNullSafe(rejected_ids["doc_id"]), "left_anti"
    )
