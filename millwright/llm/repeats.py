"""Exact substring deduplication: remove repeated passages from a corpus, keeping the first occurrence."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.corpus import (
    deduplicate_documents_by_id,
    deduplicate_by_key,
    select_texts,
    to_utf8_bytes,
)
from millwright.llm.suffix_index import SuffixIndex


def find_repeated_spans(
    docs: DataFrame, length: int = 100, num_batches: int = 4
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for documents containing a ``length``-byte substring that also occurs earlier.

    Substrings may overlap but never cross document boundaries. They are matched against the original input, before any
    spans are removed.
    """
    return SuffixIndex.plan(docs, length).scan(docs, num_batches)


def remove_byte_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove byte spans from each document, returning ``doc_id``, ``n_bytes``, ``spans`` and the ``kept`` bytes.

    Rows with a null id are dropped, duplicate ids keep the greatest text, and null texts are treated as empty. A span
    may start or end inside a multi-byte character, so ``kept`` may not be valid UTF-8.
    """
    docs_with_spans = _with_spans(
        deduplicate_by_key(select_texts(docs), "doc_id"), spans
    )
    return docs_with_spans.select(
        "doc_id",
        F.length("text").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        _text_outside_spans(
            F.col("text"), F.col("spans"), whole_characters=False
        ).alias("kept"),
    )


def remove_repeated_spans(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove repeated passages from ``text``, preserving all other columns.

    A character is removed only if a span covers all of its bytes. Fully covered documents are dropped, while texts that
    were already empty or null are unchanged. Rows with a null id are dropped, and duplicate ids keep the row with the
    greatest text.
    """
    unique_docs = deduplicate_documents_by_id(docs).select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("others")
    )
    docs_with_spans = _with_spans(unique_docs, find_repeated_spans(unique_docs, length))
    is_fully_covered = F.get("spans", 0)["end"] - F.get("spans", 0)[
        "start"
    ] == F.octet_length("text")
    deduped_text = F.when(
        F.col("text").isNotNull(),
        _text_outside_spans(
            to_utf8_bytes("text"), F.col("spans"), whole_characters=True
        ),
    )
    return docs_with_spans.filter(~is_fully_covered.eqNullSafe(True)).select(
        *(
            (
                deduped_text.cast("string") if name == "text" else F.col("others")[name]
            ).alias(name)
            for name in docs.columns
        )
    )


def _with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Left join spans to documents on ``doc_id``.

    Spans grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    return docs.join(spans.hint("shuffle_hash"), "doc_id", "left")


def _text_outside_spans(text: Column, spans: Column, whole_characters: bool) -> Column:
    def remove_spans(data: bytes, doc_spans: list[dict]) -> bytes:
        parts, cursor = [], 0
        for span in doc_spans:
            start, end = span["start"], span["end"]
            while whole_characters and start < end and data[start] >> 6 == 2:
                start += 1
            while whole_characters and start < end < len(data) and data[end] >> 6 == 2:
                end -= 1
            parts.append(data[cursor:start])
            cursor = end
        return b"".join([*parts, data[cursor:]])

    def remove_spans_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            (
                remove_spans(data.as_py(), doc_spans.as_py() or [])
                for data, doc_spans in zip(texts, span_lists)
            ),
            pa.binary(),
        )

    return F.arrow_udf(remove_spans_batch, "binary")(text, spans)
