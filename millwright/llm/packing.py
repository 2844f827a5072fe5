"""Best-fit packing of documents into training sequences, planned from a histogram of chunk lengths.

The plan uses best-fit decreasing (Ding et al., "Fewer Truncations Improve Language Modeling", 2024), but operates on
counts: consecutive sequences with the same layout are treated as one run. Plan size depends only on the sequence
length, not on the corpus. Each chunk is then assigned a slot by its rank among chunks of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.corpus import select_texts
from millwright.llm.encoding import BATCH_BYTES, BroadcastTokenizer
from millwright.llm.tasks import (
    Batches,
    expand_counts,
    map_batches,
    offsets_of,
    store,
    store_result,
    iter_text_batches,
)
from millwright.operators.running import Ordering, total_before
from millwright.sources.scratch import temporary_results
from millwright.sources.tables import create_small_dataframe

_SLOT_SCHEMA = "length long, first_rank long, first_sequence long, sequences long, each long, first_offset long"


class PackingSlots(NamedTuple):
    """Slots for chunks of one length in consecutive sequences: ``each`` per sequence, starting at ``first_offset``."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    each: int
    first_offset: int


def plan_sequence_slots(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingSlots]:
    """Plan slots from a length histogram, assigning chunks longest first to the fullest sequence they fit in.

    Each length splits at most two runs of sequences, and a sequence holds fewer than ``sqrt(2 * capacity)`` distinct
    lengths. This bounds the plan size regardless of the counts; in practice it has a few rows per length.
    """
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    # Runs of equally full sequences as (free tokens, first sequence, count). Start with one empty sequence per chunk.
    runs = [(capacity, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        assigned = 0
        while assigned < count:
            free_tokens, first_sequence, run_length = runs.pop(
                bisect_left(runs, (length,))
            )
            per_sequence = min(free_tokens // length, count - assigned)
            num_sequences = min(run_length, (count - assigned) // per_sequence)
            plan.append(
                PackingSlots(
                    length,
                    assigned,
                    first_sequence,
                    num_sequences,
                    per_sequence,
                    capacity - free_tokens,
                )
            )
            assigned += per_sequence * num_sequences
            insort(
                runs,
                (free_tokens - per_sequence * length, first_sequence, num_sequences),
            )
            if num_sequences < run_length:
                insort(
                    runs,
                    (
                        free_tokens,
                        first_sequence + num_sequences,
                        run_length - num_sequences,
                    ),
                )
    return plan


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``eos_id``, and split only documents longer than ``capacity`` tokens.

    Each chunk has ``doc_id``, its index ``piece``, its ``start`` in the document, its ``length``, and ``ids`` as packed
    little-endian 32-bit integers. Every row is treated as a document, even if its id is null or duplicated. An empty or
    null text produces only the EOS token.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)

    def encode_chunks(batches: Batches) -> Iterator[list]:
        for batch, texts in iter_text_batches(batches, BATCH_BYTES):
            offsets, token_ids = tokenizer.encode(texts, eos_id)
            doc_lengths = np.diff(offsets)
            doc_indices, chunk_indices = expand_counts(
                (doc_lengths + capacity - 1) // capacity
            )
            chunk_lengths = np.minimum(
                doc_lengths[doc_indices] - chunk_indices * capacity, capacity
            )
            buffers = [
                None,
                pa.py_buffer(4 * offsets_of(chunk_lengths)),
                pa.py_buffer(token_ids.astype("<u4")),
            ]
            packed_ids = pa.Array.from_buffers(
                pa.large_binary(), len(chunk_lengths), buffers
            )
            yield [
                batch["doc_id"].take(doc_indices),
                chunk_indices,
                chunk_indices * capacity,
                chunk_lengths,
                packed_ids,
            ]

    return map_batches(
        select_texts(docs),
        encode_chunks,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and a gapless ``offset`` within it.

    Existing columns with those two names are replaced, and all others pass through. Chunks of equal length are assigned
    slots in id order, and duplicate rows each get their own slot. Empty input produces no sequences.
    """
    spark = chunks.sparkSession
    chunks = chunks.drop("sequence_id", "offset")
    keyed_chunks = store(
        chunks.select(
            F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")
        ),
        "pieces",
    )
    chunk_lengths = keyed_chunks.select("key", "row.doc_id", "row.piece", "row.length")
    # Safe to collect and broadcast: at most one row per length up to the capacity, and the plan is similarly bounded.
    histogram = dict(chunk_lengths.groupBy("length").count().collect())
    plan = F.broadcast(
        create_small_dataframe(
            spark, plan_sequence_slots(histogram, capacity), _SLOT_SCHEMA
        )
    )

    slot = F.col("rank") - F.col("first_rank")
    with temporary_results(spark):
        by_length = Ordering(["length"], ["doc_id", "piece", "key"])
        ranked = by_length.running(
            by_length.slice(chunk_lengths), rank=total_before(F.lit(1))
        )
        matched = ranked.join(plan, "length").filter(
            (slot >= 0) & (slot < F.col("sequences") * F.col("each"))
        )
        assignments = matched.select(
            "key",
            (
                F.col("first_sequence") + F.call_function("div", slot, F.col("each"))
            ).alias("sequence_id"),
            (F.col("first_offset") + slot % F.col("each") * F.col("length")).alias(
                "offset"
            ),
        )
        # Assignments have one row per chunk, so never broadcast them. A shuffle hash join avoids sorting the tokens.
        packed_chunks = keyed_chunks.join(
            store_result(assignments, "places").hint("shuffle_hash"), "key"
        )
    return packed_chunks.select("row.*", "sequence_id", "offset")


def sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into each sequence's ``ids``, with ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
            ).alias("ids"),
        )
    )
