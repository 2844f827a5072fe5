"""Test sequence packing against a sequential best-fit decreasing reference."""

import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.llm import queries
from millwright.llm.packing import (
    tokenize_and_chunk,
    pack,
    plan_sequence_slots,
    sequences,
)
from millwright.llm.settings import TRAINING_TOKENIZER
from millwright.session import overridden
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_prose,
    sample_texts,
    tokenizer_path,
)
from tests.support import collect_dicts, sample_dir, collect_sorted_tuples


def best_fit_decreasing(lengths, capacity: int) -> list[int]:
    """Pack chunks with best-fit decreasing and return the sorted sequence lengths."""
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [
            index
            for index, sequence_length in enumerate(sequence_lengths)
            if sequence_length + length <= capacity
        ]
        if candidates:
            sequence_lengths[
                max(candidates, key=sequence_lengths.__getitem__)
            ] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def contiguous_sequence_lengths(chunks: list[dict]) -> list[int]:
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    return sorted(sequence_lengths.values())


def expected_pieces(rows, capacity: int) -> list[tuple]:
    encoded_docs = reference_token_ids(
        tokenizer_path(TRAINING_TOKENIZER), (text for _, text in rows)
    )
    return [
        (
            doc_id,
            start // capacity,
            start,
            len(chunk := [*token_ids, 1][start : start + capacity]),
            struct.pack(f"<{len(chunk)}I", *chunk),
        )
        for (doc_id, _), token_ids in zip(rows, encoded_docs)
        for start in range(0, len(token_ids) + 1, capacity)
    ]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(histogram=st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    chunks = [
        {
            "sequence_id": run.first_sequence + n,
            "offset": run.first_offset + slot * run.length,
            "length": run.length,
        }
        for run in plan_sequence_slots(histogram, 24)
        for n in range(run.sequences)
        for slot in range(run.each)
    ]
    assert Counter(chunk["length"] for chunk in chunks) == histogram
    assert contiguous_sequence_lengths(chunks) == best_fit_decreasing(
        Counter(histogram).elements(), 24
    )


def test_plan_size_is_bounded_for_trillions_of_chunks():
    assert (
        len(
            plan_sequence_slots(
                {length: 10**12 // length for length in range(1, 4_097)}, 4_096
            )
        )
        < 30_000
    )


@pytest.mark.parametrize("length", [0, 9, None])
def test_invalid_chunk_length_raises(length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_sequence_slots({length: 1}, 8)


def test_edge_case_and_duplicate_rows_get_distinct_slots(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 2_000),
        "a " * 31,
        "a " * 32,
        *["same length"] * 150,
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "one"), (4, "one")]
    chunks_df = tokenize_and_chunk(
        documents(spark, rows), tokenizer_path(TRAINING_TOKENIZER), 1, 32
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        packed_df = pack(
            chunks_df.selectExpr(
                "*", "'clash' AS rank", "'clash' AS key", "'clash' AS offset"
            ),
            32,
        )
    expected = expected_pieces(rows, 32)
    assert Counter(collect_sorted_tuples(packed_df, *chunks_df.columns)) == Counter(
        expected
    )
    assert contiguous_sequence_lengths(collect_dicts(packed_df)) == best_fit_decreasing(
        (chunk[3] for chunk in expected), 32
    )

    sequences_by_id = {
        row["sequence_id"]: row for row in collect_dicts(sequences(packed_df))
    }
    for chunk in collect_dicts(packed_df):
        sequence = sequences_by_id[chunk["sequence_id"]]
        assert sequence["ids"][4 * chunk["offset"] :].startswith(chunk["ids"])
        assert (
            sequence["doc_ids"][sequence["offsets"].index(chunk["offset"])]
            == chunk["doc_id"]
        )


def test_empty_input_returns_no_sequences(spark):
    chunks_df = tokenize_and_chunk(
        documents(spark, []), tokenizer_path(TRAINING_TOKENIZER), 1, 32
    )
    assert sequences(pack(chunks_df, 32)).count() == 0


def test_sample_packing_matches_best_fit_decreasing(spark):
    packed_df = queries.best_fit_packing(spark, sample_dir("sf0.01"))
    expected = [
        (*chunk, zlib.crc32(ids))
        for *chunk, ids in expected_pieces(sorted(sample_texts().items()), 4_096)
    ]
    assert (
        collect_sorted_tuples(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    assert contiguous_sequence_lengths(collect_dicts(packed_df)) == best_fit_decreasing(
        (chunk[3] for chunk in expected), 4_096
    )
