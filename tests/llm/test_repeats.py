"""Test suffix-array deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millwright.llm import queries
from millwright.llm.repeats import (
    remove_byte_spans,
    remove_repeated_spans,
    find_repeated_spans,
)
from millwright.llm.suffix_arrays import (
    SPAN_DTYPE,
    SuffixArrayBuilder,
    merge_spans,
    merge,
)
from millwright.llm.suffix_index import SuffixIndex
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    sample_texts,
)
from tests.support import collect_dicts, sample_dir, collect_sorted_tuples


def brute_force_repeated_spans(
    texts: dict[int, bytes], window_size: int
) -> dict[int, list[tuple[int, int]]]:
    """Return each document's repeated byte spans, processing documents in input order."""
    seen, spans = set(), {}
    for doc_id, text in texts.items():
        covered = bytearray(len(text))
        for start in range(len(text) - window_size + 1):
            if text[start : start + window_size] in seen:
                covered[start : start + window_size] = b"\1" * window_size
            seen.add(text[start : start + window_size])
        if any(covered):
            spans[doc_id] = [match.span() for match in re.finditer(b"\1+", covered)]
    return spans


def found(spans_df) -> dict[int, list[tuple[int, int]]]:
    return {
        row["doc_id"]: [(span["start"], span["end"]) for span in row["spans"]]
        for row in collect_dicts(spans_df)
    }


def as_bytes(rows) -> dict[int, bytes]:
    return {doc_id: (text or "").encode() for doc_id, text in rows}


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    batches=st.lists(
        st.lists(
            st.lists(st.sampled_from(b"\0\0ab"), max_size=60).map(bytes), max_size=4
        ),
        max_size=4,
    ),
    shape=st.sampled_from([(2, 1), (6, 2), (9, 3), (12, 11)]),
)
def test_merge_scan_spans_match_brute_force(batches, shape):
    builder, levels, spans, texts = (
        SuffixArrayBuilder(*shape),
        [],
        [np.empty(0, SPAN_DTYPE)],
        {},
    )
    for batch_id, batch in enumerate(batches):
        doc_ids = np.arange(len(texts), len(texts) + len(batch)) - 3
        texts |= dict(zip(doc_ids.tolist(), batch))
        entries = [
            np.empty(0, builder.entry),
            *builder.entries(batch, doc_ids, np.full(len(batch), batch_id)),
        ]
        suffix_array, duplicate_spans = builder.without_copies(merge(entries))
        spans += [duplicate_spans, builder.merge_scan(suffix_array, levels)]
        levels.append(suffix_array)
    expected = [
        (doc_id, *span)
        for doc_id, doc_spans in brute_force_repeated_spans(texts, shape[0]).items()
        for span in doc_spans
    ]
    assert merge_spans(np.concatenate(spans)).tolist() == expected


@pytest.mark.parametrize("batches", [1, 7])
def test_scan_handles_edge_cases_long_texts_and_skewed_anchors(spark, batches):
    passage = generate_prose(1, 60).encode("ascii", "ignore").decode()
    long_text = generate_prose(2, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{passage[:100]}>",
        f"[{passage[:99]}]",
        f"({passage[:100]})",
        passage[:50],
        passage[50:100],
        long_text,
        long_text[65_400:65_700] + long_text[131_000:],
        "ab" * 500,
        *(
            f"{generate_prose(seed, 20)} {passage[100:190]} {generate_prose(seed % 40 + 1_000, 20)}"
            for seed in range(10, 310)
        ),
    ]
    rows = list(zip([-(2**63), *range(len(texts) - 2), 2**63 - 1], texts))
    docs_df = documents(spark, rows)
    index = SuffixIndex.plan(docs_df, 100, shard_entries=100)
    assert len(index.crowded) and index.shards > 50
    assert found(index.scan(docs_df, batches)) == brute_force_repeated_spans(
        as_bytes(rows), 100
    )


def test_persisted_index_level_count_grows_logarithmically(spark, tmp_path):
    rng = random.Random(3)
    passages = [generate_prose(seed, 12) for seed in range(25)]
    increments = [
        [
            (100 * (5 - n) + doc_id, " ".join(rng.sample(passages, 2)))
            for doc_id in range(5)
        ]
        for n in range(4)
    ]
    expected = brute_force_repeated_spans(
        as_bytes(row for rows in increments for row in rows), 40
    )
    index = replace(
        SuffixIndex.plan(documents(spark, increments[0]), 40, str(tmp_path)), shards=3
    )
    for rows, num_batches, expected_sizes in zip(
        increments, (1, 1, 3, 1), ([1], [2], [4, 1], [4, 2]), strict=True
    ):
        (
            tmp_path
            / "generations"
            / str(len(list(tmp_path.glob("generations/*"))) + 1)
        ).mkdir(parents=True)
        spans_df, _ = index.add(documents(spark, rows), num_batches)
        index = SuffixIndex.open(spark, str(tmp_path))
        assert found(spans_df) == {
            doc_id: expected[doc_id] for doc_id, _ in rows if doc_id in expected
        }
        assert [level.size for level in index.levels] == expected_sizes
    assert index.levels[0].generation < index.levels[1].generation
    assert found(index.scan(documents(spark, [(0, increments[0][0][1])]))) == {
        0: [(0, len(increments[0][0][1].encode()))]
    }


def test_drops_null_ids_and_deduplicates_by_id(spark):
    docs_df = documents(
        spark,
        [
            (None, "z" * 9),
            (1, "abcdef"),
            (1, "abcdef"),
            (2, "abcd"),
            (2, "xabcdx"),
            (3, None),
        ],
    )
    assert collect_sorted_tuples(
        remove_byte_spans(docs_df, find_repeated_spans(docs_df, 4)),
        "doc_id",
        "n_bytes",
        "kept",
    ) == [
        (1, 6, b"abcdef"),
        (2, 6, b"xx"),
        (3, 0, b""),
    ]


def test_span_removal_preserves_utf8_boundaries_and_all_columns(spark):
    docs_df = documents(
        spark,
        [
            (1, "é-middle-é"),
            (2, "ũ-middle-è"),
            (3, "-middle-"),
            (4, None),
            (5, ""),
            (5, ""),
        ],
    )
    deduplicated_df = remove_repeated_spans(docs_df, 6)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (1, "é-middle-é"),
        (2, "ũè"),
        (4, None),
        (5, ""),
    ]
    assert set(collect_sorted_tuples(deduplicated_df, *CLASHING_COLUMNS)) == {
        ("clash",) * len(CLASHING_COLUMNS)
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).count() == 0


def test_sample_digests_match_brute_force(spark):
    texts = as_bytes(sorted(sample_texts().items()))
    spans = brute_force_repeated_spans(texts, 100)
    expected = []
    for doc_id, text in texts.items():
        boundaries = [
            0,
            *(offset for span in spans.get(doc_id, ()) for offset in span),
            len(text),
        ]
        deduplicated_text = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        expected.append(
            (
                doc_id,
                len(text),
                len(text) - len(deduplicated_text),
                len(spans.get(doc_id, ())),
                hashlib.sha256(deduplicated_text).hexdigest(),
            )
        )
    assert (
        collect_sorted_tuples(queries.suffix_array_dedup(spark, sample_dir("sf0.01")))
        == expected
    )
