"""Test encoding, token counts and token files against the reference tokenizer run on unsplit texts."""

import json
import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from millwright.llm import encoding, queries
from millwright.llm.encoding import BroadcastTokenizer
from millwright.llm.settings import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from millwright.llm.token_counts import count_tokens, build_token_count_cache
from millwright.llm.token_store import FileLayout, write_tokens
from millwright.session import overridden
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    generate_prose,
    sample_texts,
    tokenizer_path,
)
from tests.support import executed_plan, sample_dir, collect_sorted_tuples

TEXT_FRAGMENTS = [
    *" \n\t\r\v\f",
    "  ",
    *"aZéÀß×Жѐ中1.,'<|>",
    "'s",
    "'ll",
    " ",
    " ",
    "́",
    "\x1f",
    "<|endoftext|>",
    "the",
]


def encode_texts(tokenizer: BroadcastTokenizer, texts: list[str]) -> list[list[int]]:
    offsets, token_ids = tokenizer.encode([text.encode() for text in texts], end_id=-1)
    return [
        token_ids[start : stop - 1].tolist()
        for start, stop in zip(offsets, offsets[1:])
    ]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, TRAINING_TOKENIZER])
def test_fragment_encoding_matches_reference_when_cache_overflows(
    spark, monkeypatch, name
):
    monkeypatch.setattr(encoding, "_CACHED_FRAGMENTS", 500)
    path, rng = tokenizer_path(name), random.Random(1)
    tokenizer = BroadcastTokenizer(spark, path)
    for _ in range(3):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 14)))
            for _ in range(4_000)
        ]
        assert encode_texts(tokenizer, texts) == reference_token_ids(path, texts)
    assert encode_texts(tokenizer, ["", ""]) == [[], []]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, TRAINING_TOKENIZER])
def test_encoding_matches_reference_across_unicode_ranges(spark, name):
    letters = map(chr, [*range(0x20, 0x500), *range(0x4D00, 0xA000, 7)])
    texts = [f"{letter}a x{letter}\n{letter}{letter}" for letter in letters]
    path = tokenizer_path(name)
    assert encode_texts(BroadcastTokenizer(spark, path), texts) == reference_token_ids(
        path, texts
    )


def test_splits_plain_text_into_single_pre_tokens(spark):
    fragments = BroadcastTokenizer(spark, tokenizer_path(COUNTING_TOKENIZER)).split(
        [b"the end of text, next <|endoftext|>"]
    )
    assert fragments.column().to_pylist() == [
        b"the",
        b" end",
        b" of",
        b" text",
        b",",
        b" next <|endoftext|>",
    ]


def test_unrecognised_tokenizer_falls_back_to_unsplit_texts(spark, tmp_path):
    config = json.loads(
        Path(tokenizer_path(COUNTING_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    path = tmp_path / "prefixed.json"
    path.write_text(json.dumps(config))
    assert encode_texts(
        BroadcastTokenizer(spark, str(path)), EDGE_CASE_TEXTS[1:]
    ) == reference_token_ids(str(path), EDGE_CASE_TEXTS[1:])


@pytest.mark.parametrize("entries", [1, 50, 1 << 16])
def test_token_counts_are_independent_of_cache_size(spark, entries):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 200_000),
        "exactly15bytes_ exactly_16_bytes " * 40,
    ]
    rows = [*enumerate(texts), (None, "no id"), (4, "one"), (4, "one")]
    path = tokenizer_path(COUNTING_TOKENIZER)
    docs_df = documents(spark, rows)
    cache = build_token_count_cache(docs_df, path, entries)
    assert 0 < np.count_nonzero(cache["tail"]) <= entries
    encoded_docs = reference_token_ids(path, (text for _, text in rows))
    expected = [
        (doc_id, len((text or "").encode()), len(token_ids))
        for (doc_id, text), token_ids in zip(rows, encoded_docs)
    ]
    assert sorted(
        collect_sorted_tuples(count_tokens(docs_df, path, cache)), key=str
    ) == sorted(expected, key=str)


def test_sample_token_counts_match_reference_without_shuffle(spark):
    texts = sample_texts()
    counts_df = queries.token_counts(spark, sample_dir("sf0.01"))
    encoded_docs = reference_token_ids(
        tokenizer_path(COUNTING_TOKENIZER), texts.values()
    )
    assert collect_sorted_tuples(
        counts_df, "doc_id", "n_tokens", "over_limit"
    ) == sorted(
        (doc_id, len(token_ids), len(token_ids) > 512)
        for doc_id, token_ids in zip(texts, encoded_docs)
    )
    assert "Exchange" not in executed_plan(counts_df)


def test_empty_input_produces_no_counts_and_empty_store(spark, tmp_path):
    docs_df = documents(spark, [])
    path = tokenizer_path(TRAINING_TOKENIZER)
    assert count_tokens(docs_df, path).count() == 0
    store = write_tokens(docs_df, str(tmp_path), path, 1)
    assert store.documents().count() == store.token_range(0, 9).count() == 0


def test_sample_token_files_round_trip(spark):
    texts = dict(sorted(sample_texts().items()))
    encoded_docs = [
        [*token_ids, 1]
        for token_ids in reference_token_ids(
            tokenizer_path(TRAINING_TOKENIZER), texts.values()
        )
    ]
    starts = accumulate(map(len, encoded_docs), initial=0)
    assert collect_sorted_tuples(
        queries.token_id_files(spark, sample_dir("sf0.01"))
    ) == [
        (
            doc_id,
            start,
            len(token_ids),
            zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        )
        for doc_id, start, token_ids in zip(texts, starts, encoded_docs)
    ]


@pytest.mark.parametrize(
    ("id_encoding", "used"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_sharded_store_is_ordered_indexed_and_supports_pushdown(
    spark, tmp_path, id_encoding, used
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, 300) for seed in range(200)),
        generate_prose(0, 30_000),
    ]
    rows = [(None, "no id"), (-5, "a"), (-5, "a"), (-5, "b"), *enumerate(texts)]
    path = tokenizer_path(TRAINING_TOKENIZER)
    layout = FileLayout(id_encoding, row_group_bytes=16_000, page_bytes=2_000)
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store = write_tokens(documents(spark, rows), str(tmp_path), path, 1, layout)
    encoded_docs = [
        [*token_ids, 1]
        for token_ids in reference_token_ids(path, (text for _, text in rows))
    ]
    starts = list(accumulate(map(len, encoded_docs), initial=0))
    expected = [
        (start, doc_id, token_ids)
        for start, (doc_id, _), token_ids in zip(starts, rows, encoded_docs)
    ]
    assert (
        collect_sorted_tuples(store.documents(), "start", "doc_id", "ids") == expected
    )

    file_metadata = [
        pq.read_metadata(file)
        for file in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    assert len(file_metadata) > 1 and all(
        file.num_row_groups > 1 for file in file_metadata[1:]
    )
    doc_id_column, *_, token_id_column = (
        file_metadata[1].row_group(0).column(index) for index in range(5)
    )
    assert (
        used in token_id_column.encodings
        and "DELTA_BINARY_PACKED" in doc_id_column.encodings
    )
    assert doc_id_column.has_column_index and token_id_column.has_offset_index

    token_stream = [token for token_ids in encoded_docs for token in token_ids]
    chunks = collect_sorted_tuples(store.token_range(5_000, 60_001), "start", "ids")
    assert [token for _, chunk in chunks for token in chunk] == token_stream[
        5_000:60_001
    ]
    assert "ids" not in executed_plan(store.metadata()).split("Location")[0]
    assert "EqualTo(doc_id,7)" in executed_plan(store.documents().filter("doc_id = 7"))
