"""Exact token counting using a two-tier map-side cache.

The first tier is a compact broadcast hash table of token counts for the corpus's frequent pre-tokens. Misses fall back
to the worker's cache and then to the tokenizer. Neither texts nor their pre-tokens are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from millwright.llm.corpus import select_texts
from millwright.llm.encoding import BATCH_BYTES, BroadcastTokenizer
from millwright.llm.tasks import (
    Batches,
    map_batches,
    offsets_of,
    summarise,
    iter_text_batches,
)
from millwright.llm.words import combine, load_bytes

# Each slot stores the full pre-token (up to 15 bytes plus its length), so hash collisions cannot cause false hits.
_SLOT_DTYPE = np.dtype([("head", "u8"), ("tail", "u8"), ("tokens", "u8")])
_MAX_KEY_BYTES = 15


def _fragment_keys(
    data: bytes, bounds: np.ndarray, num_slots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each fragment's two key halves and slot index. Fragments over ``_MAX_KEY_BYTES`` always miss the cache."""
    starts, lengths = bounds[:-1], np.diff(bounds)
    length_tag = np.minimum(lengths, _MAX_KEY_BYTES + 1).astype(np.uint64) << np.uint64(
        56
    )
    head = load_bytes(data, starts, lengths)
    tail = load_bytes(data, starts + 8, np.minimum(lengths - 8, 7)) | length_tag
    return head, tail, (combine([head, tail]) % np.uint64(num_slots)).view(np.int64)


def build_token_count_cache(
    docs: DataFrame, tokenizer_path: str, max_entries: int = 1 << 16
) -> np.ndarray:
    """Build the first-tier cache for a corpus, a hash table with ``4 * max_entries`` slots of 24 bytes each.

    Each task computes an approximate top ``max_entries`` list of pre-tokens, and the lists are merged. On a slot
    collision, the more frequent pre-token is kept. The cache only affects performance, never the counts.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)

    def merge_top_k(*tables: pa.Table) -> pa.Table:
        totals = (
            pa.concat_tables(tables)
            .group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
        )
        top_indices = np.argsort(-totals["counts_sum"].to_numpy(), kind="stable")[
            :max_entries
        ]
        return pa.table(
            {
                "values": totals["values"].take(top_indices),
                "counts": totals["counts_sum"].take(top_indices),
            }
        )

    def count_fragments(batches: Batches) -> Iterator[pa.Table]:
        for _, texts in iter_text_batches(batches, BATCH_BYTES):
            counts = pa.Table.from_struct_array(
                tokenizer.split(texts).column().value_counts()
            )
            yield merge_top_k(
                counts.filter(
                    pc.less_equal(pc.binary_length(counts["values"]), _MAX_KEY_BYTES)
                )
            )

    cache = np.zeros(4 * max_entries, _SLOT_DTYPE)
    if top_k := summarise(
        select_texts(docs).select("text"), count_fragments, merge_top_k
    ):
        fragments = top_k["values"].combine_chunks()
        bounds = offsets_of(pc.binary_length(fragments).to_numpy())
        head, tail, slots = _fragment_keys(
            b"".join([*fragments.to_pylist(), bytes(16)]), bounds, len(cache)
        )
        used_slots, indices = np.unique(slots, return_index=True)
        cache[used_slots] = np.rec.fromarrays(
            [head, tail, tokenizer.lengths(fragments)], dtype=_SLOT_DTYPE
        )[indices]
    return cache


def count_tokens(
    docs: DataFrame, tokenizer_path: str, cache: np.ndarray | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each full ``text``, without adding special tokens.

    To read the texts only once, pass a ``cache`` from :func:`build_token_count_cache` for a similar corpus and the same
    tokenizer. Rows with null or duplicate ids are kept. Empty and null texts have zero tokens.
    """
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path)
    cache = build_token_count_cache(docs, tokenizer_path) if cache is None else cache
    broadcast_cache = docs.sparkSession.sparkContext.broadcast(cache)

    def look_up_token_counts(batches: Batches) -> Iterator[list]:
        for batch, texts in iter_text_batches(batches):
            fragments = tokenizer.split(texts)
            head, tail, slots = _fragment_keys(
                fragments.data, fragments.bounds, len(broadcast_cache.value)
            )
            entries = broadcast_cache.value.take(slots)
            counts = entries["tokens"].astype(np.int64)
            cache_misses = np.flatnonzero(
                (entries["head"] != head) | (entries["tail"] != tail)
            )
            counts[cache_misses] = tokenizer.lengths(
                fragments.column().take(cache_misses)
            )
            yield [
                batch["doc_id"],
                pc.binary_length(batch["text"]),
                np.diff(offsets_of(counts)[fragments.offsets]),
            ]

    return map_batches(
        select_texts(docs),
        look_up_token_counts,
        "doc_id long, n_bytes long, n_tokens long",
    )
