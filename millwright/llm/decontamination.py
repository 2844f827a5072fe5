"""Detect benchmark passages in training documents using spaced seeds, allowing for word substitutions.

A seed is the hash of the words at the set positions of a fixed mask; other positions are ignored. The masks guarantee
that every window within the substitution limit has at least one matching seed (Kucherov, Noé and Roytberg, "Multiseed
Lossless Filtration", 2005). Document and benchmark seeds are joined, and each hit is verified by comparing its context.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millwright.llm.corpus import select_texts, to_utf8_bytes
from millwright.llm.sieve import BloomFilter
from millwright.llm.tasks import (
    Batches,
    map_batches,
    matrix_column,
    store,
    store_result,
    iter_text_batches,
)
from millwright.llm.words import LETTERS_AND_DIGITS, Words, gram_hashes
from millwright.sources.scratch import temporary_results

_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_SEED_SCHEMA = "id long, n_words long, place long, seed long, around array<int>"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` consecutive benchmark words matched with at most ``substitutions`` mismatches.

    Words cut off by a document boundary count as substitutions. Items shorter than the window are matched in full
    using ``short_masks``, with a proportionally lower substitution limit. Items with fewer than ``shortest`` words are
    ignored because they match unrelated text by chance.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("111111", "11001010011")
    short_masks: tuple[str, ...] = ("1111", "11011")
    shortest: int = 4

    def __post_init__(self) -> None:
        if not self.substitutions < self.window <= 31 or any(
            len(mask) > self.window for mask in self.masks
        ):
            raise ValueError(
                "the window must hold every mask, more words than substitutions, and at most 31"
            )
        for length in [self.window, *range(self.shortest, self.window)]:
            masks = self.masks if length == self.window else self.short_masks
            for mismatches in combinations(range(length), self.allowed(length)):
                if not any(
                    all(shift + position not in mismatches for position in positions)
                    for positions in map(_get_mask_positions, masks)
                    for shift in range(length - positions[-1])
                ):
                    raise ValueError(
                        f"the masks would miss {length} words with substitutions at {mismatches}"
                    )

    def allowed(self, length: int) -> int:
        """Return the substitution limit for ``length`` words: by default 0 up to 5 words, 1 up to 12, and 2 for 13."""
        return self.substitutions * (length + 1) // (self.window + 1)

    @property
    def lead(self) -> int:
        """The maximum offset of a seed, in words, from the start of a window containing it."""
        return (
            self.window
            - 1
            - min(
                _get_mask_positions(mask)[-1]
                for mask in (*self.masks, *self.short_masks)
            )
        )


def _get_mask_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


class _SeedBatch(NamedTuple):
    rows: pa.RecordBatch
    words: Words
    word_hashes: np.ndarray
    span: int
    hashes: np.ndarray


def _iter_seed_batches(batches: Batches, masks: Sequence[str]) -> Iterator[_SeedBatch]:
    """Yield the seeds at all word positions for each batch and mask. Words are lowercased alphanumeric runs."""
    for batch, _ in iter_text_batches(batches):
        lowercased = pc.utf8_lower(batch["text"].cast(pa.string()))
        normalized = pc.replace_substring_regex(
            lowercased, _NON_ASCII_SEPARATOR_PATTERN, " "
        ).cast(pa.binary())
        words = Words(normalized.to_pylist(), LETTERS_AND_DIGITS)
        hashes = words.hashes()
        for mask in masks:
            positions = _get_mask_positions(mask)
            yield _SeedBatch(
                batch,
                words,
                hashes,
                positions[-1] + 1,
                gram_hashes(hashes, positions, sum(1 << n for n in positions)),
            )


def _build_seed_rows(
    texts: DataFrame,
    rule: OverlapRule,
    masks: Sequence[str],
    outside: int,
    wanted: BloomFilter | None = None,
) -> DataFrame:
    """Return one row per seed with its context word hashes, padded with ``outside`` beyond the text boundaries."""
    context_offsets = np.arange(-rule.lead, rule.window)

    def extract_seeds(batches: Batches) -> Iterator[list]:
        for batch, words, word_hashes, span, hashes in _iter_seed_batches(
            batches, masks
        ):
            seed_idx = (
                np.flatnonzero(wanted.admits(hashes))
                if wanted
                else np.arange(len(hashes))
            )
            row_idx = np.searchsorted(words.offsets, seed_idx, side="right") - 1
            in_bounds = seed_idx + span <= words.offsets[row_idx + 1]
            seed_idx = seed_idx[in_bounds]
            row_idx = row_idx[in_bounds]
            positions = seed_idx - words.offsets[row_idx]
            counts = words.counts[row_idx]
            short_hashes = np.pad(
                (word_hashes >> np.uint64(33)).astype(np.int32),
                (rule.lead, rule.window),
            )
            context = sliding_window_view(short_hashes, len(context_offsets))[seed_idx]
            context[
                (context_offsets < -positions[:, None])
                | (context_offsets >= (counts - positions)[:, None])
            ] = outside
            yield [
                batch["id"].take(row_idx),
                counts,
                positions,
                hashes[seed_idx].view(np.int64),
                matrix_column(context),
            ]

    valid_texts = texts.toDF("id", "text").withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string")).cast("binary")
    )
    return map_batches(valid_texts, extract_seeds, _SEED_SCHEMA)


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return overlapping ``(doc_id, item_id)`` pairs with their word span and substitution count.

    ``first_word`` and ``end_word`` bound the overlap in the document, and ``substitutions`` is the minimum over all
    windows. Case and punctuation are ignored. A passage shared by several items is reported for each item. Null and
    empty texts never match. Null or duplicate ids are reported once, aggregated over all their rows.
    """
    items = benchmark.select(F.col("item_id").cast("long"), to_utf8_bytes("text"))
    with temporary_results(docs.sparkSession):
        long_items = _build_seed_rows(items, rule, rule.masks, outside=-1).filter(
            F.col("n_words") >= rule.window
        )
        is_short = F.col("n_words").between(rule.shortest, rule.window - 1)
        short_items = _build_seed_rows(
            items, rule, rule.short_masks, outside=-1
        ).filter(is_short)
        item_seeds = long_items.union(short_items).withColumn(
            "length", F.least("n_words", F.lit(rule.window))
        )
        item_seeds = store(_with_item_set_hash(item_seeds), "benchmark-seeds")
        passages = item_seeds.drop("item_id").distinct()
        item_sets = item_seeds.select("holders", "item_id").distinct()
        no_short_items = item_seeds.filter(F.col("length") < rule.window).isEmpty()
        masks = rule.masks if no_short_items else (*rule.masks, *rule.short_masks)
        doc_seeds = _build_seed_rows(
            select_texts(docs),
            rule,
            masks,
            outside=-2,
            wanted=BloomFilter(item_seeds.select("seed")),
        )
        windows = _verify_seed_hits(doc_seeds.join(passages, "seed"), rule).select(
            F.col("id").alias("doc_id"),
            "holders",
            F.greatest("first_word", F.lit(0)).alias("first_word"),
            F.least(F.col("first_word") + F.col("length"), "n_words").alias("end_word"),
            "substitutions",
        )
        overlaps = _merge_overlaps(
            _merge_overlaps(windows, "holders").join(item_sets, "holders"), "item_id"
        )
        return store_result(overlaps, "benchmark-overlaps")


def _with_item_set_hash(seeds: DataFrame) -> DataFrame:
    """Add ``holders``, a hash of the set of benchmark items that share the same seed and context.

    This lets a shared passage be verified once, regardless of how many items contain it.
    """
    item_seeds = seeds.select(
        F.col("id").alias("item_id"),
        "seed",
        F.col("around").alias("expected"),
        "length",
    ).distinct()
    by_passage = Window.partitionBy("seed", "expected", "length")
    return item_seeds.withColumn(
        "holders", F.bit_xor(F.xxhash64("item_id")).over(by_passage)
    )


def _merge_overlaps(overlaps: DataFrame, key: str) -> DataFrame:
    return overlaps.groupBy("doc_id", key).agg(
        F.min("first_word").alias("first_word"),
        F.max("end_word").alias("end_word"),
        F.min("substitutions").alias("substitutions"),
    )


def _verify_seed_hits(hits: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return one row for each window around a hit that fits inside the item and is within the substitution limit."""
    match_bits = (
        F.when(F.col("around")[position] == F.col("expected")[position], 1 << position)
        .otherwise(0)
        .cast("long")
        for position in range(rule.lead + rule.window)
    )
    windows = hits.withColumn("equal", sum(match_bits)).withColumn(
        "shift", F.explode(F.lit(list(range(rule.lead + 1))))
    )
    length = F.col("length").cast("int")
    shift = F.col("shift")
    substitutions = length - F.bit_count(
        F.expr("shiftright(equal, shift) & (shiftleft(1L, length) - 1)")
    )
    within_item = (F.get("expected", shift) >= 0) & (
        F.get("expected", shift + length - 1) >= 0
    )
    max_substitutions = F.get(
        F.lit([rule.allowed(num_words) for num_words in range(rule.window + 1)]), length
    )
    return windows.filter(
        within_item & (substitutions <= max_substitutions)
    ).withColumns(
        {
            "first_word": F.col("place") - rule.lead + shift,
            "substitutions": substitutions,
        }
    )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the benchmark ``overlaps`` for each input row.

    Rows with the same id, including null, get the same result. If the benchmark is empty, no document is flagged.
    """
    overlap_list = F.sort_array(
        F.collect_list(F.struct("item_id", "first_word", "end_word", "substitutions"))
    )
    doc_overlaps = (
        benchmark_overlaps(docs, benchmark, rule)
        .groupBy(F.col("doc_id").alias("leaked"))
        .agg(overlap_list.alias("found"))
    )
    joined = docs.select("doc_id").join(
        doc_overlaps, F.col("doc_id").eqNullSafe(F.col("leaked")), "left"
    )
    return joined.select(
        "doc_id",
        F.col("found").isNotNull().alias("contaminated"),
        F.coalesce("found", F.array()).alias("overlaps"),
    )
