"""A fixed-size Bloom filter for pre-filtering the large side of a join before the shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.tasks import Batches, packed, summarise, unpack_array

_WORD_INDEX_BITS = 20


def _bloom_positions(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's word index in the filter and the mask of its two bits within that word."""
    hashes = hashes.view(np.uint64)
    one = np.uint64(1)
    low_bits_mask = np.uint64(63)
    word_indices = (hashes >> np.uint64(64 - _WORD_INDEX_BITS)).view(np.int64)
    return word_indices, one << (hashes & low_bits_mask) | one << (
        hashes >> np.uint64(6) & low_bits_mask
    )


class BloomFilter:
    """A Bloom filter built from a single-column DataFrame of 64-bit hashes.

    It uses 8 MB per task regardless of the number of hashes, and is compressed everywhere else. There are no false
    negatives; adding hashes only raises the false positive rate, letting more rows into the downstream join.
    """

    def __init__(self, hashes: DataFrame):
        def build_bitset(batches: Batches) -> Iterator[np.ndarray]:
            bitset = np.zeros(1 << _WORD_INDEX_BITS, np.uint64)
            for batch in batches:
                np.bitwise_or.at(bitset, *_bloom_positions(batch[0].to_numpy()))
            yield bitset

        packed_bitset = summarise(
            hashes, build_bitset, np.bitwise_or, packed
        ) or packed(next(build_bitset([])))
        self._packed = hashes.sparkSession.sparkContext.broadcast(packed_bitset)
        self._bits: np.ndarray | None = None

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that might be in the filter."""
        if self._bits is None:
            self._bits = unpack_array(self._packed.value, np.uint64)
        word_indices, bit_masks = _bloom_positions(hashes)
        return self._bits[word_indices] & bit_masks == bit_masks


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, join_key: str
) -> DataFrame:
    """Keep the rows of ``probe_df`` whose ``join_key`` appears in ``build_df``, plus a few false positives.

    Null keys match each other. The join key must have the same data type in both DataFrames.
    """
    bloom_filter = BloomFilter(build_df.select(F.xxhash64(join_key)))

    def might_contain(hashes: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.admits(hashes.to_numpy()))

    return probe_df.filter(F.arrow_udf(might_contain, "boolean")(F.xxhash64(join_key)))
