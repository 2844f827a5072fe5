"""Vectorized word splitting and 64-bit hashing for batches of texts, with no per-word Python loop."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np

from millwright.llm.tasks import expand_counts, offsets_of

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Tables for ``bytes.translate`` that map every separator to a space. The last two also lowercase A to Z.
PRESERVE_CASE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE = PRESERVE_CASE.lower()
LETTERS_AND_DIGITS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in LOWER_CASE
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit values."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine(columns: Iterable[np.ndarray], seed: int = 0) -> np.ndarray:
    """Combine several hash columns into one hash per row. The result depends on column order."""
    acc = np.array([seed], np.uint64)
    for column in columns:
        acc = acc * _HASH_MULTIPLIER + column
    return mix64(acc)


def gram_hashes(
    hashes: np.ndarray, offsets: Sequence[int], seed: int = 0
) -> np.ndarray:
    """Hash the n-gram formed by the relative ``offsets`` at each position where all of them are in bounds."""
    num_grams = max(len(hashes) - max(offsets), 0)
    return combine((hashes[offset : offset + num_grams] for offset in offsets), seed)


def load_bytes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Read up to 8 bytes at each start as a little-endian integer. ``data`` must extend 8 bytes past each start."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return uint64_view[starts] & _LOW_BYTE_MASKS[np.clip(lengths, 0, 8)]


class Words:
    """The words in a batch of texts, in order. Text ``i`` covers word indices ``[offsets[i], offsets[i + 1])``."""

    def __init__(self, texts: Sequence[bytes], table: bytes = LOWER_CASE):
        self._data = b" ".join([b"", *texts, b" " * 8]).translate(table)
        is_word_byte = np.frombuffer(self._data, np.uint8) != ord(" ")
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self._starts = boundaries[::2] + 1
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(
            self._starts, offsets_of([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = (
            mix64(self._first_bytes) + self.lengths.astype(np.uint64) * _HASH_MULTIPLIER
        )
        long_words = np.flatnonzero(self.lengths > 8)
        parent_indices, chunk_indices = expand_counts(
            (self.lengths[long_words] - 1) // 8
        )
        word_indices = long_words[parent_indices]
        offsets = 8 * (chunk_indices + 1)
        chunks = load_bytes(
            self._data,
            self._starts[word_indices] + offsets,
            self.lengths[word_indices] - offsets,
        )
        np.add.at(hashes, word_indices, mix64(chunks ^ mix64(offsets)))
        return hashes

    def sort_keys(self) -> np.ndarray:
        """Return non-negative integer keys that sort the words by their first seven bytes."""
        return (self._first_bytes.byteswap() >> np.uint64(8)).view(np.int64)

    @cached_property
    def _first_bytes(self) -> np.ndarray:
        return load_bytes(self._data, self._starts, self.lengths)
