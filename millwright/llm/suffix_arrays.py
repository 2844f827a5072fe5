"""Sparse suffix arrays for finding all repeated substrings of a given length, used within each ``suffix_index`` task.

A window is a substring of that length. Its anchor (minimizer) is the position in the window where the hash of the next
few bytes is smallest, so identical windows have their anchors at the same offset, and adjacent windows usually share
one. Only suffixes starting at anchors are indexed, about one in forty, and identical windows still sort together.

Each entry stores its suffix and the preceding bytes, covering all of the anchor's windows. Matches are therefore
verified by comparing bytes directly, without re-reading the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from millwright.llm.tasks import expand_counts, offsets_of, run_starts
from millwright.llm.words import combine, mix64

SPAN_DTYPE = np.dtype([("doc_id", "<i8"), ("start", "<i8"), ("end", "<i8")])

_SIGN_BIT = np.int64(-(1 << 63))
# Texts are scanned for anchors in chunks small enough that a position fits in the low 16 bits of a 32-bit hash.
_STRETCH = 0xFFFF


def _as_byte_matrix(entries: np.ndarray) -> np.ndarray:
    return entries.view(np.uint8).reshape(len(entries), entries.itemsize)


def _as_strings(matrix: np.ndarray) -> np.ndarray:
    """View the rows of a byte matrix as fixed-width strings that compare and sort bytewise."""
    return matrix.view(f"S{matrix.shape[1]}")[:, 0]


def _row_hashes(matrix: np.ndarray) -> np.ndarray:
    words = np.pad(matrix, ((0, 0), (0, -matrix.shape[1] % 8))).view(np.uint64)
    return combine(mix64(column) for column in words.T)


def _common_prefix_lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the length of each row's longest common prefix (LCP) with the previous row."""
    mismatches = np.pad(
        matrix[1:] != matrix[:-1], ((1, 0), (0, 1)), constant_values=True
    )
    return mismatches.argmax(axis=1)


def merge(arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Merge entries into one suffix array. The sort detects runs, so pre-sorted arrays merge in linear time."""
    keys = np.concatenate([array.view(f"S{array.itemsize}") for array in arrays])
    return keys.take(np.argsort(keys, kind="stable")).view(arrays[0].dtype)


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans within each document, and return them sorted."""
    spans = spans.take(np.lexsort((spans["start"], spans["doc_id"])))
    doc_offsets = np.cumsum(run_starts(spans["doc_id"])) << 32
    running_max_end = np.maximum.accumulate(spans["end"] + doc_offsets)
    group_starts = np.flatnonzero(
        spans["start"] + doc_offsets > np.concatenate([[0], running_max_end[:-1]])
    )
    merged = spans.take(group_starts)
    merged["end"] = np.maximum.reduceat(spans["end"], group_starts)
    return merged


@dataclass(frozen=True)
class SuffixArrayBuilder:
    """Builds suffix arrays for repeats of ``length`` bytes, selecting anchors by a hash of ``anchor_length`` bytes."""

    length: int
    anchor_length: int

    def __post_init__(self) -> None:
        if not 0 < self.anchor_length < self.length <= 4_096:
            raise ValueError(
                "repeats must be longer than their anchors, and at most 4096 bytes"
            )

    @property
    def reach(self) -> int:
        """The maximum lookback, which is the distance in bytes from a window's start to its anchor."""
        return self.length - self.anchor_length

    @property
    def entry(self) -> np.dtype:
        """The dtype of an entry: an anchor whose windows start ``near`` to ``far`` bytes before it.

        Bytes outside those windows are zeroed. Entries sort bytewise: by suffix, then by the remaining content, with
        duplicates ordered earliest first.
        """
        content_fields = [
            ("suffix", "u1", (self.length,)),
            ("before", "u1", (self.reach,)),
            ("near", ">u2"),
            ("far", ">u2"),
        ]
        return np.dtype(
            [*content_fields, ("batch", ">u4"), ("doc", ">u8"), ("offset", ">u4")]
        )

    def entries(
        self, texts: Sequence[bytes], doc_ids: np.ndarray, batch_ids: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the unsorted entries for ``texts`` in chunks of bounded size."""
        text_offsets = offsets_of([len(text) for text in texts])
        padded = np.frombuffer(
            b"".join([bytes(self.reach), *texts, bytes(self.length)]), np.uint8
        )
        context_view = sliding_window_view(padded, self.reach + self.length)
        for chunk_start in range(
            0, text_offsets[-1] - self.length + 1, _STRETCH - self.length + 1
        ):
            chunk_end = min(chunk_start + _STRETCH, text_offsets[-1])
            boundaries = (
                text_offsets[(text_offsets > chunk_start) & (text_offsets < chunk_end)]
                - chunk_start
            )
            positions, near, far = self._anchors(
                padded[self.reach + chunk_start : self.reach + chunk_end], boundaries
            )
            text_indices = (
                np.searchsorted(text_offsets, positions + chunk_start, side="right") - 1
            )
            entries = np.empty(len(positions), self.entry)
            context = context_view[positions + chunk_start]
            entries["before"], entries["suffix"] = (
                context[:, : self.reach],
                context[:, self.reach :],
            )
            entries["batch"], entries["doc"] = batch_ids[text_indices], (
                doc_ids[text_indices] ^ _SIGN_BIT
            ).view(np.uint64)
            entries["offset"] = positions + chunk_start - text_offsets[text_indices]
            yield self._narrowed(entries, near, far)

    def one_per_window(self, entries: np.ndarray) -> np.ndarray:
        """Explode entries into one entry per window."""
        entry_indices, window_indices = expand_counts(
            entries["far"].astype(int) - entries["near"] + 1
        )
        lookbacks = entries["near"][entry_indices] + window_indices
        return self._narrowed(entries.take(entry_indices), lookbacks, lookbacks)

    def anchor_hashes(self, entries: np.ndarray) -> np.ndarray:
        """Hash the anchor bytes, so that entries that might share a window get the same hash."""
        return _row_hashes(_as_byte_matrix(entries)[:, : self.anchor_length])

    def content_hashes(self, entries: np.ndarray) -> np.ndarray:
        """Hash the content fields, so that entries with identical windows get the same hash."""
        return _row_hashes(self._content(entries))

    def without_copies(self, suffix_array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the deduplicated suffix array, keeping the earliest entries, and the spans the duplicates cover."""
        is_first = run_starts(_as_strings(self._content(suffix_array)))
        duplicates = suffix_array.compress(~is_first)
        return suffix_array.compress(is_first), self._spans(
            duplicates, duplicates["near"], duplicates["far"]
        )

    def merge_scan(
        self, new_entries: np.ndarray, levels: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return the spans in a batch's suffix array that repeat an earlier window from that batch or ``levels``."""
        if not len(new_entries):
            return np.empty(0, SPAN_DTYPE)
        new_anchors = np.ascontiguousarray(self._anchor_bytes(new_entries))
        candidates = [new_entries]
        for level in levels:
            level_anchors = np.ascontiguousarray(self._anchor_bytes(level))
            candidates.append(
                level.compress(
                    new_anchors.take(
                        np.searchsorted(new_anchors, level_anchors), mode="clip"
                    )
                    == level_anchors
                )
            )
        merged = merge(candidates)
        is_group_start = run_starts(self._anchor_bytes(merged))
        merged = merged.compress(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        min_lookback, max_lookback = self._repeated_windows(merged)
        is_new_repeat = (min_lookback <= max_lookback) & (
            merged["batch"] == new_entries["batch"][0]
        )
        return self._spans(
            merged.compress(is_new_repeat),
            min_lookback[is_new_repeat],
            max_lookback[is_new_repeat],
        )

    def _repeated_windows(
        self, suffix_array: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum lookback of each entry's repeated windows.

        Two windows with the same lookback are equal when both their suffixes and their reversed preceding bytes share
        a long enough prefix. Each condition holds for a contiguous range of entries in the corresponding sort order.
        """
        min_lookback = np.full(len(suffix_array), self.length)
        max_lookback = np.full(len(suffix_array), -1)
        if not len(suffix_array):
            return min_lookback, max_lookback
        reversed_context = np.ascontiguousarray(suffix_array["before"][:, ::-1])
        backward_order = np.argsort(_as_strings(reversed_context))
        backward_rank = np.argsort(backward_order)
        forward_lcp = _common_prefix_lengths(suffix_array["suffix"])
        backward_lcp = _common_prefix_lengths(reversed_context[backward_order])
        corpus_order = np.lexsort(
            (suffix_array["offset"], suffix_array["doc"], suffix_array["batch"])
        )
        near, far = (
            suffix_array[name].astype(np.int16)[corpus_order]
            for name in ("near", "far")
        )
        for lookback in range(near.min(), far.max() + 1):
            candidates = corpus_order[(near <= lookback) & (lookback <= far)]
            forward_groups = np.cumsum(forward_lcp < self.length - lookback)[candidates]
            backward_groups = np.cumsum(backward_lcp < lookback)[
                backward_rank[candidates]
            ]
            repeats = np.delete(
                candidates,
                np.unique(forward_groups << 32 | backward_groups, return_index=True)[1],
            )
            min_lookback[repeats], max_lookback[repeats] = (
                np.minimum(min_lookback[repeats], lookback),
                lookback,
            )
        return min_lookback, max_lookback

    def _anchors(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor's position, ``near`` and ``far``, excluding windows that cross a text boundary."""
        hashes, width = data.astype(np.uint32), 1
        while step := min(width, self.anchor_length - width):
            hashes = (hashes[:-step] * np.uint32(0x9E3779B1 + 2 * width)) ^ hashes[
                step:
            ]
            width += step
        hashes = (hashes ^ (hashes >> 15)) * np.uint32(0x85EBCA6B)
        rolling_min = (hashes & ~np.uint32(_STRETCH)) | np.arange(
            len(hashes), dtype=np.uint32
        )
        width = 1
        while step := min(width, self.reach + 1 - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width += step
        window_anchors = rolling_min & _STRETCH
        for boundary in boundaries:
            window_anchors[max(boundary - self.length + 1, 0) : boundary] = _STRETCH
        first_windows = np.flatnonzero(run_starts(window_anchors))
        positions = window_anchors[first_windows].astype(np.int64)
        last_windows = np.append(first_windows[1:], len(window_anchors)) - 1
        is_valid = positions != _STRETCH
        return (
            positions[is_valid],
            (positions - last_windows)[is_valid],
            (positions - first_windows)[is_valid],
        )

    def _narrowed(
        self, entries: np.ndarray, near: np.ndarray, far: np.ndarray
    ) -> np.ndarray:
        lookbacks = np.arange(self.reach + 1)[:, None]
        entries["near"], entries["far"] = near, far
        entries["suffix"] *= (
            (np.arange(self.length) < self.length - lookbacks)
            .view(np.uint8)
            .take(near, axis=0)
        )
        entries["before"] *= (
            (np.arange(self.reach) >= self.reach - lookbacks)
            .view(np.uint8)
            .take(far, axis=0)
        )
        return entries

    def _content(self, entries: np.ndarray) -> np.ndarray:
        return _as_byte_matrix(entries)[:, : self.entry.fields["batch"][1]]

    def _anchor_bytes(self, entries: np.ndarray) -> np.ndarray:
        return _as_strings(_as_byte_matrix(entries)[:, : self.anchor_length])

    def _spans(
        self, entries: np.ndarray, near: np.ndarray, far: np.ndarray
    ) -> np.ndarray:
        """Return one span per entry. An anchor's windows overlap, so those from ``near`` to ``far`` form one span."""
        spans = np.empty(len(entries), SPAN_DTYPE)
        offsets = entries["offset"].astype(np.int64)
        spans["doc_id"] = entries["doc"].astype(np.uint64).view(np.int64) ^ _SIGN_BIT
        spans["start"], spans["end"] = offsets - far, offsets - near + self.length
        return spans
