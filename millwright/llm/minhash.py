"""Word shingles and their circulant MinHash signatures (Li and Li, "C-MinHash", 2022).

Classic MinHash needs one permutation per coordinate. C-MinHash needs only two: the first removes any structure in the
set, and coordinate ``k`` is the minimum under the second, circularly shifted by ``k``. A shingle's values for all
coordinates are then a contiguous slice of the second permutation, so a signature costs one memory copy per shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from millwright.llm.tasks import (
    Batches,
    list_column,
    map_batches,
    matrix_column,
    offsets_of,
    run_starts,
    iter_text_batches,
)
from millwright.llm.words import Words, combine, gram_hashes

_SHINGLE_BATCH_SIZE = 1_024


def iter_shingle_sets(
    texts: Sequence[bytes], shingle_words: int
) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's shingles of ``shingle_words`` words.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer words yields a single shingle of
    all its words, and a text with no words yields an empty set.
    """
    words = Words(texts)
    word_hashes = words.hashes()
    shingles = gram_hashes(word_hashes, range(shingle_words))
    for start, stop in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
        if stop - start >= shingle_words:
            sorted_shingles = np.sort(shingles[start : stop - shingle_words + 1])
            yield sorted_shingles[run_starts(sorted_shingles)]
        else:
            yield gram_hashes(word_hashes[start:stop], range(max(stop - start, 1)))


def with_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return the ``doc_id`` and full set of ``shingles`` for each text."""

    def compute_shingles(batches: Batches) -> Iterator[list]:
        for batch, batch_texts in iter_text_batches(batches):
            shingle_sets = list(iter_shingle_sets(batch_texts, shingle_words))
            offsets = offsets_of([len(shingles) for shingles in shingle_sets])
            yield [
                batch["doc_id"],
                list_column(offsets, np.concatenate(shingle_sets).view(np.int64)),
            ]

    return map_batches(texts, compute_shingles, "doc_id long, shingles array<long>")


@dataclass(frozen=True)
class CirculantMinHash:
    """C-MinHash with signatures of ``bands * rows`` coordinates, over shingle hashes taken modulo ``universe``."""

    bands: int
    rows: int = 5
    universe: int = 1 << 20
    seed: int = 0

    @classmethod
    def for_threshold(
        cls, threshold: float, miss_rate: float = 1e-7, rows_per_band: int = 5
    ) -> CirculantMinHash:
        """Choose enough bands that a pair exactly at the threshold is missed with probability at most ``miss_rate``."""
        band_collision_prob = min(threshold**rows_per_band, 1 - miss_rate)
        return cls(
            math.ceil(math.log(miss_rate) / math.log1p(-band_collision_prob)),
            rows_per_band,
        )

    def signatures(
        self,
        shingle_sets: Sequence[np.ndarray],
        permutations: tuple[np.ndarray, np.ndarray],
    ) -> np.ndarray:
        """Compute the signature matrix, with one row per shingle set."""
        initial, circulant = permutations
        shifted = sliding_window_view(circulant, self.bands * self.rows)
        signatures = np.full(
            (len(shingle_sets), self.bands * self.rows), self.universe, np.int32
        )
        for signature, shingles in zip(signatures, shingle_sets):
            indices = initial[(shingles % np.uint64(self.universe)).view(np.int64)]
            for start in range(0, len(indices), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    signature,
                    shifted[indices[start : start + _SHINGLE_BATCH_SIZE]].min(axis=0),
                    out=signature,
                )
        return signatures

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """Generate the initial and circulant permutations. The latter is extended cyclically to cover every shift."""
        rng = np.random.default_rng(self.seed)
        initial, circulant = (
            rng.permutation(self.universe).astype(np.int32) for _ in range(2)
        )
        return initial, np.resize(circulant, self.universe + self.bands * self.rows)

    def sign(self, texts: DataFrame, shingle_words: int) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, a 128-bit ``fingerprint`` of the shingle set, and hashed LSH ``bands``."""
        permutations = texts.sparkSession.sparkContext.broadcast(self.permutations())

        def compute_signatures(batches: Batches) -> Iterator[list]:
            for batch, batch_texts in iter_text_batches(batches):
                shingle_sets = list(iter_shingle_sets(batch_texts, shingle_words))
                banded = (
                    self.signatures(shingle_sets, permutations.value)
                    .astype(np.uint64)
                    .reshape(-1, self.bands, self.rows)
                )
                band_hashes = combine(
                    [np.arange(self.bands, dtype=np.uint64), *np.moveaxis(banded, 2, 0)]
                )
                fingerprints = [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in shingle_sets
                ]
                yield [
                    batch["doc_id"],
                    [*map(len, shingle_sets)],
                    fingerprints,
                    matrix_column(band_hashes.view(np.int64)),
                ]

        return map_batches(
            texts,
            compute_signatures,
            "doc_id long, n_shingles long, fingerprint binary, bands array<long>",
        )
