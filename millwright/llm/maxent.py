"""A hashed maximum-entropy model for next-word prediction, with a class-factored softmax.

The design follows Mikolov et al., "Strategies for Training Large Scale Neural Network Language Models" (2011).
Units are the leaves of a class hierarchy. Each unit has a subtree of its words, whose depth depends on the word count.
A word's probability is the product of one small softmax at each ancestor node. A logit is a fixed bias, which alone
gives the unigram distribution, plus one weight per context feature. Features are hashed directly into a weight table.
A network may cover the whole tree, only the classes, or only the words of a subset of units.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np

from millwright.llm.tasks import expand_counts, offsets_of
from millwright.llm.words import combine

# Small enough that a mini-batch's weight rows stay in the per-core cache between the read and the write-back.
_MINI_BATCH_SIZE = 512
# Values that do not depend on the weights are precomputed per block of tokens, which avoids most NumPy calls.
_BLOCK_SIZE = 64 * _MINI_BATCH_SIZE
_HASH_BATCH_SIZE = 16 * _MINI_BATCH_SIZE
_SCORE_BATCH_SIZE = 8 * _MINI_BATCH_SIZE
_CACHE_LINE_BYTES = 64
_LOG_ZERO = -60.0
_SUM_BOUNDS = np.float32(-15), np.float32(15)

# The row indices that a task updated, the update count per row, and the total weight delta per row.
Update = tuple[np.ndarray, np.ndarray, np.ndarray]


class Leaves(NamedTuple):
    """Locations of words within their units: the root node of each word's subtree and its position in that subtree.

    Positions are numbered in level order, as in a heap. A word that is alone in its unit has position 0.
    """

    roots: np.ndarray
    places: np.ndarray

    def take(self, indices: slice | np.ndarray) -> Leaves:
        """Return the leaf positions of the selected words."""
        return Leaves(self.roots[indices], self.places[indices])

    def climb(
        self, branching: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Walk up the subtrees, yielding (word indices, parent nodes, child indices) for words not yet at a root."""
        word_indices = np.flatnonzero(self.places)
        positions = self.places[word_indices]
        while len(word_indices):
            parents = (positions - 1) // branching
            yield word_indices, self.roots[
                word_indices
            ] + parents, positions - 1 - parents * branching
            non_root = np.flatnonzero(parents > 0)
            word_indices = word_indices[non_root]
            positions = parents[non_root]


def _compute_log_probabilities(child_masses: np.ndarray) -> np.ndarray:
    probs = child_masses / np.maximum(
        child_masses.sum(axis=1, keepdims=True), np.finfo(float).tiny
    )
    return np.log(probs, where=probs > 0, out=np.full_like(probs, _LOG_ZERO)).astype(
        np.float32
    )


def _allocate_aligned_matrix(num_rows: int, num_columns: int) -> np.ndarray:
    """Allocate an uninitialised float32 matrix aligned to a cache line."""
    buffer = np.empty(
        num_rows * num_columns * np.dtype(np.float32).itemsize + _CACHE_LINE_BYTES,
        np.uint8,
    )
    return np.ndarray(
        (num_rows, num_columns),
        np.float32,
        buffer,
        -buffer.ctypes.data % _CACHE_LINE_BYTES,
    )


def _advance_row_learning_rates(
    updates: list[np.ndarray], steps: np.ndarray, base_rate: float
) -> list[np.ndarray]:
    """Increment the per-row step counts for each update in order, and return each update's decayed learning rates."""
    offsets = offsets_of([len(rows) for rows in updates]).tolist()
    rates, one = np.empty(offsets[-1], np.float32), np.float32(1)
    rates_by_update = [rates[start:stop] for start, stop in pairwise(offsets)]
    for rows, prior_steps in zip(updates, rates_by_update):
        steps[rows] = steps.take(rows, out=prior_steps, mode="clip") + one
    rates /= 100
    rates += 1
    np.divide(base_rate, np.sqrt(rates, out=rates), out=rates)
    return rates_by_update


def get_lagged_items(
    items: np.ndarray, offsets: np.ndarray, lags: Iterable[int]
) -> dict[int, np.ndarray]:
    """Return the items shifted by each lag within their own text. Missing values have all bits set."""
    items_by_lag = {}
    for lag in lags:
        shifted = np.empty(len(items) + lag, np.int64)
        shifted[lag:] = items
        shifted[offsets[:-1, None] + np.arange(lag)] = -1
        items_by_lag[lag] = shifted[: len(items)].view(np.uint64)
    return items_by_lag


@dataclass(frozen=True)
class Architecture:
    """Configuration of the class tree, the weight table and the feature templates.

    A template lists the lags of the words that form one feature: ``(1, 2)`` is a trigram and ``(3,)`` a skip-gram.
    ``unit_templates`` use those words' units instead, which remain informative for rare or unseen words.

    Every task copies the class tree's table, so it is capped at ``max_class_rows``. The word table is unbounded, and
    has one shard for every ``tokens_per_shard`` training tokens that share a unit.
    """

    branching: int = 16
    levels: int = 3
    table_rows: int = 1 << 18
    templates: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    unit_templates: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,), (3,))
    tokens_per_row: int = 128
    max_class_rows: int = 1 << 19
    tokens_per_shard: int = 1 << 19

    @property
    def units(self) -> int:
        """The number of leaves in the class tree."""
        return self.branching**self.levels

    @property
    def distances(self) -> list[int]:
        """The sorted, distinct lags used by the feature templates."""
        return sorted(
            {
                lag
                for template in self.templates + self.unit_templates
                for lag in template
            }
        )

    def for_classes(self) -> Architecture:
        """Return a copy with the table capped at ``max_class_rows``, so that every task can copy it."""
        return replace(self, table_rows=min(self.table_rows, self.max_class_rows))

    def sized_for(self, num_tokens: int) -> Architecture:
        """Return a copy with one extra table row for every ``tokens_per_row`` training tokens."""
        return replace(
            self, table_rows=self.table_rows + num_tokens // self.tokens_per_row
        )

    def biases(self, masses: np.ndarray) -> np.ndarray:
        """Compute each internal node's child log probabilities from the unit masses, in level order."""
        levels = (
            masses.reshape(self.branching**level, self.branching, -1).sum(axis=2)
            for level in range(self.levels)
        )
        return np.concatenate(
            [_compute_log_probabilities(child_masses) for child_masses in levels]
        )

    def word_trees(
        self, units: np.ndarray, masses: np.ndarray
    ) -> tuple[Leaves, np.ndarray]:
        """Return each word's leaf position and all node biases, class tree first. Earlier words are nearer the root."""
        class_biases = self.biases(np.bincount(units, masses, self.units))
        unit_sizes = np.bincount(units, minlength=self.units)
        num_internal = -(-np.maximum(unit_sizes - 1, 0) // (self.branching - 1))
        roots = len(class_biases) + offsets_of(num_internal)
        positions = np.empty(len(units), np.int32)
        positions[np.argsort(units, kind="stable")] = (
            np.repeat(num_internal, unit_sizes) + expand_counts(unit_sizes)[1]
        )
        leaves = Leaves(roots.astype(np.int32)[units], positions)
        child_masses = np.zeros((roots[-1], self.branching))
        for word_indices, nodes, children in leaves.climb(self.branching):
            np.add.at(child_masses, (nodes, children), masses[word_indices])
        return leaves, np.concatenate(
            [
                class_biases,
                _compute_log_probabilities(child_masses[len(class_biases) :]),
            ]
        )

    def features(
        self, words: np.ndarray, offsets: np.ndarray, units: np.ndarray | None = None
    ) -> np.ndarray:
        """Return hashed features with shape (templates, tokens). Contexts never cross text boundaries."""
        lagged_units = (
            None if units is None else get_lagged_items(units, offsets, self.distances)
        )
        return self.hashed(
            get_lagged_items(words, offsets, self.distances), lagged_units
        )

    def hashed(
        self,
        lagged_words: Mapping[int, np.ndarray],
        lagged_units: Mapping[int, np.ndarray] | None,
    ) -> np.ndarray:
        """Compute :meth:`features` from precomputed context words and units, keyed by lag."""
        unit_templates = () if lagged_units is None else self.unit_templates
        contexts = [
            [lagged_words[lag] for lag in template] for template in self.templates
        ]
        contexts += [
            [lagged_units[lag] for lag in template] for template in unit_templates
        ]
        features = np.empty((len(contexts), len(contexts[0][0])), np.int64)
        for seed, (feature_row, columns) in enumerate(zip(features, contexts), 1):
            if seed > len(self.templates) and len(columns) == 1:
                # There are few units, so hash each once. The last entry is the sentinel for a missing unit.
                unit_hashes = self._rows(
                    [np.append(np.arange(self.units), -1).view(np.uint64)], seed
                )
                unit_hashes.take(
                    columns[0].astype(np.intp), out=feature_row, mode="wrap"
                )
            else:
                for start in range(0, len(feature_row), _HASH_BATCH_SIZE):
                    batch = slice(start, start + _HASH_BATCH_SIZE)
                    feature_row[batch] = self._rows(
                        [column[batch] for column in columns], seed
                    )
        return features

    def _rows(self, columns: list[np.ndarray], seed: int) -> np.ndarray:
        return ((combine(columns, seed) >> 32) * np.uint64(self.table_rows) >> 32).view(
            np.int64
        )


@dataclass(frozen=True)
class Network:
    """Model biases and weights. A feature's weights for the children of node ``n`` are stored at row ``hash + n``."""

    shape: Architecture
    biases: np.ndarray
    weights: np.ndarray

    def copy(self) -> Network:
        """Return a network with a cache-line-aligned copy of the weights, since row lookups dominate the runtime."""
        weights = _allocate_aligned_matrix(*self.weights.shape)
        weights[:] = self.weights
        return Network(self.shape, self.biases, weights)

    def log_probabilities(
        self,
        units: np.ndarray | None,
        features: np.ndarray,
        leaves: Leaves | None = None,
    ) -> np.ndarray:
        """Return the natural log probability of each word given its context.

        Without ``leaves``, only the word's unit is scored. Without ``units``, the word is scored given its unit.
        """
        branching = self.shape.branching
        log_probs = np.zeros(features.shape[1])
        ones = np.ones(branching, np.float32)
        row_offsets = np.arange(_SCORE_BATCH_SIZE) * branching
        sum_buffer = _allocate_aligned_matrix(_SCORE_BATCH_SIZE, branching)
        fetch_buffer = _allocate_aligned_matrix(_SCORE_BATCH_SIZE, branching)
        for block_start in range(0, len(log_probs), _BLOCK_SIZE):
            block = slice(block_start, block_start + _BLOCK_SIZE)
            word_levels = leaves.take(block).climb(branching) if leaves else ()
            for tokens, nodes, children in chain(
                self._class_choices(block, units), word_levels
            ):
                is_full_block = len(nodes) == len(log_probs[block])
                level_features = (
                    features[:, block]
                    if is_full_block
                    else features.take(block_start + tokens, axis=1, mode="clip")
                )
                nodes, probs = nodes.astype(np.intp), np.empty(len(nodes), np.float32)
                for start in range(0, len(nodes), _SCORE_BATCH_SIZE):
                    batch = slice(start, start + _SCORE_BATCH_SIZE)
                    weight_sums = self._fetch(
                        level_features[0, batch] + nodes[batch], sum_buffer
                    )
                    for feature_row in level_features[1:, batch]:
                        weight_sums += self._fetch(
                            feature_row + nodes[batch], fetch_buffer
                        )
                    odds = self._odds(weight_sums, nodes[batch], fetch_buffer)
                    np.divide(
                        odds.take(row_offsets[: len(odds)] + children[batch]),
                        odds @ ones,
                        out=probs[batch],
                    )
                log_probs[block][slice(None) if is_full_block else tokens] += np.log(
                    probs
                )
        return log_probs

    def descend(
        self,
        units: np.ndarray | None,
        features: np.ndarray,
        leaves: Leaves | None,
        steps: np.ndarray,
        base_rate: float,
    ) -> None:
        """Run one pass of stochastic gradient descent in place. ``steps`` holds the update count of each row.

        A row's learning rate decays with its update count. When tokens in a mini-batch share a row, only one of their
        updates is applied, as in lock-free SGD, so a run of one repeated word cannot destabilise the weights.
        """
        branching = self.shape.branching
        row_view = self.weights.view(f"V{self.weights.strides[0]}").ravel()
        ones = np.ones(branching, np.float32)
        fetch_buffer = _allocate_aligned_matrix(0, branching)
        bias_buffer = _allocate_aligned_matrix(0, branching)
        for updates in self._updates(units, features, leaves):
            for (rows, nodes, targets), rates in zip(
                updates,
                _advance_row_learning_rates(
                    [rows for rows, _, _ in updates], steps, base_rate
                ),
            ):
                if len(rows) > len(fetch_buffer):
                    fetch_buffer = _allocate_aligned_matrix(len(rows), branching)
                    bias_buffer = _allocate_aligned_matrix(len(nodes), branching)
                weights = self._fetch(rows, fetch_buffer).reshape(len(features), -1)
                odds = self._odds(
                    np.add.reduce(weights, initial=None).reshape(-1, branching),
                    nodes,
                    bias_buffer,
                )
                # For rows this short, repeating a factor along the row is faster than broadcasting it.
                gradients = odds.ravel()
                deltas = rates.repeat(branching).reshape(weights.shape)
                gradients /= (odds @ ones).repeat(branching)
                gradients[targets] -= 1
                deltas *= gradients
                weights -= deltas
                row_view.put(rows, weights.view(row_view.dtype), mode="clip")

    def _updates(
        self, units: np.ndarray | None, features: np.ndarray, leaves: Leaves | None
    ) -> Iterator[list[tuple]]:
        """Yield an ordered list of updates per block, each as (weight rows, nodes, flat indices of target children).

        A mini-batch takes tokens at a fixed stride. It makes one update per class level, then one for the word trees.
        """
        num_tokens = features.shape[1]
        branching = self.shape.branching
        stride = max(1, num_tokens // _MINI_BATCH_SIZE)
        batches_per_block = _BLOCK_SIZE // _MINI_BATCH_SIZE
        for start in range(0, stride, batches_per_block):
            grid = np.add.outer(
                np.arange(start, min(start + batches_per_block, stride)),
                np.arange(0, num_tokens, stride),
            )
            block, sizes = grid[grid < num_tokens], np.count_nonzero(
                grid < num_tokens, axis=1
            )
            block_features = (
                None if units is None else features.take(block, axis=1, mode="clip")
            )
            levels = [
                (block_features, nodes, children, sizes)
                for _, nodes, children in self._class_choices(block, units)
            ]
            if leaves and (word_levels := list(leaves.take(block).climb(branching))):
                tokens, nodes, children = map(np.concatenate, zip(*word_levels))
                batch_ids = (
                    np.arange(len(sizes), dtype=np.min_scalar_type(batches_per_block))
                    .repeat(sizes)
                    .take(tokens)
                )
                order = np.argsort(batch_ids, kind="stable")
                counts = np.bincount(batch_ids, minlength=len(sizes))
                block_features = features.take(
                    block.take(tokens.take(order)), axis=1, mode="clip"
                )
                levels.append(
                    (block_features, nodes.take(order), children.take(order), counts)
                )
            by_batch = zip(*(self._mini_batches(*level) for level in levels))
            yield [
                (rows, nodes, targets)
                for rows, nodes, targets in chain.from_iterable(by_batch)
                if len(rows)
            ]

    def _mini_batches(
        self,
        features: np.ndarray,
        nodes: np.ndarray,
        children: np.ndarray,
        batch_sizes: np.ndarray,
    ) -> Iterator[tuple]:
        nodes = nodes.astype(np.intp)
        offsets = offsets_of(batch_sizes)
        targets = (
            np.arange(len(nodes)) - offsets[:-1].repeat(batch_sizes)
        ) * self.shape.branching + children
        for start, stop in pairwise(offsets.tolist()):
            batch = slice(start, stop)
            yield (features[:, batch] + nodes[batch]).ravel(), nodes[batch], targets[
                batch
            ]

    def _class_choices(
        self, indices: slice | np.ndarray, units: np.ndarray | None
    ) -> Iterator[tuple]:
        """Yield (tokens, nodes, children) for each class level, as :meth:`Leaves.climb` does for word trees."""
        if units is None:
            return
        branching = self.shape.branching
        selected_units = units[indices]
        for level in range(self.shape.levels):
            path = selected_units // branching ** (self.shape.levels - 1 - level)
            parents = path // branching
            yield slice(None), sum(
                branching**depth for depth in range(level)
            ) + parents, path - parents * branching

    def _fetch(self, rows: np.ndarray, buffer: np.ndarray) -> np.ndarray:
        """Gather weight rows into the start of ``buffer``. The default mode of ``take`` would copy them twice."""
        if self.weights.dtype != buffer.dtype:
            buffer = np.empty_like(buffer, self.weights.dtype)
        return self.weights.take(rows, axis=0, out=buffer[: len(rows)], mode="clip")

    def _odds(
        self, logits: np.ndarray, nodes: np.ndarray, buffer: np.ndarray
    ) -> np.ndarray:
        """Convert summed weights to unnormalised child probabilities in place. Overwrites ``buffer``."""
        logits = logits.astype(np.float32, copy=False)
        logits.clip(*_SUM_BOUNDS, out=logits)
        logits += self.biases.take(
            nodes, axis=0, out=buffer[: len(logits)], mode="clip"
        )
        return np.exp(logits, out=logits)


def average(*updates: Update) -> Update:
    """Merge task updates by averaging each row's deltas, weighted by their update counts."""
    rows = np.union1d(*(rows for rows, _, _ in updates))
    steps = np.zeros(len(rows), np.float32)
    deltas = np.zeros((len(rows), updates[0][2].shape[1]), np.float32)
    for task_rows, task_steps, task_deltas in updates:
        positions = np.searchsorted(rows, task_rows)
        steps[positions] += task_steps
        deltas[positions] += task_deltas * task_steps[:, None]
    deltas /= steps[:, None]
    return rows, steps, deltas.astype(np.float16)
