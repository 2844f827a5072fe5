"""The part of a language model that grows with the corpus: the counts, trees and weights of words that share a unit.

The choice of a word within its unit does not depend on any other unit's words. So the units are dealt into *shards*,
each with a weight table of its own, and tokens are shuffled to their shard together with their context. A task holds
one shard and streams its tokens; nothing holds the whole vocabulary.

Words and tokens travel in *parcels*: rows whose ``data`` are the records that one batch has for one shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from millwright.llm.maxent import Architecture, Leaves, Network, get_lagged_items
from millwright.llm.tasks import Batches, map_batches, offsets_of, run_starts

SMOOTHING = 0.1

# The kinds of parcel, in the order in which a task meets them. Training tokens of share ``n`` are ``TOKENS + n``.
WORDS, WEIGHTS, TEXTS, ANSWERS, TOKENS = range(5)

_WORD_DTYPE = np.dtype([("word", "<i8"), ("unit", "<i4"), ("count", "<i8")])
_MESSAGE_SCHEMA = "shard int, kind int, batch long, data binary"
_CHUNK_BYTES = 1 << 20


class Parcel(NamedTuple):
    """Records of one kind on their way between a batch of texts and a shard."""

    shard: int
    kind: int
    batch: int
    data: bytes


def map_to_messages(
    rows: DataFrame, work: Callable[[Batches], Iterable[Parcel]]
) -> DataFrame:
    """The table of the parcels that ``work`` yields for each partition."""

    def task(batches: Batches) -> Iterator[list]:
        return (
            [list(column) for column in zip(*some)]
            for some in _batch_messages(work(batches))
        )

    task.__name__ = work.__name__
    return map_batches(rows, task, _MESSAGE_SCHEMA)


def iter_messages(batches: Batches) -> Iterator[Parcel]:
    """The rows of a table of parcels."""
    return (
        Parcel(*row)
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )


def _batch_messages(parcels: Iterable[Parcel]) -> Iterator[list[Parcel]]:
    bundle, size = [], 0
    for parcel in parcels:
        bundle.append(parcel)
        size += len(parcel.data)
        if size >= _CHUNK_BYTES:
            yield bundle
            bundle, size = [], 0
    if bundle:
        yield bundle


def _decode_records(parcels: Iterable[Parcel], record: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(parcel.data for parcel in parcels), record)


def _chunk_records(shard: int, kind: int, records: np.ndarray) -> Iterator[Parcel]:
    data = records.tobytes()
    for start in range(0, len(data), _CHUNK_BYTES):
        yield Parcel(shard, kind, start, data[start : start + _CHUNK_BYTES])


@dataclass(frozen=True)
class Sharding:
    """The shard ``of_unit``, or -1 for a unit that is not shared, and the ``shape`` of each of ``count`` shards."""

    shape: Architecture
    of_unit: np.ndarray
    count: int
    train_tokens: int

    @classmethod
    def of(
        cls,
        shape: Architecture,
        shared: np.ndarray,
        masses: np.ndarray,
        train_tokens: int,
    ) -> Sharding:
        """Deal the ``shared`` units into shards of about equal mass, which divide the table's rows among them."""
        before = np.cumsum(masses[shared]) - masses[shared]
        count = min(
            len(shared), math.ceil(masses[shared].sum() / shape.tokens_per_shard)
        )
        of_unit = np.full(shape.units, -1, np.min_scalar_type(-count))
        of_unit[shared] = before / masses[shared].sum() * count
        return cls(
            replace(shape, table_rows=math.ceil(shape.table_rows / count)),
            of_unit,
            count,
            train_tokens,
        )

    @property
    def token(self) -> np.dtype:
        """A word, the number of its text in the batch, and for each word before it 32 bits that include its unit."""
        unit = np.min_scalar_type(self.shape.units)
        before = (len(self.shape.distances),)
        return np.dtype(
            [
                ("word", "<i8"),
                ("unit", unit),
                ("text", "<u2"),
                ("before", "<u4", before),
            ]
        )

    @property
    def answer(self) -> np.dtype:
        """The number of a token's text, its word's count, and the natural logarithm of its share of its unit."""
        return np.dtype(
            [
                ("text", "<u2"),
                ("count", np.min_scalar_type(self.train_tokens)),
                ("log", "<f4"),
            ]
        )

    def word_parcels(
        self, words: np.ndarray, units: np.ndarray, counts: np.ndarray
    ) -> Iterator[Parcel]:
        """Parcels of those entries of the vocabulary that share a unit."""
        chosen = self._by_shard(units)
        return self._parcels(
            np.rec.fromarrays(
                [words[chosen], units[chosen], counts[chosen]], _WORD_DTYPE
            ),
            WORDS,
            0,
        )

    def token_parcels(
        self,
        words: np.ndarray,
        offsets: np.ndarray,
        units: np.ndarray,
        kind: int,
        batch: int,
    ) -> Iterator[Parcel]:
        """Parcels of those tokens of a batch that share a unit."""
        chosen = self._by_shard(units)
        span = np.uint64((1 << 32) // self.shape.units)
        short = ((words.view(np.uint64) >> 32) * span >> 32).view(
            np.int64
        ) * self.shape.units + units
        records = np.empty(len(chosen), self.token)
        records["word"], records["unit"] = words.take(chosen), units.take(chosen)
        records["text"] = (
            np.arange(len(offsets) - 1, dtype=self.token["text"])
            .repeat(np.diff(offsets))
            .take(chosen)
        )
        for place, before in enumerate(
            get_lagged_items(short, offsets, self.shape.distances).values()
        ):
            records["before"][:, place] = before.take(chosen)
        return self._parcels(records, kind, batch)

    def train(self, parcels: DataFrame, rates: Sequence[float]) -> DataFrame:
        """From the parcels of the vocabulary and of every share's tokens, those of each shard's words and weights."""

        def train_shards(batches: Batches) -> Iterator[Parcel]:
            for number, own in groupby(iter_messages(batches), attrgetter("shard")):
                shard = _Shard(self, number)
                for kind, some in groupby(own, attrgetter("kind")):
                    if kind == WORDS:
                        words = _decode_records(some, _WORD_DTYPE)
                        shard = _Shard(
                            self,
                            number,
                            words[
                                np.lexsort(
                                    [words["word"], -words["count"], words["unit"]]
                                )
                            ],
                        )
                    else:
                        shard.descend(
                            (
                                _decode_records(bundle, self.token)
                                for bundle in _batch_messages(some)
                            ),
                            rates[kind - TOKENS],
                        )
                yield from _chunk_records(number, WORDS, shard.words)
                yield from _chunk_records(
                    number, WEIGHTS, shard.network.weights.astype(np.float16)
                )

        return map_to_messages(self._delivered(parcels), train_shards)

    def answers(self, parcels: DataFrame) -> DataFrame:
        """From the trained shards' parcels and some of tokens, a parcel of answers for each. Those of texts pass on."""

        def answer_tokens(batches: Batches) -> Iterator[Parcel]:
            for number, own in groupby(iter_messages(batches), attrgetter("shard")):
                shard = _Shard(self, number)
                for kind, some in groupby(own, attrgetter("kind")):
                    if kind == WORDS:
                        shard = _Shard(self, number, _decode_records(some, _WORD_DTYPE))
                    elif kind == WEIGHTS:
                        shard.network.weights.ravel()[:] = _decode_records(
                            some, np.dtype(np.float16)
                        )
                    elif kind == TOKENS:
                        for bundle in _batch_messages(some):
                            yield from shard.answers(bundle)
                    else:
                        yield from some

        return map_to_messages(self._delivered(parcels), answer_tokens)

    def _delivered(self, parcels: DataFrame) -> DataFrame:
        return parcels.repartitionById(self.count, "shard").sortWithinPartitions(
            "shard", "kind", "batch"
        )

    def _by_shard(self, units: np.ndarray) -> np.ndarray:
        shards = self.of_unit.take(units)
        return np.argsort(shards, kind="stable")[np.count_nonzero(shards < 0) :]

    def _parcels(self, records: np.ndarray, kind: int, batch: int) -> Iterator[Parcel]:
        shards = self.of_unit.take(records["unit"])
        data = records.tobytes()
        firsts = np.flatnonzero(run_starts(shards))
        edges = [*(firsts * records.itemsize).tolist(), len(data)]
        for shard, start, stop in zip(shards[firsts].tolist(), edges, edges[1:]):
            yield Parcel(shard, kind, batch, data[start:stop])


class _Shard:
    """The trees of some units. There is a leaf for each of their ``words``, and then one for each's unknown word."""

    def __init__(
        self,
        sharding: Sharding,
        number: int,
        words: np.ndarray = np.empty(0, _WORD_DTYPE),
    ):
        self.words = words
        self._sharding = sharding
        shape = sharding.shape
        self._units = np.flatnonzero(sharding.of_unit == number)
        self._index = pd.Index(words["word"].copy())
        self._counts = np.pad(words["count"], (0, len(self._units)))
        self._leaves, biases = shape.word_trees(
            np.concatenate([words["unit"], self._units]), self._counts + SMOOTHING
        )
        self._steps = np.zeros(shape.table_rows + len(biases), np.float32)
        self.network = Network(
            shape, biases, np.zeros((len(self._steps), shape.branching), np.float32)
        ).copy()

    def descend(self, batches: Iterable[np.ndarray], rate: float) -> None:
        for tokens in batches:
            self.network.descend(None, *self._inputs(tokens)[1], self._steps, rate)

    def answers(self, parcels: list[Parcel]) -> Iterator[Parcel]:
        tokens = _decode_records(parcels, self._sharding.token)
        counts, inputs = self._inputs(tokens)
        columns = [
            tokens["text"],
            counts,
            self.network.log_probabilities(None, *inputs),
        ]
        answers = np.rec.fromarrays(columns, self._sharding.answer)
        edges = (
            offsets_of([len(parcel.data) for parcel in parcels])
            // tokens.itemsize
            * answers.itemsize
        ).tolist()
        data = answers.tobytes()
        for parcel, start, stop in zip(parcels, edges, edges[1:]):
            yield Parcel(parcel.shard, ANSWERS, parcel.batch, data[start:stop])

    def _inputs(
        self, tokens: np.ndarray
    ) -> tuple[np.ndarray, tuple[np.ndarray, Leaves]]:
        """The count of each token, 0 if it is unknown, and the features and leaves that the network takes."""
        entries = self._index.get_indexer(tokens["word"].copy())
        shape = self._sharding.shape
        unknown = np.flatnonzero(entries < 0)
        entries[unknown] = len(self._index) + np.searchsorted(
            self._units, tokens["unit"][unknown]
        )
        words = dict(zip(shape.distances, tokens["before"].T.copy()))
        features = shape.hashed(
            words, {distance: short % shape.units for distance, short in words.items()}
        )
        return self._counts[entries], (features, self._leaves.take(entries))
