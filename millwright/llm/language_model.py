"""Score documents with a hashed maximum-entropy language model trained on the corpus itself.

Text is split on ASCII whitespace, A to Z are lowercased, and an EOS token is appended. Every token belongs to a *unit*
(a word class): the most frequent tokens each have a dedicated unit, and all others, including unseen ones, share a unit
with similarly spelled words. ``maxent`` predicts the unit from the preceding words, and then the word within that unit
from the same context.

The model stores the full vocabulary as 64-bit word hashes. Only the units and the weights that predict them are copied
to every task, and their size is bounded. All state that grows with the corpus is in ``word_shards``.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwright.llm.corpus import select_texts
from millwright.llm.maxent import Architecture, Network, Update, average
from millwright.llm.tasks import (
    Batches,
    map_batches,
    offsets_of,
    low_disk_usage,
    store,
    store_result,
    summarise,
    iter_text_batches,
)
from millwright.llm.word_shards import (
    SMOOTHING,
    TEXTS,
    TOKENS,
    Parcel,
    Sharding,
    map_to_messages,
    iter_messages,
)
from millwright.llm.words import Words
from millwright.operators.running import Ordering, total_before
from millwright.operators.union import union_all
from millwright.sources.scratch import temporary_results

_EOS_TOKEN = 0
_COUNT_BATCH_SIZE = 1 << 20
# A task's update is nearly as large as the weight table regardless of input size, so coalesce small partitions.
_TOKENS_PER_UPDATE = 1 << 24
_NONDETERMINISTIC_INPUT_MESSAGE = "a repeated task read other documents than its first attempt; store them before scoring"


class _TokenBatch(NamedTuple):
    words: np.ndarray
    spellings: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> _TokenBatch:
        words = Words(texts)
        ends = words.offsets[1:]
        hashes = np.insert(words.hashes().view(np.int64), ends, _EOS_TOKEN)
        sort_keys = np.insert(words.sort_keys(), ends, 0)
        return cls(hashes, sort_keys, words.offsets + np.arange(len(words.offsets)))


def _iter_token_batches(
    batches: Batches,
) -> Iterator[tuple[int, pa.RecordBatch, _TokenBatch]]:
    """Yield ``(batch_id, rows, tokens)`` for each batch. Batch ids are unique across partitions."""
    for batch_id, (rows, texts) in enumerate(
        iter_text_batches(batches), TaskContext.get().partitionId() << 32
    ):
        yield batch_id, rows, _TokenBatch.of(texts)


def _vocabulary_to_arrays(vocabulary: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [vocabulary[name].to_numpy() for name in ("word", "spelling", "count")]


def _find_range_indices(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the index of the last of the sorted ``starts`` at or below each value.

    Unlike ``searchsorted``, this binary search is branchless.
    """
    indices = np.zeros(len(values), np.intp)
    for bit in reversed(range((len(starts) - 1).bit_length())):
        indices += (starts[1 << bit :].take(indices, mode="clip") <= values) * (
            1 << bit
        )
    return np.minimum(indices, len(starts) - 1)


class Lexicon(NamedTuple):
    """Word-to-unit mapping: the head words with dedicated units, and the starting sort key of each shared unit.

    ``counts`` and ``units`` have one entry per head word, followed by one entry per shared unit with a count of 0.
    """

    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    shared_from: np.ndarray

    @classmethod
    def of(
        cls, vocabulary: DataFrame, num_tokens: int, num_units: int, head_words: int
    ) -> Lexicon:
        """Assign up to half of the units to head words and the rest to spelling ranges of equal token count."""
        tail = vocabulary.withColumn("rarity", -F.col("count"))
        words, sort_keys, counts = _vocabulary_to_arrays(
            tail.orderBy("rarity", "word")
            .limit(min(num_units // 2, head_words))
            .toArrow()
        )
        if head_size := len(words):
            count_col = F.col("count")
            min_count = int(counts[-1])
            tail = tail.where(
                (count_col < min_count)
                | ((count_col == min_count) & (F.col("word") > int(words[-1])))
            )
        by_spelling = Ordering([], ["spelling", "rarity"])
        running_totals = by_spelling.running(
            by_spelling.slice(tail.drop("word")), before=total_before(F.col("count"))
        )
        bucket = F.floor(
            F.col("before")
            / max(num_tokens - int(counts.sum()), 1)
            * (num_units - head_size - 1)
        )
        lower_bounds = (
            running_totals.groupBy(bucket)
            .agg(F.min("spelling").alias("spelling"))
            .toArrow()
        )
        shared_from = np.union1d([0], lower_bounds["spelling"].to_numpy())
        ranks = np.argsort(
            np.argsort(np.concatenate([sort_keys, shared_from]), kind="stable")
        )
        unit_ids = (ranks * num_units // len(ranks)).astype(np.int32)
        return cls(words, np.pad(counts, (0, len(shared_from))), unit_ids, shared_from)

    @property
    def shared_units(self) -> np.ndarray:
        """The ids of the shared units, each holding any number of words, including an unknown token."""
        return self.units[len(self.words) :]

    def look_up(
        self, words: np.ndarray, sort_keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's unit and count. The count is 0 for words in shared units."""
        indices = pd.Index(self.words).get_indexer(words)
        tail_positions = np.flatnonzero(indices < 0)
        indices[tail_positions] = len(self.words) + _find_range_indices(
            sort_keys[tail_positions], self.shared_from
        )
        return self.units[indices], self.counts[indices]

    def masses(self, vocabulary: DataFrame, num_units: int) -> np.ndarray:
        """Return the sum of smoothed word counts for each unit."""

        def count_by_unit(batches: Batches) -> Iterator[np.ndarray]:
            for words, sort_keys, counts in map(_vocabulary_to_arrays, batches):
                unit_ids, _ = self.look_up(words, sort_keys)
                yield np.stack(
                    [
                        np.bincount(unit_ids, counts, num_units),
                        np.bincount(unit_ids, minlength=num_units),
                    ]
                )

        totals = summarise(vocabulary, count_by_unit, np.add)
        token_counts, word_counts = (0, 0) if totals is None else totals
        return token_counts + SMOOTHING * (
            word_counts + np.bincount(self.shared_units, minlength=num_units)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``network`` predicts units, and the stored ``shards`` predict words within shared units."""

    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    network: Network
    sharding: Sharding
    shards: DataFrame

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        arch: Architecture = Architecture(),
        head_words: int = 1 << 18,
        learning_rates: Sequence[float] = (0.16, 0.08),
    ) -> LanguageModel:
        """Count all tokens, then run one epoch of gradient descent for units and one for words.

        Documents are hash-partitioned into one split per learning rate. For units, every task trains on its partition
        of a split from the same initial weights, and the updates are averaged before the next split. For words, each
        shard trains on its own tokens from all splits. Each row is a document, and null text is treated as empty.
        With no documents, every token maps to the unknown token and has probability 1. At most ``head_words`` frequent
        words get a dedicated unit, which only shortens their path through the tree.
        """
        spark = docs.sparkSession
        texts = select_texts(docs)
        split_id = F.pmod(F.xxhash64("doc_id"), F.lit(len(learning_rates)))
        splits = [
            texts.where(split_id == index).select("text")
            for index in range(len(learning_rates))
        ]
        with temporary_results(spark), low_disk_usage(spark):
            vocabulary = store(_count_words(texts.select("text")), "vocabulary")
            num_tokens, vocab_size = vocabulary.agg(
                F.zeroifnull(F.sum("count")), F.count("*")
            ).first()
            lexicon = Lexicon.of(vocabulary, num_tokens, arch.units, head_words)
            arch, masses = arch.sized_for(num_tokens), lexicon.masses(
                vocabulary, arch.units
            )
            num_tasks = max(
                spark.sparkContext.defaultParallelism,
                num_tokens // max(len(learning_rates), 1) // _TOKENS_PER_UPDATE,
            )
            unit_arch = arch.for_classes()
            biases = arch.biases(masses)
            weights = np.zeros(
                (unit_arch.table_rows + len(biases), arch.branching), np.float16
            )
            network = Network(unit_arch, biases, weights)
            for split, learning_rate in zip(splits, learning_rates):
                _train_unit_network(
                    network, lexicon, split.coalesce(num_tasks), learning_rate
                )
            sharding = Sharding.of(arch, lexicon.shared_units, masses, num_tokens)
            shards = store_result(
                _train_word_shards(
                    sharding, lexicon, vocabulary, splits, learning_rates
                ),
                "word-shards",
            )
        return cls(num_tokens, vocab_size, lexicon, network, sharding, shards)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        Both scores are log10 probabilities of the whole text; ``base_score`` uses smoothed unigram counts. Empty or
        null text is scored as a single EOS token. Rows are scored independently, even if ids are null or duplicated.
        """
        lexicon = self.lexicon
        sharding = self.sharding
        arch = self.network.shape
        broadcast_params = docs.sparkSession.sparkContext.broadcast(
            (self.network.biases, self.network.weights)
        )
        log_total = math.log10(
            self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)
        )

        def score_units(batches: Batches) -> Iterator[Parcel]:
            network = Network(arch, *broadcast_params.value).copy()
            for batch_id, rows, tokens in _iter_token_batches(batches):
                unit_ids, counts = lexicon.look_up(tokens.words, tokens.spellings)
                log_probs = network.log_probabilities(
                    unit_ids, arch.features(tokens.words, tokens.offsets, unit_ids)
                )
                base_scores = np.where(
                    counts > 0, np.log10(counts + SMOOTHING) - log_total, 0
                )
                sums = [
                    np.add.reduceat(x, tokens.offsets[:-1])
                    for x in (np.sign(counts), base_scores, log_probs)
                ]
                payload = pickle.dumps(
                    (rows["doc_id"].to_pylist(), np.diff(tokens.offsets), *sums)
                )
                yield Parcel(
                    (batch_id + (batch_id >> 32)) % sharding.count,
                    TEXTS,
                    batch_id,
                    payload,
                )
                yield from sharding.token_parcels(
                    tokens.words, tokens.offsets, unit_ids, TOKENS, batch_id
                )

        def merge_shard_scores(batches: Batches) -> Iterator[list]:
            for _, (doc_message, *shard_messages) in groupby(
                iter_messages(batches), attrgetter("batch")
            ):
                if doc_message.kind != TEXTS:
                    raise RuntimeError(_NONDETERMINISTIC_INPUT_MESSAGE)
                doc_ids, lengths, known_counts, base_scores, log_probs = pickle.loads(
                    doc_message.data
                )
                word_scores = np.frombuffer(
                    b"".join(message.data for message in shard_messages),
                    sharding.answer,
                )
                doc_indices = word_scores["text"].astype(np.intp)
                counts = word_scores["count"].astype(np.int64)
                if not np.array_equal(
                    np.bincount(doc_indices, minlength=len(doc_ids)),
                    lengths - known_counts,
                ):
                    raise RuntimeError(_NONDETERMINISTIC_INPUT_MESSAGE)
                yield [
                    doc_ids,
                    lengths,
                    known_counts
                    + np.bincount(doc_indices[counts > 0], minlength=len(doc_ids)),
                    base_scores
                    + np.bincount(
                        doc_indices,
                        np.log10(counts + SMOOTHING) - log_total,
                        len(doc_ids),
                    ),
                    (
                        log_probs
                        + np.bincount(doc_indices, word_scores["log"], len(doc_ids))
                    )
                    / math.log(10),
                ]

        responses = sharding.answers(
            self.shards.union(map_to_messages(select_texts(docs), score_units))
        )
        by_batch = responses.repartition("batch").sortWithinPartitions(
            "batch", "kind", "shard"
        )
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        return map_batches(by_batch, merge_shard_scores, schema)


def _train_unit_network(
    network: Network, lexicon: Lexicon, split: DataFrame, learning_rate: float
) -> None:
    """Train on each partition of ``split`` and apply the averaged weight updates to ``network`` in place."""
    arch = network.shape
    broadcast_params = split.sparkSession.sparkContext.broadcast(
        (network.biases, network.weights)
    )

    def train_partition(batches: Batches) -> Iterator[Update]:
        biases, weights = broadcast_params.value
        replica = Network(arch, biases, weights).copy()
        steps = np.zeros(len(weights), np.float32)
        for _, texts in iter_text_batches(batches):
            tokens = _TokenBatch.of(texts)
            unit_ids, _ = lexicon.look_up(tokens.words, tokens.spellings)
            replica.descend(
                unit_ids,
                arch.features(tokens.words, tokens.offsets, unit_ids),
                None,
                steps,
                learning_rate,
            )
        rows = np.flatnonzero(steps).astype(np.int32)
        yield rows, steps[rows], np.subtract(
            replica.weights, weights, out=replica.weights
        ).astype(np.float16)[rows]

    update = summarise(split, train_partition, average)
    broadcast_params.destroy()
    if update:
        rows, _, deltas = update
        network.weights[rows] += deltas


def _train_word_shards(
    sharding: Sharding,
    lexicon: Lexicon,
    vocabulary: DataFrame,
    splits: Sequence[DataFrame],
    learning_rates: Sequence[float],
) -> DataFrame:
    def emit_word_messages(batches: Batches) -> Iterator[Parcel]:
        for words, sort_keys, counts in map(_vocabulary_to_arrays, batches):
            yield from sharding.word_parcels(
                words, lexicon.look_up(words, sort_keys)[0], counts
            )

    def build_token_messages(kind: int, split: DataFrame) -> DataFrame:
        def emit_token_messages(batches: Batches) -> Iterator[Parcel]:
            for batch_id, _, tokens in _iter_token_batches(batches):
                unit_ids, _ = lexicon.look_up(tokens.words, tokens.spellings)
                yield from sharding.token_parcels(
                    tokens.words, tokens.offsets, unit_ids, kind, batch_id
                )

        return map_to_messages(split, emit_token_messages)

    token_messages = (
        build_token_messages(kind, split) for kind, split in enumerate(splits, TOKENS)
    )
    return sharding.train(
        union_all([map_to_messages(vocabulary, emit_word_messages), *token_messages]),
        learning_rates,
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def sum_by_word(
        words: np.ndarray, sort_keys: np.ndarray, counts: np.ndarray | None = None
    ) -> list[np.ndarray]:
        codes, unique_words = pd.factorize(words)
        word_sort_keys = np.empty(len(unique_words), np.int64)
        word_sort_keys[codes] = sort_keys
        return [
            unique_words,
            word_sort_keys,
            np.bincount(codes, counts).astype(np.int64),
        ]

    def count_words(batches: Batches) -> Iterator[list]:
        buffer = []
        for _, batch_texts in iter_text_batches(batches):
            tokens = _TokenBatch.of(batch_texts)
            buffer.append(sum_by_word(tokens.words, tokens.spellings))
            if sum(len(words) for words, _, _ in buffer) > _COUNT_BATCH_SIZE:
                yield sum_by_word(*map(np.concatenate, zip(*buffer)))
                buffer = []
        if buffer:
            yield sum_by_word(*map(np.concatenate, zip(*buffer)))

    partial_counts = map_batches(
        texts, count_words, "word long, spelling long, count long"
    )
    return partial_counts.groupBy("word").agg(
        F.min("spelling").alias("spelling"), F.sum("count").alias("count")
    )
