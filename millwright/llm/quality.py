"""A quality classifier that fits a Bradley-Terry model to preference pairs and thresholds it at a score quantile.

The probability that one document is preferred to another is the logistic function of the difference of their strengths.
A strength is a weighted sum of piecewise linear functions of text statistics, so the loss depends only on feature
differences. All features are derived from the text alone.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwright.llm.corpus import select_texts
from millwright.llm.tasks import (
    Batches,
    list_values,
    map_batches,
    matrix_column,
    offsets_of,
    run_starts,
    store,
    store_result,
    iter_text_batches,
)
from millwright.llm.words import Words, gram_hashes
from millwright.sources.scratch import temporary_results

# The fraction of a text's bytes in each of these classes is used as a feature.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
_KNOT_QUANTILES = (0, 0.01, 0.05, 0.15, 0.3, 0.5, 0.7, 0.85, 0.95, 0.99, 1)
# Quantiles are computed from an exact histogram with this many bins per unit of strength.
_BINS_PER_UNIT = 200


def text_statistics(texts: Sequence[bytes]) -> np.ndarray:
    """Compute one row of statistics per text: length, byte distribution, word lengths and n-gram repetition."""
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    byte_counts = np.maximum(histograms.sum(axis=1), 1)
    byte_freqs = histograms / byte_counts[:, None]
    words = Words(texts)
    text_indices = words.owners()
    hashes = words.hashes()
    word_counts = np.maximum(words.counts, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(offsets_of(values)[words.offsets]) / word_counts

    def compute_repetition_ratios(n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's repeats per word, for all n-grams and for its most frequent n-gram."""
        ngrams = gram_hashes(hashes, range(n))
        within_text = text_indices[: len(ngrams)] == text_indices[n - 1 :]
        keys = np.sort(
            (
                text_indices[: len(ngrams)] << 44
                | (ngrams >> np.uint64(20)).view(np.int64)
            )[within_text]
        )
        group_starts = np.flatnonzero(run_starts(keys))
        group_text_indices = keys[group_starts] >> 44
        repeat_counts = np.diff(group_starts, append=len(keys)) - 1
        max_repeats = np.zeros(len(texts), np.int64)
        np.maximum.at(max_repeats, group_text_indices, repeat_counts)
        return (
            np.bincount(group_text_indices, repeat_counts, len(texts)) / word_counts,
            max_repeats / word_counts,
        )

    columns = [
        np.log1p(words.counts),
        -(
            byte_freqs
            * np.log2(byte_freqs, where=byte_freqs > 0, out=np.zeros_like(byte_freqs))
        ).sum(axis=1),
        *(
            histograms[:, list(byte_class)].sum(axis=1) / byte_counts
            for byte_class in _BYTE_CLASSES
        ),
        np.log1p(mean_per_text(words.lengths)),
        mean_per_text(words.lengths <= 3),
        mean_per_text(words.lengths >= 20),
        *compute_repetition_ratios(1),
        *compute_repetition_ratios(3),
    ]
    return np.stack(columns, axis=1).astype(np.float32)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``statistics`` computed over each document's full ``text``."""

    def compute_statistics(batches: Batches) -> Iterator[list]:
        for batch, texts in iter_text_batches(batches):
            yield [batch["doc_id"], matrix_column(text_statistics(texts))]

    return map_batches(
        select_texts(docs), compute_statistics, "doc_id long, statistics array<float>"
    )


@dataclass(frozen=True)
class Ranker:
    """A Bradley-Terry ranking model over piecewise linear features.

    Feature ``i`` rises from 0 to 1 as statistic ``columns[i]`` goes from ``lows[i]`` to ``highs[i]``.
    """

    columns: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls, preferred: np.ndarray, rejected: np.ndarray, ridge: float = 1e-4
    ) -> Ranker:
        """Minimise the pairwise logistic loss with Newton's method, given the statistics of both sides of each pair."""
        knots = np.quantile(
            np.concatenate([preferred, rejected]), _KNOT_QUANTILES, axis=0
        ).T.astype(np.float32)
        columns, segments = np.nonzero(np.diff(knots) > 1e-6)
        ranker = cls(
            columns,
            knots[columns, segments],
            knots[columns, segments + 1],
            np.zeros(len(columns)),
        )
        num_chunks = math.ceil(len(preferred) / 4_096)
        feature_diffs = [
            ranker.features(positives) - ranker.features(negatives)
            for positives, negatives in zip(
                np.array_split(preferred, num_chunks),
                np.array_split(rejected, num_chunks),
            )
        ]
        penalty = ridge * len(preferred)
        for _ in range(50):
            gradient = penalty * ranker.weights
            hessian = penalty * np.eye(len(columns))
            for chunk in feature_diffs:
                misrank_prob = (1 - np.tanh(chunk @ ranker.weights / 2)) / 2
                gradient -= misrank_prob @ chunk
                hessian += (chunk.T * (misrank_prob * (1 - misrank_prob))) @ chunk
            step = np.linalg.solve(hessian, gradient)
            ranker.weights[:] -= step
            if np.abs(step).max(initial=0) < 1e-6:
                break
        return ranker

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Convert each row of statistics to a feature vector."""
        return np.clip(
            (statistics[:, self.columns] - self.lows) / (self.highs - self.lows), 0, 1
        )

    def rank(self, doc_stats: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``strength`` for each row produced by :func:`with_statistics`."""

        def compute_strengths(batches: Batches) -> Iterator[list]:
            for batch in batches:
                statistics = list_values(batch["statistics"])[1].reshape(len(batch), -1)
                yield [
                    batch["doc_id"],
                    (self.features(statistics) * self.weights).sum(axis=1),
                ]

        return map_batches(doc_stats, compute_strengths, "doc_id long, strength double")


def preference_pairs(
    doc_stats: DataFrame, labels: DataFrame, max_labelled: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Pair the statistics of positive documents with those of several negatives, or return None if a class is missing.

    At most ``max_labelled`` documents per class are sampled, using a hash of ``doc_id``.
    """
    labelled = store(doc_stats.join(labels, "doc_id"), "labelled")
    counts = dict(labelled.groupBy("is_good").count().collect())
    if len(counts) < 2:
        return None
    class_stats = []
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 52)) / (1 << 52)
    for is_good in (True, False):
        candidates = labelled.filter(
            (F.col("is_good") == is_good)
            & (sample_key < (1.1 * max_labelled + 50) / counts[is_good])
        )
        sample = (
            candidates.orderBy(sample_key, "statistics")
            .limit(max_labelled)
            .select("statistics")
            .toArrow()
        )
        class_stats.append(
            list_values(sample["statistics"])[1].reshape(len(sample), -1)
        )
    rng = np.random.default_rng(0)
    num_pairs = max(4_096, 3 * max(map(len, class_stats)))
    preferred, rejected = (
        stats[rng.permutation(num_pairs) % len(stats)] for stats in class_stats
    )
    return preferred, rejected


def compute_strength_threshold(
    strengths: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> float:
    """Return the strength at the ``reject_share`` quantile of all documents.

    If ``reject_share`` is None, use the quantile that misclassifies the fewest labelled documents.
    Features lie between 0 and 1, so the weights alone bound the number of histogram bins.
    """
    bins = strengths.join(labels, "doc_id", "left").groupBy(
        F.floor(F.col("strength") * _BINS_PER_UNIT).alias("bin")
    )
    histogram = bins.agg(
        F.count("*"), F.count_if("is_good"), F.count_if(~F.col("is_good"))
    ).collect()
    edges, *counts = np.array(sorted(histogram)).T
    rejected, false_negatives, true_negatives = map(offsets_of, counts)
    reject_shares = rejected / rejected[-1]
    quantiles = (
        np.concatenate(
            [edges[:1] - 1, (edges[:-1] + 1 + edges[1:]) / 2, edges[-1:] + 2]
        )
        / _BINS_PER_UNIT
    )
    if reject_share is None:
        errors = false_negatives - true_negatives
        best = np.flatnonzero(errors == errors.min())
        # Break ties by choosing the quantile with the widest margin on both sides.
        reject_share = reject_shares[
            best[np.abs(quantiles[best] - quantiles[best[[0, -1]]].mean()).argmin()]
        ]
    return float(quantiles[np.abs(reject_shares - reject_share).argmin()])


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    score_threshold: float = 0.3,
    reject_share: float | None = None,
    max_labelled: int = 20_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if ``score >= score_threshold``, else 0).

    ``labels`` has ``doc_id`` and ``quality``; a document labelled 1 is preferred to one labelled 0. The ranker is
    fitted on at most ``max_labelled`` documents per class. The decision boundary is a quantile of all document
    strengths (see :func:`compute_strength_threshold`), and scores are shifted so that it maps to ``score_threshold``.

    Null and conflicting labels are ignored. If either class is missing, no model can be fitted and every document
    scores ``score_threshold``. Null texts are treated as empty, and identical texts score the same regardless of id.
    """
    label_ranges = labels.groupBy("doc_id").agg(
        F.min("quality").alias("lowest"), F.max("quality").alias("highest")
    )
    valid_labels = label_ranges.filter("lowest = highest AND lowest IN (0, 1)")
    with temporary_results(docs.sparkSession):
        binary_labels = store(
            valid_labels.select("doc_id", (F.col("lowest") == 1).alias("is_good")),
            "verdicts",
        )
        doc_stats = store(with_statistics(docs), "statistics")
        if (pairs := preference_pairs(doc_stats, binary_labels, max_labelled)) is None:
            return _select_predictions(
                select_texts(docs), F.lit(score_threshold), score_threshold
            )
        strengths = store_result(Ranker.fit(*pairs).rank(doc_stats), "strengths")
        strength_threshold = compute_strength_threshold(
            strengths, binary_labels, reject_share
        )
    odds_against = (
        F.exp(strength_threshold - F.col("strength"))
        * (1 - score_threshold)
        / score_threshold
    )
    return _select_predictions(strengths, 1 / (1 + odds_against), score_threshold)


def _select_predictions(
    df: DataFrame, score: Column, score_threshold: float
) -> DataFrame:
    return df.select(
        "doc_id",
        score.alias("score"),
        (score >= score_threshold).cast("int").alias("predicted"),
    )
