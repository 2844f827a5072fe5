"""Test the quality classifier on held-out documents. The low-quality texts are synthetic."""

import zlib

import numpy as np
import pytest

from millwright.llm import queries
from millwright.llm.quality import (
    Ranker,
    classify_quality,
    preference_pairs,
    text_statistics,
    with_statistics,
)
from millwright.sources.tables import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose, sample_rows
from tests.support import collect_dicts, sample_dir, collect_sorted_tuples

JUNK_TRANSFORMS = [
    str.upper,
    lambda text: text.replace(" ", "### "),
    lambda text: text[:6] * 90,
]
TEXTS = {
    doc_id: (
        JUNK_TRANSFORMS[doc_id % 3](generate_prose(doc_id, 90))
        if doc_id % 4 == 0
        else generate_prose(doc_id, 90)
    )
    for doc_id in range(200)
}


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int").selectExpr(
        "*", "1 AS text", "2 AS strength"
    )


def first_half_labels(spark):
    return labels(spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100)])


def test_ranker_recovers_latent_scores_from_noisy_preferences():
    rng = np.random.default_rng(1)
    left, right = rng.random((2, 20_000, 2)).astype(np.float32)
    left_preferred = (
        rng.random(20_000) < 1 / (1 + np.exp(3 * (right[:, 0] - left[:, 0])))
    )[:, None]
    ranker = Ranker.fit(
        np.where(left_preferred, left, right), np.where(left_preferred, right, left)
    )
    low_score, high_score, irrelevant_feature_score = (
        ranker.features(np.array([[0.2, 0.2], [0.8, 0.2], [0.2, 0.8]])) @ ranker.weights
    )
    assert high_score - low_score == pytest.approx(1.8, abs=0.15)
    assert irrelevant_feature_score - low_score == pytest.approx(0, abs=0.15)


def test_text_statistics_are_independent_of_batching():
    texts = [
        (text or "").encode()
        for text in [*EDGE_CASE_TEXTS, "a a a a", "a a", generate_prose(1, 50)]
    ]
    batch_stats = text_statistics(texts)
    assert np.isfinite(batch_stats).all()
    assert np.array_equal(
        batch_stats, np.concatenate([text_statistics([text]) for text in texts])
    )


def test_rejects_unlabelled_low_quality_text_and_scores_edge_cases(spark):
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 200_000)], start=1_000),
        (None, TEXTS[101]),
        (101, TEXTS[101]),
    ]
    noisy_labels_df = first_half_labels(spark).union(
        labels(spark, [(None, 1), (150, None), (151, 0), (151, 1), (1, 1), (9_999, 0)])
    )
    scored_rows = collect_dicts(
        classify_quality(
            documents(spark, [*TEXTS.items(), *edge_case_rows]), noisy_labels_df
        )
    )
    assert len(scored_rows) == len(TEXTS) + len(edge_case_rows)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scored_rows
    )
    assert all(
        row["predicted"] == (row["doc_id"] % 4 > 0)
        for row in scored_rows
        if row["doc_id"] in TEXTS
    )
    assert (
        len({row["score"] for row in scored_rows if row["doc_id"] in (None, 101)}) == 1
    )
    assert (
        len({row["score"] for row in scored_rows if row["doc_id"] in (1_000, 1_001)})
        == 1
    )


@pytest.mark.parametrize("share", [0, 0.5, 1])
def test_rejects_requested_fraction_of_corpus(spark, share):
    scored_df = classify_quality(
        documents(spark, TEXTS.items()), first_half_labels(spark), reject_share=share
    )
    assert scored_df.filter("predicted = 0").count() == pytest.approx(
        share * len(TEXTS), abs=2
    )


def test_preference_pairs_respect_max_labelled(spark):
    labels_df = first_half_labels(spark).selectExpr("doc_id", "quality = 1 AS is_good")
    for features in preference_pairs(
        with_statistics(documents(spark, TEXTS.items())), labels_df, max_labelled=7
    ):
        assert len(np.unique(features, axis=0)) <= 7


@pytest.mark.parametrize("known", [[], [(1, 1), (2, 1)]])
def test_accepts_all_documents_without_preference_pairs(spark, known):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    assert collect_sorted_tuples(classify_quality(docs_df, labels(spark, known))) == [
        (1, 0.3, 1),
        (2, 0.3, 1),
    ]
    assert classify_quality(documents(spark, []), labels(spark, known)).count() == 0


def test_identical_texts_with_conflicting_labels_get_same_score(spark):
    scored_df = classify_quality(
        documents(spark, [(1, "a"), (2, "a")]), labels(spark, [(1, 1), (2, 0)])
    )
    assert len(set(collect_sorted_tuples(scored_df, "score", "predicted"))) == 1


def test_accuracy_on_held_out_sample_fold(spark):
    true_labels = {
        row["doc_id"]: row["quality"] for row in sample_rows("labels", "sf0.1")
    }
    scored_rows = collect_dicts(queries.quality_scores(spark, sample_dir("sf0.1")))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in scored_rows
    )
    is_correct = [
        row["predicted"] == true_labels[row["doc_id"]]
        for row in scored_rows
        if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert np.mean(is_correct) > 0.98
