"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from millwright.llm import queries
from millwright.llm.minhash import CirculantMinHash, iter_shingle_sets
from millwright.llm.near_duplicates import near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_prose,
    sample_texts,
    words_of,
)
from tests.support import sample_dir, collect_sorted_tuples


def brute_force_near_duplicates(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = {
        doc_id: {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for doc_id, words in zip(texts, map(words_of, texts.values()))
    }
    roots = {doc_id: doc_id for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        passes_size_filter = left and 100 * min(
            len(left), len(right)
        ) >= threshold_pct * max(len(left), len(right))
        if (
            passes_size_filter
            and roots[left_id] != roots[right_id]
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ):
            low, high = sorted((roots[left_id], roots[right_id]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def test_signature_holds_minimum_for_each_circular_shift_of_second_permutation():
    minhash = CirculantMinHash(bands=4, rows=3, universe=101)
    initial_perm, circulant_perm = permutations = minhash.permutations()
    shingles = np.array([5, 77, 1_000, 2**63 + 9], np.uint64)
    positions = initial_perm[(shingles % 101).astype(int)]
    assert sorted(initial_perm) == sorted(circulant_perm[:101]) == list(range(101))
    expected = [
        np.roll(circulant_perm[:101], -shift)[positions].min() for shift in range(12)
    ]
    assert minhash.signatures([shingles], permutations)[0].tolist() == expected


def test_signature_agreement_approximates_jaccard_similarity():
    text = generate_prose(1, 3_000)
    minhash = CirculantMinHash(bands=400)
    left, right = iter_shingle_sets(
        [text.encode(), replace_words(text, range(0, 3_000, 25)).encode()], 5
    )
    left_signature, right_signature = minhash.signatures(
        [left, right], minhash.permutations()
    )
    assert (left_signature == right_signature).mean() == pytest.approx(
        len(np.intersect1d(left, right)) / len(np.union1d(left, right)), abs=0.04
    )


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    words = [f"w{n}" for n in range(22)]
    chain = [generate_prose(1, 200)]
    long_text = generate_prose(2, 150_000)
    for step in range(12):
        chain.append(replace_words(chain[-1], range(step * 16, step * 16 + 16, 4)))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two\tWORDS",
        "É",
        "é",
        *reversed(chain),
        long_text,
        replace_words(long_text, [7]),
    ]
    texts += [" ".join(words), " ".join(words[:19]), " ".join(words[4:])]
    result = collect_sorted_tuples(
        near_duplicates(documents(spark, enumerate(texts)), 3, 0.85)
    )
    assert result == brute_force_near_duplicates(dict(enumerate(texts)), 3, 85)
    assert [row[2] for row in result[-3:]] == [
        len(texts) - 3,
        len(texts) - 3,
        len(texts) - 1,
    ]


@pytest.mark.parametrize(
    "minhash", [None, CirculantMinHash(bands=1, rows=1, universe=1)]
)
def test_finds_all_near_duplicates_in_skewed_buckets(spark, minhash):
    rng = random.Random(5)
    source = generate_prose(1, 150)
    passage = generate_prose(2, 90)
    variants = [
        replace_words(source, rng.sample(range(150), rng.randint(2, 5)), f"v{n}x")
        for n in range(150)
    ]
    shared_prefix_texts = [
        f"{passage} {generate_prose(seed, rng.randint(8, 40))}"
        for seed in range(100, 220)
    ]
    texts = dict(
        enumerate(
            [
                *variants,
                *shared_prefix_texts,
                *(replace_words(text, [-1]) for text in shared_prefix_texts[::9]),
                *[shared_prefix_texts[5]] * 30,
            ]
        )
    )
    clusters_df = near_duplicates(
        documents(spark, texts.items()), minhash=minhash, tile_shingles=5_000
    )
    assert collect_sorted_tuples(clusters_df) == brute_force_near_duplicates(
        texts, 5, 80
    )


def test_drops_null_ids_and_deduplicates_by_id(spark):
    docs_df = documents(
        spark, [(None, "b"), (1, "a"), (1, "b"), (2, "b"), (2, "b"), (3, "a")]
    )
    assert collect_sorted_tuples(near_duplicates(docs_df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 3, True),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_sample_clusters_match_brute_force(spark):
    assert collect_sorted_tuples(
        queries.minhash_near_duplicates(spark, sample_dir("sf0.01"))
    ) == brute_force_near_duplicates(sample_texts(), 3, 85)
