"""Test the language model's counts, normalisation, and improvement over a unigram baseline on held-out text."""

import math
import pickle
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from millwright.llm import queries
from millwright.llm.language_model import LanguageModel, Lexicon
from millwright.llm.maxent import Architecture, Leaves, Network, average
from millwright.llm.words import combine
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    sample_texts,
    words_of,
)
from tests.support import (
    assert_same_rows,
    collect_dicts,
    sample_dir,
    collect_sorted_tuples,
)

SMALL_ARCHITECTURE = Architecture(branching=4, levels=2, table_rows=1 << 12)


def expected_base_scores(train_texts, rows) -> list[dict]:
    counts = Counter(token for text in train_texts for token in [*words_of(text), None])
    total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        {
            "doc_id": doc_id,
            "n_tokens": len(tokens := [*words_of(text), None]),
            "n_known": sum(token in counts for token in tokens),
            "base_score": math.fsum(
                math.log10((counts[token] + 0.1) / total) for token in tokens
            ),
        }
        for doc_id, text in rows
    ]


def test_hierarchical_softmax_sums_to_one_and_initialises_to_priors():
    rng = np.random.default_rng(1)
    units = np.arange(16)
    priors = rng.random(16) * (units % 5 > 0) * (units < 12)
    weights = rng.normal(size=(SMALL_ARCHITECTURE.table_rows + 5, 4)).astype(np.float32)
    shared_context = np.tile(rng.integers(0, SMALL_ARCHITECTURE.table_rows, (4, 1)), 16)
    trained, untrained = (
        Network(SMALL_ARCHITECTURE, SMALL_ARCHITECTURE.biases(priors), scale * weights)
        for scale in (1, 0)
    )
    assert np.exp(
        trained.log_probabilities(units, shared_context)
    ).sum() == pytest.approx(1, abs=1e-5)
    assert np.exp(untrained.log_probabilities(units, shared_context)) == pytest.approx(
        priors / priors.sum(), abs=1e-6
    )


def test_context_features_do_not_cross_document_boundaries():
    batch_features = SMALL_ARCHITECTURE.features(
        np.array([1, 2, 3, 4, 5]), np.array([0, 3, 5])
    )
    assert np.array_equal(
        batch_features[:, 3:],
        SMALL_ARCHITECTURE.features(np.array([4, 5]), np.array([0, 2])),
    )


def test_average_weights_updates_by_step_count():
    left = np.array([1, 2]), np.array([1.0, 1.0]), np.array([[4.0], [8.0]])
    right = np.array([2]), np.array([3.0]), np.array([[0.0]])
    assert [part.ravel().tolist() for part in average(left, right)] == [
        [1, 2],
        [1, 4],
        [4, 2],
    ]


@pytest.mark.parametrize("head_words", [0, 20, 1 << 18])
def test_counts_are_exact_for_any_head_vocabulary_size(spark, head_words):
    train_texts = [
        *EDGE_CASE_TEXTS[:9],
        generate_prose(1, 180_000),
        "one one",
        "one one",
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(2, 500)]),
        (None, "ONE unseen"),
        (4, "one"),
        (4, "two"),
    ]
    model = LanguageModel.train(
        documents(spark, enumerate(train_texts)), SMALL_ARCHITECTURE, head_words
    )
    scored_df = model.score(documents(spark, rows))
    assert_same_rows(scored_df.drop("score"), expected_base_scores(train_texts, rows))
    assert all(
        -math.inf < score < 0 for (score,) in collect_sorted_tuples(scored_df, "score")
    )


def test_skip_gram_features_learn_dependency_across_random_word(spark):
    rng = random.Random(1)

    def generate_text(patterns: list[str]) -> str:
        return " ".join(
            rng.choice(patterns).replace("_", rng.choice("mnopq")) for _ in range(300)
        )

    model = LanguageModel.train(
        documents(
            spark,
            ((doc_id, generate_text(["a _ x", "b _ y"])) for doc_id in range(900)),
        )
    )
    (_, matching_score), (_, swapped_score) = collect_sorted_tuples(
        model.score(
            documents(
                spark,
                enumerate(
                    [
                        generate_text(["a _ x", "b _ y"]),
                        generate_text(["a _ y", "b _ x"]),
                    ]
                ),
            )
        ),
        "doc_id",
        "score",
    )
    # Source entropy bounds the log10 score at -300: each of the 300 triples has ten equally likely values.
    assert swapped_score + 100 < matching_score < -300


@pytest.mark.parametrize(
    ("cue", "answer"), [("{}cue", "samestart{}"), ("samestart{}", "{}answer")]
)
def test_words_sharing_a_unit_are_distinguished_as_target_and_context(
    spark, cue, answer
):
    rng = random.Random(1)

    def generate_text(shift: int) -> str:
        return " ".join(
            f"{cue.format(n)} {answer.format((n + shift) % 2)}"
            for n in rng.choices([0, 1], k=300)
        )

    model = LanguageModel.train(
        documents(spark, ((doc_id, generate_text(0)) for doc_id in range(900))),
        SMALL_ARCHITECTURE,
        head_words=0,
    )
    (_, matching_score), (_, swapped_score) = collect_sorted_tuples(
        model.score(documents(spark, enumerate([generate_text(0), generate_text(1)]))),
        "doc_id",
        "score",
    )
    assert swapped_score + 100 < matching_score


def test_word_leaves_are_unique_and_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    units = rng.permutation(np.repeat(np.arange(8), [1, 2, 0, 4, 5, 16, 17, 700]))
    priors = rng.random(len(units))
    leaves, biases = SMALL_ARCHITECTURE.word_trees(units, priors)
    assert len(set(zip(units, leaves.places))) == len(units)
    weights = rng.normal(size=(SMALL_ARCHITECTURE.table_rows + len(biases), 4)).astype(
        np.float32
    )
    inputs = (
        units,
        np.tile(rng.integers(0, SMALL_ARCHITECTURE.table_rows, (4, 1)), len(units)),
        leaves,
    )
    trained_probs, untrained_probs = (
        np.exp(
            Network(SMALL_ARCHITECTURE, biases, scale * weights).log_probabilities(
                *inputs
            )
        )
        for scale in (1, 0)
    )
    assert trained_probs.sum() == pytest.approx(1, abs=1e-5)
    assert untrained_probs == pytest.approx(priors / priors.sum(), rel=1e-4)


def test_weight_table_grows_with_corpus_size(spark):
    small_model, large_model = (
        LanguageModel.train(
            documents(spark, [(1, generate_prose(1, num_words))]), SMALL_ARCHITECTURE
        )
        for num_words in (10, 20_000)
    )
    assert (
        SMALL_ARCHITECTURE.table_rows
        == small_model.network.shape.table_rows
        < large_model.network.shape.table_rows
    )


def test_empty_training_set_treats_all_tokens_as_unknown(spark):
    model = LanguageModel.train(documents(spark, []), SMALL_ARCHITECTURE)
    assert collect_sorted_tuples(model.score(documents(spark, [(1, "a b")]))) == [
        (1, 3, 0, pytest.approx(0), pytest.approx(0))
    ]
    assert model.score(documents(spark, [])).count() == 0


def test_model_outperforms_unigram_baseline_on_held_out_sample(spark):
    texts = sample_texts()
    train_texts = [
        text for doc_id, text in texts.items() if zlib.crc32(str(doc_id).encode()) % 10
    ]
    scored_df = queries.language_model_scores(spark, sample_dir("sf0.01"))
    assert_same_rows(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score"),
        expected_base_scores(train_texts, texts.items()),
    )
    held_out = collect_dicts(scored_df.filter("held_out"))
    assert len(held_out) == len(texts) - len(train_texts)
    assert held_out[0]["train_tokens"] == sum(
        len(words_of(text)) + 1 for text in train_texts
    )
    assert (
        sum(
            row["score"] - row["base_score"] - 0.1 * row["n_tokens"] for row in held_out
        )
        > 0
    )


def test_collect_and_broadcast_sizes_are_bounded_for_large_vocabulary(
    spark, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    sc = spark.sparkContext
    sizes = []
    to_arrow = dataframe_cls.toArrow
    broadcast = sc.broadcast

    def record_size(value):
        sizes.append(len(pickle.dumps(value)))
        return value

    monkeypatch.setattr(dataframe_cls, "toArrow", lambda df: record_size(to_arrow(df)))
    monkeypatch.setattr(sc, "broadcast", lambda value: broadcast(record_size(value)))
    docs_df = documents(
        spark,
        (
            (doc_id, " ".join(f"{n}x{doc_id}" for n in range(1_000)))
            for doc_id in range(60)
        ),
    )
    assert (
        collect_sorted_tuples(
            LanguageModel.train(docs_df, SMALL_ARCHITECTURE).score(docs_df), "n_known"
        )
        == [(1_001,)] * 60
    )
    assert max(sizes) < 100_000


def test_sharded_model_has_exact_counts_and_normalised_probabilities(spark):
    words = [f"{n % 40}samestart{n}" for n in range(400)]
    train_texts = [
        " ".join(random.Random(seed).choices(words, k=200)) for seed in range(50)
    ]
    # These templates skip the previous word, so the end token has the same probability in every one-word text.
    architecture = replace(
        SMALL_ARCHITECTURE,
        templates=((2,),),
        unit_templates=((2,),),
        max_class_rows=1 << 10,
        tokens_per_shard=2_000,
    )
    model = LanguageModel.train(documents(spark, enumerate(train_texts)), architecture)
    assert model.sharding.count == 5
    assert model.network.shape.table_rows == 1 << 10
    assert model.sharding.shape.table_rows * 5 > SMALL_ARCHITECTURE.table_rows

    rows = [*enumerate(words), (None, "unseen"), (None, train_texts[0])]
    scored_df = model.score(documents(spark, rows))
    assert_same_rows(scored_df.drop("score"), expected_base_scores(train_texts, rows))
    end_unit = model.lexicon.look_up(np.zeros(1, np.int64), np.zeros(1, np.int64))[0]
    end_log_probs = model.network.log_probabilities(
        end_unit, model.network.shape.features(end_unit, np.array([0, 1]), end_unit)
    )
    total_word_prob = sum(
        10**score for (score,) in collect_sorted_tuples(scored_df.dropna(), "score")
    ) / math.exp(end_log_probs[0])
    assert total_word_prob + math.exp(end_log_probs[0]) == pytest.approx(1, abs=1e-3)


def random_inputs(
    architecture: Architecture, num_tokens: int, num_templates: int
) -> tuple[Network, tuple]:
    rng = np.random.default_rng(1)
    units = np.repeat(np.arange(6), [1, 2, 4, 5, 17, 300])
    leaves, biases = architecture.word_trees(units, rng.random(len(units)))
    weights = rng.normal(
        scale=4, size=(architecture.table_rows + len(biases), architecture.branching)
    )
    words = rng.zipf(1.3, num_tokens) % len(units) - 1
    features = rng.integers(0, architecture.table_rows, (num_templates, num_tokens))
    return Network(architecture, biases, weights).copy(), (
        units[words],
        features,
        leaves.take(words),
    )


def choices_by_level(
    architecture: Architecture, units: np.ndarray, leaves: Leaves
) -> list[tuple]:
    levels, nodes = [], np.zeros(len(units), int)
    for children in np.unravel_index(
        units, (architecture.branching,) * architecture.levels
    ):
        levels.append((np.arange(len(units)), nodes, children))
        nodes = nodes * architecture.branching + children + 1
    word_tree_levels = list(leaves.climb(architecture.branching))
    return (
        [*levels, tuple(map(np.concatenate, zip(*word_tree_levels)))]
        if word_tree_levels
        else levels
    )


def softmax_at(network: Network, rows: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(
        network.weights[rows].sum(axis=0).clip(-15, 15) + network.biases[nodes]
    )
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@pytest.mark.parametrize("tokens", [0, 1, 1_023, 8_705, 20_001, 33_281, 70_001])
@pytest.mark.parametrize(("branching", "templates"), [(16, 8), (3, 3)])
def test_blockwise_weights_and_scores_match_mini_batch_reference(
    tokens, branching, templates
):
    architecture = replace(SMALL_ARCHITECTURE, branching=branching)
    network, (units, features, leaves) = random_inputs(architecture, tokens, templates)
    reference, (steps, reference_steps) = network.copy(), np.zeros(
        (2, len(network.weights)), np.float32
    )
    network.descend(units, features, leaves, steps, 0.1)
    for start in range(stride := max(1, tokens // 512)):
        batch_indices = np.arange(start, tokens, stride)
        for token_indices, nodes, children in choices_by_level(
            architecture, units[batch_indices], leaves.take(batch_indices)
        ):
            rows = np.ascontiguousarray(
                features[:, batch_indices[token_indices]] + nodes
            )
            errors = softmax_at(reference, rows, nodes) - np.eye(branching)[children]
            reference.weights[rows] -= (
                0.1 / np.sqrt(1 + reference_steps[rows, None] / 100) * errors
            )
            reference_steps[rows] += 1
    assert np.array_equal(steps, reference_steps)
    assert np.allclose(network.weights, reference.weights, atol=1e-4)

    expected_log_probs = np.zeros(tokens)
    for token_indices, nodes, children in choices_by_level(architecture, units, leaves):
        probs = softmax_at(network, features[:, token_indices] + nodes, nodes)
        np.add.at(
            expected_log_probs,
            token_indices,
            np.log(probs[np.arange(len(token_indices)), children]),
        )
    assert np.allclose(
        network.log_probabilities(units, features, leaves),
        expected_log_probs,
        atol=1e-5,
    )


def test_tree_paths_are_vectorised_across_mini_batches(monkeypatch):
    climb, call_sizes = Leaves.climb, []
    network, inputs = random_inputs(SMALL_ARCHITECTURE, 64 * 512, 4)
    monkeypatch.setattr(
        Leaves,
        "climb",
        lambda leaves, width: call_sizes.append(len(leaves.places))
        or climb(leaves, width),
    )
    network.descend(*inputs, np.zeros(len(network.weights), np.float32), 0.1)
    network.log_probabilities(*inputs)
    assert sum(call_sizes) == 2 * 64 * 512
    assert len(call_sizes) <= 8


def test_learning_rates_are_vectorised_across_mini_batches(monkeypatch):
    sqrt, call_sizes = np.sqrt, []
    network, (units, features, leaves) = random_inputs(SMALL_ARCHITECTURE, 128 * 512, 4)
    monkeypatch.setattr(
        np,
        "sqrt",
        lambda values, **kwargs: call_sizes.append(values.size)
        or sqrt(values, **kwargs),
    )
    network.descend(
        units, features, leaves, np.zeros(len(network.weights), np.float32), 0.1
    )
    assert sum(call_sizes) == 4 * sum(
        len(nodes)
        for _, nodes, _ in choices_by_level(SMALL_ARCHITECTURE, units, leaves)
    )
    assert len(call_sizes) <= 2


def test_features_hash_preceding_words_and_units():
    rng = np.random.default_rng(1)
    lengths = [1, 2, 0, 9_000, 1, 3, 1]
    words = rng.integers(-(2**63), 2**63, sum(lengths))
    units = rng.integers(0, SMALL_ARCHITECTURE.units, sum(lengths), np.int32)
    positions = np.concatenate([np.arange(length) for length in lengths])
    sources = [(words, offsets) for offsets in SMALL_ARCHITECTURE.templates] + [
        (units, offsets) for offsets in SMALL_ARCHITECTURE.unit_templates
    ]
    features = SMALL_ARCHITECTURE.features(words, np.cumsum([0, *lengths]), units)
    for seed, ((items, template), rows) in enumerate(
        zip(sources, features, strict=True), 1
    ):
        hashes = combine(
            (
                np.where(positions >= n, np.roll(items, n), -1).astype(np.uint64)
                for n in template
            ),
            seed,
        )
        assert rows.tolist() == [
            (value >> 32) * SMALL_ARCHITECTURE.table_rows >> 32
            for value in hashes.tolist()
        ]


@pytest.mark.parametrize("shared", [1, 2, 3, 8, 9, 100])
def test_lookup_assigns_shared_unit_by_spelling_range(shared):
    units = np.arange(shared)
    spellings = np.arange(3 * shared + 5)
    lexicon = Lexicon(
        np.empty(0, np.int64), np.zeros(shared, np.int64), units, 3 * units
    )
    assert np.array_equal(
        lexicon.look_up(spellings, spellings)[0], np.minimum(spellings // 3, shared - 1)
    )
