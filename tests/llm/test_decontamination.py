"""Test spaced-seed decontamination against a brute-force comparison of all item windows at all document positions."""

import random
import re
from itertools import combinations

import pytest

from millwright.llm import queries
from millwright.llm.decontamination import (
    OverlapRule,
    benchmark_overlaps,
    detect_contamination,
)
from millwright.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_prose,
    sample_rows,
    sample_texts,
)
from tests.support import sample_dir, collect_sorted_tuples


def benchmark(spark, items):
    return create_small_dataframe(spark, items, "item_id long, text string").selectExpr(
        "*", "1 AS seed", "2 AS doc_id"
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_contamination(
    text: str | None, item: str
) -> tuple[int, int, int] | None:
    doc_words = split_words(text)
    item_words = split_words(item)
    length = min(13, len(item_words))
    padded = [None, None, *doc_words, None, None]
    windows = [
        (max(start - 2, 0), min(start - 2 + length, len(doc_words)), mismatches)
        for item_start in range(len(item_words) - length + 1)
        for start in range(len(padded) - length + 1)
        if (
            mismatches := sum(
                a != b
                for a, b in zip(
                    item_words[item_start : item_start + length],
                    padded[start : start + length],
                )
            )
        )
        <= (2 if length == 13 else 1 if length >= 6 else 0)
    ]
    starts, ends, mismatches = zip(*windows) if windows else ((), (), ())
    return (min(starts), max(ends), min(mismatches)) if windows else None


def test_detects_overlap_with_two_substitutions_but_not_three(spark):
    item = " ".join(f"word{n}" for n in range(13))
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs_df = documents(
        spark,
        enumerate(
            f"{generate_prose(1, 5)} {replace_words(item, positions)} {generate_prose(2, 5)}"
            for positions in substitutions
        ),
    )
    flags = collect_sorted_tuples(
        detect_contamination(docs_df, benchmark(spark, [(1, item)])),
        "doc_id",
        "contaminated",
    )
    assert flags == [
        (doc_id, len(positions) == 2) for doc_id, positions in enumerate(substitutions)
    ]


def test_overlaps_match_brute_force(spark):
    rng = random.Random(4)
    items = {
        item_id: generate_prose(item_id, length)
        for item_id, length in enumerate([7, 12, 13, 20, 45])
    }
    texts = list(EDGE_CASE_TEXTS)
    for seed in range(100, 220):
        words = rng.choice(items).split(" ")
        excerpt = " ".join(words[rng.randint(0, 2) : len(words) - rng.randint(0, 2)])
        mutated = replace_words(
            excerpt, rng.sample(range(excerpt.count(" ") + 1), rng.randint(0, 3))
        )
        texts.append(
            f"{generate_prose(seed, rng.choice([0, 1, 15]))} {mutated} {generate_prose(-seed, rng.choice([0, 15]))}"
        )
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id in items
        if (overlap := brute_force_contamination(text, items[item_id]))
    ]
    assert 30 < len(expected) < 100
    assert (
        collect_sorted_tuples(
            benchmark_overlaps(
                documents(spark, enumerate(texts)), benchmark(spark, items.items())
            )
        )
        == expected
    )


def test_handles_casing_punctuation_long_texts_and_edge_cases(spark):
    item = generate_prose(1, 30)
    reformatted = "“" + item.upper().replace(" ", " —\n", 20) + "”"
    first_chunk = " ".join(item.split(" ")[:9])
    second_chunk = " ".join(item.split(" ")[9:18])
    rows = [
        (1, reformatted),
        (1, reformatted),
        (2, f"{generate_prose(2, 200_000)} {item}"),
        (3, first_chunk),
        (4, second_chunk),
        (5, None),
        (None, item),
    ]
    items = [
        (9, item),
        (7, item),
        (8, None),
        (6, ""),
        (5, "the of and"),
        (None, generate_prose(3, 20)),
    ]
    result_df = detect_contamination(
        documents(spark, rows, partitions=1), benchmark(spark, items)
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "contaminated", "overlaps.item_id"
    ) == [
        (None, True, [7, 9]),
        (1, True, [7, 9]),
        (1, True, [7, 9]),
        (2, True, [7, 9]),
        (3, False, []),
        (4, False, []),
        (5, False, []),
    ]


def test_reports_all_items_sharing_a_passage(spark):
    passage = generate_prose(1, 60)
    items = {
        1: passage,
        2: passage,
        3: f"{generate_prose(2, 20)} {passage}",
        4: f"{passage} {generate_prose(3, 20)}",
    }
    texts = [" ".join(passage.split(" ")[20:40]), items[3], items[4]]
    expected = [
        (doc_id, item_id, *brute_force_contamination(text, items[item_id]))
        for doc_id, text in enumerate(texts)
        for item_id in items
    ]
    overlaps_df = benchmark_overlaps(
        documents(spark, enumerate(texts)), benchmark(spark, items.items())
    )
    assert collect_sorted_tuples(overlaps_df) == expected


def test_substitution_limit_for_short_items_depends_on_length(spark):
    items = {
        length: " ".join(f"item{length}word{n}" for n in range(length))
        for length in range(3, 13)
    }
    cases = [
        (length, positions)
        for length in items
        for n in range(3)
        for positions in combinations(range(length), n)
    ]
    texts = [
        f"{generate_prose(1, 5)} {replace_words(items[length], positions)} {generate_prose(2, 5)}"
        for length, positions in cases
    ]
    assert collect_sorted_tuples(
        benchmark_overlaps(
            documents(spark, enumerate(texts)), benchmark(spark, items.items())
        )
    ) == [
        (doc_id, length, 5, 5 + length, len(positions))
        for doc_id, (length, positions) in enumerate(cases)
        if length >= 4 and len(positions) <= (length >= 6)
    ]


def test_empty_tables(spark):
    assert collect_sorted_tuples(
        detect_contamination(
            documents(spark, [(1, generate_prose(1, 30))]), benchmark(spark, [])
        )
    ) == [(1, False, [])]
    assert (
        detect_contamination(
            documents(spark, []), benchmark(spark, [(1, generate_prose(1, 30))])
        ).count()
        == 0
    )


def test_rejects_masks_that_would_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("111111",))
    with pytest.raises(ValueError, match="would miss 6 words"):
        OverlapRule(short_masks=("1111",))


def test_flags_verbatim_matches_in_sample_without_false_positives(spark):
    items = [
        f" {' '.join(split_words(row['text']))} " for row in sample_rows("benchmark")
    ]
    texts = {
        doc_id: f" {' '.join(split_words(text))} "
        for doc_id, text in sample_texts().items()
    }
    flags = dict(
        collect_sorted_tuples(
            queries.benchmark_contamination(spark, sample_dir("sf0.01")),
            "doc_id",
            "contaminated",
        )
    )
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert (
        verbatim_ids
        and flags.keys() == texts.keys()
        and all(flags[doc_id] for doc_id in verbatim_ids)
    )
    assert all(
        any(brute_force_contamination(texts[doc_id], item) for item in items)
        for doc_id in flags.keys() - verbatim_ids
        if flags[doc_id]
    )
