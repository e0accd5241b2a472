"""Tests for benchmark overlap detection against a brute-force scan of all alignments."""

import random
import re
from itertools import combinations

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, prose
from tests.support import assert_same_rows, physical_plan, values
from tidemill.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)

BENCHMARK_ITEMS = [
    prose(100, 13),
    *[prose(101, 40)] * 2,
    prose(102, 8),
    "too short",
    None,
    "la " * 14,
]


def make_benchmark_df(spark, texts):
    return make_corpus_df(spark, texts).withColumnRenamed("doc_id", "item_id")


def replaced(text, positions):
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(text.split())
    )


def brute_force_overlaps(doc, item):
    doc, item = (re.findall(r"[^\W_]+", (text or "").lower()) for text in (doc, item))
    window_size, max_mismatches = (
        (13, 2) if len(item) >= 13 else (len(item), int(len(item) >= 7))
    )
    for shift in range(-len(item), len(doc) if window_size else 0):
        low, high = max(shift, 0), min(shift + len(item), len(doc))
        mismatches = [i for i in range(low, high) if doc[i] != item[i - shift]]
        starts = [
            start
            for start in range(low, high - window_size + 1)
            if sum(start <= i < start + window_size for i in mismatches)
            <= max_mismatches
        ]
        if starts:
            start, end = starts[0], starts[-1] + window_size
            yield start, end, sum(start <= i < end for i in mismatches)


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_overlaps_match_brute_force_for_any_substitution_positions(
    spark, broadcast_rows
):
    rng = random.Random(8)
    texts = [replaced(BENCHMARK_ITEMS[0], pair) for pair in combinations(range(13), 2)]
    for seed in range(40):
        words = replaced(BENCHMARK_ITEMS[1], rng.sample(range(40), seed // 3)).split()
        excerpt = " ".join(words[rng.randrange(20) :][: rng.randint(10, 40)])
        texts.append(
            f"{prose(seed, seed % 4)} {excerpt.upper().replace(' ', ', ')}! {prose(seed, 3)}"
        )
    texts += [*EDGE_CASE_TEXTS, *BENCHMARK_ITEMS, "la " * 20]
    texts += [
        replaced(BENCHMARK_ITEMS[3], [7]),
        replaced(BENCHMARK_ITEMS[0], [0, 1, 12]),
    ]

    result = find_overlaps(
        make_corpus_df(spark, texts),
        make_benchmark_df(spark, BENCHMARK_ITEMS),
        broadcast_rows=broadcast_rows,
    )
    expected = {
        (doc_id, item_id, *overlap)
        for doc_id, doc in enumerate(texts)
        for item_id, item in enumerate(BENCHMARK_ITEMS)
        for overlap in brute_force_overlaps(doc, item)
    }
    assert values(result, *result.columns) == sorted(expected)
    assert {row[0] for row in expected} >= set(range(78))
    assert "Python" not in physical_plan(result)


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_short_items_match_in_full_allowing_one_substitution_from_seven_words(
    spark, broadcast_rows
):
    items = [prose(200 + n_words, n_words) for n_words in range(13)]
    texts, expected = [], []
    for n_words, item in enumerate(items):
        for substitutions in [
            (),
            *combinations(range(n_words), 1),
            *combinations(range(n_words), 2),
        ]:
            offset = len(texts) % 3
            if n_words and len(substitutions) <= (n_words >= 7):
                expected.append(
                    (len(texts), n_words, offset, offset + n_words, len(substitutions))
                )
            texts.append(
                "pad " * offset
                + replaced(item, substitutions)
                + " pad" * (len(texts) % 2)
            )

    result = find_overlaps(
        make_corpus_df(spark, texts),
        make_benchmark_df(spark, items),
        broadcast_rows=broadcast_rows,
    )
    assert values(result, *result.columns) == expected


def test_rows_with_duplicate_or_null_ids_are_checked_independently(spark):
    contaminated_text = f"{prose(1, 5_000)} {BENCHMARK_ITEMS[1]}"
    docs = make_corpus_df(
        spark,
        [contaminated_text, contaminated_text, "clean", None, BENCHMARK_ITEMS[3]],
        [1, 1, 1, 2, None],
    )
    flags_df = flag_contaminated(docs, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert values(flags_df, *flags_df.columns) == [
        (None, True, [3], 8),
        (1, False, [], 0),
        *[(1, True, [1, 2], 40)] * 2,
        (2, False, [], 0),
    ]
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert_same_rows(clean_df, make_corpus_df(spark, ["clean", None], [1, 2]))


def test_empty_corpus_or_benchmark(spark):
    assert flag_contaminated(
        make_corpus_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    assert drop_contaminated(
        make_corpus_df(spark, BENCHMARK_ITEMS), make_benchmark_df(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("1111111",))
