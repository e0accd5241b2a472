"""Tests for suffix arrays and substring deduplication against pure-Python references."""

import random
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, prose
from tests.support import assert_same_rows, collect_dicts
from tidemill.llm import repeats
from tidemill.llm.repeats import remove_repeated_substrings, deduplicate_text
from tidemill.llm.suffix_array import suffix_arrays

SMALL_ALPHABET_CHUNKS = st.lists(
    st.sampled_from([b"\0", b"a", b"ab", b"aab", b"\xff"]), max_size=40
)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(SMALL_ALPHABET_CHUNKS.map(b"".join) | st.binary(), max_size=5))
def test_suffix_arrays_match_sorted_suffixes(texts):
    expected = []
    for text in texts:
        expected += [
            len(expected) + i for i in sorted(range(len(text)), key=lambda n: text[n:])
        ]
    lengths = np.array([len(text) for text in texts], np.int64)
    assert (
        suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), lengths).tolist()
        == expected
    )


def brute_force_dedup(texts, width):
    seen = set()
    for doc_id, data in enumerate((text or "").encode() for text in texts):
        windows = [data[i : i + width] for i in range(len(data) - width + 1)]
        duplicate_mask = np.zeros(len(data), bool)
        for i, window in enumerate(windows):
            duplicate_mask[i : i + width] |= window in seen
        seen.update(windows)
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": [{"start": run[0], "end": run[-1] + 1} for run in runs],
            "kept": np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(),
        }


def make_overlapping_texts():
    """Build texts with exact and edited copies, periodic patterns and a common boilerplate line."""
    rng = random.Random(9)
    boilerplate, source = prose(0, 9), prose(1, 500)
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 49,
        "x" * 50,
        "ab" * 3_000,
        "ba" * 40,
        source[:30],
        source[30:60],
    ]
    for seed in range(2, 160):
        start = rng.randrange(len(source))
        excerpt = source[start : start + rng.choice([0, 40, 45, 50, 400])]
        parts = [prose(seed, 5), boilerplate, excerpt, prose(seed, 5)]
        rng.shuffle(parts)
        texts.append("".join(parts))
    return [*texts, source, source, source.replace("kalo", "?"), prose(-1, 12) * 3]


@pytest.mark.parametrize(
    ("width", "limits"),
    [
        (50, {}),
        (50, {"group_bytes": 150, "block_bytes": 3_000, "fan_out": 4}),
        (9, {"group_bytes": 2_000}),
    ],
)
def test_dedup_matches_brute_force_regardless_of_partitioning(spark, width, limits):
    texts = make_overlapping_texts()
    docs = make_corpus_df(spark, texts[::-1], range(len(texts))[::-1])
    result = remove_repeated_substrings(docs, width, **limits).select(
        "doc_id", "n_bytes", "spans", "kept"
    )
    assert sorted(collect_dicts(result), key=lambda row: row["doc_id"]) == list(
        brute_force_dedup(texts, width)
    )


def find_original_windows(passages, width):
    """Return (passage index, offset) for each original window in (group, rank, data) passages."""
    batch = pa.record_batch(
        list(map(list, zip(*passages))), names=["group", "rank", "data"]
    )
    runs = zip(*repeats._find_original_runs(batch, width))
    return [
        (passage_idx, start + i)
        for passage_idx, start, n_windows in runs
        for i in range(n_windows)
    ]


def test_only_overlapping_part_of_passage_is_suffix_sorted(monkeypatch):
    input_sizes, source = [], prose(1, 200).encode()

    def suffix_arrays_spy(data, lengths):
        input_sizes.append(len(data))
        return suffix_arrays(data, lengths)

    monkeypatch.setattr(repeats, "suffix_arrays", suffix_arrays_spy)
    actual = find_original_windows([(7, 1, source[500:560]), (7, 2, source)], 50)
    unique_windows = [(1, i) for i in range(len(source) - 49) if not 500 <= i <= 510]
    assert actual == [(0, i) for i in range(11)] + unique_windows
    assert 120 <= sum(input_sizes) < len(source) / 5


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.randoms(use_true_random=True), st.sampled_from([8, 13, 50]), st.integers(1, 4)
)
def test_window_is_original_if_absent_from_lower_ranked_passages(
    rng, width, alphabet_size
):
    source = bytes(rng.choices(b"abcd"[:alphabet_size], k=6 * width))
    passages = []
    for group in sorted(rng.choices(range(3), k=rng.randint(1, 12))):
        start = rng.randrange(5 * width)
        data = bytearray(source[start : start + rng.randint(width, 4 * width)])
        data[rng.randrange(len(data))] = rng.choice(b"az")
        # Identical windows always belong to the same group, so give each group a disjoint alphabet.
        passages.append((group, rng.randrange(4), bytes(x + 30 * group for x in data)))

    assert find_original_windows(passages, width) == [
        (passage_idx, i)
        for passage_idx, (group, rank, data) in enumerate(passages)
        for i in range(len(data) - width + 1)
        if not any(
            other_rank < rank and data[i : i + width] in text
            for _, other_rank, text in passages
        )
    ]


def test_dedup_preserves_utf8_boundaries_and_other_columns(spark):
    shared_text, distinct_text = "s" * 50, prose(1)
    # In UTF-8, "é" and "è" share their first byte, and "é" and "©" share their last byte.
    texts = [
        f"é{shared_text}é",
        f"©{shared_text}è",
        shared_text,
        None,
        "",
        distinct_text,
        distinct_text,
        distinct_text + "!",
    ]
    docs = make_corpus_df(spark, texts, [1, 2, 3, 4, 5, 6, 6, None])
    expected = [texts[0], "©è", None, "", distinct_text, distinct_text, "!"]
    assert_same_rows(
        deduplicate_text(docs),
        make_corpus_df(spark, expected, [1, 2, 4, 5, 6, 6, None]),
    )


def test_empty_input(spark):
    assert remove_repeated_substrings(make_corpus_df(spark, [])).isEmpty()
