"""Tests that signature collision rates approximate generalized Jaccard similarity."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, prose
from tests.support import physical_plan, values
from tidemill.llm.fingerprints import (
    signature_to_hex,
    signature_similarity,
    weighted_fingerprints,
)

PAIRS = [
    ("a " * 9 + "b", "a " + "b " * 9),
    ("a " * 100, "a " * 70),
    ("a " * 2, "a"),
    ("a b c d", "A b\n\tc e"),
    (prose(1, 400), prose(1, 200) + " " + prose(2, 200)),
    ("the " * 300 + prose(3, 50), "the " * 40 + prose(3, 50)),
    ("only here", "nothing shared"),
]


def jaccard(left, right):
    left = Counter(left.lower().split())
    right = Counter(right.lower().split())
    return (left & right).total() / (left | right).total()


def test_collision_rate_matches_generalized_jaccard_similarity(spark):
    n_samples = 3_001
    docs = make_corpus_df(spark, [text for pair in PAIRS for text in pair])
    rows = values(weighted_fingerprints(docs, n_samples), "doc_id", "signature")
    signatures = np.array([signature for _, signature in rows])
    assert signatures.shape[1] == n_samples
    for pair, collision_rate in zip(
        PAIRS, (signatures[::2] == signatures[1::2]).mean(axis=1)
    ):
        expected = jaccard(*pair)
        assert collision_rate == pytest.approx(
            expected, abs=4 * (expected * (1 - expected) / n_samples) ** 0.5
        )


def test_handles_edge_case_texts_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "words two", "words two", "One"]
    result = weighted_fingerprints(
        make_corpus_df(spark, texts, [*range(7), 7, 7, None])
    )
    signatures = dict(values(result, "doc_id", "signature"))

    assert result.count() == 9 and "Python" not in physical_plan(result)
    assert signatures[0] == signatures[1] == signatures[2]
    assert (signatures[7], signatures[None]) == (signatures[4], signatures[3])
    assert len({tuple(signature) for signature in signatures.values()}) == 5


def test_empty_input(spark):
    assert weighted_fingerprints(make_corpus_df(spark, [])).isEmpty()


def test_signature_similarity_is_positional_and_hex_is_fixed_width(spark):
    left = F.lit([1, -1, 3, 4])
    right = F.lit([1, 3, -1, 4])
    actual = (
        spark.range(1)
        .select(signature_similarity(left, right), signature_to_hex(left))
        .first()
    )
    assert tuple(actual) == (0.5, "00000001ffffffff0000000300000004")
