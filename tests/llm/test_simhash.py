"""Test SimHash fingerprints and the trie join against pure Python reference implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, prose
from tests.support import assert_same_rows, make_df, values
from tidemill.llm.simhash import as_hex, drop_near_duplicates, group_near_duplicates
from tidemill.llm.trie_join import find_close_pairs, build_spanning_forest
from tidemill.schemas import BIGINT, columns


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(fingerprint):
    return fingerprint - (fingerprint >> 63 << 64)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


@pytest.mark.parametrize(("max_distance", "subtrie_leaves"), [(2, 10_000), (3, 70)])
def test_trie_join_finds_each_close_pair_once(spark, max_distance, subtrie_leaves):
    rng = random.Random(7)
    centers = [0, 2**64 - 1, *(rng.getrandbits(60) for _ in range(8))]
    leaves = {
        center
        ^ sum(1 << bit for bit in rng.sample([0, 1, 30, 55, 58, 59, 60, 63], num_flips))
        for center in centers
        for num_flips in [0, 1, 2, 3, 4] * 12
    }
    df = make_df(
        spark, columns(fingerprint=BIGINT), [{"fingerprint": signed(x)} for x in leaves]
    )
    actual = values(find_close_pairs(df, max_distance, subtrie_leaves), "left", "right")

    close_pairs = [
        (a, b)
        for a, b in combinations(leaves, 2)
        if (a ^ b).bit_count() <= max_distance
    ]
    assert sorted(map(sorted, actual)) == sorted(
        sorted(map(signed, pair)) for pair in close_pairs
    )


@pytest.mark.parametrize("count", [0, 1, 90, 200, 2_000])
def test_spanning_forest_links_each_leaf_to_component_minimum(count):
    rng = random.Random(count)
    leaves = sorted(
        {0, 2**64 - 2, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))}
    )
    edges = [rng.choices(leaves, k=2) for _ in range(count)]
    batches = np.array_split(np.array(edges, np.uint64).reshape(-1, 2), 3)
    roots, children = build_spanning_forest(
        np.array(leaves, np.uint64), (tuple(b.T) for b in batches)
    )

    expected = [
        pair
        for pair in reference_connected_components(leaves, edges).items()
        if pair[0] != pair[1]
    ]
    assert list(zip(children.tolist(), roots.tolist())) == expected


def test_spanning_mode_preserves_dense_components_with_fewer_edges(spark):
    centers = [0, 1 << 63, 3 << 62, 0xFF << 30]
    leaves = [center | low_bits for center in centers for low_bits in range(128)]
    df = make_df(
        spark, columns(fingerprint=BIGINT), [{"fingerprint": signed(x)} for x in leaves]
    )
    edges = values(find_close_pairs(df, 2, spanning=True), "left", "right")

    close_pairs = [
        (a, b) for a, b in combinations(leaves, 2) if (a ^ b).bit_count() <= 2
    ]
    unsigned_edges = [(a % 2**64, b % 2**64) for a, b in edges]
    assert reference_connected_components(
        leaves, unsigned_edges
    ) == reference_connected_components(leaves, close_pairs)
    assert len(edges) < 3 * len(leaves) < len(close_pairs) / 5


def test_groups_match_connected_components_of_close_fingerprints(spark):
    words = prose(1, 1_300).split()
    overlapping_texts = [
        " ".join(words[2 * step : 1_200 + 2 * step]) for step in range(25)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "two\x0bWORDS ",
        "é",
        "É",
        *overlapping_texts[::-1],
        *map(prose, range(5)),
    ]
    fingerprints = list(map(plain_simhash, texts))
    labels = list(range(len(texts)))
    for _ in texts:
        labels = [
            min(
                label
                for label, b in zip(labels, fingerprints)
                if (a ^ b).bit_count() <= 2
            )
            for a in fingerprints
        ]
    assert any(
        (a ^ fingerprints[label]).bit_count() > 2
        for a, label in zip(fingerprints, labels)
    )

    groups_df = group_near_duplicates(make_corpus_df(spark, texts))
    actual_df = groups_df.withColumn("fingerprint", as_hex(F.col("fingerprint")))
    assert values(actual_df, "doc_id", "fingerprint", "component_id") == [
        (doc_id, f"{fingerprints[doc_id]:016x}", label)
        for doc_id, label in enumerate(labels)
    ]


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    docs_df = make_corpus_df(
        spark, ["a b", "A b", "A b", None, "", "alone"], [9, 3, 3, 5, 4, None]
    )
    expected_df = make_corpus_df(spark, ["A b", "", "alone"], [3, 4, None])
    assert_same_rows(drop_near_duplicates(docs_df), expected_df)


def test_empty_input_produces_no_groups(spark):
    assert group_near_duplicates(make_corpus_df(spark, [])).isEmpty()
