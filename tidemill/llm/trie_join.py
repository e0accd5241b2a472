"""Find all pairs of 64-bit fingerprints within a Hamming distance using a trie self-join.

Pairs of nodes at the same depth are expanded as long as their prefixes stay within the distance.
Near the root, these pairs are rows of a DataFrame. Once both nodes of a pair are small, a single
task traverses it down to the leaves. Dense regions of the trie are thus partitioned more finely.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.arrays import lengths_to_offsets
from tidemill.operators.skew import join_group_aggregates
from tidemill.scratch import materialize_to_scratch
from tidemill.workers import distribute_package

SUBTRIE_LEAVES = 32_768
_BITS_PER_LEVEL = 4
_PAIRS_PER_TASK = 256
_PAIRS_PER_BATCH = 1 << 15


def find_close_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    subtrie_leaves: int = SUBTRIE_LEAVES,
    *,
    spanning: bool = False,
) -> DataFrame:
    """Return each pair (``left``, ``right``) of distinct values within ``max_distance`` bits once.

    ``fingerprints`` must be materialized and have a unique, non-null long ``fingerprint`` column.
    No task holds more than two subtries of ``subtrie_leaves`` leaves each.

    With ``spanning``, the pairs from two subtries are replaced by a spanning forest, which has
    fewer edges than the subtries have leaves. The connected components stay the same, but an edge's
    endpoints may be more than ``max_distance`` bits apart.
    """
    spark = fingerprints.sparkSession
    distribute_package(spark)
    leaves = fingerprints.select("fingerprint")
    pending_pairs = spark.range(1).select(
        F.col("id").alias("left"), F.col("id").alias("right")
    )
    edge_dfs = []
    for depth in range(_BITS_PER_LEVEL, 65, _BITS_PER_LEVEL):
        leaves = leaves.withColumn(
            "node", F.shiftrightunsigned("fingerprint", 64 - depth)
        )
        nodes = leaves.groupBy("node").agg(
            (F.count("*") <= subtrie_leaves).alias("is_small")
        )
        pairs = materialize_to_scratch(
            _descend(pending_pairs, nodes, max_distance), "trie-pairs"
        )
        counts = dict(pairs.groupBy("is_small").count().collect())
        small_pairs = pairs.filter("is_small")
        pending_pairs = pairs.filter("NOT is_small")
        num_small = counts.get(True, 1)
        num_tasks = max(
            min(num_small, 4 * spark.sparkContext.defaultParallelism),
            num_small // _PAIRS_PER_TASK,
        )
        edge_dfs.append(
            _join_subtrie_pairs(
                small_pairs, leaves, depth, max_distance, num_tasks, spanning
            )
        )
        if False not in counts:
            break
        leaves = materialize_to_scratch(
            _filter_candidate_leaves(leaves, pending_pairs), "trie-leaves"
        )
    return reduce(DataFrame.unionByName, edge_dfs)


def join_subtries(
    left: np.ndarray, right: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the close pairs between two nodes at ``depth``, given their sorted unsigned leaves.

    The trie is implicit: a node is a range of the sorted leaves, and its children are the subranges
    where the next bit is 0 and 1. Each column of ``pairs`` holds two such ranges and the Hamming
    distance between their prefixes.
    """
    leaves = left if left[0] == right[0] else np.concatenate([left, right])
    distance = (int(left[0] ^ right[0]) >> 64 - depth).bit_count()
    root = [[0], [len(left)], [len(leaves) - len(right)], [len(leaves)], [distance]]
    prefix_sums: dict[int, np.ndarray] = {}
    stack = [(63 - depth, np.array(root, np.int32))]
    while stack:
        bit, pairs = stack.pop()
        # Single-leaf nodes no longer branch, so compare all their remaining bits at once.
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        lefts = leaves[pairs[0][is_leaf_pair]]
        rights = leaves[pairs[2][is_leaf_pair]]
        is_close = (lefts != rights) & (
            np.bitwise_count(lefts ^ rights) <= max_distance
        )
        if is_close.any():
            yield lefts[is_close], rights[is_close]
        if is_leaf_pair.all():
            continue
        if bit not in prefix_sums:
            prefix_sums[bit] = lengths_to_offsets(
                (leaves >> np.uint64(bit) & np.uint64(1)).astype(bool)
            )
        children = _find_child_pairs(
            pairs.compress(~is_leaf_pair, axis=1), prefix_sums[bit], max_distance
        )
        for start in range(0, children.shape[1], _PAIRS_PER_BATCH):
            stack.append((bit - 1, children[:, start : start + _PAIRS_PER_BATCH]))


def build_spanning_forest(
    leaves: np.ndarray, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from the smallest leaf of each connected component to its other leaves.

    Components are found by union-find over ``pairs``. ``leaves`` must be sorted.
    """
    roots = np.arange(len(leaves))
    for batch in pairs:
        endpoints = roots[leaves.searchsorted(np.stack(batch))]
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(ancestors := roots[roots], roots):
                roots = ancestors
            endpoints = roots[endpoints]
    has_parent = roots != np.arange(len(leaves))
    return leaves[roots[has_parent]], leaves[has_parent]


def _find_child_pairs(
    pairs: np.ndarray, prefix_sums: np.ndarray, max_distance: int
) -> np.ndarray:
    def split_range(
        low: np.ndarray, high: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        middle = (high - prefix_sums[high] + prefix_sums[low]).astype(np.int32)
        return [(low, middle), (middle, high)]

    child_pairs = []
    left_children = split_range(pairs[0], pairs[1])
    right_children = split_range(pairs[2], pairs[3])
    for left_bit, left in enumerate(left_children):
        for right_bit, right in enumerate(right_children):
            distances = pairs[4] + (left_bit != right_bit)
            is_nonempty = (left[0] < left[1]) & (right[0] < right[1])
            is_candidate = (
                is_nonempty & (distances <= max_distance) & (left[0] <= right[0])
            )
            child_pairs.append(
                np.stack([*left, *right, distances]).compress(is_candidate, axis=1)
            )
    return np.concatenate(child_pairs, axis=1)


def _descend(pairs: DataFrame, nodes: DataFrame, max_distance: int) -> DataFrame:
    """Expand ``pairs`` one level into the pairs of child ``nodes`` within ``max_distance``."""
    pairs = pairs.select("left", "right").toDF("left_parent", "right_parent")
    children = nodes.select(
        F.shiftrightunsigned("node", _BITS_PER_LEVEL), "node", "is_small"
    )
    for side in ("left", "right"):
        side_children = children.toDF(f"{side}_parent", side, f"{side}_is_small")
        pairs = pairs.join(side_children, f"{side}_parent")
    left, right = F.col("left"), F.col("right")
    return pairs.filter(
        (left <= right) & (hamming_distance(left, right) <= max_distance)
    ).select(
        left,
        right,
        (F.col("left_is_small") & F.col("right_is_small")).alias("is_small"),
    )


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return F.bit_count(left.bitwiseXOR(right))


def _filter_candidate_leaves(leaves: DataFrame, pairs: DataFrame) -> DataFrame:
    nodes = pairs.select(F.explode(F.array("left", "right")).alias("node")).distinct()
    return join_group_aggregates(leaves, nodes, ["node"], "left_semi")


def _join_subtrie_pairs(
    pairs: DataFrame,
    leaves: DataFrame,
    depth: int,
    max_distance: int,
    num_tasks: int,
    spanning: bool,
) -> DataFrame:
    def join_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sides in zip(batch["left_leaves"], batch["right_leaves"]):
                left, right = (
                    np.sort(side.values.to_numpy().view(np.uint64)) for side in sides
                )
                edge_batches = join_subtries(left, right, depth, max_distance)
                if spanning:
                    edge_batches = [
                        build_spanning_forest(np.union1d(left, right), edge_batches)
                    ]
                for edges in edge_batches:
                    yield pa.record_batch(
                        [x.view(np.int64) for x in edges], ["left", "right"]
                    )

    subtries = (
        _filter_candidate_leaves(leaves, pairs)
        .groupBy("node")
        .agg(F.collect_list("fingerprint"))
    )
    for side in ("left", "right"):
        pairs = pairs.join(subtries.toDF(side, f"{side}_leaves"), side)
    partitioned = pairs.repartition(num_tasks, "left", "right").select(
        "left_leaves", "right_leaves"
    )
    return partitioned.mapInArrow(join_partition, "left long, right long")
