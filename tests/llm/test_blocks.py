"""Tests for corpus-wide key aggregation and the per-block n-gram sort."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import values
from tidemill.llm.arrays import sort_with_indices
from tidemill.llm.blocks import KeyAggregator
from tidemill.workers import distribute_package

BOUNDARY_KEYS = st.sampled_from([-(2**63), -1, 2**58, 2**60 - 1, 2**60, 2**63 - 1])


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(0, 5)) | st.lists(st.integers(0, 5) | BOUNDARY_KEYS))
def test_sort_is_stable_for_any_key_width(keys):
    sorted_keys, indices = sort_with_indices(np.array(keys, np.int64))
    assert list(zip(sorted_keys, indices)) == sorted(zip(keys, range(len(keys))))


def test_exchange_prepares_each_block_once_per_pass(spark):
    distribute_package(spark)
    prepare_calls = spark.sparkContext.accumulator(0)

    def prepare(block):
        prepare_calls.add(1)
        return np.unique(block["key"].to_numpy(), return_counts=True)

    result = KeyAggregator(4, {"n": np.add}, byte_planes=True).exchange(
        spark.range(3_000).selectExpr("id % 4 AS block", "id % 3 AS key"),
        lambda key_counts: (key_counts[0], {"n": key_counts[1]}),
        lambda key_counts, keys, totals: pa.table(
            {"own": key_counts[1], "total": totals["n"]}
        ),
        "own long, total long",
        prepare,
    )
    assert values(result, "own", "total") == [(250, 1_000)] * 12
    assert prepare_calls.value == 2 * 4
