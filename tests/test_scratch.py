"""Tests for the lifetime and cleanup of intermediate tables."""

import pytest

from tests.support import values
from tidemill.scratch import (
    IterationStore,
    create_scratch_dir,
    materialize_to_scratch,
    temporary_results,
)


def test_temporary_results_deletes_only_results_created_in_scope(spark, shared):
    earlier_df = materialize_to_scratch(spark.range(3), "earlier")
    store = IterationStore(spark)
    names_before = shared.names()
    with temporary_results():
        doubled_df = materialize_to_scratch(
            earlier_df.selectExpr("2 * id AS id"), "doubled"
        )
        with temporary_results():
            IterationStore(spark).advance(doubled_df)
        retained_df = store.advance(doubled_df)

    assert shared.names() == names_before
    assert (values(earlier_df, "id"), values(retained_df, "id")) == (
        [0, 1, 2],
        [0, 2, 4],
    )


def test_temporary_results_cleans_up_on_error_without_affecting_later_results(
    spark, shared
):
    with pytest.raises(KeyError), temporary_results():
        materialize_to_scratch(spark.range(1), "abandoned")
        raise KeyError

    assert shared.names() == []
    assert values(materialize_to_scratch(spark.range(1), "later"), "id") == [0]


def test_temporary_results_preserves_files_needed_by_future_executors(spark, shared):
    with temporary_results():
        modules_dir = create_scratch_dir(spark, "modules")
    assert modules_dir.location.exists()
