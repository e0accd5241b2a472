"""Skew-resistant joins that avoid sending all rows of a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.selection import filter_not_null
from tidemill.scratch import materialize

# A key with more rows than this is spread over several tasks.
HOT_KEY_ROWS = 50_000
BROADCAST_ROWS = 500_000
BROADCAST_BYTES = 64 << 20


class Lookup:
    """A materialized lookup table with one row per key, whose size determines the join strategy.

    It is broadcast if it is within both the row and byte thresholds. Otherwise it uses a shuffle
    join that lets Spark split skewed partitions. Null keys never match.
    """

    def __init__(
        self, df: DataFrame, *keys: str, broadcast_rows: int = BROADCAST_ROWS
    ) -> None:
        self._rows = materialize(filter_not_null(df, *keys))
        self._keys = list(keys)
        size_expr = F.sum(F.octet_length(F.to_json(F.struct("*"))))
        self.count, total_bytes = self._rows.agg(F.count("*"), size_expr).first()
        self._is_small = (
            self.count <= broadcast_rows and (total_bytes or 0) <= BROADCAST_BYTES
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table on its keys; ``how`` is inner or left."""
        if not self._is_small:
            return join_group_aggregates(df, self._rows, self._keys, how)
        lookup_df = F.broadcast(self._rows) if self.count else self._rows.limit(0)
        return df.join(lookup_df, self._keys, how)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to a single-use :class:`Lookup` built from ``lookup_df``."""
    return Lookup(lookup_df, key, broadcast_rows=broadcast_rows).join(df, how)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Count ``df`` and hint a broadcast if within ``max_rows``; assumes narrow, fixed-width rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-group aggregates to ``df``, avoiding a window that would put a group in one task.

    The keys are combined into one struct, which makes the join null-safe. It also forces a separate
    shuffle on the aggregate side, without which Spark would not split skewed partitions.
    """
    join_key = F.struct(*keys)
    keyed_aggregates = aggregates.withColumn("_group", join_key).drop(*keys)
    return (
        df.withColumn("_group", join_key)
        .join(keyed_aggregates, "_group", how)
        .drop("_group")
    )
