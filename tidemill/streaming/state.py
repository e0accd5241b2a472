"""Streaming state stored in time-partitioned tables.

A stream that must count arbitrarily late rows cannot use a watermark, and without one Spark's
state store never evicts entries. Such streams store their state in tables instead, and each
micro-batch reads and rewrites only the affected partitions.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.times import MINUTE, interval_index
from tidemill.scratch import cached
from tidemill.sources.slices import (
    AffectedMinutes,
    explode_minutes_within_margin,
    get_affected_minutes,
)
from tidemill.sources.tables import Table

# Offset minute indexes so that they are positive for all calendar dates.
_MINUTE_BITS = 34
_MINUTE_OFFSET = 2 ** (_MINUTE_BITS - 1)


def replace_rows(
    table: Table,
    old_df: DataFrame,
    new_df: DataFrame,
    key_columns: Sequence[str],
    batch_id: str,
) -> None:
    """Replace the stored rows ``old_df`` with ``new_df``, rewriting only changed partitions."""
    signed_df = old_df.withColumn("sign", F.lit(-1)).unionByName(
        new_df.withColumn("sign", F.lit(1))
    )
    diff_df = signed_df.groupBy(*table.spec.columns).agg(F.sum("sign").alias("sign"))
    with cached(diff_df.filter("sign != 0")) as changes_df:
        deletes_df = changes_df.filter("sign < 0")
        inserts_df = changes_df.filter("sign > 0").drop("sign")
        table.revise_around(
            get_affected_minutes(changes_df, table.spec.partitioning.column),
            lambda stored_df: stored_df.join(
                deletes_df, list(key_columns), "left_anti"
            ).unionByName(inserts_df),
            batch_id,
        )


def interval_partition_time(start_column: str, end_column: str) -> Column:
    """Return an interval's partition time: its minute whose index has the most trailing zero bits.

    Regardless of length, intervals containing a given minute then have only one candidate partition
    time per bit. This is the relational interval tree of Kriegel, Pötke and Seidl (2000).
    """
    start_minute, end_minute = (
        interval_index(column, MINUTE) + _MINUTE_OFFSET
        for column in (start_column, end_column)
    )
    level = F.length(F.bin((start_minute - 1).bitwiseXOR(end_minute))) - 1
    return _minute_to_timestamp(_clear_low_bits(end_minute, level))


def get_candidate_partition_minutes(
    df: DataFrame, time_column: str, margin: timedelta
) -> AffectedMinutes:
    """Return each possible :func:`interval_partition_time` for intervals within ``margin`` of a row."""
    minute, level = F.col("minute"), F.col("level")
    minutes_df = df.select(
        (interval_index(time_column, MINUTE) + _MINUTE_OFFSET).alias("minute")
    ).distinct()
    nearby_minutes_df = minutes_df.select(
        explode_minutes_within_margin(minute, margin).alias("minute")
    )
    levels_df = nearby_minutes_df.withColumn(
        "level", F.explode(F.sequence(F.lit(0), F.lit(_MINUTE_BITS - 1)))
    )
    level_bit = F.call_function("shiftleft", F.lit(1).cast("long"), level)
    return get_affected_minutes(
        levels_df,
        _minute_to_timestamp(_clear_low_bits(minute, level).bitwiseOR(level_bit)),
    )


def _clear_low_bits(value: Column, num_bits: Column) -> Column:
    return F.call_function(
        "shiftleft", F.call_function("shiftright", value, num_bits), num_bits
    )


def _minute_to_timestamp(minute_index: Column) -> Column:
    return F.timestamp_seconds(60 * (minute_index - _MINUTE_OFFSET))
