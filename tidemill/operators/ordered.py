"""Time-ordered window operations that stay parallel under key skew.

A window partitioned by key sends all of a key's rows to one task. Here a key with more than
``task_rows`` rows is split into time slices instead, with narrower slices for hotter keys. Each
slice is processed independently, then combined with per-slice aggregates of the other slices. The
input is materialized once, and the results do not depend on how it is sliced.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.times import HOUR, floor_to_multiple, interval_index, to_micros
from tidemill.operators.skew import HOT_KEY_ROWS, Lookup
from tidemill.scratch import materialize

Closed = Literal["left", "right", "both", "neither"]
Measures = Mapping[str, Literal["sum", "max"]]

_SLICES_PER_WINDOW = [digit * 10**power for power in range(1, 8) for digit in (1, 2, 5)]

_AGGREGATE: dict[str, Callable[[Column], Column]] = {"sum": F.sum, "max": F.max}
_COMBINE: dict[str, Callable[[Column, Column], Column]] = {
    "sum": lambda left, right: F.coalesce(left + right, left, right),
    "max": F.greatest,
}


def with_previous(
    df: DataFrame,
    key: str,
    time: str,
    value: str,
    task_rows: int = HOT_KEY_ROWS,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous``: the last non-null ``value`` in earlier rows with the same key.

    Rows must be unique on ``key``, ``time`` and the ``tiebreakers`` columns.
    """
    time_micros = F.unix_micros(time)
    hour = interval_index(time, HOUR).alias("_hour")
    df = materialize(df)
    num_slices = F.ceil(F.count("*") / task_rows)
    hourly_stats = df.groupBy(key, hour).agg(
        F.min(time_micros).alias("_first"),
        (F.floor((F.max(time_micros) - F.min(time_micros)) / num_slices) + 1).alias(
            "_width"
        ),
        F.sum(F.count("*")).over(Window.partitionBy(key)).alias("rows"),
    )
    hot_keys = Lookup(
        hourly_stats.filter(F.col("rows") > task_rows).drop("rows"), key, "_hour"
    )

    def get_previous_value(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window_spec = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        frame = window_spec.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(value, ignorenulls=True).over(frame)

    if not hot_keys.count:
        return df.withColumn(
            "previous", get_previous_value([key], [time, *tiebreakers])
        )
    start = F.col("_first") + floor_to_multiple(
        time_micros - F.col("_first"), F.col("_width")
    )
    sliced = hot_keys.join(df.select("*", hour), "left")
    sliced = sliced.withColumn("_slice", F.coalesce(start, F.lit(0)))
    prior_slice_values = (
        sliced.filter(F.isnotnull("_width"))
        .groupBy(key, "_slice")
        .agg(
            F.max_by(
                value, F.when(F.isnotnull(value), F.struct(time, *tiebreakers))
            ).alias(value)
        )
        .select(
            key, "_slice", get_previous_value([key], ["_slice"]).alias("_inherited")
        )
    )
    return (
        sliced.withColumn(
            "previous", get_previous_value([key, "_slice"], [time, *tiebreakers])
        )
        .join(prior_slice_values, [key, "_slice"], "left")
        .withColumn("previous", F.coalesce("previous", "_inherited"))
        .select(*df.columns, "previous")
    )


def with_trailing(
    df: DataFrame,
    key: str,
    time: str,
    measures: Measures,
    window: timedelta,
    closed: Closed,
    task_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add ``trailing_<measure>``: the per-key rolling sum or maximum over the trailing ``window``.

    ``closed`` sets which window bounds are inclusive, where ``right`` is the current row's time. An
    empty window yields null. Rows must be unique on ``key`` and ``time``. Unlike a sliding frame,
    the cost per row does not grow with the number of rows in the window.
    """
    length = to_micros(window)
    if length <= 0 or length % 1000:
        raise ValueError("the window must be a positive number of milliseconds")
    prepared = materialize(df).withColumn("_at", F.unix_micros(time))
    hot_keys = Lookup(_compute_slice_widths(prepared, key, length, task_rows), key)
    prepared = hot_keys.join(prepared, "left")
    width = F.coalesce("_width", F.lit(length))
    boundary_aggs = _aggregate_boundary_slices(
        prepared, key, measures, length, width, closed, prefix="trailing_"
    )
    if not hot_keys.count:
        return boundary_aggs.select(
            *df.columns, *(f"trailing_{name}" for name in measures)
        )

    # Aggregate a window's interior slices with an exclusive-bounds window over the slice totals.
    slice_totals = (
        prepared.filter(F.isnotnull("_width"))
        .groupBy(key, floor_to_multiple(F.col("_at"), width).alias("_at"))
        .agg(
            *(
                _AGGREGATE[agg](F.col(name)).alias(name)
                for name, agg in measures.items()
            )
        )
    )
    interior_aggs = _aggregate_boundary_slices(
        slice_totals, key, measures, length, F.lit(length), "neither", prefix="_middle_"
    ).select(
        key, F.col("_at").alias("_slice"), *(f"_middle_{name}" for name in measures)
    )

    trailing_cols = {
        f"trailing_{name}": _COMBINE[agg](
            F.col(f"trailing_{name}"), F.col(f"_middle_{name}")
        )
        for name, agg in measures.items()
    }
    combined = boundary_aggs.join(interior_aggs, [key, "_slice"], "left").withColumns(
        trailing_cols
    )
    return combined.select(*df.columns, *trailing_cols)


def _compute_slice_widths(
    df: DataFrame, key: str, length: int, task_rows: int
) -> DataFrame:
    """Return a ``_width`` dividing ``length`` for each key with over ``task_rows`` in a window."""
    counts = df.groupBy(key, floor_to_multiple(F.col("_at"), length)).count()
    peaks = (
        counts.filter(F.col("count") > task_rows)
        .groupBy(key)
        .agg(F.max("count").alias("peak"))
    )
    divisors = F.lit([n for n in _SLICES_PER_WINDOW if length % n == 0])
    candidates = F.filter(divisors, lambda n: n >= F.col("peak") / task_rows)
    num_slices = F.coalesce(F.array_min(candidates), F.array_max(divisors))
    return peaks.select(
        key, F.call_function("div", F.lit(length), num_slices).alias("_width")
    )


def _aggregate_boundary_slices(
    df: DataFrame,
    key: str,
    measures: Measures,
    length: int,
    width: Column,
    closed: Closed,
    prefix: str,
) -> DataFrame:
    """Aggregate the partial slices at the start and end of each row's window.

    Each row gets a copy shifted forward by one window length. A row's slice then holds both parts:
    the original rows up to it and the shifted copies after it. Both are running aggregates with no
    subtraction, so an extreme value leaves no rounding error once it is out of the window.
    """
    is_shifted = F.col("_echo")
    exploded = (
        df.withColumn("_echo", F.explode(F.lit([False, True])))
        .withColumn("_at", F.col("_at") + F.when(is_shifted, length).otherwise(0))
        .withColumn("_slice", floor_to_multiple(F.col("_at"), width))
    )
    slice_window = Window.partitionBy(key, "_slice")
    forward_frame = slice_window.orderBy("_at").rowsBetween(
        Window.unboundedPreceding, 0 if closed in ("right", "both") else -1
    )
    backward_frame = slice_window.orderBy(
        F.desc("_at"),
        is_shifted.desc() if closed in ("left", "both") else is_shifted.asc(),
    ).rowsBetween(Window.unboundedPreceding, 0)

    def aggregate_boundaries(name: str, agg: str) -> Column:
        end_agg = _AGGREGATE[agg](F.when(~is_shifted, F.col(name))).over(forward_frame)
        start_agg = _AGGREGATE[agg](F.when(is_shifted, F.col(name))).over(
            backward_frame
        )
        return _COMBINE[agg](end_agg, start_agg)

    agg_cols = {
        prefix + name: aggregate_boundaries(name, agg) for name, agg in measures.items()
    }
    return exploded.withColumns(agg_cols).filter(~is_shifted)
