"""Compute a normal band per device and measure using iterative sigma clipping.

Each pass computes the mean and sample standard deviation of the remaining values, then permanently
drops the outliers. Passes repeat until no more values are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.binding import let
from tidemill.operators.sensors import filter_complete_readings
from tidemill.operators.skew import HOT_KEY_ROWS, join_group_aggregates, join_lookup
from tidemill.scratch import IterationStore, materialize

_SERIES = ["device_id", "measure"]


def clipped_bands(
    facts: DataFrame,
    measures: Sequence[str] = ("temperature_c", "humidity_pct", "pressure_hpa"),
    min_readings: int = 10,
    sigmas: float = 3.0,
    max_passes: int = 10,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Compute the sigma-clipped mean, standard deviation and band per device and measure.

    A regular device's values are collected into an array and clipped in one expression. Hot keys
    are first pre-aggregated by value, since a fixed-resolution sensor has few distinct values. A
    series that is still too large stays distributed, at the cost of one job per pass.
    """
    readings = filter_complete_readings(facts)
    hot_devices = (
        readings.groupBy("device_id").count().filter(F.col("count") > hot_key_rows)
    )
    is_hot = F.isnotnull("count")
    measure_columns = [F.col(name).cast("double") for name in measures]
    values = (
        join_lookup(readings, hot_devices, "device_id", "left")
        .unpivot(["device_id", "count"], measure_columns, "measure", "value")
        .filter(F.isnotnull("value"))
    )

    hot_values = (
        values.filter(is_hot)
        .groupBy(*_SERIES, "value")
        .agg(F.count("*").alias("weight"))
    )
    long_series = (
        hot_values.groupBy(*_SERIES).count().filter(F.col("count") > hot_key_rows)
    )
    regular_values = values.filter(~is_hot).drop("count").withColumn("weight", F.lit(1))
    if long_series.isEmpty():
        stats = _sigma_clip_arrays(
            regular_values.unionByName(hot_values), sigmas, max_passes
        )
    else:
        short_series_values = regular_values.unionByName(
            hot_values.join(long_series, _SERIES, "left_anti")
        )
        stats = _sigma_clip_arrays(short_series_values, sigmas, max_passes).unionByName(
            _sigma_clip_distributed(
                hot_values.join(long_series, _SERIES, "left_semi"), sigmas, max_passes
            )
        )

    mean, sd = F.col("mean"), F.col("sd")
    return stats.filter(F.col("readings") >= min_readings).select(
        *_SERIES,
        "readings",
        "kept",
        F.col("passes").alias("rounds"),
        mean.alias("mean_value"),
        sd.alias("sd_value"),
        (mean - sigmas * sd).alias("band_low"),
        (mean + sigmas * sd).alias("band_high"),
    )


def _is_within_sigmas(value: Column, mean: Column, sd: Column, sigmas: float) -> Column:
    """Return whether ``value`` is within ``sigmas`` standard deviations of ``mean``.

    A small tolerance prevents rounding errors from clipping a constant series.
    """
    return F.abs(value - mean) <= sigmas * F.coalesce(sd, F.lit(0)) + 1e-6


def _sigma_clip_arrays(values: DataFrame, sigmas: float, max_passes: int) -> DataFrame:
    def compute_stats(inliers: Column, passes: Column) -> Column:
        count = F.aggregate(
            inliers, F.lit(0).cast("long"), lambda acc, v: acc + v.weight
        )
        mean = (
            F.aggregate(inliers, F.lit(0.0), lambda acc, v: acc + v.weight * v.value)
            / count
        )

        def build_state(mean_value: Column) -> Column:
            sum_of_squares = F.aggregate(
                inliers,
                F.lit(0.0),
                lambda acc, v: acc + v.weight * (v.value - mean_value) ** 2,
            )
            return F.struct(
                inliers.alias("values"),
                count.alias("kept"),
                passes.alias("passes"),
                mean_value.alias("mean"),
                F.sqrt(F.try_divide(sum_of_squares, count - 1)).alias("sd"),
            )

        return let(mean, build_state)

    def clip(state: Column, pass_number: Column) -> Column:
        def update_state(inliers: Column) -> Column:
            has_outliers = F.size(inliers) < F.size(state["values"])
            return F.when(has_outliers, compute_stats(inliers, pass_number)).otherwise(
                state
            )

        inliers = F.filter(
            state["values"],
            lambda v: _is_within_sigmas(v.value, state.mean, state.sd, sigmas),
        )
        has_converged = state.passes < pass_number - 1
        return F.when(has_converged, state).otherwise(let(inliers, update_state))

    pass_numbers = F.sequence(F.lit(1), F.lit(max_passes))
    final_state = F.aggregate(
        pass_numbers, compute_stats(F.col("packed"), F.lit(0)), clip
    )
    return (
        values.groupBy(*_SERIES)
        .agg(
            F.sum("weight").alias("readings"),
            F.sort_array(F.collect_list(F.struct("value", "weight"))).alias("packed"),
        )
        .select(*_SERIES, "readings", F.inline(F.array(final_state)))
        .drop("values")
    )


def _sigma_clip_distributed(
    values: DataFrame, sigmas: float, max_passes: int
) -> DataFrame:
    value, mean = F.col("value"), F.col("mean")
    weight = F.when(F.isnull("dropped_in"), F.col("weight"))

    def compute_stats(df: DataFrame) -> DataFrame:
        means = df.groupBy(*_SERIES).agg(
            (F.sum(weight * value) / F.sum(weight)).alias("mean")
        )
        variance = F.try_divide(F.sum(weight * (value - mean) ** 2), F.sum(weight) - 1)
        return materialize(
            join_group_aggregates(df, means, _SERIES)
            .groupBy(*_SERIES)
            .agg(
                F.sum("weight").alias("readings"),
                F.sum(weight).alias("kept"),
                F.coalesce(F.max("dropped_in"), F.lit(0)).alias("passes"),
                F.max(mean).alias("mean"),
                F.sqrt(variance).alias("sd"),
            )
        )

    iteration_store = IterationStore(values.sparkSession)
    values = iteration_store.advance(
        values.withColumn("dropped_in", F.lit(None).cast("int"))
    )
    stats = compute_stats(values)
    for pass_number in range(1, max_passes + 1):
        dropped_in_pass = F.when(
            ~_is_within_sigmas(value, mean, F.col("sd"), sigmas), pass_number
        )
        values = iteration_store.advance(
            join_group_aggregates(values, stats, _SERIES)
            .withColumn("dropped_in", F.coalesce("dropped_in", dropped_in_pass))
            .select(*values.columns)
        )
        if values.filter(F.col("dropped_in") == pass_number).isEmpty():
            break
        stats = compute_stats(values)
    return stats
