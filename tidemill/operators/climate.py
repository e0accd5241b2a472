"""Lightweight per-device temperature and humidity models, fitted with aggregations."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.times import (
    DAY,
    HOUR,
    floor_datetime,
    floor_timestamp,
    instant,
    to_micros,
    utc_hour,
)
from tidemill.operators.kmeans import cluster_points
from tidemill.operators.selection import filter_since
from tidemill.operators.sensors import filter_complete_readings
from tidemill.operators.skew import join_lookup
from tidemill.rules import HUMIDITY_RANGE, TEMPERATURE_RANGE

# Added to both variances to keep the covariance matrix invertible when a device's readings are
# constant or perfectly correlated.
_VARIANCE_FLOOR = 0.01

# Cap on the weight (reading count) of each hour of day, so busy hours don't dominate the fit.
_MAX_HOUR_WEIGHT = 5

# Ridge penalty that shrinks the daily amplitude when readings cover too little of the day.
_CYCLE_PENALTY = 0.5


def find_multivariate_outliers(
    facts: DataFrame,
    cutoff: datetime,
    min_readings: int = 20,
    max_distance_sq: float = 13.82,
) -> DataFrame:
    """Return the joint temperature and humidity outliers at or after ``cutoff``.

    Each device is modeled by the mean and covariance of its in-range readings before the cutoff.
    Readings are scored by squared Mahalanobis distance; 0.1% of normally distributed readings
    exceed the default threshold of 13.82.
    """
    t = F.col("temperature_c")
    h = F.col("humidity_pct")
    readings = filter_complete_readings(facts, "temperature_c", "humidity_pct")
    models = (
        readings.filter(F.col("event_time") < instant(cutoff))
        .filter(TEMPERATURE_RANGE.holds(t) & HUMIDITY_RANGE.holds(h))
        .groupBy("device_id")
        .agg(
            F.count("*").alias("training_readings"),
            F.avg(t).alias("mean_t"),
            F.avg(h).alias("mean_h"),
            (F.var_samp(t) + _VARIANCE_FLOOR).alias("var_t"),
            (F.var_samp(h) + _VARIANCE_FLOOR).alias("var_h"),
            F.covar_samp(t, h).alias("cov"),
        )
        .filter(F.col("training_readings") >= min_readings)
    )
    var_t = F.col("var_t")
    var_h = F.col("var_h")
    cov = F.col("cov")
    dt, dh = t - F.col("mean_t"), h - F.col("mean_h")
    distance_sq = (var_h * dt * dt - 2 * cov * dt * dh + var_t * dh * dh) / (
        var_t * var_h - cov * cov
    )
    return (
        join_lookup(filter_since(readings, "event_time", cutoff), models, "device_id")
        .withColumn("distance_sq", distance_sq)
        .select("device_id", "event_time", t, h, "training_readings", "distance_sq")
        .filter(F.col("distance_sq") > max_distance_sq)
    )


def cluster_devices(
    facts: DataFrame, num_clusters: int = 5, min_readings: int = 10
) -> DataFrame:
    """Cluster devices by mean temperature and humidity, to allow tuning per site type."""
    device_stats = (
        filter_complete_readings(facts, "temperature_c", "humidity_pct")
        .groupBy("device_id")
        .agg(
            F.count("*").alias("readings"),
            F.avg("temperature_c").alias("mean_temperature_c"),
            F.avg("humidity_pct").alias("mean_humidity_pct"),
        )
        .filter(F.col("readings") >= min_readings)
    )
    return cluster_points(
        device_stats,
        "device_id",
        ["mean_temperature_c", "mean_humidity_pct"],
        num_clusters,
    )


def forecast_temperature(
    facts: DataFrame, cutoff: datetime, horizon_hours: int = 2, min_readings: int = 20
) -> DataFrame:
    """Return each device's forecast and actual hourly mean temperature, starting at ``cutoff``.

    The cutoff is floored to the hour, and only earlier readings are used for training. The model
    is an intercept plus a 24-hour sinusoid. Forecasts are clamped to the training data's range.
    """
    cutoff = floor_datetime(cutoff, HOUR)
    readings = filter_complete_readings(facts, "temperature_c")
    models = _fit_daily_cycles(readings.filter(F.col("event_time") < instant(cutoff)))
    actuals = (
        filter_since(readings, "event_time", cutoff)
        .filter(F.col("event_time") < instant(cutoff + horizon_hours * HOUR))
        .groupBy("device_id", floor_timestamp("event_time", HOUR).alias("hour_start"))
        .agg(F.avg("temperature_c").alias("actual_temp"))
    )

    hour_starts = F.array(
        [instant(cutoff + offset * HOUR) for offset in range(horizon_hours)]
    )
    mid_hour = _phase("hour_start") + math.pi / 24
    prediction = (
        F.col("level") + F.col("a") * F.cos(mid_hour) + F.col("b") * F.sin(mid_hour)
    )
    return (
        models.filter(F.col("training_readings") >= min_readings)
        .withColumn("hour_start", F.explode(hour_starts))
        .join(actuals, ["device_id", "hour_start"], "left")
        .select(
            "device_id",
            "hour_start",
            "training_readings",
            "actual_temp",
            F.greatest("coldest", F.least("warmest", prediction)).alias(
                "forecast_temp"
            ),
        )
    )


def _phase(time_col: str) -> Column:
    """Convert the UTC time of day to an angle in radians."""
    return F.pmod(F.unix_micros(time_col), F.lit(to_micros(DAY))) * (
        math.tau / to_micros(DAY)
    )


def _fit_daily_cycles(readings: DataFrame) -> DataFrame:
    """Ridge-fit ``level + a * cos(phase) + b * sin(phase)`` to each device's hourly medians.

    Each device is first aggregated to at most 24 rows. A spike can still distort the median of a
    sparse hour, so hours far outside the device's interquartile range get no weight.
    """
    phase = _phase("event_time")
    # An exact median stores a count per distinct value, so round first to limit memory use.
    median = F.median(F.rint(F.col("temperature_c") * 100)) / 100
    hourly_stats = readings.groupBy("device_id", utc_hour("event_time")).agg(
        F.count("*").alias("readings"),
        F.min("temperature_c").alias("coldest"),
        F.max("temperature_c").alias("warmest"),
        median.alias("y"),
        F.avg(F.cos(phase)).alias("c"),
        F.avg(F.sin(phase)).alias("s"),
    )
    quartiles = F.percentile("y", [0.25, 0.75]).over(Window.partitionBy("device_id"))
    q1 = F.col("quartiles")[0]
    q3 = F.col("quartiles")[1]
    margin = 1.5 * (q3 - q1) + 1
    is_inlier = F.col("y").between(q1 - margin, q3 + margin)
    weight = F.when(is_inlier, F.least("readings", F.lit(_MAX_HOUR_WEIGHT)))

    def mean(value: Column) -> Column:
        return F.sum(F.col("weight") * value) / F.sum("weight")

    def covariance(left: str, right: str) -> Column:
        return mean(F.col(left) * F.col(right)) - mean(F.col(left)) * mean(F.col(right))

    penalty = _CYCLE_PENALTY / F.sum("weight")
    return (
        hourly_stats.withColumn("quartiles", quartiles)
        .withColumn("weight", weight)
        .groupBy("device_id")
        .agg(
            F.sum("readings").alias("training_readings"),
            F.min("coldest").alias("coldest"),
            F.max("warmest").alias("warmest"),
            *(mean(F.col(name)).alias(f"mean_{name}") for name in "ycs"),
            (covariance("c", "c") + penalty).alias("cc"),
            (covariance("s", "s") + penalty).alias("ss"),
            *(covariance(*pair).alias(pair) for pair in ("cs", "cy", "sy")),
        )
        .withColumn("a", F.expr("(ss * cy - cs * sy) / (cc * ss - cs * cs)"))
        .withColumn("b", F.expr("(cc * sy - cs * cy) / (cc * ss - cs * cs)"))
        .withColumn("level", F.expr("mean_y - a * mean_c - b * mean_s"))
    )
