"""Per-device time series analysis of sensor health: outliers, reporting gaps and battery life."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    elapsed,
    elapsed_micros,
    instant,
    interval_index,
    to_micros,
)
from tidemill.operators.ordered import with_previous, with_trailing
from tidemill.operators.selection import filter_event_types, filter_not_null
from tidemill.operators.skew import HOT_KEY_ROWS, join_lookup
from tidemill.schemas import SENSOR

SENSOR_MEASURES = ("temperature_c", "humidity_pct", "pressure_hpa", "battery_pct")


def filter_complete_readings(facts: DataFrame, *measures: str) -> DataFrame:
    """Return the sensor facts where ``device_id`` and all ``measures`` are non-null."""
    return filter_not_null(filter_event_types(facts, SENSOR), "device_id", *measures)


def rolling_outliers(
    facts: DataFrame,
    window: timedelta = HOUR,
    min_baseline: int = 10,
    min_deviation: float = 0.1,
    max_score: float = 3.0,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return the temperature readings whose absolute rolling z-score exceeds ``max_score``.

    The baseline is the device's trailing ``window``, excluding the reading's own timestamp. The
    standard deviation is floored at ``min_deviation`` so that noise on a stable device is not
    flagged.
    """
    readings = filter_complete_readings(facts, "temperature_c").select(
        "device_id", "event_time", "temperature_c"
    )
    temperature = F.col("temperature_c")
    timestamp_stats = readings.groupBy("device_id", "event_time").agg(
        F.count("*").alias("count"),
        F.sum(temperature).alias("sum"),
        F.sum(temperature * temperature).alias("squares"),
        F.min(temperature).alias("lowest"),
        F.max(temperature).alias("highest"),
    )
    rolling_sums = with_trailing(
        timestamp_stats,
        "device_id",
        "event_time",
        {"count": "sum", "sum": "sum", "squares": "sum"},
        window,
        closed="left",
        task_rows=hot_key_rows,
    )

    count = F.col("trailing_count")
    total = F.col("trailing_sum")
    variance = F.try_divide(
        F.col("trailing_squares") - total * total / count, count - 1
    )
    floored_sd = F.greatest(
        F.sqrt(F.greatest(variance, F.lit(0))), F.lit(min_deviation)
    )
    mean = F.col("baseline_mean")
    sd = F.col("baseline_sd")
    candidates = (
        rolling_sums.filter(count >= min_baseline)
        .withColumns(
            {
                "baseline_count": count,
                "baseline_mean": total / count,
                "baseline_sd": floored_sd,
            }
        )
        .filter(
            F.greatest(F.col("highest") - mean, mean - F.col("lowest")) / sd > max_score
        )
        .select("device_id", "event_time", "baseline_count", mean, sd)
    )
    return (
        readings.join(candidates, ["device_id", "event_time"])
        .withColumn("z_score", (temperature - mean) / sd)
        .filter(F.abs("z_score") > max_score)
    )


def find_reporting_gaps(
    facts: DataFrame, as_of: datetime, min_gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Find gaps longer than ``min_gap`` in each device's readings, up to ``as_of``.

    Such a gap cannot fit inside a time bucket of length ``min_gap``, so only the first and last
    reading of each bucket are compared, regardless of how many the device sent.
    """
    now = instant(as_of)
    intervals = (
        filter_complete_readings(facts)
        .filter(F.col("event_time") <= now)
        .groupBy("device_id", interval_index("event_time", min_gap))
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("gap_start"))
    )
    resumed_at = F.lead("first").over(Window.partitionBy("device_id").orderBy("first"))
    return (
        intervals.withColumn("resumed", resumed_at)
        .withColumn("gap_end", F.coalesce("resumed", now))
        .filter(elapsed_micros("gap_start", "gap_end") > to_micros(min_gap))
        .select(
            "device_id",
            "gap_start",
            "gap_end",
            elapsed("gap_start", "gap_end", SECOND).alias("gap_seconds"),
            F.isnull("resumed").alias("still_silent"),
        )
    )


def with_prior_reading(
    anomalies: DataFrame, facts: DataFrame, hot_key_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """As-of join each sensor anomaly to the device's latest reading strictly before it.

    The lookback is unbounded. Both sides are unioned into one timeline per device to avoid a range
    join. Timestamp ties are broken by latest ingestion time, then by highest measure values.
    """
    sensor_anomalies = filter_event_types(anomalies, SENSOR).select(
        "entity_id", "timestamp", "anomaly_type", "severity", "raw_value"
    )
    readings = filter_complete_readings(facts).select(
        F.col("device_id").alias("entity_id"),
        F.col("event_time").alias("timestamp"),
        F.struct("event_time", "ingested_at", *SENSOR_MEASURES).alias("reading"),
    )
    affected_devices = sensor_anomalies.select("entity_id").distinct()
    combined = join_lookup(readings, affected_devices, "entity_id").unionByName(
        sensor_anomalies.select("entity_id", "timestamp", F.lit(True).alias("asked")),
        allowMissingColumns=True,
    )
    timeline = combined.groupBy("entity_id", "timestamp").agg(
        F.max("reading").alias("reading"), F.max("asked").alias("asked")
    )
    prior_readings = (
        with_previous(timeline, "entity_id", "timestamp", "reading", hot_key_rows)
        .filter("asked")
        .select(
            "entity_id",
            "timestamp",
            F.col("previous.event_time").alias("prior_time"),
            *(
                F.col(f"previous.{name}").alias(f"prior_{name}")
                for name in SENSOR_MEASURES
            ),
        )
    )
    return sensor_anomalies.join(prior_readings, ["entity_id", "timestamp"], "left")


def to_reading_summaries(
    facts: DataFrame, max_clock_skew: timedelta = 5 * MINUTE
) -> DataFrame:
    """Convert each batch or streaming reading to a one-reading summary for :func:`merge_latest`.

    A reading timestamped more than ``max_clock_skew`` after its ingestion comes from a faulty
    clock. It is dropped, as it would otherwise mask every valid reading until that time.
    """
    is_within_skew = elapsed_micros("ingested_at", "event_time") <= to_micros(
        max_clock_skew
    )
    summary_exprs = (
        "device_id",
        "1L AS readings",
        "event_time AS last_seen",
        "ingested_at",
    )
    return (
        filter_complete_readings(facts)
        .filter(is_within_skew)
        .selectExpr(*summary_exprs, *SENSOR_MEASURES)
    )


def merge_latest(summaries: DataFrame) -> DataFrame:
    """Merge summaries into one row per device with its ``readings`` count and latest reading."""
    latest = F.max(F.struct("last_seen", "ingested_at", *SENSOR_MEASURES))
    return (
        summaries.groupBy("device_id")
        .agg(F.sum("readings").alias("readings"), latest.alias("newest"))
        .select("device_id", "readings", "newest.*")
    )


def forecast_battery_life(
    facts: DataFrame,
    as_of: datetime,
    recharge_threshold: int = 20,
    min_points: int = 5,
    min_drain: float = 0.01,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Estimate each battery's remaining days by linear regression since its last recharge.

    A drain rate below ``min_drain`` percentage points per day is reported as zero.
    """
    readings = filter_complete_readings(facts).filter(
        F.col("battery_pct").between(0, 100) & (F.col("event_time") <= instant(as_of))
    )
    levels = readings.groupBy("device_id", "event_time").agg(
        F.min("battery_pct").alias("level")
    )
    recharges = (
        with_previous(levels, "device_id", "event_time", "level", hot_key_rows)
        .filter(F.col("level") - F.col("previous") >= recharge_threshold)
        .groupBy("device_id")
        .agg(F.max("event_time").alias("recharged_at"))
    )

    slope = F.regr_slope(
        "level", elapsed_micros(instant(as_of), "event_time")
    ) * to_micros(DAY)
    drain_rate = F.when(-F.col("slope") >= min_drain, -F.col("slope"))
    return (
        join_lookup(levels, recharges, "device_id", "left")
        .filter(F.col("event_time") >= F.coalesce("recharged_at", "event_time"))
        .groupBy("device_id")
        .agg(
            F.count("*").alias("points"),
            F.min("event_time").alias("fitted_from"),
            F.max_by("level", "event_time").alias("last_battery_pct"),
            slope.alias("slope"),
        )
        .filter(F.col("points") >= min_points)
        .withColumn("drain_pct_per_day", F.coalesce(drain_rate, F.lit(0.0)))
        .withColumn("days_left", F.try_divide("last_battery_pct", drain_rate))
        .drop("slope")
    )
