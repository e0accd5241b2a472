"""Monitoring reports over the stored tables.

Lookback windows have an exclusive lower bound, ``time > as_of - lookback``, and no upper bound.
Rows are counted as stored, without deduplication.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.exact import (
    exact_mean,
    exact_partial_sum,
    exact_percent,
    exact_sum,
    finalize_mean,
    merge_partial_sums,
    finalize_sum,
)
from tidemill.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    elapsed,
    floor_datetime,
    floor_timestamp,
    instant,
    utc_hour,
)
from tidemill.operators.alerts import is_severe
from tidemill.operators.decode import EVENT, parse_events
from tidemill.operators.selection import (
    compute_once,
    filter_event_types,
    filter_since,
    filter_lookback,
)
from tidemill.operators.sketches import (
    QUANTILE_SKETCH_SIZE,
    quantile_sketch,
    quantiles,
    aggregate_two_stage,
)
from tidemill.rules import TEMPERATURE_RANGE, NormalRange
from tidemill.schemas import ANOMALIES, LOG, PAYMENT, SENSOR


def ingest_health(
    audit: DataFrame, as_of: datetime, lookback: timedelta = HOUR
) -> DataFrame:
    """Count total and invalid events per ingestion minute and event type, newest first."""
    return (
        filter_lookback(audit, "ingested_at", as_of, lookback)
        .groupBy(floor_timestamp("ingested_at", MINUTE).alias("minute"), "event_type")
        .agg(
            F.count("*").alias("events"),
            F.count_if(~F.col("is_valid")).alias("invalid"),
        )
        .orderBy(F.desc("minute"), "event_type")
    )


def ingestion_lag(
    audit: DataFrame, as_of: datetime, lookback: timedelta = HOUR
) -> DataFrame:
    """Return mean and max ingestion lag (whole seconds) of valid events, per event type."""
    valid_events = filter_lookback(audit, "ingested_at", as_of, lookback).filter(
        "is_valid"
    )
    return _with_lag(valid_events).groupBy("event_type").agg(*_lag_summary())


def consumer_lag(audit: DataFrame, facts: DataFrame) -> DataFrame:
    """Return audit and fact row counts and ingestion lag per ingestion time and event type."""
    audit_lag = _with_lag(audit).select(
        "ingested_at", "event_type", "lag", F.lit(1).alias("audited")
    )
    return (
        audit_lag.unionByName(
            facts.select("ingested_at", "event_type"), allowMissingColumns=True
        )
        .groupBy("ingested_at", "event_type")
        .agg(
            F.count("audited").alias("audit_rows"),
            F.count_if(F.isnull("audited")).alias("fact_rows"),
            *_lag_summary(),
        )
        .filter("audit_rows > 0")
    )


def _with_lag(audit: DataFrame) -> DataFrame:
    lag = elapsed(EVENT["timestamp"].instant(), "ingested_at", SECOND)
    return compute_once(parse_events(audit), "lag", F.when(F.col("is_valid"), lag))


def _lag_summary() -> list[Column]:
    return [
        exact_mean("lag").alias("avg_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"),
    ]


def anomalous_devices(
    facts: DataFrame,
    as_of: datetime,
    lookback: timedelta = 30 * MINUTE,
    normal_range: NormalRange = TEMPERATURE_RANGE,
) -> DataFrame:
    """Return temperature stats of devices with readings outside ``normal_range``, hottest first."""
    return (
        filter_lookback(
            filter_event_types(facts, SENSOR), "event_time", as_of, lookback
        )
        .groupBy("device_id")
        .agg(
            F.min("temperature_c").alias("min_temp"),
            F.max("temperature_c").alias("max_temp"),
            F.avg("temperature_c").alias("avg_temp"),
            F.count("*").alias("readings"),
        )
        .filter(
            (F.col("min_temp") < normal_range.low)
            | (F.col("max_temp") > normal_range.high)
        )
        .orderBy(F.desc("max_temp"), "device_id")
    )


def service_error_rates(
    facts: DataFrame,
    as_of: datetime,
    lookback: timedelta = HOUR,
    sketch_size: int = QUANTILE_SKETCH_SIZE,
) -> DataFrame:
    """Return error rate and latency per service, highest error rate first.

    The p95 is exact for up to ``sketch_size`` values.
    """
    service_stats = aggregate_two_stage(
        filter_lookback(filter_event_types(facts, LOG), "event_time", as_of, lookback),
        ["service"],
        total_logs=("count(*)", "sum(total_logs)"),
        errors=("count_if(log_level = 'ERROR')", "sum(errors)"),
        latency=(exact_partial_sum("latency_ms"), merge_partial_sums("latency")),
        sketch=quantile_sketch("latency_ms", sketch_size),
    )
    p95 = F.when(F.col("latency.count") > 0, quantiles([0.95])[0].cast("double"))
    return service_stats.select(
        "service",
        "total_logs",
        "errors",
        exact_percent("errors", "total_logs").alias("error_rate_pct"),
        finalize_mean("latency", places=1).alias("avg_latency_ms"),
        p95.alias("p95_latency_ms"),
    ).orderBy(F.desc("error_rate_pct"), "service")


def regional_revenue(
    facts: DataFrame, as_of: datetime, lookback: timedelta = HOUR
) -> DataFrame:
    """Return revenue and decline rate per region, highest revenue first.

    Revenue includes declined payments.
    """
    return (
        filter_lookback(
            filter_event_types(facts, PAYMENT), "event_time", as_of, lookback
        )
        .groupBy("region")
        .agg(
            F.count("*").alias("total_txns"),
            exact_partial_sum("amount_usd").alias("amounts"),
            F.count_if(F.col("status") == "declined").alias("declines"),
        )
        .select(
            "region",
            "total_txns",
            finalize_sum("amounts").alias("revenue_usd"),
            finalize_mean("amounts").alias("avg_txn_usd"),
            "declines",
            exact_percent("declines", "total_txns").alias("decline_rate_pct"),
        )
        .orderBy(F.desc("revenue_usd"), "region")
    )


def get_latest_anomalies(anomalies: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` rows, breaking ties on the other columns for determinism."""
    tiebreakers = [
        F.asc_nulls_last(name) for name in anomalies.columns if name != "timestamp"
    ]
    return anomalies.orderBy(F.desc("timestamp"), *tiebreakers).limit(limit)


def recent_anomalies(
    anomalies: DataFrame, as_of: datetime, lookback: timedelta = HOUR, limit: int = 50
) -> DataFrame:
    """Return the latest anomalies of any severity."""
    recent = filter_lookback(anomalies, "timestamp", as_of, lookback)
    return get_latest_anomalies(recent.select(*ANOMALIES.columns), limit)


def critical_today(anomalies: DataFrame, as_of: datetime) -> DataFrame:
    """Return all CRITICAL anomalies on the UTC date of ``as_of``, newest first."""
    day_start = floor_datetime(as_of, DAY)
    return (
        filter_since(anomalies, "timestamp", day_start)
        .filter(
            (F.col("timestamp") < instant(day_start + DAY))
            & (F.col("severity") == "CRITICAL")
        )
        .select(*ANOMALIES.columns)
        .drop("region")
        .orderBy(F.desc("timestamp"))
    )


def anomaly_heatmap(
    anomalies: DataFrame, as_of: datetime, lookback: timedelta = DAY
) -> DataFrame:
    """Count anomalies per UTC hour of day, event type and anomaly type, combined across dates."""
    return (
        filter_lookback(anomalies, "timestamp", as_of, lookback)
        .groupBy(
            utc_hour("timestamp").alias("hour_of_day"), "event_type", "anomaly_type"
        )
        .count()
        .orderBy("hour_of_day", F.desc("count"), "event_type", "anomaly_type")
    )


def fleet_temperature(
    rollups: DataFrame, as_of: datetime, lookback: timedelta = 6 * HOUR
) -> DataFrame:
    """Return per-minute temperature across all devices. The mean weights each rollup equally."""
    return (
        filter_lookback(
            filter_event_types(rollups, SENSOR), "window_start", as_of, lookback
        )
        .groupBy("window_start")
        .agg(
            exact_mean("avg_temperature_c").alias("fleet_avg_temp"),
            F.round(F.min("min_temperature_c"), 2).alias("fleet_min_temp"),
            F.round(F.max("max_temperature_c"), 2).alias("fleet_max_temp"),
            F.sum("event_count").alias("total_readings"),
        )
        .orderBy("window_start")
    )


def temperature_trend(
    rollups: DataFrame, as_of: datetime, lookback: timedelta = HOUR
) -> DataFrame:
    """Return mean temperature per device and minute, oldest first."""
    return (
        filter_lookback(
            filter_event_types(rollups, SENSOR), "window_start", as_of, lookback
        )
        .select("window_start", "entity_id", "avg_temperature_c")
        .orderBy("window_start", "entity_id")
    )


def hourly_overview(rollups: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Summarize traffic, failures, revenue, anomalies and alerts per hour and event type."""

    def coalesce_to_zero(total: Column, name: str) -> Column:
        return F.coalesce(total, F.lit(0)).alias(name)

    traffic = rollups.select(
        "event_type", "window_start", "event_count", "error_count", "total_amount_usd"
    )
    anomaly_events = anomalies.select("event_type", "timestamp", "severity")
    hour_start = floor_timestamp(F.coalesce("window_start", "timestamp"), HOUR)
    return (
        traffic.unionByName(anomaly_events, allowMissingColumns=True)
        .groupBy(hour_start.alias("hour_start"), "event_type")
        .agg(
            F.count("window_start").alias("rollup_rows"),
            coalesce_to_zero(F.sum("event_count"), "event_count"),
            coalesce_to_zero(F.sum("error_count"), "error_count"),
            coalesce_to_zero(exact_sum("total_amount_usd"), "total_amount_usd"),
            F.count("timestamp").alias("anomaly_count"),
            F.count_if(is_severe()).alias("alert_count"),
        )
    )
