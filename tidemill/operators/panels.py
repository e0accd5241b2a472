"""Queries for the dashboard panels.

All panels in a refresh share one inclusive lower time ``bound``. Rollups are used as stored, so
an entity that reported from several regions has several rows per minute.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.times import HOUR, SECOND, floor_datetime
from tidemill.operators.alerts import is_severe, filter_severe_anomalies
from tidemill.operators.reports import get_latest_anomalies
from tidemill.operators.selection import filter_event_types, filter_since
from tidemill.rules import ALERT_SEVERITIES, SEVERITIES
from tidemill.schemas import EVENT_TYPES, LOG, PAYMENT, SENSOR


@dataclass(frozen=True)
class Filters:
    """Dashboard filter settings. Event types only select trend panels and do not affect totals."""

    lookback_hours: int = 2
    event_types: Sequence[str] = EVENT_TYPES
    severities: Sequence[str] = ALERT_SEVERITIES

    def __post_init__(self) -> None:
        if not 1 <= self.lookback_hours <= 24:
            raise ValueError(
                f"the look-back must be 1 to 24 hours, not {self.lookback_hours}"
            )
        if unknown := set(self.event_types).difference(EVENT_TYPES):
            raise ValueError(f"unknown event types: {sorted(unknown)}")
        if unknown := set(self.severities).difference(SEVERITIES):
            raise ValueError(f"unknown severities: {sorted(unknown)}")

    def bound(self, as_of: datetime) -> datetime:
        """Return the start of the lookback window, truncated to the second."""
        return floor_datetime(as_of, SECOND) - self.lookback_hours * HOUR


DEFAULT_FILTERS = Filters()


def kpi_events(audit: DataFrame, bound: datetime) -> DataFrame:
    """Return one row of ingested event counts: per event type (valid or not), invalid and total."""
    event_type = F.col("event_type")
    return filter_since(audit, "ingested_at", bound).agg(
        F.count_if(event_type == SENSOR).alias("iot_events"),
        F.count_if(event_type == LOG).alias("log_events"),
        F.count_if(event_type == PAYMENT).alias("txn_events"),
        F.count_if(~F.col("is_valid")).alias("invalid_events"),
        F.count("*").alias("total_events"),
    )


def kpi_anomalies(anomalies: DataFrame, bound: datetime) -> DataFrame:
    """Return one row with the total anomaly count and the combined HIGH and CRITICAL count."""
    return filter_since(anomalies, "timestamp", bound).agg(
        F.count("*").alias("total_anomalies"),
        F.count_if(is_severe()).alias("high_anomalies"),
    )


def iot_trend(rollups: DataFrame, bound: datetime) -> DataFrame:
    """Return temperature and humidity per device and minute, oldest first."""
    measures = ["avg_temperature_c", "avg_humidity_pct", "event_count"]
    return _build_trend(rollups, bound, SENSOR, "device_id", measures)


def log_trend(rollups: DataFrame, bound: datetime) -> DataFrame:
    """Return errors and latency per service and minute, oldest first."""
    error_rate = (F.try_divide("error_count", "event_count") * 100).alias(
        "error_rate_pct"
    )
    measures = ["event_count", "error_count", "avg_latency_ms", error_rate]
    return _build_trend(rollups, bound, LOG, "service", measures)


def transaction_trend(rollups: DataFrame, bound: datetime) -> DataFrame:
    """Return volume, revenue and declines per payment method, region and minute, oldest first."""
    declined_count = F.col("error_count").alias("declined_count")
    measures = ["txn_count", "total_amount_usd", declined_count, "region"]
    return _build_trend(rollups, bound, PAYMENT, "payment_method", measures)


def transactions_by_region(rollups: DataFrame, bound: datetime) -> DataFrame:
    """Count payments per region, excluding rollups with a null region."""
    return (
        _filter_recent_rollups(rollups, bound, PAYMENT)
        .filter(F.isnotnull("region"))
        .groupBy("region")
        .agg(F.coalesce(F.sum("txn_count"), F.lit(0)).alias("txn_count"))
    )


def active_device_count(rollups: DataFrame, bound: datetime) -> DataFrame:
    """Return one row with the exact distinct device count. A null ID counts as one device."""
    devices = (
        _filter_recent_rollups(rollups, bound, SENSOR).select("entity_id").distinct()
    )
    return devices.agg(F.count("*").alias("active_devices"))


def anomaly_timeline(
    anomalies: DataFrame,
    bound: datetime,
    severities: Sequence[str] = ALERT_SEVERITIES,
    limit: int = 500,
) -> DataFrame:
    """Return the latest anomalies with the given severities, or no rows if none are selected."""
    filtered = filter_severe_anomalies(
        filter_since(anomalies, "timestamp", bound), severities
    )
    return get_latest_anomalies(filtered.drop("region"), limit)


def severity_breakdown(timeline: DataFrame) -> DataFrame:
    """Count timeline rows per severity, highest count first."""
    return timeline.groupBy("severity").count().orderBy(F.desc("count"), "severity")


def anomaly_table(timeline: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest ``limit`` timeline rows for the detail table."""
    return get_latest_anomalies(timeline, limit).select(
        "timestamp",
        "severity",
        "event_type",
        "entity_id",
        "anomaly_type",
        "description",
    )


def _filter_recent_rollups(
    rollups: DataFrame, bound: datetime, event_type: str
) -> DataFrame:
    return filter_since(filter_event_types(rollups, event_type), "window_start", bound)


def _build_trend(
    rollups: DataFrame,
    bound: datetime,
    event_type: str,
    entity_alias: str,
    measures: list[Column | str],
) -> DataFrame:
    return (
        _filter_recent_rollups(rollups, bound, event_type)
        .select("window_start", F.col("entity_id").alias(entity_alias), *measures)
        .orderBy("window_start", entity_alias)
    )
