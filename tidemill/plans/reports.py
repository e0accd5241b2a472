"""Monitoring reports, each using its default lookback window."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemill.jobs.chain import process_feed
from tidemill.operators import reports
from tidemill.plans import inputs
from tidemill.plans.inputs import FEED_BATCH, DEFAULT_AS_OF


def ingest_health(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count total and invalid events per minute and event type over the last hour."""
    return reports.ingest_health(inputs.audit(spark, data_dir), as_of)


def ingestion_lag(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the average and maximum lag from event time to ingestion over the last hour."""
    return reports.ingestion_lag(inputs.audit(spark, data_dir), as_of)


def anomalous_devices(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return devices with a temperature outside the normal range in the last 30 minutes."""
    return reports.anomalous_devices(inputs.facts(spark, data_dir), as_of)


def service_error_rates(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the error rate and latency per service over the last hour."""
    return reports.service_error_rates(inputs.facts(spark, data_dir), as_of)


def regional_revenue(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute revenue, average payment and decline rate per region over the last hour."""
    return reports.regional_revenue(inputs.facts(spark, data_dir), as_of)


def critical_today(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return all CRITICAL anomalies for the current UTC day, newest first."""
    return reports.critical_today(inputs.anomalies(spark, data_dir), as_of)


def recent_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the 50 most recent anomalies from the last hour."""
    return reports.recent_anomalies(inputs.anomalies(spark, data_dir), as_of)


def anomaly_heatmap(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count anomalies by hour of day, event type and anomaly type over the last 24 hours."""
    return reports.anomaly_heatmap(inputs.anomalies(spark, data_dir), as_of)


def fleet_temperature(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate temperature across all devices per minute over the last six hours."""
    return reports.fleet_temperature(inputs.rollups(spark, data_dir), as_of)


def temperature_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the average temperature per device and minute over the last hour."""
    return reports.temperature_trend(inputs.rollups(spark, data_dir), as_of)


def feed_to_reports(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Process the feed end to end into an empty warehouse and return the hourly overview."""
    messages = inputs.messages(spark, data_dir)
    return process_feed(
        messages, inputs.create_temp_warehouse(spark), FEED_BATCH, as_of
    )
