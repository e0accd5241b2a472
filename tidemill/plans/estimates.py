"""Approximate queries that avoid the sort or large shuffle an exact result would require."""

from pyspark.sql import DataFrame, SparkSession

from tidemill.operators import sketches
from tidemill.plans import inputs


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each service's latency distribution as 101 percentiles."""
    return sketches.latency_percentiles(inputs.facts(spark, data_dir))


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion lag percentiles per day and event type to check the sub-second target."""
    return sketches.lag_percentiles(inputs.facts(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing seven-day distinct users across logs and payments."""
    return sketches.active_users(inputs.facts(spark, data_dir))


def approx_noisy_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the devices, services or payments that account for at least 0.5% of all anomalies."""
    return sketches.find_heavy_hitters(inputs.anomalies(spark, data_dir))
