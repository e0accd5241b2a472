"""Queries for sensor health and environmental conditions."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemill.functions.times import HOUR
from tidemill.operators import climate, sensors
from tidemill.operators.bands import clipped_bands
from tidemill.plans import inputs
from tidemill.plans.inputs import DEFAULT_AS_OF


def sensor_rolling_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature outliers by per-device one-hour rolling z-score, ignoring fixed limits."""
    return sensors.rolling_outliers(inputs.facts(spark, data_dir))


def device_silence_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find sensor reporting gaps longer than 30 minutes and flag those that are ongoing."""
    return sensors.find_reporting_gaps(inputs.facts(spark, data_dir), as_of)


def anomaly_prior_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sensor anomaly to the device's latest preceding reading (an as-of join)."""
    anomalies = inputs.anomalies(spark, data_dir)
    facts = inputs.facts(spark, data_dir)
    return sensors.with_prior_reading(anomalies, facts)


def battery_depletion_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Estimate each battery's drain rate since its last recharge and its remaining life in days."""
    return sensors.forecast_battery_life(inputs.facts(spark, data_dir), as_of)


def clipped_sensor_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sigma-clipped bands per device and measure to replace fleet-wide thresholds."""
    return clipped_bands(inputs.facts(spark, data_dir))


def device_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sensors into five groups by their environmental conditions."""
    return climate.cluster_devices(inputs.facts(spark, data_dir))


def sensor_joint_outliers(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    recent: timedelta = 2 * HOUR,
) -> DataFrame:
    """Find recent multivariate temperature and humidity outliers relative to earlier readings."""
    return climate.find_multivariate_outliers(
        inputs.facts(spark, data_dir), as_of - recent
    )


def temperature_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = 2
) -> DataFrame:
    """Forecast each sensor's temperature for the last full hours using only earlier readings."""
    return climate.forecast_temperature(
        inputs.facts(spark, data_dir), as_of - hours * HOUR, hours
    )
