"""Queries for the individual dashboard panels and a full dashboard refresh."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.jobs.dashboard import refresh_dashboard
from tidemill.operators import panels
from tidemill.operators.panels import DEFAULT_FILTERS, Filters
from tidemill.plans import inputs
from tidemill.plans.inputs import DEFAULT_AS_OF
from tidemill.scratch import create_scratch_dir


def kpi_events(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    filters: Filters = DEFAULT_FILTERS,
) -> DataFrame:
    """Return KPI counts of ingested events: total, per event type and invalid."""
    return panels.kpi_events(inputs.audit(spark, data_dir), filters.bound(as_of))


def kpi_anomalies(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    filters: Filters = DEFAULT_FILTERS,
) -> DataFrame:
    """Return KPI counts of total and severe anomalies."""
    return panels.kpi_anomalies(inputs.anomalies(spark, data_dir), filters.bound(as_of))


def iot_trend(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    filters: Filters = DEFAULT_FILTERS,
) -> DataFrame:
    """Return temperature and humidity time series per device."""
    return panels.iot_trend(inputs.rollups(spark, data_dir), filters.bound(as_of))


def active_device_count(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    filters: Filters = DEFAULT_FILTERS,
) -> DataFrame:
    """Return the exact distinct count of devices that sent readings."""
    return panels.active_device_count(
        inputs.rollups(spark, data_dir), filters.bound(as_of)
    )


def log_trend(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    filters: Filters = DEFAULT_FILTERS,
) -> DataFrame:
    """Return error rate and latency time series per service."""
    return panels.log_trend(inputs.rollups(spark, data_dir), filters.bound(as_of))


def transaction_trend(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    filters: Filters = DEFAULT_FILTERS,
) -> DataFrame:
    """Return volume, revenue and decline time series per payment method and region."""
    return panels.transaction_trend(
        inputs.rollups(spark, data_dir), filters.bound(as_of)
    )


def transactions_by_region(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    filters: Filters = DEFAULT_FILTERS,
) -> DataFrame:
    """Count payments per region."""
    return panels.transactions_by_region(
        inputs.rollups(spark, data_dir), filters.bound(as_of)
    )


def anomaly_timeline(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    filters: Filters = DEFAULT_FILTERS,
) -> DataFrame:
    """Return the 500 latest anomalies with the selected severities."""
    anomalies = inputs.anomalies(spark, data_dir)
    return panels.anomaly_timeline(anomalies, filters.bound(as_of), filters.severities)


def severity_breakdown(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    filters: Filters = DEFAULT_FILTERS,
) -> DataFrame:
    """Count the anomalies in the timeline by severity."""
    return panels.severity_breakdown(anomaly_timeline(spark, data_dir, as_of, filters))


def anomaly_table(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    filters: Filters = DEFAULT_FILTERS,
) -> DataFrame:
    """Return the 50 latest anomalies with the selected severities."""
    return panels.anomaly_table(anomaly_timeline(spark, data_dir, as_of, filters))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    filters: Filters = DEFAULT_FILTERS,
) -> DataFrame:
    """Publish all panels and return the row count and time range of each written panel."""
    panel_dfs = refresh_dashboard(
        inputs.audit(spark, data_dir),
        inputs.anomalies(spark, data_dir),
        inputs.rollups(spark, data_dir),
        create_scratch_dir(spark, "dashboard").location.path,
        as_of,
        filters,
    )
    return reduce(
        DataFrame.union, (_summarize_panel(name, df) for name, df in panel_dfs.items())
    )


def _summarize_panel(panel_name: str, df: DataFrame) -> DataFrame:
    time_columns = [
        name for name in ("window_start", "timestamp") if name in df.columns
    ]
    timestamp = F.coalesce(*time_columns, F.lit(None).cast("timestamp"))
    return df.agg(
        F.lit(panel_name).alias("panel"),
        F.count("*").alias("row_count"),
        F.min(timestamp).alias("first_at"),
        F.max(timestamp).alias("last_at"),
    )
