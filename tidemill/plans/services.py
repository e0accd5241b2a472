"""Queries for service errors, request traces and failure propagation."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemill.operators import outages, services
from tidemill.operators.selection import filter_event_types, repartition_if_small
from tidemill.operators.templates import summarize_template_activity
from tidemill.plans import inputs
from tidemill.plans.inputs import DEFAULT_AS_OF
from tidemill.schemas import LOG


def dense_service_series(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build a gap-filled, two-hour minute series per service with a rolling error rate."""
    return services.build_dense_series(inputs.rollups(spark, data_dir), as_of)


def error_rate_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find times when a service's trailing 60-second error count and rate were both high."""
    return services.error_bursts(inputs.facts(spark, data_dir))


def top_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent error message patterns for each service."""
    return services.rank_frequent_errors(inputs.facts(spark, data_dir))


def request_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's service path, duration and first failed service."""
    return services.trace_requests(inputs.facts(spark, data_dir))


def failure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster failing services into outages based on shared failed requests."""
    return outages.cluster_failures(inputs.facts(spark, data_dir))


def service_fault_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score services by how likely they are to be the root cause of failed calls."""
    return outages.rank_faults(inputs.facts(spark, data_dir))


def log_template_mining(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Mine log templates per service and flag those that are new or surging in the last hour."""
    return summarize_template_activity(
        filter_event_types(inputs.facts(spark, data_dir), LOG), as_of
    )


def service_log_templates(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Mine templates from service log files and flag those new or surging in the last hour."""
    return summarize_template_activity(
        repartition_if_small(inputs.read_service_logs(spark, data_dir)), as_of
    )
