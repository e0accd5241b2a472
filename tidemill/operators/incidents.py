"""Aggregate anomalies into incidents and daily rates."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.times import (
    MINUTE,
    elapsed_micros,
    interval_index,
    to_micros,
    utc_date,
)
from tidemill.operators.alerts import is_severe
from tidemill.operators.selection import filter_event_types
from tidemill.schemas import LOG, SENSOR

INCIDENT_KEY = ("event_type", "entity_id")
INACTIVITY_GAP = 5 * MINUTE


def group_incidents(
    anomalies: DataFrame,
    gap: timedelta = INACTIVITY_GAP,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Sessionize each entity's anomalies into incidents, split by inactivity longer than ``gap``.

    ``existing`` incidents are extended and merged as needed. Anomalies in the same tumbling window
    of length ``gap`` always share an incident, so they are pre-aggregated before the shuffle. This
    limits skew: an entity's row count in one task is bounded by time span, not anomaly volume.
    """
    spans = (
        anomalies.groupBy(
            *INCIDENT_KEY, interval_index("timestamp", gap).alias("interval")
        )
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count("*").alias("anomaly_count"),
            F.count_if(is_severe()).alias("severe_count"),
        )
        .drop("interval")
    )
    if existing is not None:
        spans = spans.unionByName(existing)

    window = Window.partitionBy(*INCIDENT_KEY).orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", elapsed_micros(previous_end, "started_at") > to_micros(gap)
        )
        .withColumn("incident", F.count_if("opens").over(window))
        .groupBy(*INCIDENT_KEY, "incident")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("anomaly_count").alias("anomaly_count"),
            F.sum("severe_count").alias("severe_count"),
        )
        .drop("incident")
    )


def compute_anomaly_rates(anomalies: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute daily anomalies per thousand events for each device and service.

    Normalizing by event volume distinguishes faulty entities from high-traffic ones.
    """
    entity = F.when(F.col("event_type") == SENSOR, F.col("device_id")).otherwise(
        F.col("service")
    )
    event_rows = facts.select(
        utc_date("event_time").alias("day"),
        "event_type",
        F.coalesce(entity, F.lit("unknown")).alias("entity_id"),
    )
    breaches = anomalies.select(
        utc_date("timestamp").alias("day"), *INCIDENT_KEY, is_severe().alias("severe")
    )
    return (
        filter_event_types(
            event_rows.unionByName(breaches, allowMissingColumns=True), SENSOR, LOG
        )
        .groupBy("day", *INCIDENT_KEY)
        .agg(
            F.count_if(F.isnull("severe")).alias("events"),
            F.count("severe").alias("anomaly_count"),
            F.count_if("severe").alias("severe_count"),
        )
        .withColumn(
            "per_thousand_events", F.try_divide(1000 * F.col("anomaly_count"), "events")
        )
    )
