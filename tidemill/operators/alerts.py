"""Build alert messages from severe anomalies and parse them back."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.rules import ALERT_SEVERITIES
from tidemill.schemas import ANOMALIES

ROUTING_ATTRIBUTES = ("severity", "anomaly_type", "event_type")

# By default, Spark's JSON writer omits null fields and truncates timestamps to milliseconds.
_BODY_FORMAT = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}


def is_severe(severities: Sequence[str] = ALERT_SEVERITIES) -> Column:
    """Return whether an anomaly's severity triggers an alert."""
    return F.col("severity").isin(list(severities))


def filter_severe_anomalies(
    anomalies: DataFrame, severities: Sequence[str] = ALERT_SEVERITIES
) -> DataFrame:
    """Return the anomalies to alert on, without throttling or grouping."""
    return anomalies.filter(is_severe(severities)).select(*ANOMALIES.columns)


def build_alert_messages(anomalies: DataFrame) -> DataFrame:
    """Build one message per severe anomaly: a JSON body with all fields, and routing attributes."""
    attributes = F.map_from_arrays(
        F.lit(list(ROUTING_ATTRIBUTES)), F.array(*ROUTING_ATTRIBUTES)
    )
    return filter_severe_anomalies(anomalies).select(
        F.to_json(F.struct("*"), _BODY_FORMAT).alias("body"),
        attributes.alias("attributes"),
    )


def parse_alerts(messages: DataFrame) -> DataFrame:
    """Parse alert messages into routing attributes, the remaining body fields and the raw body."""
    parsed = messages.withColumn(
        "anomaly", F.from_json("body", ANOMALIES.schema, _BODY_FORMAT)
    )
    return parsed.select(
        *(F.col("attributes")[name].alias(name) for name in ROUTING_ATTRIBUTES),
        *(
            f"anomaly.{name}"
            for name in ANOMALIES.columns
            if name not in ROUTING_ATTRIBUTES
        ),
        "body",
    )


def compute_alert_coverage(anomalies: DataFrame, messages: DataFrame) -> DataFrame:
    """Count stored anomalies and sent alerts per entity, anomaly type and severity."""
    group_keys = ["event_type", "entity_id", "anomaly_type", "severity"]
    sent_alerts = parse_alerts(messages).select(*group_keys, F.lit(True).alias("sent"))
    return (
        anomalies.select(*group_keys, "timestamp")
        .unionByName(sent_alerts, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            F.count("timestamp").alias("anomaly_count"),
            F.count("sent").alias("alert_count"),
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
        )
    )
