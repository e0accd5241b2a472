"""Streaming jobs over stored anomalies: incident grouping, alert throttling and alert delivery."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemill.jobs.delivery import Dispatcher
from tidemill.operators.alerts import is_severe, filter_severe_anomalies
from tidemill.operators.incidents import INCIDENT_KEY, INACTIVITY_GAP, group_incidents
from tidemill.operators.throttle import ALERT_KEY, ALERT_PAUSE, throttle_alerts
from tidemill.schemas import BIGINT, STRING, TIMESTAMP, ByDay, TableSpec, columns
from tidemill.scratch import cached
from tidemill.sources.slices import get_affected_minutes
from tidemill.sources.warehouse import Warehouse
from tidemill.streaming.progress import StreamConfig, start_foreach_batch
from tidemill.streaming.state import (
    get_candidate_partition_minutes,
    interval_partition_time,
    replace_rows,
)

# Partitioned so that a lookup scans few slices, regardless of anomaly age or incident duration.
INCIDENTS = TableSpec(
    "incidents",
    columns(
        event_type=STRING,
        entity_id=STRING,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        anomaly_count=BIGINT,
        severe_count=BIGINT,
        filed_at=TIMESTAMP,
    ),
    ByDay("filed_at"),
    revisited=True,
)

THROTTLED_ALERTS = TableSpec(
    "throttled_alerts",
    columns(
        event_type=STRING,
        entity_id=STRING,
        anomaly_type=STRING,
        alerted_at=TIMESTAMP,
        suppressed=BIGINT,
        worst_severity=STRING,
    ),
    ByDay("alerted_at"),
    revisited=True,
)


def start_incidents(
    anomalies: DataFrame,
    warehouse: Warehouse,
    progress: StreamConfig,
    gap: timedelta = INACTIVITY_GAP,
) -> StreamingQuery:
    """Incrementally update :data:`INCIDENTS`. A late anomaly can extend or merge incidents."""
    table = warehouse.table(INCIDENTS)
    table.prepare()

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            candidates_df = table.read_around(
                get_candidate_partition_minutes(batch_df, "timestamp", gap)
            )
            existing_df = _filter_by_batch_keys(candidates_df, batch_df, INCIDENT_KEY)
            merged_df = group_incidents(batch_df, gap, existing_df.drop("filed_at"))
            incidents_df = merged_df.withColumn(
                "filed_at", interval_partition_time("started_at", "ended_at")
            )
            replace_rows(
                table,
                existing_df,
                incidents_df,
                [*INCIDENT_KEY, "started_at"],
                batch_id,
            )

    return start_foreach_batch(
        anomalies.select(*INCIDENT_KEY, "timestamp", "severity"),
        progress,
        process_batch,
    )


def start_alert_throttle(
    anomalies: DataFrame,
    warehouse: Warehouse,
    progress: StreamConfig,
    pause: timedelta = ALERT_PAUSE,
) -> StreamingQuery:
    """Write each alert to :data:`THROTTLED_ALERTS` immediately and keep its counts up to date.

    Anomalies should arrive in timestamp order. An out-of-order anomaly is still counted, and alerts
    stay ``pause`` apart, but it can backdate an existing alert to the anomaly's timestamp.
    """
    table = warehouse.table(THROTTLED_ALERTS)
    table.prepare()

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            candidates_df = table.read_around(
                get_affected_minutes(batch_df, "timestamp", pause)
            )
            existing_df = _filter_by_batch_keys(candidates_df, batch_df, ALERT_KEY)
            alerts_df = throttle_alerts(batch_df, pause, existing_df)
            replace_rows(
                table, existing_df, alerts_df, [*ALERT_KEY, "alerted_at"], batch_id
            )

    severe_df = anomalies.filter(is_severe()).select(
        *ALERT_KEY, "timestamp", "severity"
    )
    return start_foreach_batch(severe_df, progress, process_batch)


def start_alert_delivery(
    anomalies: DataFrame, dispatcher: Dispatcher, progress: StreamConfig
) -> StreamingQuery:
    """Retry pending deliveries, then send each batch's alerts to the dispatcher's destinations."""
    dispatcher.retry()
    return start_foreach_batch(
        filter_severe_anomalies(anomalies), progress, dispatcher.dispatch
    )


def _filter_by_batch_keys(
    existing_df: DataFrame, batch_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    return existing_df.join(
        batch_df.select(*join_keys).distinct(), list(join_keys), "left_semi"
    )
