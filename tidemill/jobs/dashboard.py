"""Compute and publish the data for every dashboard panel."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tidemill.jobs.concurrency import run_together
from tidemill.operators import panels
from tidemill.operators.panels import DEFAULT_FILTERS, Filters
from tidemill.schemas import LOG, PAYMENT, SENSOR
from tidemill.scratch import cached
from tidemill.sources.locations import Location

_PANELS_BY_EVENT_TYPE: dict[
    str, dict[str, Callable[[DataFrame, datetime], DataFrame]]
] = {
    SENSOR: {
        "iot_trend": panels.iot_trend,
        "active_device_count": panels.active_device_count,
    },
    LOG: {"log_trend": panels.log_trend},
    PAYMENT: {
        "transaction_trend": panels.transaction_trend,
        "transactions_by_region": panels.transactions_by_region,
    },
}


def refresh_dashboard(
    audit: DataFrame,
    anomalies: DataFrame,
    rollups: DataFrame,
    path: str,
    as_of: datetime,
    filters: Filters = DEFAULT_FILTERS,
) -> dict[str, DataFrame]:
    """Overwrite each panel's Parquet folder under ``path`` and return the written panels.

    Panels for deselected event types are omitted, and truncated if an earlier refresh wrote them.
    """
    output = Location(audit.sparkSession, path)
    output.claim("_dashboard", "Each refresh replaces the panels in this folder.")
    start_time = filters.bound(as_of)
    timeline = panels.anomaly_timeline(anomalies, start_time, filters.severities)
    active_panels = {
        "kpi_events": panels.kpi_events(audit, start_time),
        "kpi_anomalies": panels.kpi_anomalies(anomalies, start_time),
        "anomaly_timeline": timeline,
        "severity_breakdown": panels.severity_breakdown(timeline),
        "anomaly_table": panels.anomaly_table(timeline),
    }
    stale_panels = {}
    for event_type, builders in _PANELS_BY_EVENT_TYPE.items():
        for name, build_panel in builders.items():
            if event_type in filters.event_types:
                active_panels[name] = build_panel(rollups, start_time)
            elif (output / name).exists():
                stale_panels[name] = build_panel(rollups, start_time).limit(0)

    with cached(timeline):
        run_together(
            output.spark,
            [
                partial(df.write.parquet, (output / name).path, mode="overwrite")
                for name, df in (active_panels | stale_panels).items()
            ],
        )
    return {
        name: output.spark.read.schema(df.schema).parquet((output / name).path)
        for name, df in active_panels.items()
    }
