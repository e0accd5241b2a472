"""Detect and store anomalies in a batch of messages, and emit alerts."""

from datetime import datetime

from pyspark.sql import DataFrame

from tidemill.jobs.delivery import Sink
from tidemill.operators.alerts import build_alert_messages
from tidemill.operators.conform import select_accepted_rows, select_rejected_rows
from tidemill.operators.decode import decode
from tidemill.operators.detect import find_breaches
from tidemill.rules import STANDARD_RULES, DetectionRules
from tidemill.schemas import ANOMALIES
from tidemill.scratch import cached
from tidemill.sources.warehouse import Warehouse


def detect_and_alert(
    messages: DataFrame,
    warehouse: Warehouse,
    batch_id: str,
    as_of: datetime,
    rules: DetectionRules = STANDARD_RULES,
    sink: Sink | None = None,
) -> None:
    """Apply ``rules`` to a batch. Rerunning with the same ``batch_id`` adds no rows."""
    store_breaches(
        find_breaches(decode(messages, as_of), rules), warehouse, batch_id, sink
    )


def store_breaches(
    breaches: DataFrame, warehouse: Warehouse, batch_id: str, sink: Sink | None = None
) -> None:
    """Store or quarantine each breach. Emit alerts last so none references a missing anomaly."""
    with cached(breaches):
        anomalies = select_accepted_rows(breaches, ANOMALIES)
        warehouse.anomalies.append(anomalies, batch_id)
        warehouse.set_aside(
            select_rejected_rows(breaches, ANOMALIES), ANOMALIES, batch_id
        )
        emit_alerts(anomalies, sink or warehouse.alerts.write, batch_id)


def emit_alerts(anomalies: DataFrame, sink: Sink, batch_id: str) -> None:
    """Send one JSON message per HIGH or CRITICAL anomaly to ``sink``.

    Rerunning a batch resends its messages with the same ID.
    """
    sink(build_alert_messages(anomalies), batch_id)
