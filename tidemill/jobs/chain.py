"""End-to-end batch pipeline, from raw messages to an hourly report."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tidemill.jobs.concurrency import run_together
from tidemill.jobs.detection import detect_and_alert
from tidemill.jobs.ingest import ingest
from tidemill.jobs.rollups import upsert_rollups
from tidemill.operators.reports import hourly_overview
from tidemill.operators.rollups import compute_minute_rollups
from tidemill.rules import STANDARD_CHECKS, STANDARD_RULES, Checks, DetectionRules
from tidemill.sources.slices import get_affected_minutes
from tidemill.sources.warehouse import Warehouse


def process_feed(
    messages: DataFrame,
    warehouse: Warehouse,
    batch_id: str,
    as_of: datetime,
    checks: Checks = STANDARD_CHECKS,
    rules: DetectionRules = STANDARD_RULES,
) -> DataFrame:
    """Run ingestion, detection, alerting and rollups; return the warehouse's hourly overview.

    Rollups are recomputed only for the minutes around the batch's facts. Reruns are idempotent.
    """

    def ingest_and_roll_up() -> None:
        ingest(messages, warehouse, batch_id, as_of, checks)
        affected_minutes = get_affected_minutes(
            warehouse.facts.read_batch(batch_id), "event_time"
        )
        rollups = compute_minute_rollups(
            warehouse.facts.read_around(affected_minutes), as_of
        )
        upsert_rollups(rollups, warehouse.rollups, batch_id)

    warehouse.create()
    detect = partial(detect_and_alert, messages, warehouse, batch_id, as_of, rules)
    run_together(messages.sparkSession, [ingest_and_roll_up, detect])
    return build_hourly_overview(warehouse)


def build_hourly_overview(warehouse: Warehouse) -> DataFrame:
    """Summarize the warehouse's traffic, failures, revenue and anomalies by hour."""
    return hourly_overview(warehouse.rollups.read(), warehouse.anomalies.read())
