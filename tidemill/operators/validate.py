"""Validate a DataFrame of mixed events against the checks for each event type."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.decode import PAYLOAD, parse_events
from tidemill.operators.selection import compute_once
from tidemill.rules import STANDARD_CHECKS, Checks

UNREADABLE_EVENT = "unreadable event"


def validate(events: DataFrame, checks: Checks = STANDARD_CHECKS) -> DataFrame:
    """Add ``errors``, a JSON array of all failed checks in order, and ``is_valid``.

    A non-object payload is treated as having no fields. Event types without checks always pass.
    """
    field_columns, failures = {}, []
    for event_type, type_checks in checks.items():
        matches_type = F.col("event_type") == event_type
        for check in type_checks:
            name = f"_checked_{len(field_columns)}"
            field_columns[name] = F.when(matches_type, check.read(PAYLOAD[check.field]))
            passes = F.coalesce(check.accepts(F.col(name)), F.lit(False))
            failures.append(F.when(matches_type & ~passes, json.dumps(check.error)))
    failures_json = F.concat(F.lit("["), F.concat_ws(", ", *failures), F.lit("]"))
    errors = F.when(F.isnull("event"), json.dumps([UNREADABLE_EVENT])).otherwise(
        failures_json
    )
    validated = compute_once(events.withColumns(field_columns), "errors", errors).drop(
        *field_columns
    )
    return validated.withColumn("is_valid", F.col("errors") == "[]")


def revalidate(audit: DataFrame, checks: Checks = STANDARD_CHECKS) -> DataFrame:
    """Revalidate stored audit rows to preview what updated checks would accept or reject."""
    events = parse_events(audit.withColumnRenamed("is_valid", "was_valid"))
    return validate(events, checks).select(
        "message_id", "event_type", "ingested_at", "was_valid", "is_valid", "errors"
    )
