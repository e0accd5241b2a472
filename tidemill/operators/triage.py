"""Classify every message in a single pass, and split the result by destination."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.operators.conform import select_accepted_rows, select_rejected_rows
from tidemill.operators.decode import (
    DROP_REASONS,
    Clock,
    IngestClock,
    enrich,
    decode_envelopes,
    with_drop_reason,
)
from tidemill.operators.flatten import flatten, with_event_id
from tidemill.operators.validate import validate
from tidemill.rules import STANDARD_CHECKS, Checks
from tidemill.schemas import AUDIT, ENVELOPE_SCHEMA, FACTS, TableSpec

INVALID = "invalid"
SCHEMA_REJECTED = "schema_rejected"
STORED = "stored_facts"
OUTCOMES = (*DROP_REASONS, INVALID, SCHEMA_REJECTED, STORED)


def screen_messages(
    messages: DataFrame,
    as_of: datetime | None,
    checks: Checks = STANDARD_CHECKS,
    clock: IngestClock = Clock.PUBLISHED,
) -> DataFrame:
    """Decode messages, assign drop reasons, validate and enrich, without shuffling or filtering.

    Each message gets the audit columns. Dropped messages have a ``reason`` and keep their original
    ``envelope``. The result is sufficient for :func:`select_audit_rows` and :func:`dead_letters`.
    """
    envelope = F.when(F.isnotnull("reason"), F.struct(*ENVELOPE_SCHEMA.fieldNames()))
    decoded = with_drop_reason(decode_envelopes(messages)).withColumn(
        "envelope", envelope
    )
    return with_event_id(enrich(validate(decoded, checks), as_of, clock)).drop(
        "data", "attributes"
    )


def triage(
    messages: DataFrame,
    as_of: datetime | None,
    checks: Checks = STANDARD_CHECKS,
    clock: IngestClock = Clock.PUBLISHED,
    fact_spec: TableSpec = FACTS,
) -> DataFrame:
    """Run :func:`screen_messages`, then add the fact columns and one of the :data:`OUTCOMES`."""
    validation_outcome = (
        F.when(~F.col("is_valid"), INVALID)
        .when(F.col("bad_columns") != "", SCHEMA_REJECTED)
        .otherwise(STORED)
    )
    flattened = flatten(
        screen_messages(messages, as_of, checks, clock), fact_spec
    ).drop("event")
    return flattened.withColumn("outcome", F.coalesce("reason", validation_outcome))


def select_audit_rows(screened: DataFrame) -> DataFrame:
    """Select one audit row for each event that was not dropped, whether valid or not."""
    return screened.filter(F.isnull("reason")).select(*AUDIT.columns)


def filter_valid_events(triaged: DataFrame) -> DataFrame:
    """Return the valid, non-dropped events, whether or not they conform to the fact schema."""
    return triaged.filter(F.isnull("reason") & F.col("is_valid"))


def select_fact_rows(triaged: DataFrame, fact_spec: TableSpec = FACTS) -> DataFrame:
    """Select valid events that conform to the fact schema, omitting columns added after triage."""
    common_schema = StructType(
        [field for field in fact_spec.schema if field.name in triaged.schema.names]
    )
    return select_accepted_rows(
        filter_valid_events(triaged), replace(fact_spec, schema=common_schema)
    )


def select_rejected_facts(triaged: DataFrame) -> DataFrame:
    """Select valid events that violate the fact schema, with the offending columns."""
    return select_rejected_rows(filter_valid_events(triaged), FACTS)


def dead_letters(screened: DataFrame) -> DataFrame:
    """Return the original envelopes of dropped messages, with their source and drop reason."""
    return screened.filter(F.isnotnull("reason")).select(
        "envelope.*", "source", "reason"
    )


def reconcile(triaged: DataFrame) -> DataFrame:
    """Count messages per source, in total and by outcome."""
    counts = [
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    ]
    return triaged.groupBy("source").agg(F.count("*").alias("messages"), *counts)


def count_outcomes_by_file(triaged: DataFrame) -> DataFrame:
    """Count the lines per envelope file that were corrupt, dropped, audited and stored as facts."""
    return triaged.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count("corrupt_line").alias("corrupt"),
        F.count_if(F.isnull("corrupt_line") & F.isnotnull("reason")).alias("dropped"),
        F.count_if(F.isnull("reason")).alias("audited"),
        F.count_if(F.col("outcome") == STORED).alias("facts"),
    )
