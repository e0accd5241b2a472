"""Ingest a batch of messages into the audit and fact tables."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.times import as_utc
from tidemill.jobs.concurrency import run_together
from tidemill.operators import triage
from tidemill.operators.audit import filter_new_messages
from tidemill.operators.decode import Clock, IngestClock
from tidemill.rules import STANDARD_CHECKS, Checks
from tidemill.schemas import FACTS
from tidemill.scratch import cached
from tidemill.sources.warehouse import Warehouse


def ingest(
    messages_df: DataFrame,
    warehouse: Warehouse,
    batch_id: str,
    as_of: datetime,
    checks: Checks = STANDARD_CHECKS,
    clock: IngestClock = Clock.PUBLISHED,
) -> None:
    """Ingest a batch of messages. Idempotent for a given ``batch_id``.

    Processing time is pinned to the first attempt, so audit rows and facts agree across retries.
    """
    if clock is Clock.PROCESSING:
        warehouse.audit.create()
        started_at = warehouse.audit.committer.batches.pin(
            batch_id, "began", as_utc(None).isoformat()
        )
        clock = datetime.fromisoformat(started_at)
    triaged = triage.triage(messages_df, as_of, checks, clock, warehouse.facts.spec)
    store_all(triaged, warehouse, batch_id)


def store_all(triaged: DataFrame, warehouse: Warehouse, batch_id: str) -> None:
    """Route triaged messages to their outputs, decoding the batch only once.

    Each output tracks its own committed batches, so a partially failed run is safe to retry.
    For messages read from envelope files, corrupt lines and per-file counts are also written.
    """
    writers = [partial(store_facts, triaged)]
    if "corrupt_line" in triaged.columns:
        writers.append(partial(_store_file_stats, triaged))
        writers.append(
            partial(store_dead_letters, triaged.filter(F.isnull("corrupt_line")))
        )
    else:
        writers.append(partial(store_dead_letters, triaged))
    with cached(triaged):
        # Populate the cache with one write first, or each concurrent write could decode the batch.
        store_audit(triaged, warehouse, batch_id)
        run_together(
            triaged.sparkSession, [partial(w, warehouse, batch_id) for w in writers]
        )


def store_audit(screened: DataFrame, warehouse: Warehouse, batch_id: str) -> None:
    """Append every screened event and its validation result to the audit table."""
    warehouse.audit.append(triage.select_audit_rows(screened), batch_id)


def store_facts(triaged: DataFrame, warehouse: Warehouse, batch_id: str) -> None:
    """Append valid events to the fact table and quarantine those that violate its schema."""
    facts_df = triage.select_fact_rows(triaged, warehouse.facts.spec)
    rejected_df = triage.select_rejected_facts(triaged)
    writers = [
        partial(warehouse.facts.append, facts_df, batch_id),
        partial(warehouse.set_aside, rejected_df, FACTS, batch_id),
    ]
    run_together(triaged.sparkSession, writers)


def store_dead_letters(
    screened: DataFrame, warehouse: Warehouse, batch_id: str
) -> None:
    """Dead-letter envelopes that produced no audit row, in full and with the failure reason."""
    warehouse.dead_letters.write(triage.dead_letters(screened), batch_id)


def merge_backlog(
    messages_df: DataFrame,
    warehouse: Warehouse,
    batch_id: str,
    as_of: datetime,
    checks: Checks = STANDARD_CHECKS,
) -> DataFrame:
    """Deduplicate a redelivered backlog against the audit table; append and return the new rows."""
    audit_table = warehouse.audit
    audit_table.prepare()
    incoming_df = triage.select_audit_rows(
        triage.screen_messages(messages_df, as_of, checks)
    )
    with cached(incoming_df):
        new_df = filter_new_messages(
            incoming_df, audit_table.read(without_batch=batch_id)
        )
        audit_table.append(new_df, batch_id)
    return audit_table.read_batch(batch_id)


def _store_file_stats(triaged: DataFrame, warehouse: Warehouse, batch_id: str) -> None:
    warehouse.corrupt_lines.write(triaged.filter(F.isnotnull("corrupt_line")), batch_id)
    warehouse.file_tallies.write(triage.count_outcomes_by_file(triaged), batch_id)
