"""Queries for the individual ingestion stages and the jobs that write the feed to tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.times import HOUR, instant
from tidemill.jobs import ingest as jobs
from tidemill.jobs import migration
from tidemill.operators import decode, triage
from tidemill.operators.conform import select_rejected_rows
from tidemill.operators.detect import find_breaches
from tidemill.operators.flatten import FactField
from tidemill.operators.reports import consumer_lag
from tidemill.operators.selection import filter_event_types, repartition_if_small
from tidemill.operators.validate import validate
from tidemill.plans import inputs
from tidemill.plans.inputs import FEED_BATCH, DEFAULT_AS_OF
from tidemill.schemas import ANOMALIES, BIGINT, BOOLEAN, LOG, PAYMENT, SENSOR, STRING
from tidemill.scratch import cached, create_scratch_dir
from tidemill.sources.envelopes import read_envelopes
from tidemill.sources.replay import write_line_files, decode_file_names

_METADATA = ["message_id", "publish_time", "source", "pipeline_ver", "ingested_at"]

ADDED_FACT_FIELDS = (
    FactField("firmware", SENSOR, ["firmware"], STRING),
    FactField("signal_dbm", SENSOR, ["payload", "signal_dbm"], BIGINT),
    FactField("recurring", PAYMENT, ["payload", "recurring"], BOOLEAN),
)


def source_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's raw envelopes with the producer from their ``source`` attribute."""
    return inputs.messages(spark, data_dir).select(
        "message_id", "publish_time", "data", "attributes.source"
    )


def read_envelope_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a directory of JSON Lines envelope files, keeping corrupt lines for inspection."""
    landing_dir = write_line_files(
        inputs.envelope_lines(spark, data_dir), create_scratch_dir(spark, "files")
    )
    return decode_file_names(read_envelopes(spark, landing_dir.path, "json")).select(
        "file_name",
        "message_id",
        "publish_time",
        "data",
        "attributes.source",
        "corrupt_line",
    )


def decode_messages(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Decode the feed into JSON events with ingestion metadata, skipping undecodable messages."""
    events = decode.decode(inputs.messages(spark, data_dir), as_of)
    return events.select(*_METADATA, "event_type", "raw_json")


def enrich_events(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the ingestion metadata of every ingestible event."""
    return _load_ingestible_events(spark, data_dir, as_of).select(
        "event_type", *_METADATA
    )


def gate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's ingestible events: those with a known event type and a timestamp."""
    return _load_ingestible_events(spark, data_dir).select(
        "message_id", "event_type", "raw_json"
    )


def validate_iot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each sensor reading's temperature and humidity are in a plausible range."""
    return _get_validation_results(spark, data_dir, SENSOR)


def validate_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each log has a known level and a message."""
    return _get_validation_results(spark, data_dir, LOG)


def validate_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate that each payment has a user ID and a non-negative amount."""
    return _get_validation_results(spark, data_dir, PAYMENT)


def route_by_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result and routing outcome of every ingestible event."""
    ingestible = _load_triaged_messages(spark, data_dir).filter(F.isnull("reason"))
    return ingestible.select(
        "message_id", "event_type", "is_valid", "errors", "outcome"
    )


def audit_raw_events(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the audit rows for the feed without writing them."""
    return triage.select_audit_rows(_load_screened_messages(spark, data_dir, as_of))


def flatten_processed_events(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the fact rows for the feed without writing them."""
    return triage.select_fact_rows(_load_triaged_messages(spark, data_dir, as_of))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid events by event type and by which columns, if any, violate the fact schema."""
    valid_events = triage.filter_valid_events(_load_triaged_messages(spark, data_dir))
    return valid_events.groupBy("event_type", "bad_columns").agg(
        F.count("*").alias("events")
    )


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each producer's message counts by outcome: dropped, invalid, rejected or stored."""
    return triage.reconcile(_load_triaged_messages(spark, data_dir))


def ingest_audit_table(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write every ingestible event with its validation result and return the audit table."""
    screened = _load_screened_messages(spark, data_dir, as_of)
    warehouse = inputs.create_temp_warehouse(spark)
    jobs.store_audit(screened, warehouse, FEED_BATCH)
    return warehouse.audit.read()


def ingest_fact_table(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write the feed's valid events, quarantining schema violations, and return the fact table."""
    triaged = _load_triaged_messages(spark, data_dir, as_of)
    warehouse = inputs.create_temp_warehouse(spark)
    with cached(triaged):
        jobs.store_facts(triaged, warehouse, FEED_BATCH)
    return warehouse.facts.read()


def dead_letter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dead-letter and return the messages excluded from the audit log, each with its reason."""
    screened = _load_screened_messages(spark, data_dir)
    warehouse = inputs.create_temp_warehouse(spark)
    jobs.store_dead_letters(screened, warehouse, FEED_BATCH)
    return warehouse.dead_letters.read().drop("attributes")


def quarantine_schema_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the feed's facts and anomalies that violate their target schemas."""
    messages = inputs.messages(spark, data_dir)
    warehouse = inputs.create_temp_warehouse(spark)
    rejected_facts = triage.select_rejected_facts(
        triage.triage(messages, DEFAULT_AS_OF)
    )
    rejected_anomalies = select_rejected_rows(
        find_breaches(decode.decode(messages, DEFAULT_AS_OF)), ANOMALIES
    )
    warehouse.quarantine.write(
        rejected_facts.unionByName(rejected_anomalies), FEED_BATCH
    )
    return warehouse.quarantine.read()


def merge_new_messages(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Merge the feed as a backlog into a copy of the audit log and return the inserted rows."""
    messages = inputs.messages(spark, data_dir)
    warehouse = inputs.create_temp_warehouse(spark)
    inputs.copy_into(warehouse.audit, data_dir)
    return jobs.merge_backlog(messages, warehouse, FEED_BATCH, as_of)


def replay_audit_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from the raw JSON in the audit log and return it."""
    audit = inputs.audit(spark, data_dir)
    warehouse = inputs.create_temp_warehouse(spark)
    migration.rebuild_facts(repartition_if_small(audit), warehouse)
    return migration.get_latest_rebuild(warehouse).facts.read()


def ingest_consumer_lag(
    spark: SparkSession,
    data_dir: str,
    first_run: datetime = DEFAULT_AS_OF - HOUR,
    second_run: datetime = DEFAULT_AS_OF + HOUR,
) -> DataFrame:
    """Ingest the feed in two delayed runs using processing time and report the consumer lag."""
    messages = inputs.messages(spark, data_dir)
    warehouse = inputs.create_temp_warehouse(spark)
    in_first_run = F.coalesce(decode.published_at() <= instant(first_run), F.lit(False))
    jobs.ingest(
        messages.filter(in_first_run), warehouse, "first", first_run, clock=first_run
    )
    jobs.ingest(
        messages.filter(~in_first_run),
        warehouse,
        "second",
        second_run,
        clock=second_run,
    )
    return consumer_lag(warehouse.audit.read(), warehouse.facts.read())


def evolve_fact_schema(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    fields: Sequence[FactField] = ADDED_FACT_FIELDS,
    version: str = "1.1",
) -> DataFrame:
    """Add columns to a copy of the fact table, ingest the feed, and return old and new rows."""
    warehouse = inputs.create_temp_warehouse(spark)
    inputs.copy_into(warehouse.facts, data_dir)
    migration.add_fact_columns(warehouse, fields, version)
    jobs.ingest(inputs.messages(spark, data_dir), warehouse, FEED_BATCH, as_of)
    return warehouse.facts.read()


def _load_ingestible_events(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    return decode.filter_ingestible_events(
        decode.decode(inputs.messages(spark, data_dir), as_of)
    )


def _load_screened_messages(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    return triage.screen_messages(inputs.messages(spark, data_dir), as_of)


def _load_triaged_messages(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    return triage.triage(inputs.messages(spark, data_dir), as_of)


def _get_validation_results(
    spark: SparkSession, data_dir: str, family: str
) -> DataFrame:
    validated = validate(
        filter_event_types(_load_ingestible_events(spark, data_dir), family)
    )
    return validated.select("message_id", "raw_json", "is_valid", "errors")
