"""Decode message envelopes into JSON events. Stateless, so batch and streaming jobs share it."""

from datetime import datetime
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.times import instant, parse_iso_timestamp
from tidemill.functions.variants import Json, has_valid_sentinel, parse_with_sentinel
from tidemill.operators.selection import compute_once
from tidemill.schemas import EVENT_TYPES

# The column holds the output of ``parse_with_sentinel``: an array whose first element is the event.
EVENT = Json("event")[0]
PAYLOAD = EVENT["payload"]

INGEST_VERSION = "1.0"

UNDECODABLE = "undecodable"
UNKNOWN_TYPE = "unknown_type"
MISSING_TIMESTAMP = "missing_timestamp"
DROP_REASONS = (UNDECODABLE, UNKNOWN_TYPE, MISSING_TIMESTAMP)


class Clock(Enum):
    """The time source for ``ingested_at`` when no fixed timestamp is given."""

    # Publish time, so a backlog produces the same rows regardless of when it is processed.
    PUBLISHED = "published"
    # Wall-clock processing time, so consumer lag is visible.
    PROCESSING = "processing"


IngestClock = Clock | datetime


def parse_events(df: DataFrame) -> DataFrame:
    """Add ``event``, accessed via :data:`EVENT`; null unless ``raw_json`` is one JSON object."""
    raw_json = F.col("raw_json")
    parsed = compute_once(
        df, "event", F.when(raw_json.rlike(r"\A\s*\{"), parse_with_sentinel(raw_json))
    )
    return compute_once(
        parsed,
        "event",
        F.when(has_valid_sentinel(Json("event"), raw_json), F.col("event")),
    )


def decode_envelopes(messages: DataFrame) -> DataFrame:
    """Add ``raw_json``, ``event`` and ``event_type``. An undecodable message has a null event."""
    base64 = F.lit("base64")
    # Spark's decoder ignores whitespace except after the padding. Strip it and retry only for rows
    # that fail to decode, to avoid running the regex on every row.
    body = F.coalesce(
        F.try_to_binary("data", base64),
        F.try_to_binary(F.regexp_replace("data", r"\s+", ""), base64),
    )
    decoded = messages.withColumn("raw_json", F.try_validate_utf8(body.cast("string")))
    return parse_events(decoded).withColumn("event_type", EVENT["event_type"].string())


def published_at() -> Column:
    """An envelope's transport time as an instant; null if it is unreadable."""
    return parse_iso_timestamp(F.col("publish_time"))


def enrich(
    messages: DataFrame, as_of: datetime | None, clock: IngestClock = Clock.PUBLISHED
) -> DataFrame:
    """Add ingestion metadata and fill missing envelope fields with defaults.

    ``ingested_at`` is read from ``clock``. ``as_of`` is the fallback for an invalid publish time.
    """
    if clock is Clock.PUBLISHED:
        ingested_at = F.coalesce(published_at(), instant(as_of))
    else:
        ingested_at = instant(None if clock is Clock.PROCESSING else clock)
    return messages.withColumns(
        {
            "message_id": F.coalesce("message_id", F.lit("")),
            "publish_time": F.coalesce("publish_time", F.lit("")),
            "source": F.coalesce(
                F.try_element_at("attributes", F.lit("source")), F.lit("unknown")
            ),
            "pipeline_ver": F.lit(INGEST_VERSION),
            "ingested_at": ingested_at,
        }
    )


def decode(messages: DataFrame, as_of: datetime | None) -> DataFrame:
    """Decode and enrich messages, dropping any that aren't a base64-encoded UTF-8 JSON object."""
    return enrich(decode_envelopes(messages).filter(F.isnotnull("event")), as_of)


def with_drop_reason(opened: DataFrame) -> DataFrame:
    """Add the ``reason`` a decoded envelope is excluded from the audit table, or null if kept."""
    reason = (
        F.when(F.isnull("event"), UNDECODABLE)
        .when(~F.coalesce("event_type", F.lit("")).isin(*EVENT_TYPES), UNKNOWN_TYPE)
        .when(EVENT["timestamp"].is_empty(), MISSING_TIMESTAMP)
    )
    return compute_once(opened, "reason", reason)


def filter_ingestible_events(events: DataFrame) -> DataFrame:
    """Return events that have a known event type and a timestamp, even a malformed one."""
    return with_drop_reason(events).filter(F.isnull("reason")).drop("reason")
