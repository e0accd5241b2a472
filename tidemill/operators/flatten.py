"""Flatten events into audit rows and wide fact rows."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import batched
from operator import getitem, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField

from tidemill.operators.conform import FROM_JSON, conform
from tidemill.operators.decode import EVENT, INGEST_VERSION, PAYLOAD, parse_events
from tidemill.operators.selection import filter_event_types
from tidemill.schemas import (
    AUDIT,
    ENVELOPE_SCHEMA,
    EVENT_TYPES,
    FACTS,
    LOG,
    PAYMENT,
    SENSOR,
    TableSpec,
)

# Maps each event-specific fact column to the event types that populate it and its JSON path.
_FACT_FIELDS = {
    "device_id": ([SENSOR], EVENT["device_id"]),
    "temperature_c": ([SENSOR], PAYLOAD["temperature_c"]),
    "humidity_pct": ([SENSOR], PAYLOAD["humidity_pct"]),
    "pressure_hpa": ([SENSOR], PAYLOAD["pressure_hpa"]),
    "battery_pct": ([SENSOR], PAYLOAD["battery_pct"]),
    "service": ([LOG], EVENT["service"]),
    "log_level": ([LOG], PAYLOAD["level"]),
    "message": ([LOG], PAYLOAD["message"]),
    "request_id": ([LOG], PAYLOAD["request_id"]),
    "user_id": ([LOG, PAYMENT], PAYLOAD["user_id"]),
    "latency_ms": ([LOG], PAYLOAD["latency_ms"]),
    "transaction_id": ([PAYMENT], EVENT["transaction_id"]),
    "amount_usd": ([PAYMENT], PAYLOAD["amount_usd"]),
    "currency": ([PAYMENT], PAYLOAD["currency"]),
    "merchant": ([PAYMENT], PAYLOAD["merchant"]),
    "payment_method": ([PAYMENT], PAYLOAD["payment_method"]),
    "status": ([PAYMENT], PAYLOAD["status"]),
}

# Small enough to keep each step's generated code within the JVM's compilation size limit.
_COLUMNS_PER_STEP = 6

# Column names reserved by ingestion and storage, in addition to the fact table's own.
_RESERVED = {
    *AUDIT.columns,
    *ENVELOPE_SCHEMA.names,
    *(
        "event",
        "envelope",
        "reason",
        "outcome",
        "bad_columns",
        "file_name",
        "corrupt_line",
    ),
    *("batch_id", "dt"),
}


@dataclass(frozen=True)
class FactField:
    """An extra fact column for one event type, read from a ``path`` such as ("payload", "lux").

    A missing field or mismatched JSON type yields null and never causes the event to be rejected.
    """

    name: str
    family: str
    path: Sequence[str]
    type: DataType

    def column(self, version: str) -> StructField:
        """Build the field, with its source and the ingest version that added it as metadata."""
        if (
            not re.fullmatch(r"[A-Za-z]\w*", self.name)
            or self.name.lower() in _RESERVED
        ):
            raise ValueError(f"{self.name!r} cannot name a fact column")
        if self.family not in EVENT_TYPES or self.type not in FROM_JSON:
            raise ValueError(
                f"{self.name} needs a known family and a type that JSON can hold"
            )
        metadata = {"family": self.family, "path": list(self.path), "version": version}
        return StructField(self.name, self.type, metadata=metadata)


def with_event_id(events: DataFrame) -> DataFrame:
    """Add a non-unique ``event_id``: the first non-empty of transaction ID, device ID, service."""
    transaction_id, device_id = (
        F.nullif(name, F.lit("")) for name in ("_payment", "_device")
    )
    ids = {
        "_payment": EVENT["transaction_id"].string(),
        "_device": EVENT["device_id"].string(),
    }
    event_id = F.coalesce(
        transaction_id, device_id, EVENT["service"].string(if_absent="")
    )
    return events.withColumns(ids).withColumn("event_id", event_id).drop(*ids)


def flatten(events: DataFrame, spec: TableSpec = FACTS) -> DataFrame:
    """Extract the fact table's typed columns and add ``bad_columns`` (see :func:`conform`).

    Columns for other event types are null. ``region`` uses the top-level key if present, even when
    null, then falls back to the payload's region, then to an empty string.
    """
    regions = (
        EVENT["region"].variant(),
        PAYLOAD["region"].variant(),
        F.lit("").cast("variant"),
    )
    exprs = {"event_time": EVENT["timestamp"].variant(), "region": F.coalesce(*regions)}
    type_filters = {
        event_type: F.col("event_type") == event_type for event_type in EVENT_TYPES
    }
    for name, (event_types, source) in _FACT_FIELDS.items():
        exprs[name] = F.when(
            reduce(or_, map(type_filters.get, event_types)), source.variant()
        )
    for fields in batched(FACTS.schema, _COLUMNS_PER_STEP):
        extracted = {
            field.name: exprs[field.name] for field in fields if field.name in exprs
        }
        events = conform(events.withColumns(extracted), fields)
    if added_fields := spec.schema.fields[len(FACTS.schema) :]:
        version = {
            "pipeline_ver": F.lit(
                added_fields[-1].metadata.get("version", INGEST_VERSION)
            )
        }
        events = events.withColumns(
            {field.name: _added_value(field) for field in added_fields} | version
        )
    return events


def flatten_audit(audit: DataFrame, spec: TableSpec = FACTS) -> DataFrame:
    """Flatten the JSON of audit rows marked valid at ingestion, without revalidating them."""
    valid_df = filter_event_types(audit, *EVENT_TYPES).filter("is_valid")
    return flatten(
        parse_events(valid_df).withColumn("pipeline_ver", F.lit(INGEST_VERSION)), spec
    )


def _added_value(field: StructField) -> Column:
    if "path" not in field.metadata:
        return F.lit(None).cast(field.dataType)
    value = FROM_JSON[field.dataType](reduce(getitem, field.metadata["path"], EVENT))
    return F.when(F.col("event_type") == field.metadata["family"], value)
