"""Event types, and the schema and layout of every stored table."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidemill.functions.times import utc_date

SENSOR = "iot_reading"
LOG = "app_log"
PAYMENT = "transaction"
EVENT_TYPES = (SENSOR, LOG, PAYMENT)

DAY_COLUMN = "dt"

STRING = StringType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
STRING_MAP = MapType(STRING, STRING)


def columns(*, required: tuple[str, ...] = (), **types: DataType) -> StructType:
    """Build a schema from ``name=type`` pairs. Columns listed in ``required`` are non-nullable."""
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in types.items()
        ]
    )


@dataclass(frozen=True)
class ByDay:
    """Partitioning by the UTC date of a timestamp column."""

    column: str

    @property
    def schema(self) -> StructType:
        """The schema of the partition columns."""
        return columns(**{DAY_COLUMN: DateType()})

    def values(self) -> dict[str, Column]:
        """Return the expression for each partition column."""
        return {DAY_COLUMN: utc_date(self.column)}


@dataclass(frozen=True)
class ByValue:
    """Partitioning by a low-cardinality column of path-safe strings."""

    column: str

    @property
    def schema(self) -> StructType:
        """The schema of the partition columns."""
        return columns(part=STRING)

    def values(self) -> dict[str, Column]:
        """Return the expression for each partition column."""
        return {"part": F.col(self.column)}

    @staticmethod
    def folder(value: str) -> str:
        """Return the partition directory name for ``value``."""
        return f"part={value}"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, partitioning and sort order within files.

    ``revisited`` marks a table whose writer reads or rewrites the partitions it appends to. Its
    daily partitions are then subpartitioned into slices.
    """

    name: str
    schema: StructType
    partitioning: ByDay | ByValue
    cluster_by: tuple[str, ...] = ()
    revisited: bool = False

    @property
    def columns(self) -> list[str]:
        """The declared column names, in order."""
        return self.schema.fieldNames()

    @property
    def sort_order(self) -> list[str]:
        """The clustering columns, followed by the partition source column."""
        return [*self.cluster_by, self.partitioning.column]

    def to_json(self) -> str:
        """Serialize the spec to the JSON stored with the table."""
        partition_spec = [type(self.partitioning).__name__, self.partitioning.column]
        metadata = vars(self) | {
            "schema": self.schema.jsonValue(),
            "partitioning": partition_spec,
        }
        return json.dumps(metadata, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> TableSpec:
        """Deserialize a spec produced by :meth:`to_json`."""
        metadata = json.loads(text)
        partition_type, column = metadata["partitioning"]
        metadata["partitioning"] = {"ByDay": ByDay, "ByValue": ByValue}[partition_type](
            column
        )
        metadata["schema"] = StructType.fromJson(metadata["schema"])
        return cls(**metadata | {"cluster_by": tuple(metadata["cluster_by"])})


ENVELOPE_SCHEMA = columns(
    message_id=STRING, publish_time=STRING, data=STRING, attributes=STRING_MAP
)

ENVELOPE_LINE_SCHEMA = columns(file_name=STRING, line_no=BIGINT, line_text=STRING)

SCHEDULER_TICK_SCHEMA = columns(message_id=STRING, fired_at=TIMESTAMP)

SERVICE_LOG_SCHEMA = columns(
    event_time=TIMESTAMP, service=STRING, log_level=STRING, message=STRING
)

AUDIT = TableSpec(
    "raw_events",
    columns(
        event_id=STRING,
        event_type=STRING,
        raw_json=STRING,
        ingested_at=TIMESTAMP,
        is_valid=BOOLEAN,
        errors=STRING,
        source=STRING,
        message_id=STRING,
        required=("event_type", "raw_json", "ingested_at"),
    ),
    ByDay("ingested_at"),
)

FACTS = TableSpec(
    "processed_events",
    columns(
        event_type=STRING,
        event_time=TIMESTAMP,
        ingested_at=TIMESTAMP,
        pipeline_ver=STRING,
        region=STRING,
        device_id=STRING,
        temperature_c=DOUBLE,
        humidity_pct=DOUBLE,
        pressure_hpa=DOUBLE,
        battery_pct=BIGINT,
        service=STRING,
        log_level=STRING,
        message=STRING,
        request_id=STRING,
        user_id=STRING,
        latency_ms=BIGINT,
        transaction_id=STRING,
        amount_usd=DOUBLE,
        currency=STRING,
        merchant=STRING,
        payment_method=STRING,
        status=STRING,
        required=("event_type", "event_time", "ingested_at"),
    ),
    ByDay("event_time"),
    cluster_by=("event_type", "region"),
)

ANOMALIES = TableSpec(
    "anomalies",
    columns(
        event_type=STRING,
        entity_id=STRING,
        timestamp=TIMESTAMP,
        anomaly_type=STRING,
        severity=STRING,
        description=STRING,
        raw_value=DOUBLE,
        threshold=DOUBLE,
        region=STRING,
        required=("event_type", "entity_id", "timestamp", "anomaly_type", "severity"),
    ),
    ByDay("timestamp"),
    cluster_by=("severity", "event_type"),
)

# Despite the table name, each row covers a one-minute window.
ROLLUPS = TableSpec(
    "hourly_aggregates",
    columns(
        event_type=STRING,
        window_start=TIMESTAMP,
        region=STRING,
        entity_id=STRING,
        event_count=BIGINT,
        avg_temperature_c=DOUBLE,
        min_temperature_c=DOUBLE,
        max_temperature_c=DOUBLE,
        avg_humidity_pct=DOUBLE,
        avg_pressure_hpa=DOUBLE,
        error_count=BIGINT,
        avg_latency_ms=DOUBLE,
        total_amount_usd=DOUBLE,
        txn_count=BIGINT,
        computed_at=TIMESTAMP,
        required=("event_type", "window_start", "computed_at"),
    ),
    ByDay("window_start"),
    cluster_by=("event_type",),
    revisited=True,
)

CORE_TABLES = (AUDIT, FACTS, ANOMALIES, ROLLUPS)

ALERT_MESSAGE_SCHEMA = columns(body=STRING, attributes=STRING_MAP)

DEAD_LETTER_SCHEMA = StructType(
    [*ENVELOPE_SCHEMA, *columns(source=STRING, reason=STRING)]
)

QUARANTINED_ROW_SCHEMA = columns(
    target_table=STRING,
    message_id=STRING,
    event_type=STRING,
    bad_columns=STRING,
    raw_json=STRING,
)

CORRUPT_LINE_SCHEMA = columns(file_name=STRING, corrupt_line=STRING)

FILE_COUNTS_SCHEMA = columns(
    file_name=STRING,
    line_count=BIGINT,
    corrupt=BIGINT,
    dropped=BIGINT,
    audited=BIGINT,
    facts=BIGINT,
)
