"""Message feed consumers. Each has its own checkpoint, so each receives every message."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType
from pyspark.sql.streaming import StreamingQuery

from tidemill.functions.times import DAY, instant, to_micros
from tidemill.jobs.delivery import Sink
from tidemill.jobs.detection import store_breaches
from tidemill.jobs.ingest import store_all
from tidemill.operators.decode import Clock, IngestClock, decode, published_at
from tidemill.operators.detect import find_breaches
from tidemill.operators.triage import triage
from tidemill.rules import STANDARD_CHECKS, STANDARD_RULES, Checks, DetectionRules
from tidemill.schemas import ENVELOPE_SCHEMA, TIMESTAMP, ByDay, TableSpec, columns
from tidemill.scratch import cached
from tidemill.sources.slices import get_affected_minutes
from tidemill.sources.warehouse import Warehouse
from tidemill.streaming.progress import StreamConfig, start_foreach_batch

UNIQUE_MESSAGES = TableSpec(
    "unique_messages",
    StructType([*ENVELOPE_SCHEMA, *columns(filed_at=TIMESTAMP, digest=BinaryType())]),
    ByDay("filed_at"),
    revisited=True,
)

# Messages without a parseable publish time are distributed across this day, which never expires.
_MISSING_TIMESTAMP_SENTINEL = datetime(9999, 12, 31, tzinfo=UTC)


def start_ingest(
    messages: DataFrame,
    warehouse: Warehouse,
    progress: StreamConfig,
    as_of: datetime | None = None,
    checks: Checks = STANDARD_CHECKS,
    clock: IngestClock = Clock.PUBLISHED,
) -> StreamingQuery:
    """Start a stateless stream into the audit and fact tables. Late data is not dropped."""
    warehouse.audit.create()
    warehouse.facts.create()
    return start_foreach_batch(
        triage(messages, as_of, checks, clock, warehouse.facts.spec),
        progress,
        lambda batch_df, batch_id: store_all(batch_df, warehouse, batch_id),
    )


def start_detection(
    messages: DataFrame,
    warehouse: Warehouse,
    progress: StreamConfig,
    as_of: datetime | None = None,
    rules: DetectionRules = STANDARD_RULES,
    sink: Sink | None = None,
) -> StreamingQuery:
    """Statelessly store anomalies and send alerts to ``sink`` (default: the alert directory)."""
    warehouse.anomalies.create()
    return start_foreach_batch(
        find_breaches(decode(messages, as_of), rules),
        progress,
        lambda batch_df, batch_id: store_breaches(batch_df, warehouse, batch_id, sink),
    )


def start_deduplication(
    messages: DataFrame, warehouse: Warehouse, progress: StreamConfig
) -> StreamingQuery:
    """Deduplicate messages into :data:`UNIQUE_MESSAGES`, however late a redelivery arrives.

    The deduplication key is the message ID, publish time and data. Messages without an ID are
    always written. Duplicates are looked up in the output table, so no executor state accumulates.
    Because duplicates share a publish time, each batch is compared only with the stored digests
    for the minutes it covers. Messages without a publish time are assigned a minute by hash.
    """
    table = warehouse.table(UNIQUE_MESSAGES)
    table.prepare()
    dedup_key = F.to_json(F.array("message_id", "publish_time", "data"))
    fallback_micros = F.unix_micros(instant(_MISSING_TIMESTAMP_SENTINEL)) + F.pmod(
        F.xxhash64(dedup_key), F.lit(to_micros(DAY))
    )
    keyed_df = messages.select(
        *ENVELOPE_SCHEMA.fieldNames(),
        F.coalesce(published_at(), F.timestamp_micros(fallback_micros)).alias(
            "filed_at"
        ),
        F.when(F.col("message_id") != "", F.unhex(F.sha2(dedup_key, 256))).alias(
            "digest"
        ),
    )

    def append_unique_messages(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            affected_minutes = get_affected_minutes(batch_df, "filed_at")
            deduplicated_df = (
                batch_df.filter(F.isnotnull("digest"))
                .dropDuplicates(["digest"])
                .join(
                    table.read_around(affected_minutes, without_batch=batch_id),
                    "digest",
                    "left_anti",
                )
            )
            output_df = deduplicated_df.unionByName(batch_df.filter(F.isnull("digest")))
            table.append(output_df, batch_id, rebalance=True, reach=affected_minutes)

    return start_foreach_batch(keyed_df, progress, append_unique_messages)
