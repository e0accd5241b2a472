"""Streaming jobs over stored facts. Results do not depend on arrival order or batch boundaries."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.functions.times import (
    MILLISECOND,
    MINUTE,
    SECOND,
    floor_timestamp,
    interval_index,
)
from tidemill.operators.payments import find_declines_after_errors, select_user_failures
from tidemill.operators.selection import filter_event_types
from tidemill.operators.sensors import merge_latest, to_reading_summaries
from tidemill.operators.services import is_error
from tidemill.rules import STANDARD_ERROR_RATE_RULE, ErrorRateRule
from tidemill.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    LOG,
    STRING,
    TIMESTAMP,
    ByDay,
    ByValue,
    TableSpec,
    columns,
)
from tidemill.scratch import cached
from tidemill.sources.slices import get_affected_minutes
from tidemill.sources.warehouse import Warehouse
from tidemill.streaming.progress import StreamConfig, start_foreach_batch

ERROR_WINDOWS = TableSpec(
    "error_windows",
    columns(
        service=STRING,
        window_start=TIMESTAMP,
        total_logs=BIGINT,
        errors=BIGINT,
        error_rate_pct=DOUBLE,
        alerting=BOOLEAN,
    ),
    ByDay("window_start"),
    revisited=True,
)

DEVICE_STATE = TableSpec(
    "device_state",
    columns(
        device_id=STRING,
        readings=BIGINT,
        last_seen=TIMESTAMP,
        ingested_at=TIMESTAMP,
        temperature_c=DOUBLE,
        humidity_pct=DOUBLE,
        pressure_hpa=DOUBLE,
        battery_pct=BIGINT,
        tier=STRING,
    ),
    ByValue("tier"),
    cluster_by=("device_id",),
)
_FOLDED, _RECENT = "folded", "recent"

USER_FAILURES = TableSpec(
    "user_setbacks",
    columns(user_id=STRING, event_time=TIMESTAMP, is_decline=BOOLEAN, subject=STRING),
    ByDay("event_time"),
    revisited=True,
)

DECLINES_AFTER_ERRORS = TableSpec(
    "declines_after_errors",
    columns(
        user_id=STRING,
        transaction_id=STRING,
        declined_at=TIMESTAMP,
        error_count=BIGINT,
        last_error_at=TIMESTAMP,
    ),
    ByDay("declined_at"),
    revisited=True,
)


def start_error_windows(
    facts: DataFrame,
    warehouse: Warehouse,
    progress: StreamConfig,
    length: timedelta = MINUTE,
    slide: timedelta = 15 * SECOND,
    rule: ErrorRateRule = STANDARD_ERROR_RATE_RULE,
) -> StreamingQuery:
    """Upsert per-service sliding windows into :data:`ERROR_WINDOWS` and flag ``rule`` breaches.

    Windows without errors are also stored, since their counts are needed if an error arrives late.
    """
    if length % slide:
        raise ValueError("the window length must be a multiple of the slide")
    table = warehouse.table(ERROR_WINDOWS)
    table.prepare()
    window = F.window(
        "pane",
        *(f"{duration // MILLISECOND} milliseconds" for duration in (length, slide)),
    )
    total = F.sum("total_logs")
    errors = F.sum("errors")

    def aggregate_windows(counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy("service", "window_start").agg(
            total.alias("total_logs"),
            errors.alias("errors"),
            (100 * errors / total).alias("error_rate_pct"),
            rule.fires(errors, total).alias("alerting"),
        )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        panes_df = batch_df.groupBy(
            "service", floor_timestamp("event_time", slide).alias("pane")
        ).agg(F.count("*").alias("total_logs"), F.count_if(is_error()).alias("errors"))
        with cached(panes_df):
            new_counts_df = panes_df.withColumn("window_start", window["start"]).drop(
                "pane"
            )
            table.revise_around(
                get_affected_minutes(new_counts_df, "window_start"),
                lambda existing_df: aggregate_windows(
                    existing_df.unionByName(new_counts_df, allowMissingColumns=True)
                ),
                batch_id,
            )

    logs_df = filter_event_types(facts, LOG).select(
        "service", "event_time", "log_level"
    )
    return start_foreach_batch(logs_df, progress, process_batch)


def start_device_state(
    facts: DataFrame,
    warehouse: Warehouse,
    progress: StreamConfig,
    max_clock_lead: timedelta = 5 * MINUTE,
) -> StreamingQuery:
    """Track each device's latest reading in :data:`DEVICE_STATE`; see :func:`read_device_state`.

    Each batch appends one row per device it contains. When the appended rows outgrow the rest of
    the table, it is compacted to one row per device. Compaction therefore never costs more than
    the appends did, and the table stays within about twice its compacted size.
    """
    table = warehouse.table(DEVICE_STATE)
    table.prepare()

    def get_tier_size(tier: str) -> int:
        tier_dir = table.location / ByValue.folder(tier)
        return tier_dir.size() if tier_dir.exists() else 0

    def compact(existing_df: DataFrame) -> DataFrame:
        return merge_latest(existing_df).withColumn("tier", F.lit(_FOLDED))

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        tier = _RECENT if get_tier_size(_FOLDED) else _FOLDED
        table.append(merge_latest(batch_df).withColumn("tier", F.lit(tier)), batch_id)
        if get_tier_size(_RECENT) > get_tier_size(_FOLDED):
            table.revise(table.partitions(), compact)

    return start_foreach_batch(
        to_reading_summaries(facts, max_clock_lead), progress, process_batch
    )


def read_device_state(warehouse: Warehouse) -> DataFrame:
    """Return one row per device with its reading count and latest reading."""
    return merge_latest(warehouse.table(DEVICE_STATE).read()).drop("ingested_at")


def start_decline_matching(
    facts: DataFrame,
    warehouse: Warehouse,
    progress: StreamConfig,
    window: timedelta = 5 * MINUTE,
) -> StreamingQuery:
    """Update :data:`DECLINES_AFTER_ERRORS`, whether the error or the decline arrives first.

    Both are appended to :data:`USER_FAILURES`. Each batch recomputes matches only for its own users
    and time ranges, so it may see only some of an existing match's errors. Since a match's error
    count never decreases, keeping the maximum is correct.
    """
    failures_table = warehouse.table(USER_FAILURES)
    matches_table = warehouse.table(DECLINES_AFTER_ERRORS)
    matches_table.prepare()
    time_bucket = interval_index("event_time", window)

    def merge_matches(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id", "transaction_id", "declined_at").agg(
            F.max("error_count").alias("error_count"),
            F.max("last_error_at").alias("last_error_at"),
        )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df.distinct()) as failures_df:
            if not (
                affected_minutes := get_affected_minutes(
                    failures_df, "event_time", window
                )
            ):
                return
            failures_table.append(failures_df, batch_id, rebalance=True)
            candidate_buckets = F.explode(
                F.sequence(time_bucket - 1, time_bucket + 1)
            ).alias("interval")
            affected_keys_df = failures_df.select(
                "user_id", candidate_buckets
            ).distinct()
            candidates_df = (
                failures_table.read_around(affected_minutes)
                .withColumn("interval", time_bucket)
                .join(affected_keys_df, ["user_id", "interval"], "left_semi")
                .drop("interval")
            )
            with cached(candidates_df), cached(
                find_declines_after_errors(candidates_df, window)
            ) as matches_df:
                matches_table.revise_around(
                    get_affected_minutes(matches_df, "declined_at"),
                    lambda existing_df: merge_matches(
                        existing_df.unionByName(matches_df)
                    ),
                    batch_id,
                )

    return start_foreach_batch(select_user_failures(facts), progress, process_batch)
