"""Service health from application logs: error bursts, frequent errors and request traces."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.text import extract_error_pattern
from tidemill.functions.times import (
    HOUR,
    MINUTE,
    elapsed_micros,
    floor_datetime,
    floor_timestamp,
    instant,
    interval_index,
    to_micros,
)
from tidemill.operators.ordered import with_trailing
from tidemill.operators.rollups import get_latest_per_key
from tidemill.operators.selection import (
    filter_event_types,
    filter_since,
    filter_not_null,
)
from tidemill.operators.skew import HOT_KEY_ROWS
from tidemill.rules import STANDARD_ERROR_RATE_RULE, ErrorRateRule
from tidemill.schemas import LOG


def is_error() -> Column:
    """Return a null-safe predicate that matches ERROR-level logs."""
    return F.equal_null("log_level", F.lit("ERROR"))


def error_bursts(
    facts: DataFrame,
    window: timedelta = MINUTE,
    rule: ErrorRateRule = STANDARD_ERROR_RATE_RULE,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return the error timestamps at which ``rule`` fires on the service's trailing ``window``."""
    logs = filter_not_null(filter_event_types(facts, LOG), "service")
    timestamp_counts = logs.groupBy("service", "event_time").agg(
        F.count("*").alias("logs"), F.count_if(is_error()).alias("errors")
    )
    rolling_counts = with_trailing(
        timestamp_counts,
        "service",
        "event_time",
        {"logs": "sum", "errors": "sum"},
        window,
        closed="right",
        task_rows=hot_key_rows,
    )
    total = F.col("trailing_logs")
    errors = F.col("trailing_errors")
    return rolling_counts.filter(
        (F.col("errors") > 0) & rule.fires(errors, total)
    ).select(
        "service",
        "event_time",
        total.alias("window_logs"),
        errors.alias("window_errors"),
        (100 * errors / total).alias("error_rate_pct"),
    )


def rank_frequent_errors(facts: DataFrame, per_service: int = 5) -> DataFrame:
    """Return the top ``per_service`` error patterns for each service, ranked by frequency."""
    rank_window = Window.partitionBy("service").orderBy(
        F.desc("occurrences"), "pattern"
    )
    return (
        filter_event_types(facts, LOG)
        .filter(is_error())
        .groupBy("service", extract_error_pattern(F.col("message")).alias("pattern"))
        .agg(
            F.count("*").alias("occurrences"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= per_service)
        .select("service", "rank", "pattern", "occurrences", "first_seen", "last_seen")
    )


def build_dense_series(
    rollups: DataFrame, as_of: datetime, lookback: timedelta = 2 * HOUR
) -> DataFrame:
    """Build one row per known service and minute of ``lookback``, zero-filling missing counts.

    The error rate uses a five-minute rolling window, which includes data from before the first
    output minute.
    """
    warmup_minutes = 4
    last_minute = floor_datetime(as_of, MINUTE)
    first_minute = floor_datetime(last_minute - lookback, MINUTE) + MINUTE
    start = first_minute - warmup_minutes * MINUTE

    logs = filter_not_null(filter_event_types(rollups, LOG), "entity_id")
    in_range = filter_since(logs, "window_start", start).filter(
        F.col("window_start") < instant(last_minute + MINUTE)
    )
    minute = floor_timestamp("window_start", MINUTE).alias("minute")
    counts = get_latest_per_key(in_range).select(
        "entity_id", minute, "event_count", "error_count"
    )
    minute_sequence = F.sequence(
        F.unix_micros(instant(start)),
        F.unix_micros(instant(last_minute)),
        F.lit(to_micros(MINUTE)),
    )
    time_spine = (
        logs.select("entity_id")
        .distinct()
        .withColumn("minute", F.explode(minute_sequence))
        .withColumn("minute", F.timestamp_micros("minute"))
    )

    window = (
        Window.partitionBy("service").orderBy("minute").rowsBetween(-warmup_minutes, 0)
    )
    rate = F.try_divide(
        100 * F.sum("error_count").over(window), F.sum("event_count").over(window)
    )
    return (
        counts.unionByName(time_spine, allowMissingColumns=True)
        .fillna(0)
        .groupBy(F.col("entity_id").alias("service"), "minute")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.sum("error_count").alias("error_count"),
        )
        .withColumn("error_rate_5m_pct", rate)
        .filter(F.col("minute") >= instant(first_minute))
    )


def select_request_logs(facts: DataFrame) -> DataFrame:
    """Select the logs that have a request ID, with their timestamp, service and ``failed`` flag.

    Logs with the same request ID, timestamp and service form one hop. Hops are ordered by
    timestamp, then service.
    """
    return (
        filter_event_types(facts, LOG)
        .filter(F.col("request_id") != "")
        .select(
            "request_id",
            "event_time",
            F.coalesce("service", F.lit("unknown")).alias("service"),
            is_error().alias("failed"),
        )
    )


def trace_requests(facts: DataFrame) -> DataFrame:
    """Return one row per request with its duration, service path and first failed service.

    Hops are pre-aggregated into per-minute path segments to limit skew. If a faulty client reuses
    one request ID, its logs are spread across tasks and only the segments reach a single task.
    """
    hop = F.struct("event_time", "service")
    segments = (
        select_request_logs(facts)
        .groupBy("request_id", interval_index("event_time", MINUTE))
        .agg(
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.sort_array(F.collect_set(hop)).alias("hops"),
            F.collect_set(F.when(F.col("failed"), hop)).alias("failures"),
        )
    )
    segment = F.struct("started_at", F.array_join("hops.service", ">").alias("path"))
    return segments.groupBy("request_id").agg(
        F.min("started_at").alias("started_at"),
        elapsed_micros(F.min("started_at"), F.max("ended_at")).alias("duration_us"),
        F.sum(F.size("hops")).alias("hops"),
        F.sum(F.size("failures")).alias("failed_hops"),
        F.array_join(F.sort_array(F.collect_list(segment))["path"], ">").alias(
            "service_path"
        ),
        F.min(F.array_min("failures"))["service"].alias("first_failed_service"),
    )
