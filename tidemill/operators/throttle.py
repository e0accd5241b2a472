"""Throttle alert storms to one alert per cooldown period, with a count of suppressed anomalies.

Each alert time depends on the previous one, so a key must be scanned sequentially. However, a gap
of a full cooldown resets the state, so the sessions (*storms*) between gaps are independent.

To avoid sending a whole dense storm to one task, its anomalies are first grouped into one-second
buckets (the ``pack`` column), and dense buckets are summarized by their first and last timestamp.
A bucket is only needed in full if a cooldown expires inside it. Those few buckets are expanded, and
the scan is repeated until no more need expanding.
"""

from collections.abc import Iterable, Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.times import (
    MINUTE,
    SECOND,
    elapsed_micros,
    interval_index,
    to_micros,
)
from tidemill.operators.alerts import is_severe
from tidemill.operators.selection import create_empty_df
from tidemill.operators.skew import join_group_aggregates
from tidemill.schemas import ANOMALIES, BIGINT, BOOLEAN, STRING, columns
from tidemill.scratch import cached, materialize
from tidemill.workers import distribute_package

ALERT_KEY = ("event_type", "entity_id", "anomaly_type")
ALERT_PAUSE = 5 * MINUTE
DENSE_BUCKET_THRESHOLD = 200

# Scan output schema: an alert and its bucket. The time may be an estimate in a summarized bucket.
_STEP = columns(
    **dict.fromkeys(ALERT_KEY, STRING), pack=BIGINT, at=BIGINT, guessed=BOOLEAN
)


def throttle_alerts(
    anomalies: DataFrame,
    cooldown: timedelta = ALERT_PAUSE,
    existing_alerts: DataFrame | None = None,
    crowded_pack: int = DENSE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Emit at most one alert per entity and anomaly type in each ``cooldown`` period.

    The earliest severe anomaly triggers an alert and suppresses those within ``cooldown``; the next
    one after that triggers a new alert. ``existing_alerts`` from earlier anomalies are merged in
    with their counts.
    """
    df = anomalies.filter(is_severe()).select(
        *ALERT_KEY, "timestamp", "severity", F.lit(1).cast("long").alias("rows")
    )
    if existing_alerts is not None:
        row_count = F.col("suppressed") + 1
        df = df.union(
            existing_alerts.select(
                *ALERT_KEY, "alerted_at", "worst_severity", row_count
            )
        )
    with_alerts = _with_nearby_alerts(
        df, compute_alert_times(df, cooldown, crowded_pack), cooldown
    )
    latest_alert_time = F.array_max(
        F.filter("alerts", lambda ts: ts <= F.col("timestamp"))
    )
    is_critical = F.max(F.col("severity") == "CRITICAL")
    return with_alerts.groupBy(*ALERT_KEY, latest_alert_time.alias("alerted_at")).agg(
        (F.sum("rows") - 1).alias("suppressed"),
        F.when(is_critical, "CRITICAL").otherwise("HIGH").alias("worst_severity"),
    )


def get_most_severe_per_timestamp(severe_anomalies: DataFrame) -> DataFrame:
    """Deduplicate by key and timestamp, preferring critical anomalies, then the highest values."""
    is_critical = F.col("severity") == "CRITICAL"
    sort_key = F.struct(
        is_critical, "raw_value", "threshold", "description", "region", "severity"
    )
    most_severe = severe_anomalies.groupBy(*ALERT_KEY, "timestamp").agg(
        F.max(sort_key).alias("best")
    )
    return most_severe.select(*ALERT_KEY, "timestamp", "best.*").select(
        *ANOMALIES.columns
    )


def select_alerting_anomalies(
    candidates: DataFrame, sent_alerts: DataFrame, cooldown: timedelta
) -> DataFrame:
    """Select the rows from :func:`get_most_severe_per_timestamp` that should trigger an alert.

    They are at least ``cooldown`` apart from each other and from the key's ``sent_alerts``.
    """
    is_suppressed = F.exists(
        "alerts",
        lambda ts: F.abs(elapsed_micros(ts, "timestamp")) < to_micros(cooldown),
    )
    eligible = _with_nearby_alerts(candidates, sent_alerts, cooldown).filter(
        ~F.coalesce(is_suppressed, F.lit(False))
    )
    alerting = candidates.join(
        compute_alert_times(eligible, cooldown), [*ALERT_KEY, "timestamp"], "left_semi"
    )
    return alerting.select(*ANOMALIES.columns)


def compute_alert_times(
    df: DataFrame, cooldown: timedelta, crowded_pack: int = DENSE_BUCKET_THRESHOLD
) -> DataFrame:
    """Return each key's first ``timestamp``, then the first at least ``cooldown`` later, etc."""
    distribute_package(df.sparkSession)
    bucket_key = [*ALERT_KEY, "pack"]
    cooldown_micros = to_micros(cooldown)
    is_summarized = (F.size("at") > crowded_pack) & F.isnull("guessed")
    expanded_buckets = create_empty_df(df.sparkSession, _STEP).select(
        *bucket_key, "guessed"
    )
    with cached(_bucket_by_storm(df, cooldown)) as buckets:
        while True:
            alerts = materialize(
                buckets.join(expanded_buckets, bucket_key, "left")
                .withColumn("summarized", is_summarized)
                .withColumn(
                    "at", F.expr("if(summarized, array(at[0], element_at(at, -1)), at)")
                )
                .repartition(*ALERT_KEY, "storm")
                .sortWithinPartitions(*ALERT_KEY, F.col("at")[0])
                .mapInArrow(
                    lambda batches: _scan_alert_times(batches, cooldown_micros), _STEP
                )
            )
            unresolved_buckets = alerts.filter("guessed").select(
                *expanded_buckets.columns
            )
            if unresolved_buckets.isEmpty():
                return alerts.select(
                    *ALERT_KEY, F.timestamp_micros("at").alias("timestamp")
                )
            expanded_buckets = expanded_buckets.union(unresolved_buckets.distinct())


def _with_nearby_alerts(
    df: DataFrame, alerts: DataFrame, cooldown: timedelta
) -> DataFrame:
    """Add ``alerts``: the key's alert times in the same or an adjacent cooldown-length interval."""
    interval = interval_index("timestamp", cooldown)
    exploded = alerts.withColumn(
        "interval", F.explode(F.sequence(interval - 1, interval + 1))
    )
    alert_times = exploded.groupBy(*ALERT_KEY, "interval").agg(
        F.collect_set("timestamp").alias("alerts")
    )
    return join_group_aggregates(
        df.withColumn("interval", interval),
        alert_times,
        [*ALERT_KEY, "interval"],
        "left",
    )


def _bucket_by_storm(df: DataFrame, cooldown: timedelta) -> DataFrame:
    """Collect sorted, distinct epoch microseconds per key and bucket, with the storm's start time.

    A gap between storms cannot fit inside a cooldown-length interval, so only the first and last
    timestamp of each interval are compared.
    """
    interval_key = [*ALERT_KEY, "interval"]
    bucketed = df.withColumns(
        {
            "at": F.unix_micros("timestamp"),
            "interval": interval_index("timestamp", cooldown),
            "pack": interval_index("timestamp", min(SECOND, cooldown)),
        }
    )
    bounds = bucketed.groupBy(*interval_key).agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    window = Window.partitionBy(*ALERT_KEY).orderBy("interval")
    first_time = F.col("first")
    is_same_storm = first_time - F.lag("last").over(window) < to_micros(cooldown)
    storm_starts = bounds.withColumn(
        "storm", F.when(is_same_storm, None).otherwise(first_time)
    )
    storms = storm_starts.select(
        *interval_key, F.max("storm").over(window).alias("storm")
    )
    buckets = bucketed.groupBy(*interval_key, "pack").agg(
        F.sort_array(F.collect_set("at")).alias("at")
    )
    return buckets.join(storms, interval_key)


def _scan_alert_times(
    batches: Iterable[pa.RecordBatch], cooldown_micros: int
) -> Iterator[pa.RecordBatch]:
    """Find successive alert times for all storms in each batch using vectorized binary search."""
    previous_expiry = 0
    for batch in batches:
        times = batch["at"].flatten().to_numpy()
        bucket_sizes = batch["at"].value_lengths().to_numpy()
        bucket_starts = bucket_sizes.cumsum() - bucket_sizes
        is_storm_start = times[bucket_starts] == batch["storm"].to_numpy()
        storm_starts = np.union1d(0, bucket_starts[is_storm_start])
        storm_ends = np.append(storm_starts[1:], len(times))
        expiry = times[storm_starts]
        if not is_storm_start[0]:
            expiry[0] = previous_expiry

        # Offset the storms into one ascending array so that a single search covers all of them.
        deltas = np.diff(times, prepend=0)
        deltas[storm_starts] = 1
        shifted_times = deltas.cumsum()
        offsets = shifted_times[storm_starts] - times[storm_starts]
        is_summarized = batch["summarized"].to_numpy(zero_copy_only=False)
        active, results = np.arange(len(storm_starts)), []
        while len(active):
            idx = np.maximum(
                shifted_times.searchsorted(expiry[active] + offsets[active]),
                storm_starts[active],
            )
            active, idx = (
                active[idx < storm_ends[active]],
                idx[idx < storm_ends[active]],
            )
            bucket_idx = bucket_starts.searchsorted(idx, "right") - 1
            is_estimate = (
                is_summarized[bucket_idx]
                & (idx > bucket_starts[bucket_idx])
                & (times[idx] > expiry[active])
            )
            alert_times = np.where(is_estimate, expiry[active], times[idx])
            expiry[active] = alert_times + cooldown_micros
            results.append((bucket_idx, alert_times, is_estimate))
        previous_expiry = expiry[-1]
        bucket_idx, alert_times, is_estimate = map(np.concatenate, zip(*results))
        bucket_keys = batch.select([*ALERT_KEY, "pack"]).take(bucket_idx)
        yield pa.record_batch(
            [*bucket_keys.columns, alert_times, is_estimate], _STEP.names
        )
