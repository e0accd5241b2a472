"""Per-minute rollups of the fact table, with deduplication and upsert logic."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.functions.exact import (
    PARTIAL_SUM_SCHEMA,
    exact_partial_sum,
    finalize_mean,
    merge_partial_sums,
    finalize_sum,
)
from tidemill.functions.times import HOUR, MINUTE, floor_timestamp, instant
from tidemill.operators.selection import filter_event_types, filter_since
from tidemill.schemas import (
    BIGINT,
    DOUBLE,
    EVENT_TYPES,
    LOG,
    PAYMENT,
    ROLLUPS,
    SENSOR,
    columns,
)

ROLLUP_KEY = ("event_type", "window_start", "region", "entity_id")
MEASURES = tuple(
    name for name in ROLLUPS.columns if name not in (*ROLLUP_KEY, "computed_at")
)

SUMMED_COLUMNS = (
    "temperature_c",
    "humidity_pct",
    "pressure_hpa",
    "latency_ms",
    "amount_usd",
)

# Per-minute partial aggregates that can be updated incrementally with more facts.
PARTIAL_ROLLUP_SCHEMA = StructType(
    [
        *(ROLLUPS.schema[name] for name in ROLLUP_KEY),
        *columns(events=BIGINT, failures=BIGINT, coldest=DOUBLE, hottest=DOUBLE),
        *columns(**dict.fromkeys(SUMMED_COLUMNS, PARTIAL_SUM_SCHEMA)),
    ]
)


def prepare_rollup_inputs(facts: DataFrame) -> DataFrame:
    """Add the rollup key and a ``failed`` flag, and null out other event types' measures."""
    is_sensor, is_log, is_payment = (
        F.col("event_type") == t for t in (SENSOR, LOG, PAYMENT)
    )
    return filter_event_types(facts, *EVENT_TYPES).withColumns(
        {
            "window_start": floor_timestamp("event_time", MINUTE),
            "entity_id": F.when(is_sensor, F.col("device_id"))
            .when(is_log, F.col("service"))
            .otherwise(F.col("payment_method")),
            "failed": F.when(is_log, F.col("log_level") == "ERROR").when(
                is_payment, F.col("status") == "declined"
            ),
            "temperature_c": F.when(is_sensor, F.col("temperature_c")),
            "humidity_pct": F.when(is_sensor, F.col("humidity_pct")),
            "pressure_hpa": F.when(is_sensor, F.col("pressure_hpa")),
            "latency_ms": F.when(is_log, F.col("latency_ms")),
            "amount_usd": F.when(is_payment, F.col("amount_usd")),
        }
    )


def compute_partial_rollups(inputs: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the output of :func:`prepare_rollup_inputs` to one partial rollup per key.

    The result has the columns of :data:`PARTIAL_ROLLUP_SCHEMA`, plus ``extra_aggs``.
    """
    return inputs.groupBy(*ROLLUP_KEY).agg(
        F.count("*").alias("events"),
        F.count_if("failed").alias("failures"),
        F.min("temperature_c").alias("coldest"),
        F.max("temperature_c").alias("hottest"),
        *(exact_partial_sum(name).alias(name) for name in SUMMED_COLUMNS),
        *extra_aggs,
    )


def merge_partials(partials: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Merge partial rollups into one per key."""
    return partials.groupBy(*ROLLUP_KEY).agg(
        F.sum("events").alias("events"),
        F.sum("failures").alias("failures"),
        F.min("coldest").alias("coldest"),
        F.max("hottest").alias("hottest"),
        *(merge_partial_sums(name).alias(name) for name in SUMMED_COLUMNS),
        *extra_aggs,
    )


def finish_minutes(partials: DataFrame, computed_at: Column) -> DataFrame:
    """Finalize partial rollups into minute rollup rows.

    Revenue includes declined payments and ignores currency. Measures that belong to other event
    types are null, not zero.
    """
    event_type = F.col("event_type")
    event_count = F.col("events")
    return partials.select(
        *ROLLUP_KEY,
        event_count.alias("event_count"),
        finalize_mean("temperature_c").alias("avg_temperature_c"),
        F.round("coldest", 2).alias("min_temperature_c"),
        F.round("hottest", 2).alias("max_temperature_c"),
        finalize_mean("humidity_pct").alias("avg_humidity_pct"),
        finalize_mean("pressure_hpa").alias("avg_pressure_hpa"),
        F.when(event_type != SENSOR, F.col("failures")).alias("error_count"),
        finalize_mean("latency_ms").alias("avg_latency_ms"),
        finalize_sum("amount_usd").alias("total_amount_usd"),
        F.when(event_type == PAYMENT, event_count).alias("txn_count"),
        computed_at.alias("computed_at"),
    )


def aggregate_minutes(inputs: DataFrame, computed_at: Column) -> DataFrame:
    """Roll up the output of :func:`prepare_rollup_inputs` in one shuffle.

    ``computed_at`` must be a constant or an aggregate expression.
    """
    partials = compute_partial_rollups(inputs, computed_at.alias("computed_at"))
    return finish_minutes(partials, F.col("computed_at"))


def compute_minute_rollups(
    facts: DataFrame,
    as_of: datetime | None,
    bound: datetime | None = None,
    event_types: Sequence[str] = EVENT_TYPES,
) -> DataFrame:
    """Aggregate the facts at or after ``bound`` by event type, minute, region and entity.

    The entity is the device for sensors, the service for logs and the method for payments.
    """
    filtered = filter_since(
        filter_event_types(facts, *event_types), "event_time", bound
    )
    return aggregate_minutes(prepare_rollup_inputs(filtered), instant(as_of))


def get_latest_per_key(
    rollups: DataFrame, keys: Sequence[str] = ROLLUP_KEY
) -> DataFrame:
    """Deduplicate rollups, keeping the most recently computed row for each key intact.

    Ties go to the greatest measures in column order, so the result is independent of input order.
    Spark also applies the rank limit before the shuffle, so duplicate keys do not cause skew.
    """
    order_cols = [
        name for name in ("computed_at", *MEASURES, *ROLLUP_KEY) if name not in keys
    ]
    window_spec = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, order_cols))
    ranked = rollups.withColumn("rank", F.row_number().over(window_spec))
    return ranked.filter("rank = 1").select(*ROLLUPS.columns)


def merge_rollups(
    stored: DataFrame, fresh: DataFrame, bound: datetime | None = None
) -> DataFrame:
    """Upsert ``fresh`` into ``stored``. ``fresh`` must have no rows before ``bound``.

    At or after the bound, the most recently computed row per key is kept, preferring ``fresh`` on
    ties. Earlier rows pass through unchanged, without a shuffle. Each row gets an ``outcome``:
    ``inserted`` or ``replaced`` if it came from ``fresh``, and ``kept`` if from ``stored``.
    """
    in_merge_range = (
        F.lit(True) if bound is None else F.col("window_start") >= instant(bound)
    )
    stored = stored.select(*ROLLUPS.columns)
    fresh = fresh.select(*ROLLUPS.columns)
    outcome = (
        F.when(~F.col("winner.is_fresh"), "kept")
        .when(F.col("only_fresh"), "inserted")
        .otherwise("replaced")
    )
    merged = (
        stored.filter(in_merge_range)
        .withColumn("is_fresh", F.lit(False))
        .union(fresh.withColumn("is_fresh", F.lit(True)))
        .groupBy(*ROLLUP_KEY)
        .agg(
            F.max(F.struct("computed_at", "is_fresh", *MEASURES)).alias("winner"),
            F.every("is_fresh").alias("only_fresh"),
        )
        .select(*ROLLUP_KEY, "winner.*", outcome.alias("outcome"))
        .drop("is_fresh")
    )
    return (
        stored.filter(~in_merge_range)
        .withColumn("outcome", F.lit("kept"))
        .unionByName(merged)
    )


def aggregate_to_hours(rollups: DataFrame) -> DataFrame:
    """Aggregate the latest minute rollups by hour. Means are weighted by event count."""

    def sum_column(name: str) -> Column:
        return F.sum(name).alias(name)

    def weighted_mean(name: str) -> Column:
        weight = F.when(
            F.isnotnull(name) & (F.col("event_count") > 0), F.col("event_count")
        )
        return (F.sum(F.col(name) * weight) / F.sum(weight)).alias(name)

    hour_start = floor_timestamp("window_start", HOUR).alias("hour_start")
    return (
        get_latest_per_key(rollups)
        .groupBy("event_type", hour_start, "region", "entity_id")
        .agg(
            F.count("*").alias("minutes"),
            sum_column("event_count"),
            weighted_mean("avg_temperature_c"),
            F.min("min_temperature_c").alias("min_temperature_c"),
            F.max("max_temperature_c").alias("max_temperature_c"),
            weighted_mean("avg_humidity_pct"),
            weighted_mean("avg_pressure_hpa"),
            sum_column("error_count"),
            weighted_mean("avg_latency_ms"),
            sum_column("total_amount_usd"),
            sum_column("txn_count"),
        )
    )


def find_drift(facts: DataFrame, rollups: DataFrame) -> DataFrame:
    """Reconcile stored rollup counts with the facts. Return missing, orphaned or differing keys."""

    def select_counts(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            F.struct(*ROLLUP_KEY).alias("key"),
            F.struct("event_count", "error_count").alias(alias),
        )

    # A struct join key is null-safe, unlike a join on the individual columns.
    joined = select_counts(compute_minute_rollups(facts, as_of=None), "fact").join(
        select_counts(get_latest_per_key(rollups), "stored"), "key", "full"
    )
    finding = (
        F.when(F.isnull("stored"), "missing")
        .when(F.isnull("fact"), "orphaned")
        .otherwise("different")
    )
    return joined.filter(~F.equal_null("fact", "stored")).select(
        "key.*",
        finding.alias("finding"),
        F.col("fact.event_count").alias("fact_events"),
        F.col("fact.error_count").alias("fact_errors"),
        F.col("stored.event_count").alias("stored_events"),
        F.col("stored.error_count").alias("stored_errors"),
    )
