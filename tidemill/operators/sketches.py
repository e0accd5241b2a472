"""Approximate statistics from mergeable sketches, whose size does not grow with the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.times import MILLISECOND, elapsed, utc_date
from tidemill.operators.selection import (
    estimate_size_bytes,
    filter_event_types,
    filter_not_null,
)
from tidemill.schemas import LOG

# A quantile sketch is exact up to this many values; beyond that, its rank error is about 0.07%.
QUANTILE_SKETCH_SIZE = 4096

_MERGE_GROUPS = 256
# Smaller inputs have fewer splits than merge groups, so they gain nothing from a second stage.
ONE_STEP_BYTES = 256 << 20


def latency_percentiles(
    facts: DataFrame, sketch_size: int = QUANTILE_SKETCH_SIZE
) -> DataFrame:
    """Estimate latency percentiles 0 to 100 for each service.

    The minimum and maximum are exact, and every value is an observed latency (no interpolation).
    """
    sketches = aggregate_two_stage(
        filter_not_null(filter_event_types(facts, LOG), "latency_ms").select(
            "service", "latency_ms"
        ),
        ["service"],
        samples=("count(*)", "sum(samples)"),
        least=("min(latency_ms)", "min(least)"),
        greatest=("max(latency_ms)", "max(greatest)"),
        sketch=quantile_sketch("latency_ms", sketch_size),
    )
    estimates = quantiles([percentile / 100 for percentile in range(1, 100)])
    exploded = F.posexplode(F.concat(F.array("least"), estimates, F.array("greatest")))
    percentiles = sketches.select(
        "service", "samples", exploded.alias("percentile", "latency_ms")
    )
    return percentiles.select("service", "percentile", "samples", "latency_ms")


def lag_percentiles(
    facts: DataFrame, sketch_size: int = QUANTILE_SKETCH_SIZE
) -> DataFrame:
    """Estimate ingestion lag percentiles in milliseconds, per ingestion date and event type.

    The counts and the maximum are exact.
    """
    lag = elapsed("event_time", "ingested_at", MILLISECOND).alias("lag")
    sketches = aggregate_two_stage(
        facts.select(utc_date("ingested_at").alias("day"), "event_type", lag),
        ["day", "event_type"],
        events=("count(*)", "sum(events)"),
        sub_second=("count_if(lag < 1000)", "sum(sub_second)"),
        max_lag_ms=("max(lag)", "max(max_lag_ms)"),
        sketch=quantile_sketch("lag", sketch_size),
    )
    probabilities = {"p50_lag_ms": 0.5, "p95_lag_ms": 0.95, "p99_lag_ms": 0.99}
    estimates = quantiles(list(probabilities.values()))
    return sketches.withColumns(
        {name: estimates[i] for i, name in enumerate(probabilities)}
    ).drop("sketch")


def active_users(facts: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate daily and rolling seven-day distinct user counts.

    The facts are scanned once to build a HyperLogLog sketch per day, and each sketch is merged into
    the seven windows that include it. The standard error is about ``1.04 / sqrt(2 ** precision)``.
    """
    daily_sketches = aggregate_two_stage(
        facts.filter(F.col("user_id") != "").select(
            utc_date("event_time").alias("day"), "user_id"
        ),
        ["day"],
        events=("count(*)", "sum(events)"),
        users=(f"hll_sketch_agg(user_id, {precision})", "hll_union_agg(users)"),
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            F.max(F.when(is_same_day, F.col("events"))).alias("events"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("users"))).alias(
                "users_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_7d"),
        )
        .filter(F.isnotnull("events"))
    )


def find_heavy_hitters(
    anomalies: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find entities with at least ``min_share`` of all anomalies, using a frequent-items sketch.

    No entity below ``min_share - tolerance`` is returned. With k counters, the sketch's error is
    under 3.5/k of the total row count, and k is chosen to keep it below half the tolerance.
    """
    threshold = min_share - tolerance / 2
    num_counters = round(8 / tolerance)
    max_items = round(2 / threshold)
    entity = F.concat_ws(" ", F.hex("event_type"), "entity_id").alias("entity")
    sketch = aggregate_two_stage(
        anomalies.select(F.lit(True).alias("everything"), entity),
        ["everything"],
        total_anomalies=("count(*)", "sum(total_anomalies)"),
        sketch=(
            f"approx_top_k_accumulate(entity, {num_counters})",
            f"approx_top_k_combine(sketch, {num_counters})",
        ),
    )
    parts = F.split("item", " ", 2)
    return (
        sketch.select(
            "total_anomalies",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_items})")),
        )
        .filter(F.col("count") >= threshold * F.col("total_anomalies"))
        .select(
            F.unhex(parts[0]).cast("string").alias("event_type"),
            parts[1].alias("entity_id"),
            F.col("count").alias("estimated_count"),
            "total_anomalies",
        )
    )


def aggregate_two_stage(
    df: DataFrame,
    keys: Sequence[str],
    **aggregations: tuple[Column | str, Column | str],
) -> DataFrame:
    """Aggregate in two stages, given a (partial, merge) pair of Columns or SQL for each output.

    Every input split produces a sketch for each hot key. Merging them in groups first keeps a
    single task from receiving the sketches of all splits. Small inputs use only the first stage.
    """

    def build_exprs(stage: int) -> list[Column]:
        exprs = {name: pair[stage] for name, pair in aggregations.items()}
        return [
            (F.expr(x) if isinstance(x, str) else x).alias(name)
            for name, x in exprs.items()
        ]

    if estimate_size_bytes(df) < ONE_STEP_BYTES:
        return df.groupBy(*keys).agg(*build_exprs(0))
    salted = df.withColumn("_group", F.spark_partition_id() % _MERGE_GROUPS)
    return (
        salted.groupBy(*keys, "_group")
        .agg(*build_exprs(0))
        .groupBy(*keys)
        .agg(*build_exprs(1))
    )


def quantile_sketch(column: str, size: int) -> tuple[str, str]:
    """Return the :func:`aggregate_two_stage` expressions for a KLL sketch of a bigint column."""
    return (
        f"kll_sketch_agg_bigint({column}, {size})",
        f"kll_merge_agg_bigint(sketch, {size})",
    )


def quantiles(probabilities: Sequence[float]) -> Column:
    """Return the quantiles at ``probabilities`` from the ``sketch`` column (must be non-empty)."""
    ranks = ", ".join(f"{probability}D" for probability in probabilities)
    return F.expr(f"kll_sketch_get_quantile_bigint(sketch, array({ranks}))")
