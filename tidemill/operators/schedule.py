"""Simulation of scheduled rollup runs from a run log, computed for all runs at once.

A run recomputes every minute at or after its bound (``fired_at - lookback`` floored to the minute)
from the facts ingested so far. The last run to cover a minute sees every fact that earlier runs
saw. The result therefore needs only a single lookup from each minute to its last run, and no run
has to be replayed.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_timestamp,
    interval_index,
    to_micros,
)
from tidemill.operators.rollups import aggregate_minutes, prepare_rollup_inputs
from tidemill.operators.skew import join_lookup

LOOKBACK = 2 * MINUTE


def simulate_scheduled_rollups(
    facts: DataFrame, run_log: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the rollup table after all runs in ``run_log``, starting from an empty table."""
    covered = _with_last_run(facts, run_log, lookback).filter(
        F.col("ingested_at") <= F.col("last_run")
    )
    return aggregate_minutes(
        prepare_rollup_inputs(covered), computed_at=F.max("last_run")
    )


def compute_schedule_coverage(
    facts: DataFrame, run_log: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Count covered facts, and missed facts by reason, per hour and event type.

    A fact is ``too_late`` if even a run at its ingestion time would not have covered its minute.
    It is ``no_run`` if it arrived in time but no run fired before its minute left the lookback.
    """
    is_late = _first_minute_of_run("ingested_at", lookback) > F.col("minute")
    is_covered = F.coalesce(F.col("ingested_at") <= F.col("last_run"), F.lit(False))
    return (
        _with_last_run(facts, run_log, lookback)
        .groupBy(floor_timestamp("event_time", HOUR).alias("hour_start"), "event_type")
        .agg(
            F.count("*").alias("facts"),
            F.count_if(is_covered).alias("covered"),
            F.count_if(is_late).alias("too_late"),
            F.count_if(~is_covered & ~is_late).alias("no_run"),
        )
    )


def _first_minute_of_run(time_col: str, lookback: timedelta) -> Column:
    return interval_index(
        F.timestamp_micros(F.unix_micros(time_col) - to_micros(lookback)), MINUTE
    )


def _with_last_run(
    facts: DataFrame, run_log: DataFrame, lookback: timedelta
) -> DataFrame:
    """Add each fact's ``minute`` index and ``last_run``, the last run to cover that minute."""
    facts = facts.withColumn("minute", interval_index("event_time", MINUTE))
    runs = run_log.select(
        _first_minute_of_run("fired_at", lookback).alias("minute"), "fired_at"
    )
    day = F.floor(F.col("minute") / (DAY // MINUTE))
    same_day_run = F.max("fired_at").over(Window.partitionBy(day).orderBy("minute"))
    # Collect each day's last run. The list stays small regardless of the number of facts.
    daily = runs.groupBy(day.alias("day")).agg(F.max("fired_at").alias("fired_at"))
    daily_last_runs = daily.agg(F.collect_list(F.struct("day", "fired_at"))).scalar()
    earlier_day_run = F.array_max(F.filter("closing_runs", lambda run: run.day < day))[
        "fired_at"
    ]
    last_runs = (
        runs.unionByName(facts.select("minute"), allowMissingColumns=True)
        .groupBy("minute")
        .agg(F.max("fired_at").alias("fired_at"))
        .withColumn("closing_runs", daily_last_runs)
        .select("minute", F.coalesce(same_day_run, earlier_day_run).alias("last_run"))
        .filter(F.isnotnull("last_run"))
    )
    return join_lookup(facts, last_runs, "minute", "left")
