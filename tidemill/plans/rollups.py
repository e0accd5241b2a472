"""Queries that build, refresh, backfill and reconcile the minute rollups."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemill.functions.times import DAY, floor_datetime
from tidemill.jobs import rollups as jobs
from tidemill.operators import rollups, schedule
from tidemill.operators.schedule import LOOKBACK
from tidemill.plans import inputs
from tidemill.plans.inputs import DEFAULT_AS_OF
from tidemill.schemas import LOG, PAYMENT, SENSOR
from tidemill.scratch import cached
from tidemill.sources.tables import Table


def rollup_all(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    bound: datetime | None = None,
) -> DataFrame:
    """Aggregate sensor readings, logs and payments by minute, region and entity into one table."""
    return rollups.compute_minute_rollups(inputs.facts(spark, data_dir), as_of, bound)


def rollup_iot(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    bound: datetime | None = None,
) -> DataFrame:
    """Aggregate temperature, humidity and pressure by minute, region and device."""
    return rollups.compute_minute_rollups(
        inputs.facts(spark, data_dir), as_of, bound, [SENSOR]
    )


def rollup_logs(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    bound: datetime | None = None,
) -> DataFrame:
    """Compute error counts and average latency by minute, region and service."""
    return rollups.compute_minute_rollups(
        inputs.facts(spark, data_dir), as_of, bound, [LOG]
    )


def rollup_transactions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    bound: datetime | None = None,
) -> DataFrame:
    """Aggregate revenue and declines by minute, region and payment method."""
    return rollups.compute_minute_rollups(
        inputs.facts(spark, data_dir), as_of, bound, [PAYMENT]
    )


def latest_rollup_per_key(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = rollups.ROLLUP_KEY
) -> DataFrame:
    """Return the latest rollup per key, dropping duplicates from overlapping or retried runs."""
    return rollups.get_latest_per_key(inputs.rollups(spark, data_dir), keys)


def hourly_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored minute rollups by hour to support long lookback windows."""
    return rollups.aggregate_to_hours(inputs.rollups(spark, data_dir))


def rollup_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored rollups against the facts and return minutes that need a backfill."""
    return rollups.find_drift(
        inputs.facts(spark, data_dir), inputs.rollups(spark, data_dir)
    )


def refresh_rollups(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Run the scheduled rollup job once on a copy of the rollup table and return all rows."""
    table = _copy_rollups_table(spark, data_dir)
    jobs.refresh_rollups(inputs.facts(spark, data_dir), table, as_of, lookback)
    return table.read()


def backfill_rollups(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Backfill a copy of the rollup table from the facts; return each row with its ``outcome``."""
    table = _copy_rollups_table(spark, data_dir)
    return jobs.backfill_rollups(inputs.facts(spark, data_dir), table, as_of, lookback)


def sink_rollup_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Upsert rollups from today onward into a copy of the rollup table and return those days."""
    table = _copy_rollups_table(spark, data_dir)
    day_start = floor_datetime(as_of, DAY)
    jobs.upsert_rollups(rollup_all(spark, data_dir, as_of, day_start), table, "today")
    return table.scan(day_start)


def scheduled_rollup_runs(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Build the rollup table by simulating logged scheduler runs, including retries and outages."""
    facts = inputs.facts(spark, data_dir)
    ticks = inputs.read_scheduler_ticks(spark, data_dir)
    table = inputs.create_temp_warehouse(spark).rollups
    with cached(
        schedule.simulate_scheduled_rollups(facts, ticks, lookback)
    ) as simulated_rollups:
        table.append(simulated_rollups, "runs", rebalance=True)
    return table.read()


def facts_missed_by_schedule(
    spark: SparkSession, data_dir: str, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Count the facts missed by logged scheduler runs, split by cause: late arrival or outage."""
    facts = inputs.facts(spark, data_dir)
    ticks = inputs.read_scheduler_ticks(spark, data_dir)
    return schedule.compute_schedule_coverage(facts, ticks, lookback)


def _copy_rollups_table(spark: SparkSession, data_dir: str) -> Table:
    return inputs.copy_into(inputs.create_temp_warehouse(spark).rollups, data_dir)
