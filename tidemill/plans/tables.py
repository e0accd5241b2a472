"""Queries that create, scan, compact and expire stored tables."""

from collections.abc import Collection, Iterable
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemill.functions.times import DAY, as_utc
from tidemill.jobs import maintenance
from tidemill.jobs.concurrency import run_together
from tidemill.jobs.erasure import erase_users
from tidemill.jobs.maintenance import RETENTION_DAYS, TARGET_FILE_BYTES
from tidemill.plans import inputs
from tidemill.plans.inputs import DEFAULT_AS_OF
from tidemill.schemas import DAY_COLUMN, LOG
from tidemill.scratch import materialize, create_scratch_dir
from tidemill.sources.replay import DEFAULT_NUM_BATCHES, assign_batch_number
from tidemill.sources.tables import Table
from tidemill.sources.warehouse import Warehouse


def create_and_load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and backfill the four core tables, then summarize them by day and event type."""
    warehouse = inputs.create_temp_warehouse(spark)
    warehouse.create()

    def load_history(table: Table) -> None:
        history_df = inputs.read_core_table(spark, data_dir, table.spec)
        maintenance.load_rows(history_df, warehouse, table, "history")

    run_together(
        spark, [partial(load_history, table) for table in warehouse.core_tables]
    )
    return _union(
        _read_with_table_name(table)
        .groupBy("table_name", "day", "event_type")
        .agg(*_summary_aggregates(table))
        for table in warehouse.core_tables
    )


def sink_partitioned_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored anomalies to a new day-partitioned, clustered table, and read it back."""
    return inputs.copy_into(
        inputs.create_temp_warehouse(spark).anomalies, data_dir
    ).read()


def scan_lookback(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    lookback: timedelta = DAY,
) -> DataFrame:
    """Run two partition-pruned scans on a copy of the fact table.

    One returns all events at or after ``as_of - lookback``, the other only logs strictly after it.
    """
    table = inputs.copy_into(inputs.create_temp_warehouse(spark).facts, data_dir)
    lower_bound = as_utc(as_of) - lookback
    scans = {
        "inclusive_all": table.scan(lower_bound),
        "strict_logs": table.scan(lower_bound, inclusive=False, event_type=LOG),
    }
    return _union(
        df.select(F.lit(name).alias("scan_name"), "*") for name, df in scans.items()
    )


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Drop expired partitions from core table copies; count rows per day before and after."""
    scratch_dir = create_scratch_dir(spark, "warehouse")
    tables = Warehouse(spark, scratch_dir.location.path).core_tables
    run_together(
        spark, [partial(inputs.copy_into, table, data_dir) for table in tables]
    )

    def count_rows_by_day(alias: str) -> DataFrame:
        df = _union(
            _read_with_table_name(table).select("table_name", "day") for table in tables
        )
        return df.groupBy("table_name", "day").agg(F.count("*").alias(alias))

    counts_before = materialize(count_rows_by_day("rows_before"))
    for table in tables:
        maintenance.expire_partitions(table, scratch_dir.remove, as_of, days)
    return (
        counts_before.join(
            count_rows_by_day("rows_after"), ["table_name", "day"], "left"
        )
        .withColumn("expired", F.isnull("rows_after"))
        .fillna({"rows_after": 0})
    )


def compact_fact_table(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Append the facts in several batches, compact them, and report daily row and file counts."""
    facts = inputs.facts(spark, data_dir)
    table = inputs.create_temp_warehouse(spark).facts
    batch_col = assign_batch_number(facts, "ingested_at")
    for batch_num in range(DEFAULT_NUM_BATCHES):
        table.append(
            facts.filter(batch_col == batch_num),
            f"delivery-{batch_num}",
            rebalance=True,
        )

    def count_files(alias: str) -> DataFrame:
        day = F.substring_index("partition", "=", -1).cast("date").alias("day")
        return table.file_summary().select(day, F.col("files").alias(alias))

    counts_before = materialize(count_files("files_before"))
    maintenance.compact(table, target_bytes)
    daily_summary = (
        _read_with_table_name(table).groupBy("day").agg(*_summary_aggregates(table))
    )
    return daily_summary.join(counts_before, "day").join(
        count_files("files_after"), "day"
    )


def erase_user_data(
    spark: SparkSession,
    data_dir: str,
    users: DataFrame | Collection[str] = ("u1000004", "u1000005", "u1000009"),
) -> DataFrame:
    """Erase users from copies of the audit and fact tables; count the rows before and after."""
    warehouse = inputs.create_temp_warehouse(spark)
    tables = (warehouse.audit, warehouse.facts)
    key_columns = ["table_name", "day", "event_type"]
    run_together(
        spark, [partial(inputs.copy_into, table, data_dir) for table in tables]
    )
    erasure_counts = erase_users(warehouse, users)
    remaining_df = _union(
        _read_with_table_name(table).select(key_columns) for table in tables
    )
    counts_after = remaining_df.groupBy(key_columns).agg(
        F.count("*").alias("rows_after")
    )
    return erasure_counts.join(counts_after, key_columns, "left").fillna(
        {"rows_after": 0}
    )


def _read_with_table_name(table: Table) -> DataFrame:
    df = table.read_stored().withColumnRenamed(DAY_COLUMN, "day")
    return df.withColumn("table_name", F.lit(table.spec.name))


def _summary_aggregates(table: Table) -> list[Column]:
    time_column = table.spec.partitioning.column
    return [
        F.count("*").alias("row_count"),
        F.min(time_column).alias("first_at"),
        F.max(time_column).alias("last_at"),
    ]


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
