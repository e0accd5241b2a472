"""Erase users' events from the full history of the audit and fact tables."""

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.decode import PAYLOAD, parse_events
from tidemill.operators.skew import Lookup
from tidemill.schemas import DAY_COLUMN
from tidemill.scratch import materialize
from tidemill.sources.tables import Table
from tidemill.sources.warehouse import Warehouse


def erase_users(warehouse: Warehouse, users: DataFrame | Collection[str]) -> DataFrame:
    """Delete all fact and audit rows for ``users``, given as IDs or a DataFrame with ``user_id``.

    Returns ``rows_before`` and ``rows_erased`` per table, day and event type. Only day partitions
    with matching rows are rewritten, and other rows are unchanged. Safe to rerun if interrupted.

    Files written by another run are moved aside, not deleted. Erasure is complete once their owner
    removes the folders :func:`tidemill.jobs.maintenance.find_orphaned_folders` lists for both tables.
    """
    if not isinstance(users, DataFrame):
        user_ids = F.explode(F.lit(list(users)).cast("array<string>"))
        users = warehouse.location.spark.range(1).select(user_ids.alias("user_id"))
    flagged_users = users.select(
        F.col("user_id").alias("_user"), F.lit(True).alias("_is_theirs")
    )
    user_lookup = Lookup(flagged_users.distinct(), "_user")
    reports = [
        _erase_from_table(table, user_lookup)
        for table in (warehouse.audit, warehouse.facts)
    ]
    return reduce(DataFrame.union, reports)


def _erase_from_table(table: Table, user_lookup: Lookup) -> DataFrame:
    def flag_user_rows(df: DataFrame) -> DataFrame:
        if "raw_json" in df.columns:
            keyed_df = parse_events(df).withColumn("_user", PAYLOAD["user_id"].string())
        else:
            keyed_df = df.withColumn("_user", F.col("user_id"))
        return user_lookup.join(keyed_df.select(*df.columns, "_user"), "left")

    table.prepare()
    counts = materialize(
        flag_user_rows(table.read_stored())
        .groupBy(F.col(DAY_COLUMN).alias("day"), "event_type")
        .agg(
            F.count("*").alias("rows_before"),
            F.count("_is_theirs").alias("rows_erased"),
        )
    )
    affected_days = (
        counts.filter("rows_erased > 0")
        .select(F.col("day").cast("string"))
        .distinct()
        .collect()
    )
    table.rewrite(
        [f"{DAY_COLUMN}={day}" for (day,) in affected_days],
        lambda df: flag_user_rows(df)
        .filter(F.isnull("_is_theirs"))
        .select(*df.columns)
        .hint("rebalance", DAY_COLUMN),
    )
    return counts.select(F.lit(table.spec.name).alias("table_name"), "*")
