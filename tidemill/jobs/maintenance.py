"""Table maintenance jobs: bulk loading, compaction and retention."""

import logging
import math
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial, reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from tidemill.functions.times import DAY, as_utc
from tidemill.operators.conform import (
    select_accepted_rows,
    conform,
    select_rejected_rows,
)
from tidemill.operators.selection import create_empty_df
from tidemill.scratch import ScratchDir
from tidemill.session import setting
from tidemill.sources.batches import BATCH_ID, BatchCommitLog
from tidemill.sources.locations import Location
from tidemill.sources.tables import Table
from tidemill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

RETENTION_DAYS = 90
TARGET_FILE_BYTES = 128 * 2**20
SORT_BYTES = 256 * 2**20

_FIELD_BYTES = 12
_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType)


def load_rows(
    rows: DataFrame, warehouse: Warehouse, table: Table, batch_id: str
) -> None:
    """Cast external rows to the table schema and append them, quarantining nonconforming rows."""
    spec = table.spec
    table.append(
        select_accepted_rows(conform(rows, spec.schema), spec), batch_id, rebalance=True
    )

    if set(create_empty_df(rows.sparkSession, spec.schema).dtypes) <= set(rows.dtypes):
        # With matching types only nulls can fail, and file statistics rule those out without a rescan.
        null_checks = [
            F.isnull(field.name) for field in spec.schema if not field.nullable
        ]
        rows = rows.filter(reduce(or_, null_checks, F.lit(False)))
    message_id = F.col("message_id") if "message_id" in rows.columns else F.lit(None)
    conformed_df = conform(
        rows.withColumn("offered", F.struct("*")), spec.schema
    ).withColumns(
        {"raw_json": F.to_json("offered"), "message_id": message_id.cast("string")}
    )
    warehouse.set_aside(select_rejected_rows(conformed_df, spec), spec, batch_id)


def find_expired_partitions(
    table: Table, as_of: datetime, retention_days: int = RETENTION_DAYS
) -> list[Location]:
    """Return partition directories dated over ``retention_days`` before the UTC date of ``as_of``."""
    if retention_days < 0:
        raise ValueError(f"the retention cannot be negative: {retention_days}")
    cutoff_date = as_utc(as_of).date() - timedelta(days=retention_days)
    return [table.location / name for name in table.days_before(cutoff_date)]


def find_orphaned_folders(table: Table) -> list[Location]:
    """Return directories of replaced files and interrupted writes. Unsafe with concurrent writers."""
    table.prepare()
    folders = table.committer.replaced, table.committer.staged
    return [folder / name for folder in folders for name in folder.names()]


def find_deletable_locations(
    warehouse: Warehouse, as_of: datetime, retention_days: int = RETENTION_DAYS
) -> list[Location]:
    """Return the warehouse locations that are safe to delete, even while jobs are running.

    These are every table's expired partitions, side outputs and batch metadata past the retention
    period, and files that were replaced more than a day ago.
    """
    cutoff = as_utc(as_of) - retention_days * DAY
    tables = warehouse.stored_tables().values()
    deletable = []
    for table in tables:
        deletable += find_expired_partitions(table, as_of, retention_days)
        deletable += table.committer.replaced.entries_before(as_utc(as_of) - DAY)
        deletable += table.committer.staged.entries_before(cutoff - DAY)
    for output in warehouse.side_outputs:
        entries = output.location.entries_before(cutoff)
        deletable += [entry for entry in entries if f"/{BATCH_ID.name}=" in entry.path]
    for output in (*tables, *warehouse.side_outputs):
        deletable += BatchCommitLog(output.location).folder.entries_before(cutoff - DAY)
    return deletable


def expire_partitions(
    table: Table,
    remove: Callable[[Location], None],
    as_of: datetime,
    retention_days: int = RETENTION_DAYS,
) -> int:
    """Call ``remove`` on each expired partition directory and return the count. Reads no rows.

    Deletion is delegated to the storage owner. The library itself only deletes from scratch
    directories it has just created, using their own ``remove`` method.
    """
    table.prepare()
    expired = find_expired_partitions(table, as_of, retention_days)
    for folder in expired:
        remove(folder)
    logger.info("expired %d days of %s", len(expired), table.spec.name)
    return len(expired)


def compact(
    table: Table, target_bytes: int = TARGET_FILE_BYTES, sort_bytes: int = SORT_BYTES
) -> list[str]:
    """Compact small files, restore clustering and return the rewritten partitions.

    A partition is compacted if its average file size is under half of ``target_bytes``. Partitions
    that fit in one file are rewritten together. Larger ones are rewritten one at a time, sorted
    into as many files as needed, so an interrupted run keeps its completed partitions.

    A file's rows can be arbitrarily larger in memory than on disk. If they exceed ``sort_bytes``,
    the sort is split across several tasks and the task writing the file only copies sorted rows.
    """
    table.prepare()
    is_fragmented = (F.col("files") > 1) & (
        2 * F.col("bytes") < F.col("files") * target_bytes
    )
    prev_file_counts: dict[str, int] = {}

    def find_compaction_candidates() -> list[Row]:
        """Merged files compress better, so a partition can qualify again while its file count drops."""
        fragmented = table.file_summary().filter(is_fragmented).collect()
        return [
            row
            for row in fragmented
            if row.files < prev_file_counts.get(row.partition, math.inf)
        ]

    while candidates := find_compaction_candidates():
        num_files = {
            row.partition: math.ceil(row.bytes / target_bytes) for row in candidates
        }
        sizes = _estimate_sort_bytes(table, list(num_files))
        runs_per_file = {
            name: math.ceil(sizes.get(name, 0) / num_files[name] / sort_bytes)
            for name in num_files
        }
        small_partitions = [
            name
            for name in num_files
            if num_files[name] == 1 and runs_per_file[name] <= 1
        ]
        table.rewrite(
            small_partitions,
            partial(_repartition_by_partition_columns, table, len(small_partitions)),
        )
        for partition in num_files.keys() - small_partitions:
            if runs_per_file[partition] > 1:
                _rewrite_with_external_sort(
                    table,
                    partition,
                    num_files[partition],
                    runs_per_file[partition],
                    target_bytes,
                )
            else:
                table.rewrite(
                    [partition],
                    partial(_range_partition_and_sort, table, num_files[partition]),
                )
        prev_file_counts.update((row.partition, row.files) for row in candidates)
    logger.info("compacted %d partitions of %s", len(prev_file_counts), table.spec.name)
    return sorted(prev_file_counts)


def _estimate_sort_bytes(table: Table, partitions: list[str]) -> dict[str, int]:
    """Estimate the memory in bytes needed to sort each non-empty partition."""
    df = table.read_stored(partitions)
    variable_width_cols = [
        field.name
        for field in df.schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
    lengths = (
        F.octet_length(F.col(f"`{name}`").cast("string"))
        for name in variable_width_cols
    )
    row_bytes = sum(
        (F.zeroifnull(n) for n in lengths), F.lit(_FIELD_BYTES * len(df.columns))
    )
    path_segments = (
        F.concat(F.lit(f"{name}="), F.col(name)) for name in table.partition_columns
    )
    sizes_df = df.groupBy(*table.partition_columns).agg(F.sum(row_bytes).alias("bytes"))
    return dict(sizes_df.select(F.concat_ws("/", *path_segments), "bytes").collect())


def _rewrite_with_external_sort(
    table: Table, partition: str, max_files: int, runs_per_file: int, target_bytes: int
) -> None:
    """Spill a partition to disk as short sorted runs, then concatenate adjacent runs into files."""
    spark = table.location.spark
    scratch = ScratchDir(table.committer.staged, "runs")
    runs_dir = scratch / "sorted"

    def sort_and_coalesce(rows: DataFrame) -> DataFrame:
        partitioned_df = _range_partition_and_sort(
            table, max_files * runs_per_file, rows
        )
        partitioned_df.sortWithinPartitions(*table.spec.sort_order).write.parquet(
            runs_dir.path
        )
        reader = spark.read.schema(rows.schema)
        runs = [
            reader.parquet((runs_dir / name).path)
            for name in sorted(runs_dir.glob("*.parquet"))
        ]
        num_files = min(max_files, len(runs), math.ceil(runs_dir.size() / target_bytes))
        bounds = pairwise(len(runs) * i // num_files for i in range(num_files + 1))
        return _balanced_union(
            [_balanced_union(runs[start:end]).coalesce(1) for start, end in bounds]
        )

    try:
        with (
            # Otherwise a union of single-partition DataFrames runs as one task and writes one file.
            setting(spark, "spark.sql.unionOutputPartitioning", "false"),
            # Allowing a second concurrent writer skips the implicit sort by partition columns.
            setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "2"),
        ):
            table.rewrite([partition], sort_and_coalesce, sort=False)
    finally:
        scratch.remove(scratch.location)


def _balanced_union(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames as a balanced tree, since chained unions re-analyze the earlier plans."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return _balanced_union(dfs[:middle]).union(_balanced_union(dfs[middle:]))


def _repartition_by_partition_columns(
    table: Table, tasks: int, rows: DataFrame
) -> DataFrame:
    return rows.repartition(tasks, *table.partition_columns)


def _range_partition_and_sort(table: Table, files: int, rows: DataFrame) -> DataFrame:
    """Range-partition by sort key, breaking ties by row index so duplicate rows can span files."""
    indexed_df = rows.withColumn("position", F.col("_metadata.row_index"))
    return indexed_df.repartitionByRange(
        files, *table.spec.sort_order, "position"
    ).drop("position")
