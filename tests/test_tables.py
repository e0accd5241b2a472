"""Tests for table layout, idempotent writes, crash recovery, compaction and retention."""

import random
import uuid
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    NOW,
    TICK,
    assert_matches_sql,
    assert_same_rows,
    noon_plus,
    list_data_files,
    make_facts_df,
    make_df,
    log_fact,
    reading,
    collect_dicts,
    stopped_at,
    unreadable,
    values,
)
from tidemill.jobs import maintenance
from tidemill.plans.tables import compact_fact_table
from tidemill.plans.tables_sql import FACT_DAYS
from tidemill.schemas import ALERT_MESSAGE_SCHEMA, FACTS, LOG
from tidemill.scratch import ScratchDir
from tidemill.sources.locations import Location
from tidemill.sources.tables import Table
from tidemill.sources.warehouse import Warehouse


@pytest.fixture
def table(warehouse):
    return warehouse.facts


@pytest.fixture
def two_days(spark):
    return make_facts_df(
        spark,
        [reading(NOON), reading(NOON), log_fact(NOON), reading(noon_plus(days=-1))],
    )


def test_rows_are_partitioned_by_utc_date_and_sorted_by_cluster_keys(spark, table):
    midnight = NOON.replace(hour=0)
    rows = [
        reading(midnight - TICK),
        reading(midnight, region="b"),
        reading(NOON, region="a"),
    ]
    table.append(make_facts_df(spark, [*rows, log_fact(NOON)]), "batch", rebalance=True)

    assert table.days() == ["dt=2024-01-30", "dt=2024-01-31"]
    [file] = list_data_files(table, "2024-01-31")
    assert pq.ParquetFile(file).read()["region"].to_pylist() == ["north", "a", "b"]


def test_append_is_idempotent_per_batch_id(table, two_days):
    for batch_id in ("first", "first", "second"):
        table.append(two_days, batch_id)
        table.create()
    assert_same_rows(table.read(), two_days.union(two_days))
    assert_same_rows(table.read_batch("second"), two_days)


def test_empty_batch_writes_no_data_files(spark, table):
    table.append(make_facts_df(spark, []), "batch")
    assert list_data_files(table) == []
    assert table.read().dtypes == make_facts_df(spark, []).dtypes


def test_rejects_invalid_rows_batch_ids_and_conflicting_definitions(
    spark, table, two_days
):
    with pytest.raises(TypeError, match="battery_pct"):
        table.append(two_days.withColumn("battery_pct", F.lit("full")), "mistyped")
    with pytest.raises(PySparkException, match="event_type must not be null"):
        table.append(
            make_facts_df(spark, [reading(NOON, event_type=None)]), "incomplete"
        )
    with pytest.raises(ValueError, match="batch id"):
        table.append(two_days, "../elsewhere")
    with pytest.raises(ValueError, match="something else"):
        Table(table.location, replace(FACTS, cluster_by=())).create()
    assert table.read().isEmpty()


def test_append_rejects_directory_with_unrelated_content(spark, two_days, tmp_path):
    (tmp_path / "dt=2024-01-31").mkdir()
    with pytest.raises(ValueError, match="something else"):
        Table(Location(spark, str(tmp_path)), FACTS).append(two_days, "batch")
    assert [path.name for path in tmp_path.rglob("*")] == ["dt=2024-01-31"]


def test_load_casts_types_and_quarantines_invalid_rows(spark, warehouse):
    raw_df = spark.createDataFrame(
        [
            (LOG, "2024-01-31 12:00:00", 5.0),
            (LOG, "2024-01-31 12:00:00", 5.5),
            (LOG, "soon", None),
        ],
        "event_type string, event_time string, latency_ms double",
    ).withColumn("ingested_at", F.lit(NOW))
    maintenance.load_rows(raw_df, warehouse, warehouse.facts, "history")
    assert values(warehouse.facts.read(), "event_time", "latency_ms", "region") == [
        (NOON, 5, None)
    ]
    assert values(warehouse.quarantine.read(), "bad_columns") == [
        "event_time",
        "latency_ms",
    ]

    typed_df = make_facts_df(spark, [reading(NOON), reading(NOON, ingested_at=None)])
    maintenance.load_rows(typed_df, warehouse, warehouse.facts, "typed")
    assert warehouse.facts.read().count() == 2
    assert "ingested_at" in values(warehouse.quarantine.read(), "bad_columns")


# A two-partition append makes four renames: the commit plan, one per partition, and the marker.
@pytest.mark.parametrize("rename", [1, 2, 3, 4])
def test_interrupted_append_completes_on_retry(spark, table, two_days, rename):
    existing_df = make_facts_df(spark, [log_fact(NOW)])
    table.append(existing_df, "earlier")
    with stopped_at(Location, "move_to", rename):
        table.append(two_days, "batch", rebalance=True)

    with unreadable(list_data_files(table)):
        Table(table.location, FACTS).append(two_days, "batch")
    assert_same_rows(table.read(), two_days.union(existing_df))


# A revision makes two more renames to back up the old file in each partition.
@pytest.mark.parametrize("rename", [1, 2, 3, 4, 5, 6])
def test_interrupted_revision_is_applied_exactly_once(table, two_days, rename):
    def duplicate_rows(df):
        return df.union(df)

    table.append(two_days, "batch", rebalance=True)
    with stopped_at(Location, "move_to", rename):
        Table(table.location, FACTS).revise(table.days(), duplicate_rows, "revision")

    Table(table.location, FACTS).revise(table.days(), duplicate_rows, "revision")
    assert_same_rows(table.read(), duplicate_rows(two_days))


def test_revision_deletes_own_files_and_backs_up_files_from_other_writers(
    table, two_days
):
    table.append(two_days, "batch", rebalance=True)
    table.revise(table.days(), lambda df: df)
    assert maintenance.find_orphaned_folders(table) == []

    contents = {file.read_bytes() for file in list_data_files(table)}
    Table(table.location, FACTS).revise(table.days(), lambda df: df.limit(0))
    [backup_dir] = maintenance.find_orphaned_folders(table)
    assert {
        file.read_bytes() for file in Path(backup_dir.path).glob("*.parquet")
    } == contents
    assert table.read().isEmpty()


def test_read_batch_prunes_unrelated_partitions(spark, table, two_days):
    table.append(two_days, "history")
    table.append(make_facts_df(spark, [log_fact(NOW)]), "batch")
    with unreadable(list_data_files(table, "2024-01-30")):
        assert values(table.read_batch("batch"), "event_time") == [NOW]
    assert table.read_batch("unknown").isEmpty()


def test_revision_moves_rows_only_between_partitions_it_read(table, two_days):
    def set_time_to_noon(df):
        return df.withColumn("event_time", F.lit(NOON))

    table.append(two_days, "batch")
    with pytest.raises(ValueError, match="unread partitions"):
        table.revise(["dt=2024-01-30"], set_time_to_noon)
    assert_same_rows(table.read(), two_days)

    table.revise(table.days(), set_time_to_noon)
    assert_same_rows(table.read(), set_time_to_noon(two_days))
    assert (table.location / "_staged").names() == []


def test_revision_aborts_on_concurrent_append(table, two_days):
    def simulate_concurrent_append(df):
        table.append(two_days, "second")
        return df

    table.append(two_days, "first")
    with pytest.raises(RuntimeError, match="another job"):
        table.revise(table.days(), simulate_concurrent_append)
    assert_same_rows(table.read(), two_days.union(two_days))


def test_scan_prunes_earlier_partitions(table, two_days):
    table.append(two_days, "batch")
    with unreadable(list_data_files(table, "2024-01-30")):
        assert len(collect_dicts(table.scan(NOON))) == 3
        assert len(collect_dicts(table.scan(NOON, event_type=LOG))) == 1
        assert collect_dicts(table.scan(NOON, inclusive=False)) == []


def test_compaction_rewrites_only_fragmented_partitions(spark, table, two_days):
    table.append(two_days, "first", rebalance=True)
    table.append(make_facts_df(spark, [log_fact(NOW)]), "second")
    rows_before = collect_dicts(table.read())
    untouched_files = list_data_files(table, "2024-01-30")

    assert maintenance.compact(table) == ["dt=2024-01-31"]
    assert len(list_data_files(table, "2024-01-31")) == 1
    assert list_data_files(table, "2024-01-30") == untouched_files
    assert maintenance.compact(table) == []
    table.append(two_days, "first")
    assert_same_rows(table.read(), rows_before)


def test_large_partition_is_compacted_into_sorted_ranges(spark, table):
    rng = random.Random(2)
    rows = [
        log_fact(NOON, region=rng.choice("abc"), message=rng.randbytes(200).hex())
        for _ in range(1500)
    ]
    table.append(make_facts_df(spark, rows).repartition(24), "batch")
    assert maintenance.compact(table, target_bytes=200_000) == ["dt=2024-01-31"]

    regions = [
        pq.ParquetFile(file).read()["region"].to_pylist()
        for file in list_data_files(table)
    ]
    assert 3 <= len(regions) <= 5
    assert sum(regions, []) == sorted(row["region"] for row in rows)
    assert maintenance.compact(table, target_bytes=200_000) == []
    assert_same_rows(table.read(), make_facts_df(spark, rows))


def measure_peak_task_memory(spark, action):
    """Run ``action`` and return the highest peak execution memory of its tasks, in bytes."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    peaks = []
    for job_id in tracker.getJobIdsForGroup(job_group):
        for stage_id in tracker.getJobInfo(job_id).stageIds:
            tasks = status_store.taskList(stage_id, 0, 1_000)
            metrics = (tasks.apply(n).taskMetrics().get() for n in range(tasks.size()))
            peaks += [task_metrics.peakExecutionMemory() for task_metrics in metrics]
    return max(peaks)


def make_unsorted_logs_df(spark, num_rows, message_col):
    """Build a DataFrame of one day's logs, unsorted by both region and event time."""
    offset_micros = F.col("id") * 7_919 % num_rows
    columns = {
        "event_time": F.timestamp_micros(F.unix_micros("event_time") + offset_micros),
        "region": F.nullif(F.col("id") % 4, F.lit(0)).cast("string"),
        "message": message_col,
    }
    df = spark.range(num_rows, numPartitions=8).crossJoin(
        F.broadcast(make_facts_df(spark, [log_fact(NOON)]))
    )
    return df.withColumns(columns).drop("id")


def read_sort_keys(table):
    arrow_tables = (
        pq.ParquetFile(file).read(["region", "event_time"])
        for file in list_data_files(table)
    )
    return [
        (row["region"] or "", row["event_time"])
        for tbl in arrow_tables
        for row in tbl.to_pylist()
    ]


def test_compaction_limits_task_memory_for_highly_compressible_partition(spark, table):
    num_rows, message_len = 100_000, 10_000
    table.append(
        make_unsorted_logs_df(spark, num_rows, F.lit("x" * message_len)), "batch"
    )
    assert (
        measure_peak_task_memory(spark, lambda: maintenance.compact(table))
        < num_rows * message_len / 2
    )

    keys = read_sort_keys(table)
    assert len(list_data_files(table)) == 1
    assert len(keys) == num_rows and keys == sorted(set(keys))


def test_compaction_concatenates_sorted_runs_in_order(spark, table):
    logs_df = make_unsorted_logs_df(
        spark, 5_000, F.sha2(F.col("id").cast("string"), 512)
    )
    table.append(logs_df.repartition(24), "batch")
    assert maintenance.compact(table, 200_000, sort_bytes=100_000) == ["dt=2024-01-31"]

    assert 3 <= len(list_data_files(table)) <= 5
    assert read_sort_keys(table) == sorted(read_sort_keys(table))
    assert maintenance.compact(table, 200_000, sort_bytes=100_000) == []
    assert maintenance.find_orphaned_folders(table) == []
    assert_same_rows(table.read_batch("batch"), logs_df)


def test_compacting_sample_facts_leaves_one_file_per_partition(spark, data_dir):
    stats_df = compact_fact_table(spark, data_dir)
    assert_matches_sql(
        stats_df.drop("files_before", "files_after"), FACT_DAYS, data_dir
    )
    assert set(values(stats_df, "files_after")) == {1}
    assert max(values(stats_df, "files_before")) > 1


def test_retention_keeps_90_day_old_and_future_partitions(spark, tmp_path):
    scratch = ScratchDir(Location(spark, str(tmp_path)), "copy")
    table = Warehouse(spark, scratch.location.path).facts
    table.append(
        make_facts_df(
            spark, [reading(noon_plus(days=offset)) for offset in (-91, -90, 30)]
        ),
        "batch",
    )

    assert maintenance.expire_partitions(table, scratch.remove, NOW) == 1
    assert [file.parent.name for file in list_data_files(table)] == [
        "dt=2023-11-02",
        "dt=2024-03-01",
    ]
    assert maintenance.expire_partitions(table, scratch.remove, NOW) == 0


def test_retention_covers_side_outputs_and_metadata(spark, warehouse):
    now = datetime.now(UTC)
    warehouse.facts.append(make_facts_df(spark, [reading(now)]), "batch")
    warehouse.alerts.write(
        make_df(spark, ALERT_MESSAGE_SCHEMA, [{"body": "{}"}]), "batch"
    )
    Table(warehouse.facts.location, FACTS).revise(
        warehouse.facts.days(), lambda df: df, "again"
    )

    def get_expired_paths(days_ahead):
        locations = maintenance.find_deletable_locations(
            warehouse, now + timedelta(days=days_ahead)
        )
        return {
            entry.path.removeprefix(f"{warehouse.location.path}/")
            for entry in locations
        }

    assert get_expired_paths(0) == set()
    assert get_expired_paths(2) == {"processed_events/_replaced/again"}
    assert get_expired_paths(92) - get_expired_paths(2) == {
        f"processed_events/dt={now.date()}",
        "processed_events/_batches/batch.finished",
        "processed_events/_batches/again.finished",
        "alerts/batch_id=batch",
        "alerts/_batches/batch.finished",
    }


def test_scratch_dir_refuses_to_delete_external_paths(spark, tmp_path):
    parent = Location(spark, str(tmp_path))
    scratch = ScratchDir(parent, "work")
    for location in (
        parent,
        scratch / "..",
        Location(spark, f"{scratch.location.path}-other"),
    ):
        with pytest.raises(ValueError, match="not made by this run"):
            scratch.remove(location)
    assert scratch.location.exists()
