"""Tests for minute rollups, rollup upserts and scheduled runs."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from tests.support import (
    NOON,
    NOW,
    TICK,
    assert_same_rows,
    noon_plus,
    list_data_files,
    make_facts_df,
    make_df,
    log_fact,
    payment_fact,
    reading,
    collect_dicts,
    rollup,
    make_rollups_df,
    unreadable,
    values,
)
from tidemill.functions.times import MINUTE, floor_datetime
from tidemill.jobs.rollups import backfill_rollups, refresh_rollups, upsert_rollups
from tidemill.operators.rollups import get_latest_per_key, compute_minute_rollups
from tidemill.operators.schedule import (
    simulate_scheduled_rollups,
    compute_schedule_coverage,
)
from tidemill.schemas import LOG, PAYMENT, SCHEDULER_TICK_SCHEMA
from tidemill.sources.slices import AffectedMinutes, choose_slice_lengths
from tidemill.sources.warehouse import Warehouse


def test_each_event_type_populates_only_its_own_measures(spark):
    mixed_measures = {"temperature_c": 1.005, "latency_ms": 7, "amount_usd": 2.5}
    rows = [
        reading(NOON, **mixed_measures),
        reading(noon_plus(minutes=1) - TICK),
        reading(NOON - TICK, region=None),
        log_fact(NOON, level="ERROR", amount_usd=2.5),
        payment_fact(NOON, status="declined", **mixed_measures),
        payment_fact(NOON, status=None),
        reading(NOON, event_type="heartbeat"),
    ]
    temperatures = {f"{name}_temperature_c": 1.01 for name in ("avg", "min", "max")}
    payments = {"error_count": 1, "txn_count": 2, "total_amount_usd": 2.5}
    expected = [
        rollup(NOON, event_count=2, **temperatures),
        rollup(noon_plus(minutes=-1), region=None),
        rollup(NOON, "web", event_type=LOG, error_count=1),
        rollup(NOON, "card", event_type=PAYMENT, event_count=2, **payments),
    ]
    assert_same_rows(
        compute_minute_rollups(make_facts_df(spark, rows), NOW),
        make_rollups_df(spark, [row | {"computed_at": NOW} for row in expected]),
    )


def test_latest_per_key_keeps_entire_latest_row(spark):
    latest_row = rollup(NOON, computed_at=NOW, event_count=2, avg_temperature_c=1.0)
    other_regions = [rollup(NOON, region=None), rollup(NOON, region="")]
    superseded_rows = [
        rollup(NOON, event_count=9),
        rollup(NOON, computed_at=NOW, event_count=2, txn_count=9),
    ]
    versions = make_rollups_df(
        spark, [*superseded_rows, latest_row, latest_row, *other_regions]
    )

    assert_same_rows(
        get_latest_per_key(versions),
        make_rollups_df(spark, [latest_row, *other_regions]),
    )
    keys_without_region = ["event_type", "window_start", "entity_id"]
    assert_same_rows(
        get_latest_per_key(versions, keys_without_region),
        make_rollups_df(spark, [latest_row]),
    )


def test_refresh_fully_recomputes_oldest_minute_and_preserves_history(spark, warehouse):
    oldest_minute = noon_plus(minutes=-2)
    history = [
        rollup(noon_plus(days=-5)),
        rollup(noon_plus(minutes=-3)),
        rollup(noon_plus(minutes=-3)),
    ]
    duplicate = rollup(noon_plus(days=3), "ahead")
    existing_rows = [
        *history,
        duplicate,
        duplicate,
        rollup(oldest_minute, event_count=99, computed_at=NOW),
    ]
    warehouse.rollups.append(make_rollups_df(spark, existing_rows), "history")
    facts = make_facts_df(
        spark, [reading(oldest_minute + timedelta(seconds=s)) for s in (-1, 10, 50)]
    )

    assert refresh_rollups(facts, warehouse.rollups, noon_plus(hours=1)) == 0
    assert_same_rows(warehouse.rollups.read(), make_rollups_df(spark, existing_rows))

    expected = [
        *history,
        duplicate,
        rollup(oldest_minute, event_count=2, computed_at=NOW),
    ]
    for _ in range(2):
        assert refresh_rollups(facts, warehouse.rollups, NOW) == 1
        assert_same_rows(warehouse.rollups.read(), make_rollups_df(spark, expected))


def test_refresh_rewrites_only_affected_slice_partitions(spark, tmp_path):
    history = make_rollups_df(
        spark, [rollup(noon_plus(minutes=-16)), rollup(noon_plus(minutes=-15))]
    )
    Warehouse(spark, str(tmp_path), slice_minutes=15).rollups.append(history, "history")
    unaffected_files = list(tmp_path.glob("*/dt=2024-01-31/slice=0690-0705/*.parquet"))

    table = Warehouse(spark, str(tmp_path)).rollups
    refresh_rollups(
        make_facts_df(spark, [reading(NOON - TICK), reading(NOON)]), table, NOW
    )
    slices = ["0690-0705", "0705-0720", "0705-0720", "0720-0735"]
    assert values(table.read_stored(), "slice") == slices
    assert len(unaffected_files) == 1 and unaffected_files[0].exists()
    with pytest.raises(ValueError, match="layout cannot change"):
        Warehouse(spark, str(tmp_path), slice_minutes=5)


def test_single_row_upsert_reads_only_its_slice_partition(spark, warehouse):
    day_rows = [rollup(noon_plus(minutes=minute)) for minute in range(-720, 720)] + [
        rollup(noon_plus(minutes=1))
    ]
    table = warehouse.rollups
    table.append(make_rollups_df(spark, day_rows), "history", rebalance=True)
    unaffected_files = [
        file for file in list_data_files(table) if file.parent.name != "slice=0720-0780"
    ]
    assert len(unaffected_files) == 23

    corrected = rollup(NOON, event_count=5, computed_at=NOW)
    with unreadable(unaffected_files):
        assert upsert_rollups(make_rollups_df(spark, [corrected]), table) == 1
    assert len(set(list_data_files(table)).difference(unaffected_files)) == 1
    expected = [corrected if row["window_start"] == NOON else row for row in day_rows]
    assert_same_rows(table.read(), make_rollups_df(spark, expected))


def test_slice_length_decreases_with_data_volume():
    partition_sizes = {
        "dt=quiet/slice=0000-1440": 50_000,
        "dt=full/slice=0000-1440": 500_000,
        "dt=cut/slice=0060-0120": 5_000,
        "dt=busy/slice=0060-0120": 100 << 20,
    }
    large_batch = AffectedMinutes({"dt=flooded": [7, 8]}, {"dt=flooded": 50_000_000})
    assert choose_slice_lengths(partition_sizes, large_batch) == {
        "dt=full": 60,
        "dt=cut": 60,
        "dt=busy": 15,
        "dt=flooded": 1,
    }


def test_backfill_reports_outcome_per_key(spark, warehouse):
    existing_rows = [
        rollup(NOON, "stale", event_count=7),
        rollup(NOON, "newer", event_count=7, computed_at=noon_plus(hours=1)),
        rollup(NOON, "orphan", event_count=7),
    ]
    warehouse.rollups.append(make_rollups_df(spark, existing_rows), "history")
    facts = [
        reading(NOON, "stale"),
        reading(NOON, "newer"),
        reading(noon_plus(days=-9), None),
    ]
    outcomes = backfill_rollups(make_facts_df(spark, facts), warehouse.rollups, NOW)

    assert dict(values(outcomes, "entity_id", "outcome")) == {
        None: "inserted",
        "newer": "kept",
        "orphan": "kept",
        "stale": "replaced",
    }
    counts = dict(values(warehouse.rollups.read(), "entity_id", "event_count"))
    assert counts == {None: 1, "newer": 7, "orphan": 7, "stale": 1}


@pytest.mark.parametrize("lookback", [2 * MINUTE, timedelta(seconds=90)])
def test_simulated_schedule_matches_sequential_runs(spark, lookback):
    rng = random.Random(3)
    times = [noon_plus(seconds=10 * rng.randint(-30, 150)) for _ in range(400)]
    facts = [
        reading(time, ingested_at=time + timedelta(seconds=10 * rng.randint(-30, 30)))
        for time in times
    ]
    tick_times = sorted(noon_plus(seconds=30 * rng.randint(0, 40)) for _ in range(9))

    expected, covered_indices = {}, set()
    for tick in tick_times:
        bound = floor_datetime(tick - lookback, MINUTE)
        run_indices = [
            n
            for n, f in enumerate(facts)
            if f["ingested_at"] <= tick and times[n] >= bound
        ]
        covered_indices.update(run_indices)
        for minute, count in Counter(
            floor_datetime(times[n], MINUTE) for n in run_indices
        ).items():
            expected[minute] = (minute, count, tick)

    ticks = make_df(
        spark, SCHEDULER_TICK_SCHEMA, [{"fired_at": tick} for tick in tick_times * 2]
    )
    actual = simulate_scheduled_rollups(make_facts_df(spark, facts), ticks, lookback)
    assert values(actual, "window_start", "event_count", "computed_at") == sorted(
        expected.values()
    )

    coverage = collect_dicts(
        compute_schedule_coverage(make_facts_df(spark, facts), ticks, lookback)
    )
    assert sum(row["covered"] for row in coverage) == len(covered_indices)
    assert all(
        row["covered"] + row["too_late"] + row["no_run"] == row["facts"]
        for row in coverage
    )


def test_empty_schedule_produces_no_rollups(spark):
    facts = make_facts_df(spark, [reading(NOON)])
    ticks = make_df(spark, SCHEDULER_TICK_SCHEMA, [])
    assert simulate_scheduled_rollups(facts, ticks).isEmpty()
    assert values(compute_schedule_coverage(facts, ticks), "facts", "no_run") == [
        (1, 1)
    ]
