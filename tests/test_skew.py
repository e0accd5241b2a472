"""Tests that splitting a hot key across tasks does not change results."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    noon_plus,
    make_df,
    physical_plan,
    values,
)
from tidemill.operators import ordered, payments, sensors, services, skew
from tidemill.operators.bands import clipped_bands
from tidemill.operators.ordered import with_previous, with_trailing
from tidemill.plans import inputs, payments_sql, sensors_sql, services_sql, streams_sql
from tidemill.plans.inputs import DEFAULT_AS_OF
from tidemill.schemas import BIGINT, STRING, TIMESTAMP, columns
from tidemill.session import configure

POINT_SCHEMA = columns(key=STRING, time=TIMESTAMP, value=BIGINT)
WINDOW = timedelta(seconds=100)


@pytest.fixture(scope="module")
def points():
    """Generate whole-second points so many are exactly a window apart or on slice boundaries."""
    rng = random.Random(4)
    return [
        {
            "key": key,
            "time": noon_plus(seconds=second),
            "value": rng.choice([None, *range(9)]),
        }
        for key, count in (("busy", 400), ("sparse", 12), ("whole", 200))
        for second in rng.sample(range(-300, 500), count)
    ]


@pytest.mark.parametrize(
    ("closed", "task_rows"),
    [("left", 40), ("right", 3), ("both", 1), ("neither", 40), ("both", 999)],
)
def test_trailing_windows_match_brute_force(spark, points, closed, task_rows):
    def in_window(point, other):
        age = point["time"] - other["time"]
        on_closed_boundary = (age == WINDOW and closed in ("left", "both")) or (
            not age and closed in ("right", "both")
        )
        return point["key"] == other["key"] and (
            timedelta(0) < age < WINDOW or on_closed_boundary
        )

    expected = []
    for point in points:
        window_values = [
            p["value"] for p in points if in_window(point, p) and p["value"] is not None
        ]
        total = sum(window_values) if window_values else None
        expected.append(
            point
            | {
                "trailing_value": total,
                "trailing_peak": max(window_values, default=None),
            }
        )

    df = make_df(spark, POINT_SCHEMA, points).withColumn("peak", F.col("value"))
    measures = {"value": "sum", "peak": "max"}
    actual = with_trailing(df, "key", "time", measures, WINDOW, closed, task_rows)
    assert_same_rows(actual.drop("peak"), expected)


@pytest.mark.parametrize("task_rows", [15, 999])
def test_previous_values_match_brute_force(spark, points, task_rows):
    expected, last_value_by_key = [], {}
    for point in sorted(points, key=lambda point: point["time"]):
        expected.append(point | {"previous": last_value_by_key.get(point["key"])})
        if point["value"] is not None:
            last_value_by_key[point["key"]] = point["value"]
    df = make_df(spark, POINT_SCHEMA, points)
    assert_same_rows(with_previous(df, "key", "time", "value", task_rows), expected)


def test_all_hot_keys_are_split_and_hotter_keys_get_shorter_slices(spark):
    hot_df = spark.range(12_000).select(
        (F.col("id") % 3_000).alias("key"), F.lit(0).alias("_at")
    )
    hottest_df, cold_df = (
        spark.range(n).select(F.lit(key), "id") for key, n in ((-1, 290), (-2, 3))
    )
    widths = ordered._compute_slice_widths(
        hot_df.union(hottest_df).union(cold_df), "key", 1_000, task_rows=3
    )
    assert dict(values(widths, "key", "_width")) == dict.fromkeys(range(3_000), 100) | {
        -1: 10
    }


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_above_broadcast_threshold_matches_plain_join(spark, points, how):
    df = make_df(spark, POINT_SCHEMA, [*points, {"key": None}])
    lookup = spark.createDataFrame(
        [("busy", 1), ("sparse", 2), ("unused", 3)], "key string, n int"
    )
    joined = skew.join_lookup(df, lookup, "key", how, broadcast_rows=1)
    assert_same_rows(joined, df.join(lookup, "key", how))


def test_join_group_aggregates_splits_skewed_partition_and_matches_null_keys(spark):
    session = configure(spark.newSession())
    for setting, value in {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }.items():
        session.conf.set(setting, value)
    df = session.range(100_000).withColumn(
        "key", F.when(F.col("id") % 100 == 0, F.col("id"))
    )
    joined = skew.join_group_aggregates(df, df.groupBy("key").count(), ["key"])

    assert Counter(row["count"] for row in joined.collect()) == {
        1: 1_000,
        99_000: 99_000,
    }
    assert "skew=true" in physical_plan(joined)


def battery_forecast(facts, hot_key_rows):
    return sensors.forecast_battery_life(
        facts, DEFAULT_AS_OF, hot_key_rows=hot_key_rows
    )


def declines_after_errors(facts, hot_key_rows):
    return payments.find_declines_after_errors(
        payments.select_user_failures(facts), hot_key_rows=hot_key_rows
    )


@pytest.mark.parametrize(
    ("operator", "hot_key_rows", "sql"),
    [
        pytest.param(
            sensors.rolling_outliers, 100, sensors_sql.ROLLING_OUTLIERS, id="outliers"
        ),
        pytest.param(
            battery_forecast, 100, sensors_sql.BATTERY_FORECASTS, id="batteries"
        ),
        pytest.param(clipped_bands, 250, sensors_sql.CLIPPED_BANDS, id="bands"),
        pytest.param(
            services.error_bursts, 100, services_sql.ERROR_BURSTS, id="errors"
        ),
        pytest.param(
            payments.payment_bursts, 10, payments_sql.PAYMENT_BURSTS, id="payments"
        ),
        pytest.param(
            declines_after_errors, 3, streams_sql.DECLINES_AFTER_ERRORS, id="declines"
        ),
    ],
)
def test_operators_match_reference_sql_with_many_hot_keys(
    spark, data_dir, operator, hot_key_rows, sql
):
    result = operator(inputs.facts(spark, data_dir), hot_key_rows=hot_key_rows)
    assert_matches_sql(result, sql, data_dir)


def test_prior_readings_match_reference_sql_with_many_hot_keys(spark, data_dir):
    anomalies = inputs.anomalies(spark, data_dir)
    facts = inputs.facts(spark, data_dir)
    result = sensors.with_prior_reading(anomalies, facts, hot_key_rows=100)
    assert_matches_sql(result, sensors_sql.PRIOR_READINGS, data_dir)
