"""Test operators against hand-computed results, covering boundary values, ties and nulls."""

from pytest import approx

from tests.support import (
    NOON,
    NOW,
    TICK,
    make_anomalies_df,
    anomaly,
    noon_plus,
    make_facts_df,
    feed,
    make_df,
    log_fact,
    log_event,
    payment_fact,
    payment_event,
    reading,
    rollup,
    make_rollups_df,
    sensor_event,
    values,
)
from tidemill.functions.times import DAY, HOUR, MINUTE
from tidemill.operators import (
    audit,
    panels,
    payments,
    reports,
    rollups,
    sensors,
    services,
)
from tidemill.operators.bands import clipped_bands
from tidemill.operators.climate import find_multivariate_outliers
from tidemill.operators.decode import decode
from tidemill.operators.impact import count_rule_hits
from tidemill.operators.incidents import compute_anomaly_rates
from tidemill.rules import ErrorRateRule
from tidemill.schemas import AUDIT, LOG, PAYMENT, SENSOR

MIDNIGHT = NOON.replace(hour=0)


def collect_values(df):
    return values(df, *df.columns)


def make_audit_df(spark, rows):
    defaults = {"event_type": LOG, "raw_json": "{}", "ingested_at": NOON}
    return make_df(spark, AUDIT.schema, [defaults | row for row in rows])


def test_anomalous_devices_require_reading_strictly_outside_band_within_lookback(spark):
    cutoff = NOW - 30 * MINUTE
    temperatures = {"edge": [-10, 50], "hot": [50.5, 20.5, None], None: [-10.5]}
    rows = [
        reading(cutoff + TICK, device, temperature_c=t)
        for device in temperatures
        for t in temperatures[device]
    ]
    rows.append(reading(cutoff, "edge", temperature_c=99))
    assert collect_values(
        reports.anomalous_devices(make_facts_df(spark, rows), NOW)
    ) == [
        (None, -10.5, -10.5, -10.5, 1),
        ("hot", 20.5, 50.5, 35.5, 3),
    ]


def test_service_error_rates_with_two_stage_merge(spark, monkeypatch):
    monkeypatch.setattr("tidemill.operators.sketches.ONE_STEP_BYTES", 0)
    rows = [log_fact(NOW - HOUR + TICK, latency_ms=latency) for latency in range(1, 21)]
    rows += [log_fact(time, level="ERROR") for time in (noon_plus(days=30), NOW - HOUR)]
    rows.append(log_fact(NOW, None, "error"))
    assert collect_values(
        reports.service_error_rates(make_facts_df(spark, rows), NOW)
    ) == [
        (None, 1, 0, 0.0, None, None),
        ("web", 21, 1, 4.76, 10.5, 19.0),
    ]


def test_heatmap_groups_by_hour_of_day_across_dates(spark):
    anomalies_df = make_anomalies_df(
        spark, map(anomaly, [NOW - DAY, NOW - DAY + TICK, NOON, NOON - TICK])
    )
    assert values(
        reports.anomaly_heatmap(anomalies_df, NOW), "hour_of_day", "count"
    ) == [(11, 1), (12, 2)]


def test_critical_today_includes_midnight_and_excludes_next_midnight(spark):
    times = [MIDNIGHT - TICK, MIDNIGHT, MIDNIGHT, MIDNIGHT + DAY - TICK, MIDNIGHT + DAY]
    rows = [anomaly(time, severity="CRITICAL") for time in times] + [anomaly(NOON)]
    assert (
        values(reports.critical_today(make_anomalies_df(spark, rows), NOW), "timestamp")
        == times[1:4]
    )


def test_log_trend_error_rate_is_null_without_events(spark):
    counts = [(NOON - MINUTE, 1, 1), (NOON, 8, 2), (NOON, 0, 0), (NOON, None, 1)]
    rows = [
        rollup(t, event_type=LOG, event_count=n, error_count=errors)
        for t, n, errors in counts
    ]
    trend_df = panels.log_trend(make_rollups_df(spark, [*rows, rollup(NOON)]), NOON)
    assert values(trend_df, "event_count", "error_rate_pct") == [
        (None, None),
        (0, None),
        (8, 25.0),
    ]


def test_transactions_by_region_keeps_empty_region_and_drops_null_region(spark):
    counts = [
        (NOON - MINUTE, "a", 9),
        *[(NOON, "a", 2)] * 2,
        (NOON, "", None),
        (NOON, None, 1),
    ]
    rows = [
        rollup(t, event_type=PAYMENT, region=region, txn_count=n)
        for t, region, n in counts
    ]
    actual_df = panels.transactions_by_region(make_rollups_df(spark, rows), NOON)
    assert collect_values(actual_df) == [("", 0), ("a", 4)]


def test_hourly_rollup_weights_latest_version_of_each_minute_by_event_count(spark):
    rows = [
        rollup(NOON, event_count=9, avg_temperature_c=99.0),
        rollup(NOON, event_count=1, avg_temperature_c=10.0, computed_at=NOW),
        rollup(noon_plus(minutes=1), event_count=5),
        rollup(noon_plus(minutes=59), event_count=3, avg_temperature_c=30.0),
        rollup(noon_plus(minutes=60), event_count=0, avg_temperature_c=50.0),
    ]
    hourly_df = rollups.aggregate_to_hours(make_rollups_df(spark, rows))
    assert values(
        hourly_df, "hour_start", "minutes", "event_count", "avg_temperature_c"
    ) == [
        (NOON, 3, 9, 25.0),
        (noon_plus(hours=1), 1, 0, None),
    ]


def test_drift_is_classified_as_missing_orphaned_or_different(spark):
    facts = [
        reading(NOON, device) for device in (None, "missing", "different", "different")
    ]
    stored_rollups = [
        rollup(NOON, device) for device in (None, "orphaned", "different")
    ]
    drift_df = rollups.find_drift(
        make_facts_df(spark, facts), make_rollups_df(spark, stored_rollups)
    )
    assert values(drift_df, "entity_id", "finding", "fact_events", "stored_events") == [
        ("different", "different", 2, 1),
        ("missing", "missing", 1, None),
        ("orphaned", "orphaned", None, 1),
    ]


def test_anomaly_rates_are_per_utc_day_and_null_without_traffic(spark):
    facts = [reading(MIDNIGHT, None)] * 4 + [log_fact(NOON), payment_fact(NOON)]
    anomalies = [anomaly(NOON, "unknown"), anomaly(MIDNIGHT - TICK, "unknown", "LOW")]
    assert collect_values(
        compute_anomaly_rates(
            make_anomalies_df(spark, anomalies), make_facts_df(spark, facts)
        )
    ) == [
        (noon_plus(days=-1).date(), SENSOR, "unknown", 0, 1, 0, None),
        (NOON.date(), LOG, "web", 1, 0, 0, 0.0),
        (NOON.date(), SENSOR, "unknown", 4, 1, 1, 250.0),
    ]


def test_validation_errors_count_once_per_row_and_skip_malformed_lists(spark):
    error_lists = ['["a", "a", "b"]', '["a"]', '["a"] junk', '["a", 1]', None]
    rows = [
        {"errors": text, "ingested_at": noon_plus(seconds=i)}
        for i, text in enumerate(error_lists)
    ]
    assert collect_values(
        audit.summarize_validation_errors(make_audit_df(spark, rows))
    ) == [
        (None, LOG, "a", 2, 5, 40.0, NOON, noon_plus(seconds=1)),
        (None, LOG, "b", 1, 5, 20.0, NOON, NOON),
    ]


def test_field_profile_distinguishes_types_and_skips_malformed_events(spark):
    texts = [
        '{"payload": {"n": 1.5}}',
        '{"payload": {"n": null}}',
        '{"payload": []}',
        "{}",
        "{} x",
    ]
    profile_df = audit.profile_fields(
        make_audit_df(spark, [{"raw_json": text} for text in texts])
    )
    assert values(profile_df, "scope", "field_name", "json_type", "share_pct") == [
        ("event", "payload", "array", 25.0),
        ("event", "payload", "object", 50.0),
        ("payload", "n", "null", 25.0),
        ("payload", "n", "number", 25.0),
    ]


def test_rule_hits_count_validation_failures_and_storable_anomalies(spark):
    events = [
        sensor_event(temperature_c=50, humidity_pct=100),
        sensor_event(temperature_c=81),
        sensor_event({"timestamp": ""}, temperature_c=81),
        log_event({"service": None}, level="ERROR"),
        payment_event(amount_usd=2000),
    ]
    assert collect_values(count_rule_hits(decode(feed(spark, events), NOW))) == [
        ("detection", SENSOR, "threshold:humidity_pct", 1),
        ("detection", SENSOR, "threshold:temperature_c", 1),
        ("validation", SENSOR, "temperature_c out of range", 1),
    ]


def test_rolling_outlier_requires_ten_readings_in_preceding_hour(spark):
    def make_readings(device, baseline_time, baseline_count):
        baseline = [reading(baseline_time, device, temperature_c=20)] * baseline_count
        return baseline + [
            reading(NOON, device, temperature_c=t) for t in (21.5, 22, None)
        ]

    rows = make_readings("a", NOON - HOUR, 10) + make_readings(
        "b", NOON - HOUR - TICK, 10
    )
    facts_df = make_facts_df(spark, rows + make_readings("c", NOON - TICK, 9))
    assert collect_values(sensors.rolling_outliers(facts_df, min_deviation=0.5)) == [
        ("a", NOON, 22, 10, 20, 0.5, 4)
    ]


def test_reporting_gap_must_exceed_thirty_minutes(spark):
    times = [
        noon_plus(minutes=-95),
        noon_plus(minutes=-65),
        noon_plus(minutes=-35) + TICK,
        NOON + TICK,
    ]
    rows = [
        *map(reading, times),
        reading(noon_plus(minutes=-31), "back"),
        reading(NOON, "back"),
    ]
    assert collect_values(
        sensors.find_reporting_gaps(make_facts_df(spark, rows), NOON)
    ) == [
        ("back", noon_plus(minutes=-31), NOON, 1860, False),
        ("d1", times[1], times[2], 1800, False),
        ("d1", times[2], NOON, 2099, True),
    ]


def test_prior_reading_is_strictly_earlier_and_breaks_ties_by_latest_ingestion(spark):
    earlier = NOON - TICK
    facts = [
        reading(earlier, temperature_c=9),
        reading(earlier, temperature_c=1, ingested_at=NOW),
        reading(NOON, temperature_c=5),
    ]
    anomalies_df = make_anomalies_df(
        spark, [anomaly(NOON), anomaly(NOON), anomaly(earlier)]
    )
    actual_df = sensors.with_prior_reading(anomalies_df, make_facts_df(spark, facts))
    assert values(actual_df, "timestamp", "prior_time", "prior_temperature_c") == [
        (earlier, None, None),
        *[(NOON, earlier, 1)] * 2,
    ]


def test_battery_forecast_restarts_fit_at_twenty_point_recharge(spark):
    levels = {"d1": [40, 60, 58, 56, 54, 52, 1], "few": [40, 39, 59, 58, 57, 56, 55]}
    rows = [
        reading(noon_plus(days=day - 5), device, battery_pct=level)
        for device in levels
        for day, level in enumerate(levels[device])
    ]
    rows += [
        reading(NOON, battery_pct=99),
        reading(noon_plus(hours=-1), battery_pct=101),
    ]
    assert collect_values(
        sensors.forecast_battery_life(make_facts_df(spark, rows), NOON)
    ) == [("d1", 5, noon_plus(days=-4), 52, approx(2), approx(26))]


def test_clipped_bands_remove_outliers_iteratively(spark):
    temperatures = {
        "spiky": [19, 21] * 10 + [20, 40, 900, None],
        "flat": [5] * 10,
        "few": [5] * 9,
    }
    rows = [
        reading(NOON, device, temperature_c=t)
        for device in temperatures
        for t in temperatures[device]
    ]
    assert collect_values(clipped_bands(make_facts_df(spark, rows))) == [
        ("flat", "temperature_c", 10, 10, 0, 5, 0, 5, 5),
        ("spiky", "temperature_c", 23, 21, 2, 20, 1, 17, 23),
    ]


def test_multivariate_outlier_violates_correlation_with_individually_normal_values(
    spark,
):
    def make_readings(device, baseline_count):
        baseline = [(NOON - TICK, 19, 49), (NOON - TICK, 21, 51)] * 10
        rows = [
            *baseline[:baseline_count],
            (noon_plus(hours=-1), 51, 50),
            (NOON, 21, 49),
            (NOON, 22, 52),
        ]
        return [
            reading(time, device, temperature_c=t, humidity_pct=h)
            for time, t, h in rows
        ]

    actual_df = find_multivariate_outliers(
        make_facts_df(spark, make_readings("d1", 20) + make_readings("few", 19)), NOON
    )
    # Perpendicular to the correlation axis, the only variance is the floor of 0.01.
    assert collect_values(actual_df) == [("d1", NOON, 21, 49, 20, approx(2 / 0.01))]


def test_dense_series_zero_fills_gaps_and_smooths_over_five_minutes(spark):
    counts = [(-6, 1, 1), (-5, 4, 1), (0, 6, 0), (1, 1, 1)]
    rows = [
        rollup(
            noon_plus(minutes=minute),
            "web",
            event_type=LOG,
            event_count=n,
            error_count=errors,
        )
        for minute, n, errors in counts
    ]
    rows.append(rollup(noon_plus(days=-9), "gone", event_type=LOG))
    assert collect_values(
        services.build_dense_series(make_rollups_df(spark, rows), NOW, 2 * MINUTE)
    ) == [
        ("gone", noon_plus(minutes=-1), 0, 0, None),
        ("gone", NOON, 0, 0, None),
        ("web", noon_plus(minutes=-1), 0, 0, 25.0),
        ("web", NOON, 6, 0, 0.0),
    ]


def test_error_burst_minute_window_excludes_start_and_includes_end(spark):
    def make_logs(service, first_error_time, non_error_count):
        errors = [
            log_fact(first_error_time, service, "ERROR"),
            log_fact(NOON, service, "ERROR"),
        ]
        return errors + [log_fact(NOON, service, None)] * non_error_count

    in_window_time = NOON - MINUTE + TICK
    rows = (
        make_logs("a", in_window_time, 2)
        + make_logs("b", NOON - MINUTE, 0)
        + make_logs("c", in_window_time, 3)
    )
    actual_df = services.error_bursts(
        make_facts_df(spark, rows), rule=ErrorRateRule(2, 0.5)
    )
    assert collect_values(actual_df) == [("a", NOON, 4, 2, 50.0)]


def test_frequent_errors_ignore_numbers_and_stack_traces_and_break_ties_by_text(spark):
    texts = ["Row 7 lost\n at x", "row 8  lost", "b", "a", "c"]
    rows = [log_fact(NOON, level="ERROR", message=text) for text in texts] + [
        log_fact(NOON, message="c")
    ]
    actual_df = services.rank_frequent_errors(make_facts_df(spark, rows), per_service=2)
    assert values(actual_df, "rank", "pattern", "occurrences") == [
        (1, "row # lost", 2),
        (2, "a", 1),
    ]


def test_request_trace_orders_hops_by_time_then_service(spark):
    hops = [
        (NOON - TICK, "z", "INFO"),
        (NOON, None, "ERROR"),
        *[(NOON, "b", "ERROR")] * 2,
    ]
    rows = [log_fact(*hop, request_id="r") for hop in hops] + [
        log_fact(NOON, request_id=""),
        log_fact(NOON),
    ]
    assert collect_values(services.trace_requests(make_facts_df(spark, rows))) == [
        ("r", NOON - TICK, 1, 3, 2, "z>b>unknown", "b")
    ]


def test_payment_burst_requires_five_payments_in_under_five_minutes(spark):
    def make_payments(user_id, first_time):
        attempts = [(first_time, "0"), *((NOON, txn_id) for txn_id in "01234")]
        return [
            payment_fact(time, user_id=user_id, transaction_id=txn_id)
            for time, txn_id in attempts
        ]

    rows = (
        make_payments("fast", noon_plus(minutes=-5) + TICK)
        + make_payments("slow", noon_plus(minutes=-5))
        + make_payments("", NOON)
    )
    assert collect_values(payments.payment_bursts(make_facts_df(spark, rows))) == [
        ("fast", 5, 4, 5, NOON)
    ]


def test_duplicate_payments_are_classified_as_redelivery_retry_or_double_charge(spark):
    duplicates = {
        "copy": (NOON, "approved"),
        "retry": (NOW, None),
        "twice": (NOW, "approved"),
    }
    rows = [
        payment_fact(NOON, transaction_id=txn_id)
        for txn_id in (*duplicates, "once", "", "")
    ]
    rows += [
        payment_fact(time, transaction_id=txn_id, status=s)
        for txn_id, (time, s) in duplicates.items()
    ]
    actual_df = payments.find_duplicate_payments(make_facts_df(spark, rows))
    assert values(
        actual_df, "transaction_id", "attempts", "approved_attempts", "finding"
    ) == [
        ("copy", 1, 1, "redelivery"),
        ("retry", 2, 1, "retry"),
        ("twice", 2, 2, "double_charge"),
    ]


def test_daily_statement_distinguishes_subtotals_from_null_keys(spark):
    rows = [
        payment_fact(NOON, amount_usd=0.1),
        payment_fact(
            MIDNIGHT,
            amount_usd=0.2,
            region=None,
            payment_method=None,
            status="declined",
        ),
    ]
    day = NOON.date()
    assert collect_values(
        payments.build_daily_statement(make_facts_df(spark, rows))
    ) == [
        ("day", day, None, None, 2, 1, 0.3, 0.1),
        ("method", day, None, None, 1, 1, 0.2, 0.0),
        ("method", day, "north", "card", 1, 0, 0.1, 0.1),
        ("region", day, None, None, 1, 1, 0.2, 0.0),
        ("region", day, "north", None, 1, 0, 0.1, 0.1),
        ("total", None, None, None, 2, 1, 0.3, 0.1),
    ]
