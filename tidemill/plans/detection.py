"""Anomaly detection and alerting queries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemill.jobs.detection import detect_and_alert, emit_alerts
from tidemill.operators import detect
from tidemill.operators.alerts import parse_alerts, filter_severe_anomalies
from tidemill.operators.decode import decode
from tidemill.operators.incidents import compute_anomaly_rates
from tidemill.plans import inputs
from tidemill.plans.inputs import FEED_BATCH, DEFAULT_AS_OF
from tidemill.rules import STANDARD_RULES, NormalRange, DetectionRules
from tidemill.sources.warehouse import Warehouse

# Stricter rules that narrow the normal ranges and flag low batteries, warnings and smaller payments.
CAUTIOUS_RULES = DetectionRules(
    bands=(
        NormalRange("temperature_c", 0, 40),
        NormalRange("humidity_pct", 20, 85),
        NormalRange("battery_pct", 15, 100),
    ),
    log_levels=("ERROR", "FATAL", "WARN"),
    amount_limit=500.0,
    critical_amount=5000.0,
    flagged_merchants=("Unknown", "unknown"),
)


def detect_iot_thresholds(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Detect out-of-range sensor values in the feed, with severity based on the deviation."""
    return _detect(spark, data_dir, as_of, [detect.out_of_band])


def detect_error_logs(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return a HIGH severity anomaly for every ERROR log in the feed."""
    return _detect(spark, data_dir, as_of, [detect.error_logs])


def detect_high_value_txn(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Detect payments in the feed that exceed the amount threshold."""
    return _detect(spark, data_dir, as_of, [detect.high_value_payments])


def detect_flagged_merchant(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Detect payments to flagged merchants in the feed."""
    return _detect(spark, data_dir, as_of, [detect.flagged_merchants])


def detect_transaction_risks(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Detect high-value and flagged-merchant payments in the feed. A payment can match both."""
    return _detect(
        spark, data_dir, as_of, [detect.high_value_payments, detect.flagged_merchants]
    )


def custom_detection_rules(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    rules: DetectionRules = CAUTIOUS_RULES,
) -> DataFrame:
    """Detect anomalies in the feed using custom ranges, log levels, thresholds and merchants."""
    return detect.detect(decode(inputs.messages(spark, data_dir), as_of), rules)


def detect_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the detection job on the feed and return the anomaly table."""
    return _run_detection(spark, data_dir, as_of).anomalies.read()


def publish_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the detection job on the feed, then read back and parse the published alerts."""
    return parse_alerts(_run_detection(spark, data_dir, as_of).alerts.read())


def filter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored anomalies that are severe enough to trigger an alert."""
    return filter_severe_anomalies(inputs.anomalies(spark, data_dir))


def sink_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and return the alerts for all stored anomalies, e.g. to backfill a new subscriber."""
    anomalies = inputs.anomalies(spark, data_dir)
    warehouse = inputs.create_temp_warehouse(spark)
    emit_alerts(anomalies, warehouse.alerts.write, FEED_BATCH)
    return parse_alerts(warehouse.alerts.read()).drop("body")


def grade_severity(
    spark: SparkSession,
    data_dir: str,
    bands: Sequence[NormalRange] = STANDARD_RULES.bands,
) -> DataFrame:
    """Assign a severity to stored out-of-range readings and summarize per device and measure."""
    return detect.grade_readings(inputs.facts(spark, data_dir), bands)


def anomaly_rate_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily anomaly rates relative to event volume for each device and service."""
    return compute_anomaly_rates(
        inputs.anomalies(spark, data_dir), inputs.facts(spark, data_dir)
    )


def _detect(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    detectors: Sequence[detect.Detector],
) -> DataFrame:
    return detect.detect(
        decode(inputs.messages(spark, data_dir), as_of), detectors=detectors
    )


def _run_detection(spark: SparkSession, data_dir: str, as_of: datetime) -> Warehouse:
    messages = inputs.messages(spark, data_dir)
    warehouse = inputs.create_temp_warehouse(spark)
    detect_and_alert(messages, warehouse, FEED_BATCH, as_of)
    return warehouse
