"""Rule-based anomaly detection.

Detection runs on decoded, unvalidated events, because validation excludes the most extreme
readings from the fact table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.operators.conform import select_accepted_rows, conform
from tidemill.operators.decode import EVENT, PAYLOAD
from tidemill.operators.selection import compute_once, filter_event_types
from tidemill.rules import (
    SEVERITY_THRESHOLDS,
    STANDARD_RULES,
    NormalRange,
    DetectionRules,
)
from tidemill.schemas import ANOMALIES, LOG, PAYMENT, SENSOR

# The top-level JSON key that holds the entity ID for each event type.
_ENTITY_KEYS = {SENSOR: "device_id", LOG: "service", PAYMENT: "transaction_id"}

_SOURCE_COLUMNS = ("message_id", "raw_json")


@dataclass(frozen=True)
class AnomalyRule:
    """A rule that reads ``value`` from the ``event`` variant column for one event type.

    ``assess`` maps that value to a finding (see :func:`build_finding`) and may also reference the
    ``entity_id`` column.
    """

    family: str
    value: Column
    assess: Callable[[Column], Column]


Detector = Callable[[DetectionRules], list[AnomalyRule]]


def build_finding(
    condition: Column,
    anomaly_type: str,
    severity: Column | str,
    description: Column,
    raw_value: Column | None = None,
    threshold: Column | float | None = None,
) -> Column:
    """Return a struct of anomaly details where ``condition`` is true, and null otherwise."""
    details = F.struct(
        F.lit(anomaly_type).alias("anomaly_type"),
        F.lit(severity).alias("severity"),
        description.alias("description"),
        F.lit(raw_value).cast("double").alias("raw_value"),
        F.lit(threshold).cast("double").alias("threshold"),
    )
    return F.when(condition, details)


def breach_severity(value: Column, band: NormalRange) -> Column:
    """Assign a severity by how far ``value`` is outside ``band``. A zero-width range gives LOW."""
    distance = F.greatest(value - band.high, band.low - value)
    half_widths = F.try_divide(distance, F.lit((band.high - band.low) / 2))
    cases = [
        F.when(half_widths > limit, level)
        for level, limit in SEVERITY_THRESHOLDS.items()
    ]
    return F.coalesce(*cases, F.lit("LOW"))


def out_of_band(rules: DetectionRules) -> list[AnomalyRule]:
    """Flag sensor measurements outside their normal range."""
    return [
        AnomalyRule(SENSOR, PAYLOAD[band.measure].number(), partial(_band_breach, band))
        for band in rules.bands
    ]


def error_logs(rules: DetectionRules) -> list[AnomalyRule]:
    """Flag logs at the configured levels as HIGH, including the message's first 120 characters."""
    excerpt = F.substring(F.coalesce(PAYLOAD["message"].string(), F.lit("")), 1, 120)

    def evaluate(level: Column) -> Column:
        description = F.concat(level, F.lit(" in "), "entity_id", F.lit(": "), excerpt)
        return build_finding(
            level.isin(list(rules.log_levels)), "error_log", "HIGH", description
        )

    return [AnomalyRule(LOG, PAYLOAD["level"].string(), evaluate)]


def high_value_payments(rules: DetectionRules) -> list[AnomalyRule]:
    """Flag payments above the amount limit, regardless of status or currency."""
    limit = float(rules.amount_limit)

    def evaluate(amount: Column) -> Column:
        return build_finding(
            amount > limit,
            "high_value_transaction",
            F.when(amount > rules.critical_amount, "CRITICAL").otherwise("HIGH"),
            F.format_string(f"Transaction $%.2f exceeds threshold ${limit}", amount),
            raw_value=amount,
            threshold=limit,
        )

    return [AnomalyRule(PAYMENT, _amount(), evaluate)]


def flagged_merchants(rules: DetectionRules) -> list[AnomalyRule]:
    """Report payments to flagged merchants as MEDIUM, regardless of amount."""

    def evaluate(merchant: Column) -> Column:
        return build_finding(
            merchant.isin(list(rules.flagged_merchants)),
            "suspicious_merchant",
            "MEDIUM",
            F.concat(F.lit("Transaction with flagged merchant: "), merchant),
            raw_value=_amount(),
        )

    return [AnomalyRule(PAYMENT, PAYLOAD["merchant"].string(), evaluate)]


ALL_DETECTORS = (out_of_band, error_logs, high_value_payments, flagged_merchants)


def with_findings(
    events: DataFrame,
    rules: DetectionRules = STANDARD_RULES,
    detectors: Sequence[Detector] = ALL_DETECTORS,
) -> tuple[DataFrame, Column]:
    """Return the events with ``entity_id`` and rule inputs, and an array of per-rule findings."""
    event_type = F.col("event_type")
    entity_ids = [
        F.when(event_type == name, EVENT[key].string(if_absent="unknown"))
        for name, key in _ENTITY_KEYS.items()
    ]
    anomaly_rules = [rule for detector in detectors for rule in detector(rules)]
    rules_by_col = {
        f"_probed_{index}": rule for index, rule in enumerate(anomaly_rules)
    }
    inputs_df = compute_once(events, "entity_id", F.coalesce(*entity_ids)).withColumns(
        {
            name: F.when(event_type == rule.family, rule.value)
            for name, rule in rules_by_col.items()
        }
    )
    return inputs_df, F.array(
        *(rule.assess(F.col(name)) for name, rule in rules_by_col.items())
    )


def breach_time() -> Column:
    """Return the event time, or ``ingested_at`` if absent. Null or malformed values give null."""
    timestamp = EVENT["timestamp"]
    return F.when(timestamp.is_absent(), F.col("ingested_at")).otherwise(
        timestamp.instant()
    )


def find_breaches(
    events: DataFrame,
    rules: DetectionRules = STANDARD_RULES,
    detectors: Sequence[Detector] = ALL_DETECTORS,
) -> DataFrame:
    """Return one row per event and violated rule, cast to the anomaly schema by :func:`conform`.

    All rules run in one scan, without a shuffle. An absent entity ID defaults to ``unknown`` and an
    absent timestamp to the ingestion time; null or malformed ones are reported in ``bad_columns``.
    """
    inputs_df, findings = with_findings(events, rules, detectors)
    findings_df = inputs_df.withColumn("finding", F.explode(findings)).filter(
        F.isnotnull("finding")
    )
    breaches = (
        compute_once(findings_df, "timestamp", breach_time())
        .withColumn("region", EVENT["region"].string(if_absent=""))
        .select(
            "event_type",
            "entity_id",
            "timestamp",
            "finding.*",
            "region",
            *_SOURCE_COLUMNS,
        )
    )
    return conform(breaches, ANOMALIES.schema)


def detect(
    events: DataFrame,
    rules: DetectionRules = STANDARD_RULES,
    detectors: Sequence[Detector] = ALL_DETECTORS,
) -> DataFrame:
    """Detect anomalies in decoded events, keeping only rows that match the anomaly schema."""
    return select_accepted_rows(find_breaches(events, rules, detectors), ANOMALIES)


def grade_readings(
    facts: DataFrame, bands: Sequence[NormalRange] = STANDARD_RULES.bands
) -> DataFrame:
    """Return the count, min and max of out-of-range readings per device, measure and severity."""

    def build_breach(band: NormalRange) -> Column:
        value = F.col(band.measure).cast("double")
        details = F.struct(
            F.lit(band.measure).alias("measure"),
            breach_severity(value, band).alias("severity"),
            value.alias("value"),
        )
        return F.when(~band.holds(value), details)

    return (
        filter_event_types(facts, SENSOR)
        .select("device_id", F.inline(F.array(*map(build_breach, bands))))
        .filter(F.isnotnull("value"))
        .groupBy("device_id", "measure", "severity")
        .agg(
            F.count("*").alias("readings"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def _amount() -> Column:
    return PAYLOAD["amount_usd"].number(if_absent=0.0)


def _band_breach(band: NormalRange, value: Column) -> Column:
    description = F.concat(
        F.lit(f"{band.measure}="),
        F.coalesce(PAYLOAD[band.measure].integer_text(), value.cast("string")),
        F.lit(f" outside [{band.low},{band.high}] on "),
        "entity_id",
    )
    return build_finding(
        ~band.holds(value),
        f"threshold:{band.measure}",
        breach_severity(value, band),
        description,
        raw_value=value,
        threshold=F.when(value > band.high, band.high).otherwise(band.low),
    )
