"""Data quality queries over the producer events in the audit log."""

from pyspark.sql import DataFrame, SparkSession

from tidemill.operators import audit
from tidemill.operators.decode import decode
from tidemill.operators.impact import count_rule_hits
from tidemill.operators.validate import revalidate
from tidemill.plans import inputs
from tidemill.plans.detection import CAUTIOUS_RULES
from tidemill.plans.inputs import DEFAULT_AS_OF
from tidemill.rules import Checks, DetectionRules, NonEmptyString, NumberBetween, OneOf
from tidemill.schemas import LOG, PAYMENT, SENSOR

# Stricter validation: plausible weather, traceable logs and settled payments of typical size.
STRICT_CHECKS: Checks = {
    SENSOR: (
        NumberBetween("temperature_c", "temperature_c out of range", -30, 60),
        NumberBetween(
            "pressure_hpa", "pressure_hpa out of range", 870, 1085, optional=True
        ),
    ),
    LOG: (
        OneOf("level", "invalid log level", ("INFO", "WARN", "ERROR", "FATAL")),
        NonEmptyString("request_id", "missing request_id"),
    ),
    PAYMENT: (
        NumberBetween("amount_usd", "amount_usd out of range", 0.01, 20000),
        OneOf("status", "invalid status", ("approved", "declined")),
    ),
}


def custom_validation_rules(
    spark: SparkSession, data_dir: str, checks: Checks = STRICT_CHECKS
) -> DataFrame:
    """Revalidate the audit log with custom checks and return both the stored and new results."""
    return revalidate(inputs.audit(spark, data_dir), checks)


def custom_rules(
    spark: SparkSession,
    data_dir: str,
    checks: Checks = STRICT_CHECKS,
    rules: DetectionRules = CAUTIOUS_RULES,
) -> DataFrame:
    """Dry-run custom checks and detection rules on the feed and count the hits per rule."""
    return count_rule_hits(
        decode(inputs.messages(spark, data_dir), DEFAULT_AS_OF), checks, rules
    )


def validation_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures by producer, event type and check, with first and last seen times."""
    return audit.summarize_validation_errors(inputs.audit(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types that producers send to reveal schema drift."""
    return audit.profile_fields(inputs.audit(spark, data_dir))
