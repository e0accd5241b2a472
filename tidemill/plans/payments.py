"""Payment analytics queries."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tidemill.functions.times import HOUR
from tidemill.operators import payments
from tidemill.operators.declines import score_decline_risk
from tidemill.plans import inputs
from tidemill.plans.inputs import DEFAULT_AS_OF


def transaction_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who made five or more payments within five minutes."""
    return payments.payment_bursts(inputs.facts(spark, data_dir))


def repeated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments and classify them as redeliveries, retries or double charges."""
    return payments.find_duplicate_payments(inputs.facts(spark, data_dir))


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily payment statement by region and method, with subtotals and a grand total."""
    return payments.build_daily_statement(inputs.facts(spark, data_dir))


def decline_risk_model(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    recent: timedelta = 2 * HOUR,
) -> DataFrame:
    """Score the decline risk of recent payments using a model trained on earlier payments."""
    return score_decline_risk(inputs.facts(spark, data_dir), as_of - recent)
