"""Payment analytics: bursts, duplicates, daily statements and declines that follow errors."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.exact import exact_sum
from tidemill.functions.times import MINUTE, utc_date
from tidemill.operators.ordered import with_trailing
from tidemill.operators.selection import filter_event_types
from tidemill.operators.services import is_error
from tidemill.operators.skew import HOT_KEY_ROWS
from tidemill.schemas import LOG, PAYMENT


def is_declined() -> Column:
    """Return a predicate that matches declined payments."""
    return F.col("status") == "declined"


def is_approved() -> Column:
    """Return a predicate that matches approved payments."""
    return F.col("status") == "approved"


def payment_bursts(
    facts: DataFrame,
    window: timedelta = 5 * MINUTE,
    min_burst: int = 5,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Find users who made at least ``min_burst`` payments within ``window``.

    Payments are deduplicated to their first attempt, so retries and redeliveries count once.
    """
    attempts = filter_event_types(facts, PAYMENT).filter(
        (F.col("user_id") != "") & (F.col("transaction_id") != "")
    )
    counts_by_time = (
        attempts.groupBy("user_id", "transaction_id")
        .agg(F.min("event_time").alias("paid_at"))
        .groupBy("user_id", "paid_at")
        .agg(F.count("*").alias("payments"))
    )
    trailing_counts = with_trailing(
        counts_by_time,
        "user_id",
        "paid_at",
        {"payments": "sum"},
        window,
        "right",
        hot_key_rows,
    )
    burst_size = F.col("trailing_payments")
    return (
        trailing_counts.groupBy("user_id")
        .agg(
            F.sum("payments").alias("payments"),
            F.sum(F.when(burst_size >= min_burst, F.col("payments"))).alias(
                "flagged_payments"
            ),
            F.max(burst_size).alias("peak_burst"),
            F.min_by("paid_at", F.struct(-burst_size, "paid_at")).alias("peak_at"),
        )
        .filter(F.col("peak_burst") >= min_burst)
    )


def find_duplicate_payments(facts: DataFrame) -> DataFrame:
    """Find duplicate payments and classify each as ``redelivery``, ``retry`` or ``double_charge``.

    A transaction's rows with the same event time are deliveries of a single attempt.
    """
    attempts = (
        filter_event_types(facts, PAYMENT)
        .filter(F.col("transaction_id") != "")
        .groupBy("transaction_id", "event_time")
        .agg(
            F.count("*").alias("deliveries"),
            F.bool_or(is_approved()).alias("approved"),
            F.min("amount_usd").alias("least"),
            F.max("amount_usd").alias("greatest"),
        )
    )
    num_attempts = F.count("*")
    num_approved = F.count_if("approved")
    finding = (
        F.when(num_approved > 1, "double_charge")
        .when(num_attempts > 1, "retry")
        .otherwise("redelivery")
    )
    return (
        attempts.groupBy("transaction_id")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            num_attempts.alias("attempts"),
            num_approved.alias("approved_attempts"),
            finding.alias("finding"),
            F.min("event_time").alias("first_at"),
            F.max("event_time").alias("last_at"),
            F.min("least").alias("min_amount_usd"),
            F.max("greatest").alias("max_amount_usd"),
        )
        .filter(F.col("deliveries") > 1)
    )


def build_daily_statement(facts: DataFrame) -> DataFrame:
    """Roll up payments by day, region and method. ``level`` separates subtotals from null keys."""
    level = (
        F.when(F.grouping("day") == 1, "total")
        .when(F.grouping("region") == 1, "day")
        .when(F.grouping("payment_method") == 1, "region")
        .otherwise("method")
    )
    group_cols = ["day", "region", "payment_method"]
    measures = {
        "txn_count": F.count("*"),
        "declines": F.count_if(is_declined()),
        "revenue_usd": F.coalesce(exact_sum("amount_usd"), F.lit(0.0)),
        "approved_usd": F.coalesce(exact_sum("approved_amount"), F.lit(0.0)),
    }
    return (
        filter_event_types(facts, PAYMENT)
        .withColumn("day", utc_date("event_time"))
        .withColumn("approved_amount", F.when(is_approved(), F.col("amount_usd")))
        .rollup(*group_cols)
        .agg(
            level.alias("level"), *(expr.alias(name) for name, expr in measures.items())
        )
        .select("level", *group_cols, *measures)
    )


def select_user_failures(facts: DataFrame) -> DataFrame:
    """Select declined payments and error logs that have a user ID, from a batch or a stream.

    ``subject`` is the transaction ID for a decline and the service for an error.
    """
    decline = (F.col("event_type") == PAYMENT) & is_declined()
    error = (F.col("event_type") == LOG) & is_error()
    return facts.filter((F.col("user_id") != "") & (decline | error)).select(
        "user_id",
        "event_time",
        decline.alias("is_decline"),
        F.when(decline, F.col("transaction_id"))
        .otherwise(F.col("service"))
        .alias("subject"),
    )


def find_declines_after_errors(
    failures: DataFrame,
    window: timedelta = 5 * MINUTE,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Find declines in :func:`select_user_failures` whose user had errors in the prior ``window``.

    Errors are counted with a per-user rolling window rather than joined pairwise to declines, so
    a shared account with many of both does not cause a join explosion.
    """
    deduplicated = failures.distinct()
    error_at = F.when(~F.col("is_decline"), F.col("event_time"))
    counts_by_time = deduplicated.groupBy("user_id", "event_time").agg(
        F.count(error_at).alias("errors"),
        F.max(error_at).alias("error_at"),
        F.max("is_decline").alias("has_decline"),
    )
    trailing_counts = with_trailing(
        counts_by_time,
        "user_id",
        "event_time",
        {"errors": "sum", "error_at": "max"},
        window,
        closed="both",
        task_rows=hot_key_rows,
    )
    return (
        deduplicated.filter("is_decline")
        .join(
            trailing_counts.filter("has_decline AND trailing_errors > 0"),
            ["user_id", "event_time"],
        )
        .select(
            "user_id",
            F.col("subject").alias("transaction_id"),
            F.col("event_time").alias("declined_at"),
            F.col("trailing_errors").alias("error_count"),
            F.col("trailing_error_at").alias("last_error_at"),
        )
    )
