"""A weight-of-evidence (WoE) scorecard for payment decline risk.

Each feature adds its WoE to the baseline log odds of a decline. The WoE is the difference between
the log odds for that feature value and the baseline. Training is a single aggregation. Weights
are stored in a table with one row per value, so every merchant gets its own at any cardinality.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.times import instant, utc_hour
from tidemill.operators.payments import is_approved, is_declined
from tidemill.operators.selection import filter_event_types, filter_since
from tidemill.operators.skew import BROADCAST_ROWS, join_group_aggregates
from tidemill.schemas import PAYMENT
from tidemill.scratch import materialize

# Clamp the log odds so that predicted probabilities never reach 0 or 1.
_MAX_LOG_ODDS = 12.0


@dataclass(frozen=True)
class Scorecard:
    """The baseline decline rate, the WoE of each feature value, and each feature's cardinality."""

    rate: float
    evidence: DataFrame
    values: Mapping[str, int]

    def score(self, payments: DataFrame) -> DataFrame:
        """Add ``decline_probability``. Payment status is not used; unseen values get zero WoE."""
        scored = payments.withColumn("log_odds", _log_odds(F.lit(self.rate)))
        for name, value in _hash_features().items():
            woe_df = self.evidence.filter(F.col("input") == name).drop("input")
            if self.values.get(name, 0) <= BROADCAST_ROWS:
                woe_df = F.broadcast(woe_df)
            scored = (
                join_group_aggregates(
                    scored.withColumn("value", value), woe_df, ["value"], "left"
                )
                .withColumn(
                    "log_odds", F.col("log_odds") + F.coalesce("evidence", F.lit(0.0))
                )
                .drop("value", "evidence")
            )
        clamped = F.greatest(
            F.lit(-_MAX_LOG_ODDS), F.least(F.lit(_MAX_LOG_ODDS), "log_odds")
        )
        return scored.withColumn("decline_probability", 1 / (1 + F.exp(-clamped))).drop(
            "log_odds"
        )


def filter_settled_payments(facts: DataFrame) -> DataFrame:
    """Return approved and declined payments, labeled with a boolean ``declined`` column."""
    settled = filter_event_types(facts, PAYMENT).filter(is_approved() | is_declined())
    return settled.withColumn("declined", is_declined())


def train_scorecard(payments: DataFrame) -> Scorecard:
    """Fit a scorecard to the output of :func:`filter_settled_payments`."""
    features = _hash_features()
    feature_map = F.map_from_arrays(F.lit(list(features)), F.array(*features.values()))
    bins = materialize(
        payments.select("declined", F.explode(feature_map).alias("input", "value"))
        .groupBy("input", "value")
        .agg(F.count("*").alias("seen"), F.count_if("declined").alias("declines"))
    )
    count, declines = F.col("seen"), F.col("declines")
    total, declined = (
        bins.filter("input = 'region'").agg(F.sum(count), F.sum(declines)).first()
    )
    # A pseudocount of 0.5 per class keeps the odds finite for empty or single-class training data.
    rate = ((declined or 0) + 0.5) / ((total or 0) + 1)

    # Shrink each value's rate toward the baseline using empirical Bayes. The less a feature's
    # rates vary beyond sampling noise, the stronger the prior.
    variance = rate * (1 - rate)
    excess_variance = F.sum((declines - rate * count) ** 2 / count - variance)
    feature_stats = bins.groupBy("input").agg(F.count("*"), excess_variance).collect()
    prior = F.lit(None).cast("double")
    for name, _, overdispersion in feature_stats:
        if overdispersion > 0:
            prior_weight = max(1.0, variance * total / overdispersion)
            prior = F.when(F.col("input") == name, prior_weight).otherwise(prior)
    woe = _log_odds((declines + prior * rate) / (count + prior)) - _log_odds(
        F.lit(rate)
    )
    cardinalities = {name: cardinality for name, cardinality, _ in feature_stats}
    return Scorecard(
        rate, bins.select("input", "value", woe.alias("evidence")), cardinalities
    )


def score_decline_risk(facts: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on settled payments before ``cutoff`` and score those at or after it."""
    payments = filter_settled_payments(facts)
    scorecard = train_scorecard(payments.filter(F.col("event_time") < instant(cutoff)))
    scored = scorecard.score(filter_since(payments, "event_time", cutoff))
    return scored.select(
        "transaction_id", "event_time", "declined", "decline_probability"
    )


def _hash_features() -> dict[str, Column]:
    """Hash each feature to 64 bits, so values of any type, including null, have a fixed width."""
    features = {
        "amount": F.floor(2 * F.log10(1 + F.abs("amount_usd"))),
        "currency": F.col("currency"),
        "merchant": F.col("merchant"),
        "payment_method": F.col("payment_method"),
        "region": F.col("region"),
        "time_of_day": F.floor(utc_hour("event_time") / 6),
    }
    return {name: F.xxhash64(value) for name, value in features.items()}


def _log_odds(probability: Column) -> Column:
    return F.ln(probability / (1 - probability))
