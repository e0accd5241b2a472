"""Declarative validation checks and detection rules that operators turn into column expressions."""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column

from tidemill.functions.variants import Json
from tidemill.schemas import LOG, PAYMENT, SENSOR


@dataclass(frozen=True)
class Check(ABC):
    """A validation check on one payload field, with the error message to report on failure."""

    field: str
    error: str

    @abstractmethod
    def read(self, field: Json) -> Column:
        """Extract the value to validate. Evaluated only once, as JSON extraction is expensive."""

    @abstractmethod
    def accepts(self, value: Column) -> Column:
        """Return whether the extracted ``value`` is valid. A null result counts as a failure."""


@dataclass(frozen=True)
class NumberBetween(Check):
    """Require a JSON number within an inclusive range. An ``optional`` field may be absent."""

    low: float = -math.inf
    high: float = math.inf
    optional: bool = False

    def read(self, field: Json) -> Column:
        return field.number(if_absent=self.low if self.optional else None)

    def accepts(self, value: Column) -> Column:
        return value.between(self.low, self.high)


@dataclass(frozen=True)
class OneOf(Check):
    """Require an exact match with one of the allowed strings."""

    values: Sequence[str]

    def read(self, field: Json) -> Column:
        return field.string()

    def accepts(self, value: Column) -> Column:
        return value.isin(list(self.values))


@dataclass(frozen=True)
class NotEmpty(Check):
    """Require a value of any type that is not null, false, 0, "", [] or {}."""

    def read(self, field: Json) -> Column:
        return field.is_empty()

    def accepts(self, value: Column) -> Column:
        return ~value


@dataclass(frozen=True)
class NonEmptyString(Check):
    """Require a string of at least one character."""

    def read(self, field: Json) -> Column:
        return field.string()

    def accepts(self, value: Column) -> Column:
        return value != ""


Checks = Mapping[str, Sequence[Check]]

# Validation checks per event type. Errors are reported in this order.
STANDARD_CHECKS: Checks = {
    SENSOR: (
        NumberBetween(
            "temperature_c", "temperature_c out of range", -50, 80, optional=True
        ),
        NumberBetween("humidity_pct", "humidity_pct out of range", 0, 100),
    ),
    LOG: (
        OneOf("level", "invalid log level", ("INFO", "WARN", "ERROR", "DEBUG")),
        NotEmpty("message", "missing message"),
    ),
    PAYMENT: (
        NumberBetween("amount_usd", "negative amount", low=0),
        NotEmpty("user_id", "missing user_id"),
    ),
}


@dataclass(frozen=True)
class NormalRange:
    """The inclusive range of normal values for a sensor measure."""

    measure: str
    low: float
    high: float

    def __post_init__(self) -> None:
        if self.low > self.high:
            raise ValueError(f"the band of {self.measure} ends before it starts")

    def holds(self, value: Column) -> Column:
        """Return whether ``value`` is within the range."""
        return value.between(self.low, self.high)


# The normal ranges of the sensor measures.
TEMPERATURE_RANGE = NormalRange("temperature_c", -10, 50)
HUMIDITY_RANGE = NormalRange("humidity_pct", 10, 95)
PRESSURE_RANGE = NormalRange("pressure_hpa", 980, 1050)

SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
ALERT_SEVERITIES = ("HIGH", "CRITICAL")

# A severity applies when a reading is more than this many half-widths outside its normal range.
SEVERITY_THRESHOLDS = {"CRITICAL": 1.5, "HIGH": 0.75, "MEDIUM": 0.25}


@dataclass(frozen=True)
class DetectionRules:
    """Anomaly detection criteria. The defaults are the standard rules."""

    bands: Sequence[NormalRange] = (TEMPERATURE_RANGE, HUMIDITY_RANGE, PRESSURE_RANGE)
    log_levels: Sequence[str] = ("ERROR",)
    amount_limit: float = 2000.0
    critical_amount: float = 10000.0
    flagged_merchants: Sequence[str] = ("Unknown",)


STANDARD_RULES = DetectionRules()


@dataclass(frozen=True)
class ErrorRateRule:
    """Alert thresholds for a service's error count and error rate within a window."""

    min_errors: int = 3
    min_share: float = 0.25

    def fires(self, error_count: Column, log_count: Column) -> Column:
        """Return whether both the error count and the error rate reach their thresholds."""
        return (error_count >= self.min_errors) & (
            error_count >= log_count * self.min_share
        )


STANDARD_ERROR_RATE_RULE = ErrorRateRule()

_CHECK_TYPES = {
    "number_between": NumberBetween,
    "one_of": OneOf,
    "not_empty": NotEmpty,
    "non_empty_string": NonEmptyString,
}


def checks_from_config(config: Mapping[str, Sequence[Mapping[str, Any]]]) -> Checks:
    """Build checks from ``{event type: [{"kind": ..., "field": ..., "error": ...}, ...]}``."""

    def build_check(kind: str, **kwargs: Any) -> Check:
        if kind not in _CHECK_TYPES:
            raise ValueError(
                f"unknown kind of check {kind!r}; use one of {list(_CHECK_TYPES)}"
            )
        return _CHECK_TYPES[kind](**kwargs)

    return {
        event_type: tuple(build_check(**spec) for spec in specs)
        for event_type, specs in config.items()
    }


def rules_from_config(config: Mapping[str, Any]) -> DetectionRules:
    """Build rules from a config keyed by field name, with ``bands`` as ``{measure: [low, high]}``."""
    settings = dict(config)
    if "bands" in settings:
        settings["bands"] = tuple(
            NormalRange(name, *bounds) for name, bounds in config["bands"].items()
        )
    return DetectionRules(**settings)
