"""Measure the impact of a rule change on a feed before applying it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.decode import with_drop_reason
from tidemill.operators.detect import breach_time, with_findings
from tidemill.operators.selection import compute_once
from tidemill.operators.validate import validate
from tidemill.rules import STANDARD_CHECKS, STANDARD_RULES, Checks, DetectionRules


def count_rule_hits(
    events: DataFrame,
    checks: Checks = STANDARD_CHECKS,
    rules: DetectionRules = STANDARD_RULES,
) -> DataFrame:
    """Count the decoded events that fail each validation check or trigger each anomaly type.

    A single pass counts events per combination of matched rules. That small aggregate is then
    exploded into per-rule counts.
    """
    inputs_df, findings = with_findings(
        validate(with_drop_reason(events), checks), rules
    )
    has_required_fields = F.isnotnull("entity_id") & F.isnotnull(breach_time())
    outcome_counts = (
        compute_once(
            inputs_df, "types", F.transform(findings, lambda x: x.anomaly_type)
        )
        .groupBy(
            "event_type",
            F.when(F.isnull("reason"), F.col("errors")).alias("errors"),
            F.when(has_required_fields, F.array_compact("types")).alias("types"),
        )
        .count()
    )
    rules_by_stage = F.create_map(
        *(F.lit("validation"), F.from_json("errors", "array<string>")),
        *(F.lit("detection"), "types"),
    )
    return (
        outcome_counts.select(
            "event_type", "count", F.explode(rules_by_stage).alias("stage", "rules")
        )
        .withColumn("rule", F.explode("rules"))
        .groupBy("stage", "event_type", "rule")
        .agg(F.sum("count").alias("hits"))
    )
