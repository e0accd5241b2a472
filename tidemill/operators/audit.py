"""Audit log operators: message deduplication, validation error summaries and field profiling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemill.functions.variants import Json, has_valid_sentinel, parse_with_sentinel
from tidemill.operators.decode import EVENT, PAYLOAD, parse_events
from tidemill.operators.selection import compute_once
from tidemill.operators.skew import join_group_aggregates
from tidemill.schemas import AUDIT
from tidemill.scratch import materialize


def filter_new_messages(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Deduplicate ``incoming`` audit rows by message id and drop those already in ``existing``.

    The earliest row is kept for each new id. Rows without an id can't be deduplicated, so they are
    all kept.
    """
    has_id = F.coalesce("message_id", F.lit("")) != ""
    dedup_window = Window.partitionBy("message_id").orderBy(
        "ingested_at", "raw_json", "source"
    )
    new_messages = (
        incoming.filter(has_id)
        .withColumn("rank", F.row_number().over(dedup_window))
        .filter("rank = 1")
        .join(
            existing.filter(has_id).select("message_id").distinct(),
            "message_id",
            "left_anti",
        )
    )
    return new_messages.select(*AUDIT.columns).unionByName(incoming.filter(~has_id))


def summarize_validation_errors(audit: DataFrame) -> DataFrame:
    """Compute failure count, rate and first/last seen times per source, event type and error.

    Rows are pre-aggregated by ``errors`` string, so each string is parsed only once per group.
    """
    group_keys = ["source", "event_type"]
    error_counts = audit.groupBy(*group_keys, "errors").agg(
        F.count("*").alias("rows"), *_first_last_seen_aggs("ingested_at")
    )
    errors = F.array_distinct(Json("parsed")[0].string_list())
    failures = (
        compute_once(error_counts, "parsed", parse_with_sentinel(F.col("errors")))
        .filter(has_valid_sentinel(Json("parsed"), F.col("errors")))
        .withColumn("error", F.explode(errors))
        .groupBy(*group_keys, "error")
        .agg(
            F.sum("rows").alias("failures"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    totals = audit.groupBy(*group_keys).agg(F.count("*").alias("total_events"))
    return join_group_aggregates(failures, totals, group_keys).select(
        *group_keys,
        "error",
        "failures",
        "total_events",
        (100 * F.col("failures") / F.col("total_events")).alias("failure_pct"),
        "first_seen",
        "last_seen",
    )


def profile_fields(audit: DataFrame) -> DataFrame:
    """Profile top-level and payload fields per event type: JSON types, share and first/last seen.

    This exposes schema drift: a field with a small share is new or disappearing, and a field with
    two rows has changed type.
    """
    events = parse_events(audit).filter(F.isnotnull("event"))
    # The "total" scope has no fields and yields one row per event, counting events in the same pass.
    scopes = F.stack(
        F.lit(3),
        *(F.lit("event"), EVENT.variant()),
        *(F.lit("payload"), PAYLOAD.variant()),
        *(F.lit("total"), F.lit(None).cast("variant")),
    )
    fields = F.explode_outer(Json("object").entries()).alias("field_name", "value")
    json_type = Json("value").type_name().alias("json_type")
    counts = materialize(
        events.select("event_type", "ingested_at", scopes.alias("scope", "object"))
        .select("event_type", "ingested_at", "scope", fields)
        .groupBy("event_type", "scope", "field_name", json_type)
        .agg(F.count("*").alias("events"), *_first_last_seen_aggs("ingested_at"))
    )
    totals = counts.filter("scope = 'total'").select(
        "event_type", F.col("events").alias("total")
    )
    return join_group_aggregates(
        counts.filter(F.isnotnull("field_name")), totals, ["event_type"]
    ).select(
        "event_type",
        "scope",
        "field_name",
        "json_type",
        "events",
        (100 * F.col("events") / F.col("total")).alias("share_pct"),
        "first_seen",
        "last_seen",
    )


def _first_last_seen_aggs(time_column: str) -> list[Column]:
    return [
        F.min(time_column).alias("first_seen"),
        F.max(time_column).alias("last_seen"),
    ]
