"""Incremental minute rollups, a streaming alternative to the scheduled refresh."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.functions.times import MINUTE, as_utc, elapsed_micros, instant, to_micros
from tidemill.jobs.concurrency import meanwhile
from tidemill.operators.rollups import (
    PARTIAL_ROLLUP_SCHEMA,
    ROLLUP_KEY,
    SUMMED_COLUMNS,
    finish_minutes,
    merge_partials,
    compute_partial_rollups,
    prepare_rollup_inputs,
)
from tidemill.operators.triage import select_fact_rows, triage
from tidemill.rules import STANDARD_CHECKS, Checks
from tidemill.schemas import ByDay, TableSpec
from tidemill.scratch import cached, materialize_cache
from tidemill.sources.slices import AffectedMinutes, get_affected_minutes
from tidemill.sources.warehouse import Warehouse
from tidemill.streaming.progress import StreamConfig, start_foreach_batch

ALLOWED_LATENESS = 2 * MINUTE

ROLLUP_PARTIALS = TableSpec(
    "rollup_partials", PARTIAL_ROLLUP_SCHEMA, ByDay("window_start"), revisited=True
)


def start_rollups(
    facts: DataFrame,
    warehouse: Warehouse,
    progress: StreamConfig,
    as_of: datetime | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Upsert rollups for the 60-second windows affected by each micro-batch of facts.

    A fact is dropped if it was ingested ``lateness`` or more after its window ended. Lateness is
    evaluated per row, so out-of-order arrival and clock skew never cause other facts to be dropped.

    The query uses no watermark or executor state. Each window's unrounded partial aggregates are
    stored in :data:`ROLLUP_PARTIALS`, and a batch reads only the partitions it has facts for.
    Windows outside the existing partitions are new, so they are inserted without a merge or join.
    """
    partials_table = warehouse.table(ROLLUP_PARTIALS)
    partials_table.prepare()
    warehouse.rollups.prepare()

    def update_rollups(batch_df: DataFrame, batch_id: str) -> None:
        with cached(
            compute_partial_rollups(batch_df, F.lit(True).alias("is_touched"))
        ) as batch_partials_df:
            if not (
                affected_minutes := get_affected_minutes(
                    batch_partials_df, "window_start"
                )
            ):
                return
            warehouse.rollups.prepare()
            partitions = partials_table.partitions_in(affected_minutes)
            overlap = affected_minutes.within(
                [*partitions, *warehouse.rollups.partitions_in(affected_minutes)]
            )
            overlapping_df, new_windows_df = _split_windows(
                batch_partials_df, affected_minutes, overlap
            )
            combined_df = partials_table.read(partitions).unionByName(
                overlapping_df, allowMissingColumns=True
            )
            with cached(
                merge_partials(combined_df, F.max("is_touched").alias("is_touched"))
            ) as merged_df:
                if overlap:
                    materialize_cache(merged_df)
                finalize = partial(finish_minutes, computed_at=instant(as_utc(as_of)))
                upserts_df = finalize(merged_df.filter("is_touched"))
                updated_partials_df = merged_df.unionByName(new_windows_df)
                apply_changes = partial(
                    _upsert_windows, fresh=upserts_df, opened=finalize(new_windows_df)
                )
                upsert = partial(
                    warehouse.rollups.revise_around,
                    affected_minutes,
                    apply_changes,
                    batch_id,
                )
                # Commit the partials last, so a retry before that point computes the same rows.
                with meanwhile(batch_df.sparkSession, upsert) as pending_upsert:
                    partials_table.revise(
                        partitions,
                        lambda _: updated_partials_df,
                        batch_id,
                        affected_minutes,
                        after=pending_upsert,
                    )

    is_on_time = elapsed_micros("window_start", "ingested_at") < to_micros(
        MINUTE + lateness
    )
    on_time_df = (
        prepare_rollup_inputs(facts)
        .filter(is_on_time)
        .select(*ROLLUP_KEY, "failed", *SUMMED_COLUMNS)
    )
    return start_foreach_batch(on_time_df, progress, update_rollups)


def start_feed_rollups(
    messages: DataFrame,
    warehouse: Warehouse,
    progress: StreamConfig,
    as_of: datetime | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
    checks: Checks = STANDARD_CHECKS,
) -> StreamingQuery:
    """Like :func:`start_rollups`, but read raw messages directly, bypassing the fact table."""
    facts = select_fact_rows(triage(messages, as_of, checks))
    return start_rollups(facts, warehouse, progress, as_of, lateness)


def _split_windows(
    partials_df: DataFrame, affected_minutes: AffectedMinutes, overlap: AffectedMinutes
) -> tuple[DataFrame, DataFrame]:
    """Split windows into possibly stored and new ones. A side with no minutes is not scanned."""
    is_full_overlap = overlap.minutes == affected_minutes.minutes
    may_be_stored = F.lit(True) if is_full_overlap else overlap.may_hold("window_start")
    return partials_df.filter(may_be_stored), partials_df.filter(~may_be_stored)


def _upsert_windows(
    stored: DataFrame, fresh: DataFrame, opened: DataFrame
) -> DataFrame:
    """Upsert ``fresh`` into ``stored`` by rollup key and append ``opened``, whose keys are new."""
    join_key = F.struct(*ROLLUP_KEY).alias("key")
    unchanged_df = stored.select("*", join_key).join(
        fresh.select(join_key), "key", "left_anti"
    )
    return unchanged_df.drop("key").unionByName(fresh).unionByName(opened)
