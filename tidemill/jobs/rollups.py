"""Refresh, backfill and upsert into the rollup table."""

import logging
import uuid
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.functions.times import MINUTE, as_utc, floor_datetime
from tidemill.operators.rollups import merge_rollups, compute_minute_rollups
from tidemill.operators.schedule import LOOKBACK
from tidemill.operators.skew import BROADCAST_ROWS
from tidemill.scratch import cached
from tidemill.sources.batches import BATCH_ID
from tidemill.sources.slices import get_affected_minutes
from tidemill.sources.tables import Table

logger = logging.getLogger(__name__)


def get_lookback_start(as_of: datetime, lookback: timedelta | None) -> datetime | None:
    """Return the lookback start, floored to the minute so partial counts can't replace full ones."""
    return (
        None if lookback is None else floor_datetime(as_utc(as_of) - lookback, MINUTE)
    )


def refresh_rollups(
    facts_df: DataFrame, table: Table, as_of: datetime, lookback: timedelta = LOOKBACK
) -> int:
    """Recompute and upsert the rollups in the lookback window; return the upserted row count.

    Leaves one row per key from the lookback start onward and preserves earlier history. If there
    are no new rows, the table is not modified. Safe to rerun, including after an interruption.
    """
    lookback_start = get_lookback_start(as_of, lookback)
    table.prepare()
    with cached(compute_minute_rollups(facts_df, as_of, lookback_start)) as fresh:
        if affected := get_affected_minutes(fresh, "window_start"):
            merge_fn = partial(merge_rollups, fresh=fresh, bound=lookback_start)
            table.revise(
                table.partitions_from(lookback_start), merge_fn, incoming=affected
            )
    row_count = sum(affected.rows.values())
    logger.info("refreshed %d rollup rows from %s on", row_count, lookback_start)
    return row_count


def backfill_rollups(
    facts_df: DataFrame,
    table: Table,
    as_of: datetime,
    lookback: timedelta | None = None,
) -> DataFrame:
    """Backfill the table after late data or an outage and return it with each row's ``outcome``.

    Unlike a refresh, this covers the full history by default and removes stale versions of a key
    even when there are no facts. Outcomes are persisted in the rows' batch IDs.
    """
    lookback_start = get_lookback_start(as_of, lookback)
    batch_prefix = f"backfill-{uuid.uuid4().hex}."
    fresh = compute_minute_rollups(facts_df, as_of, lookback_start)

    def merge_and_tag(existing_df: DataFrame) -> DataFrame:
        merged_df = merge_rollups(existing_df, fresh, lookback_start)
        return merged_df.withColumn(
            BATCH_ID.name, F.concat(F.lit(batch_prefix), "outcome")
        )

    table.prepare()
    table.revise(table.partitions_from(lookback_start), merge_and_tag)

    batch_id = F.col(BATCH_ID.name)
    recorded_outcome = F.when(
        batch_id.startswith(batch_prefix), F.substring_index(batch_id, ".", -1)
    )
    outcome = recorded_outcome.otherwise("kept").alias("outcome")
    return table.read_stored().select(*table.spec.columns, outcome)


def upsert_rollups(fresh: DataFrame, table: Table, batch_id: str | None = None) -> int:
    """Upsert ``fresh``, leaving one row per key in the affected minutes, and return its row count.

    Only the slices containing those minutes are read and rewritten. Other minutes are unchanged.
    """
    with cached(fresh):
        affected, minutes_df = (
            get_affected_minutes(fresh, "window_start"),
            fresh.select("window_start").distinct(),
        )
        if sum(map(len, affected.minutes.values())) <= BROADCAST_ROWS:
            minutes_df = F.broadcast(minutes_df)

        def merge(existing_df: DataFrame) -> DataFrame:
            matched_df, unmatched_df = (
                existing_df.join(minutes_df, "window_start", how)
                for how in ("semi", "anti")
            )
            return (
                merge_rollups(matched_df, fresh)
                .drop("outcome")
                .unionByName(unmatched_df)
            )

        table.revise_around(affected, merge, batch_id)
    return sum(affected.rows.values())
