"""Start streaming queries with micro-batch IDs that are stable across restarts."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemill.functions.times import MILLISECOND
from tidemill.session import configure
from tidemill.sources.locations import Location


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint root directory and trigger interval for a streaming query.

    Without an ``interval``, the query processes all available input and then stops.
    """

    path: str
    interval: timedelta | None = None


def start_foreach_batch(
    stream_df: DataFrame,
    config: StreamConfig,
    write_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, batch_id)`` for each micro-batch.

    On restart, Spark replays the unfinished batch with the same ID. Batch IDs are prefixed with a
    stream ID stored in the checkpoint root, so multiple streams can write to one table in turn.
    """
    checkpoint_root = Location(configure(stream_df.sparkSession), config.path)
    if not (checkpoint_root / "stream_id").exists():
        (checkpoint_root / "stream_id").write_text(uuid.uuid4().hex)
    stream_id = (checkpoint_root / "stream_id").read_text()

    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", (checkpoint_root / "checkpoint").path)
        .foreachBatch(
            lambda batch_df, epoch_id: write_batch(
                batch_df, f"{stream_id}-{epoch_id:010d}"
            )
        )
    )
    if config.interval is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{config.interval // MILLISECOND} milliseconds"
    ).start()
