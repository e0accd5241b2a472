"""Incremental file ingestion, so batch jobs process each input file once across runs."""

import logging
import time
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.schemas import BIGINT, STRING, TIMESTAMP, columns
from tidemill.sources.batches import BATCH_ID, BatchOutputDir, BatchCommitLog
from tidemill.sources.locations import Location, escape_glob

logger = logging.getLogger(__name__)

_FILE_METADATA_SCHEMA = columns(path=STRING, length=BIGINT, modificationTime=TIMESTAMP)


class FileIngestLog:
    """Assigns each file version, keyed by path, size and modification time, to one batch."""

    def __init__(self, location: Location) -> None:
        self._location = location
        self._ledger = BatchOutputDir(location / "files", _FILE_METADATA_SCHEMA)

    def batches(self, path: str, job: str) -> Iterator[tuple[str, list[str]]]:
        """Yield the id and files of each batch under ``path`` that ``job`` has not yet processed.

        New and modified files form a new batch. A batch is committed when the next one is
        requested, so a failed batch is retried with the same id.
        """
        reader = self._location.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        listing_df = reader.load(path).select(*_FILE_METADATA_SCHEMA.names)
        self._enter(
            listing_df.join(
                self._ledger.read(), _FILE_METADATA_SCHEMA.names, "left_anti"
            )
        )

        commit_log = BatchCommitLog(self._location / job)
        logged_df = self._ledger.read_stored()
        current_df = logged_df.join(
            listing_df, _FILE_METADATA_SCHEMA.names, "left_semi"
        )
        # Always read a batch in full, even if some of its files are outside this directory.
        readable_df = current_df.unionByName(
            logged_df.join(listing_df, "path", "left_anti")
        )
        for (batch_id,) in sorted(
            current_df.select(BATCH_ID.name).distinct().collect()
        ):
            if not commit_log.is_finished(batch_id):
                rows = readable_df.filter(F.col(BATCH_ID.name) == batch_id).collect()
                files = [Location(self._location.spark, row.path) for row in rows]
                yield batch_id, [
                    escape_glob(file.path) for file in files if file.exists()
                ]
                commit_log.finish(batch_id)

    def _enter(self, new_files_df: DataFrame) -> None:
        if new_files_df.isEmpty():
            return
        if modified_count := new_files_df.join(
            self._ledger.read(), "path", "left_semi"
        ).count():
            logger.warning(
                "%d files changed after they were read, and are read again",
                modified_count,
            )
        self._ledger.write(
            new_files_df, f"files-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        )
