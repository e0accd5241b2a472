"""Idempotent writes keyed by batch id, so jobs and streams can retry without duplicating rows."""

import re
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidemill.operators.selection import create_empty_df
from tidemill.schemas import STRING
from tidemill.sources.locations import Location

BATCH_ID = StructField("batch_id", STRING)


class BatchCommitLog:
    """Tracks an output's committed batches with one marker file per batch."""

    def __init__(self, output: Location) -> None:
        self.folder = output / "_batches"

    def is_finished(self, batch_id: str) -> bool:
        """Return whether the batch has been committed."""
        return self._marker(batch_id).exists()

    def finish(self, batch_id: str, directories: Collection[str] = ()) -> None:
        """Mark the batch as committed and record the output directories it wrote to."""
        self._marker(batch_id).write_text("\n".join(sorted(directories)))

    def folders_of(self, batch_id: str) -> list[str]:
        """Return the directories a batch wrote to, or an empty list if it is uncommitted."""
        marker = self._marker(batch_id)
        return marker.read_text().splitlines() if marker.exists() else []

    def pin(self, batch_id: str, name: str, value: str) -> str:
        """Persist and return the value from the batch's first attempt, for deterministic retries."""
        marker = self._marker(batch_id, name)
        if not marker.exists():
            marker.write_text(value)
        return marker.read_text()

    def _marker(self, batch_id: str, suffix: str = "finished") -> Location:
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", batch_id):
            raise ValueError(
                f"a batch id takes letters, digits, '_', '.' and '-': {batch_id!r}"
            )
        return self.folder / f"{batch_id}.{suffix}"


class BatchOutputDir:
    """An append-only output, such as alerts or dead letters, partitioned by batch id."""

    def __init__(
        self, location: Location, schema: StructType, file_format: str = "parquet"
    ):
        self.location = location
        self._schema = schema
        self._format = file_format
        self._batches = BatchCommitLog(location)

    def write(self, df: DataFrame, batch_id: str) -> None:
        """Append a batch idempotently.

        A retry overwrites an interrupted write. An empty batch produces no data file.
        """
        if self._batches.is_finished(batch_id):
            return
        (
            df.select(*self._schema.fieldNames(), F.lit(batch_id).alias(BATCH_ID.name))
            .write.format(self._format)
            .partitionBy(BATCH_ID.name)
            .option("partitionOverwriteMode", "dynamic")
            .save(self.location.path, mode="overwrite")
        )
        self._batches.finish(batch_id)

    def read(self) -> DataFrame:
        """Read all batches written so far."""
        return self.read_stored().drop(BATCH_ID.name)

    def read_stored(self) -> DataFrame:
        """Read all batches written so far, including the batch id column."""
        spark = self.location.spark
        schema = StructType([*self._schema, BATCH_ID])
        if not self.location.exists():
            return create_empty_df(spark, schema)
        return spark.read.format(self._format).schema(schema).load(self.location.path)
