"""Partitioned, clustered Parquet tables with recoverable, idempotent writes.

A table is a plain Parquet directory that any reader can open. In addition to the declared columns,
each row stores the ID of the batch that wrote it. Partitions are identified by directory name, e.g.
``dt=2024-01-31``, and tables that receive upserts subpartition each day into slices. Only one
writer is supported at a time, and reads may need to be retried while files are being replaced.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import date, datetime
from posixpath import dirname

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.functions.times import as_utc
from tidemill.operators.selection import (
    create_empty_df,
    filter_event_types,
    filter_since,
)
from tidemill.schemas import DAY_COLUMN, STRING, TableSpec
from tidemill.sources import slices
from tidemill.sources.batches import BATCH_ID
from tidemill.sources.commits import Committer, top_folder
from tidemill.sources.locations import Location
from tidemill.sources.slices import SLICE_COLUMN, AffectedMinutes

Transform = Callable[[DataFrame], DataFrame]

TABLE_METADATA_FILE = "_table.json"


class Table:
    """A Parquet table defined by a :class:`TableSpec` and a storage location.

    ``slice_minutes`` sets a fixed slice length. By default, the length adapts to data volume.
    """

    def __init__(
        self, location: Location, spec: TableSpec, slice_minutes: int | None = None
    ):
        self.location = location
        self._declared = spec
        self._slice_minutes = slice_minutes
        self._added_columns = location / "_added_columns"
        self._partition_schema = spec.partitioning.schema
        if spec.revisited:
            self._partition_schema.add(SLICE_COLUMN, STRING)
        self.partition_columns = self._partition_schema.fieldNames()
        self._file_pattern = [
            *(f"{name}=*" for name in self.partition_columns),
            "*.parquet",
        ]
        self.committer = Committer(location, "/".join(self._file_pattern))

    @classmethod
    def open(cls, location: Location) -> Table:
        """Open an existing table using the spec in its metadata file."""
        return cls(
            location, TableSpec.from_json((location / TABLE_METADATA_FILE).read_text())
        )

    @property
    def spec(self) -> TableSpec:
        """The current table spec, including columns added by schema evolution."""
        fields = list(self._declared.schema)
        for name in self._added_columns.glob("*.json"):
            fields += StructType.fromJson(
                json.loads((self._added_columns / name).read_text())
            )
        return replace(self._declared, schema=StructType(fields))

    def create(self) -> None:
        """Create the table if missing. An existing table keeps its data but must match the spec."""
        self.location.claim(TABLE_METADATA_FILE, self._declared.to_json())

    def prepare(self) -> None:
        """Create the table if needed and recover any interrupted commit before writing."""
        self.create()
        self.committer.recover()

    def evolve(self, schema: StructType) -> None:
        """Add new nullable columns from ``schema`` without rewriting existing rows."""
        self.prepare()
        current_schema = self.spec.schema
        target_types = {field.name: field.dataType for field in schema}
        if incompatible := [
            field.name
            for field in current_schema
            if target_types.get(field.name) != field.dataType
        ]:
            raise ValueError(
                f"the stored columns {incompatible} cannot be dropped or retyped"
            )
        new_fields = StructType(
            [field for field in schema if field.name not in current_schema.names]
        )
        if len({name.lower() for name in schema.names}) < len(schema):
            raise ValueError("column names must differ in more than their case")
        if not all(field.nullable for field in new_fields):
            raise ValueError(
                "a new column must take nulls, which the stored rows have there"
            )
        if new_fields.names:
            version = len(self._added_columns.glob("*.json"))
            (self._added_columns / f"{version:06d}.json").write_text(new_fields.json())

    def read(
        self,
        partitions: Collection[str] | None = None,
        without_batch: str | None = None,
    ) -> DataFrame:
        """Read the table's data columns, optionally limited to the given days or slices.

        A batch that depends on existing rows should pass its own ID as ``without_batch``, so that
        a retry sees the same rows as the first attempt.
        """
        df = self.read_stored(partitions)
        if without_batch is not None:
            df = df.filter(F.col(BATCH_ID.name) != without_batch)
        return df.drop(BATCH_ID.name, *self.partition_columns)

    def read_stored(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read rows with their batch ID and the partition columns needed for partition pruning."""
        spark = self.location.spark
        root = self.location.path
        schema = StructType([*self.spec.schema, BATCH_ID, *self._partition_schema])
        reader = spark.read.schema(schema).option("basePath", root)
        if partitions is None:
            return reader.parquet(root)
        paths = [(self.location / name).path for name in self.partitions(partitions)]
        return reader.parquet(*paths) if paths else create_empty_df(spark, schema)

    def read_around(
        self, reach: AffectedMinutes, without_batch: str | None = None
    ) -> DataFrame:
        """Read a superset of the rows in ``reach``, scanning only the slices that overlap it."""
        df = self.read(self.partitions_in(reach), without_batch)
        return df.filter(reach.may_hold(self._declared.partitioning.column))

    def read_batch(self, batch_id: str) -> DataFrame:
        """Read the rows written by a batch, scanning only the day partitions it wrote to."""
        df = self.read_stored(self.committer.batches.folders_of(batch_id))
        return df.filter(F.col(BATCH_ID.name) == batch_id).select(*self.spec.columns)

    def scan(
        self,
        bound: datetime | None,
        inclusive: bool = True,
        event_type: str | None = None,
    ) -> DataFrame:
        """Read rows since ``bound``, optionally of one event type, without listing earlier days."""
        df = self.read(self.partitions_from(bound))
        if event_type is not None:
            df = filter_event_types(df, event_type)
        return filter_since(df, self._declared.partitioning.column, bound, inclusive)

    def days(self) -> list[str]:
        """List the names of the day partition directories."""
        return self.location.glob(f"{DAY_COLUMN}=*")

    def days_before(self, cutoff: date) -> list[str]:
        """List the day partitions before ``cutoff``, ignoring any not in YYYY-MM-DD format."""
        dated_partitions = [
            name for name in self.days() if re.search(r"=\d{4}-\d\d-\d\d$", name)
        ]
        return [
            name
            for name in dated_partitions
            if name < f"{DAY_COLUMN}={cutoff.isoformat()}"
        ]

    def partitions(self, directories: Collection[str] | None = None) -> list[str]:
        """List the partitions that contain data files, optionally limited to ``directories``."""
        return sorted(set(map(dirname, self._files(directories))))

    def partitions_in(self, reach: AffectedMinutes) -> list[str]:
        """List the partitions that contain data files and overlap the minutes in ``reach``."""
        return list(filter(reach.touches, self.partitions(reach.minutes.keys())))

    def partitions_from(self, bound: datetime | None) -> list[str]:
        """List the partitions that may contain rows at or after ``bound``."""
        if bound is None:
            return self.partitions()
        bound = as_utc(bound)
        first_day = f"{DAY_COLUMN}={bound.date()}"
        first_minute = 60 * bound.hour + bound.minute
        names = self.partitions(
            set(self.days()).difference(self.days_before(bound.date()))
        )
        spans = zip(names, map(slices.span_of, names))
        return [
            name
            for name, (day, _, end) in spans
            if day != first_day or end > first_minute
        ]

    def file_summary(self) -> DataFrame:
        """Count data ``files`` and ``bytes`` per ``partition`` without opening any file."""
        reader = self.location.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        partition_regex = "/".join(f"{name}=[^/]+" for name in self.partition_columns)
        return (
            reader.load(self.location.path)
            .groupBy(
                F.regexp_extract("path", f"/({partition_regex})/[^/]+$", 1).alias(
                    "partition"
                )
            )
            .agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
        )

    def append(
        self,
        df: DataFrame,
        batch_id: str,
        rebalance: bool = False,
        reach: AffectedMinutes | None = None,
    ) -> None:
        """Append a batch idempotently. Columns added by schema evolution default to null.

        By default, rows are written without a shuffle, which suits input in arrival order. Use
        ``rebalance`` to avoid small files when each input split spans many partitions. Sliced
        tables need the affected minutes, which cost an extra pass unless supplied as ``reach``.
        """
        if not self._begin(batch_id):
            return
        if reach is None:
            time_col = self._declared.partitioning.column
            reach = (
                slices.get_affected_minutes(df.dropna(subset=time_col), time_col)
                if self._is_sliced
                else AffectedMinutes()
            )
        known_columns = {*self._declared.columns, *df.columns}
        missing_fields = [
            field for field in self.spec.schema if field.name not in known_columns
        ]
        null_columns = {
            field.name: F.lit(None).cast(field.dataType) for field in missing_fields
        }
        df = self._to_stored(df.withColumns(null_columns), batch_id, [], reach)
        self.committer.commit(
            self._writer(self._rebalance(df) if rebalance else df), batch_id
        )

    def revise(
        self,
        partitions: Collection[str],
        transform: Transform,
        batch_id: str | None = None,
        incoming: AffectedMinutes = AffectedMinutes(),
        after: Callable[[], object] | None = None,
    ) -> None:
        """Overwrite ``partitions`` by applying ``transform`` to their rows, once per batch ID.

        ``incoming`` holds the affected minutes of the rows that the transform adds. Output may go
        to those days, to the days that were read, and to new days. Rows get this batch's ID unless
        the transform supplies one. ``after`` is a hook that must return before the new files are
        published.
        """
        batch_id = batch_id or uuid.uuid4().hex

        def apply_transform(existing_df: DataFrame) -> DataFrame:
            df = transform(existing_df.drop(BATCH_ID.name, *self.partition_columns))
            row_batch_id = (
                F.col(BATCH_ID.name) if BATCH_ID.name in df.columns else batch_id
            )
            return self._rebalance(
                self._to_stored(df, row_batch_id, partitions, incoming)
            )

        self._rewrite(partitions, apply_transform, batch_id, incoming, after)

    def revise_around(
        self, reach: AffectedMinutes, transform: Transform, batch_id: str | None = None
    ) -> None:
        """Apply :meth:`revise` to only the slices that overlap the minutes in ``reach``."""
        if reach:
            self.prepare()
            self.revise(self.partitions_in(reach), transform, batch_id, reach)

    def rewrite(
        self, partitions: Collection[str], transform: Transform, sort: bool = True
    ) -> None:
        """Like :meth:`revise`, for a ``transform`` that only filters or repartitions existing rows.

        Rows keep their batch IDs and partitions. Each task writes one file per partition it holds.
        If ``sort`` is false, the transform must leave each task's rows in the table's sort order.
        """
        if partitions:
            self._rewrite(partitions, transform, uuid.uuid4().hex, sort=sort)

    @property
    def _is_sliced(self) -> bool:
        return self._declared.revisited

    def _begin(self, batch_id: str) -> bool:
        self.prepare()
        return not self.committer.batches.is_finished(batch_id)

    def _files(self, directories: Collection[str] | None) -> list[str]:
        if directories is None:
            return self.location.glob("/".join(self._file_pattern))
        requested_dirs = set(directories)
        days = ",".join(set(map(top_folder, directories)))
        pattern = "/".join(["{" + days + "}", *self._file_pattern[1:]])
        files = self.location.glob(pattern) if days else []
        return [
            file for file in files if requested_dirs & {top_folder(file), dirname(file)}
        ]

    def _to_stored(
        self,
        df: DataFrame,
        batch_id: Column | str,
        rewritten_partitions: Collection[str],
        incoming: AffectedMinutes,
    ) -> DataFrame:
        """Add batch ID and partition columns. Check types now and nullability at write time."""
        spec = self.spec
        input_types = dict(df.dtypes)
        select_exprs = []
        for field in spec.schema:
            name = f"`{field.name}`"
            expected_type = field.dataType.simpleString()
            if input_types.get(field.name) != expected_type:
                raise TypeError(
                    f"{spec.name} needs a column {field.name} of type {expected_type}"
                )
            null_error = f"raise_error('{spec.name}.{field.name} must not be null')"
            select_exprs.append(
                name if field.nullable else f"coalesce({name}, {null_error}) AS {name}"
            )
        metadata_columns = {BATCH_ID.name: F.lit(batch_id)} | spec.partitioning.values()
        if self._is_sliced:
            metadata_columns[SLICE_COLUMN] = self._slice_name(
                rewritten_partitions, incoming
            )
        return df.withColumns(metadata_columns).selectExpr(
            *select_exprs, *metadata_columns
        )

    def _slice_name(
        self, rewritten_partitions: Collection[str], incoming: AffectedMinutes
    ) -> Column:
        time_col = self._declared.partitioning.column
        if self._slice_minutes:
            return slices.slice_name(time_col, {}, otherwise=self._slice_minutes)
        sizes = {
            name: (self.location / name).size()
            for name in self.partitions(rewritten_partitions)
        }
        return slices.slice_name(time_col, slices.choose_slice_lengths(sizes, incoming))

    def _rebalance(self, df: DataFrame) -> DataFrame:
        """Shuffle each small partition into one task, and split large ones across tasks."""
        return df.hint("rebalance", *self.partition_columns)

    def _writer(self, df: DataFrame, sort: bool = True) -> DataFrameWriter:
        if sort:
            df = df.sortWithinPartitions(
                *self.partition_columns, *self._declared.sort_order
            )
        return df.write.partitionBy(*self.partition_columns)

    def _rewrite(
        self,
        partitions: Collection[str],
        transform: Transform,
        batch_id: str,
        incoming: AffectedMinutes = AffectedMinutes(),
        after: Callable[[], object] | None = None,
        sort: bool = True,
    ) -> None:
        if not self._begin(batch_id):
            return
        old_files = self._files(partitions)

        def validate_commit(new_files: list[str]) -> None:
            unread_days = set(self.days()).difference(
                map(top_folder, partitions), incoming.minutes
            )
            if conflicting_partitions := self.partitions(
                unread_days.intersection(map(top_folder, new_files))
            ):
                raise ValueError(
                    f"rows would land in the unread partitions {conflicting_partitions}"
                )
            if self._files(partitions) != old_files:
                raise RuntimeError(f"another job is writing to {self.location.path}")
            if after:
                after()

        writer = self._writer(transform(self.read_stored(partitions)), sort)
        self.committer.commit(writer, batch_id, old_files, validate_commit)
