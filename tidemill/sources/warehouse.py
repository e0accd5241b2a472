"""The tables and side outputs of a deployment, stored under one root directory."""

from pyspark.sql import DataFrame, SparkSession

from tidemill import schemas
from tidemill.schemas import TableSpec
from tidemill.session import configure
from tidemill.sources.batches import BatchOutputDir
from tidemill.sources.intake import FileIngestLog
from tidemill.sources.locations import Location
from tidemill.sources.tables import TABLE_METADATA_FILE, Table


class Warehouse:
    """Storage for job outputs. Tables are created on first write.

    Tables that receive upserts subpartition each day into slices sized by data volume. To use a
    fixed length, pass ``slice_minutes`` when creating a new warehouse. The setting is persisted.
    """

    def __init__(
        self, spark: SparkSession, path: str, slice_minutes: int | None = None
    ) -> None:
        self.location = root = Location(configure(spark), path)
        self._slice_minutes = _resolve_slice_minutes(root, slice_minutes)
        self._tables: dict[str, Table] = {}
        self.intake = FileIngestLog(root / "_intake")
        self.audit = self.table(schemas.AUDIT)
        self.facts = self.table(schemas.FACTS)
        self.anomalies = self.table(schemas.ANOMALIES)
        self.rollups = self.table(schemas.ROLLUPS)
        self.alerts = BatchOutputDir(
            root / "alerts", schemas.ALERT_MESSAGE_SCHEMA, "json"
        )
        self.dead_letters = BatchOutputDir(
            root / "dead_letters", schemas.DEAD_LETTER_SCHEMA
        )
        self.quarantine = BatchOutputDir(
            root / "quarantine", schemas.QUARANTINED_ROW_SCHEMA
        )
        self.corrupt_lines = BatchOutputDir(
            root / "corrupt_lines", schemas.CORRUPT_LINE_SCHEMA
        )
        self.file_tallies = BatchOutputDir(
            root / "file_tallies", schemas.FILE_COUNTS_SCHEMA
        )

    @property
    def core_tables(self) -> tuple[Table, ...]:
        """The audit, fact, anomaly and rollup tables."""
        return self.audit, self.facts, self.anomalies, self.rollups

    @property
    def side_outputs(self) -> tuple[BatchOutputDir, ...]:
        """The outputs written as one directory per batch."""
        error_outputs = self.dead_letters, self.quarantine, self.corrupt_lines
        return self.alerts, *error_outputs, self.file_tallies

    def table(self, spec: TableSpec) -> Table:
        """Return this warehouse's table for ``spec``."""
        table = Table(self.location / spec.name, spec, self._slice_minutes)
        return self._tables.setdefault(spec.to_json(), table)

    def stored_tables(self) -> dict[str, Table]:
        """Return all existing tables by name, including those written by streaming jobs."""
        names = [
            path.partition("/")[0]
            for path in self.location.glob(f"*/{TABLE_METADATA_FILE}")
        ]
        return {name: Table.open(self.location / name) for name in names}

    def set_aside(self, rejected_df: DataFrame, spec: TableSpec, batch_id: str) -> None:
        """Quarantine the rows of a batch that were rejected by the table for ``spec``."""
        self.quarantine.write(rejected_df, f"{batch_id}.{spec.name}")

    def create(self) -> None:
        """Create any missing core tables."""
        for table in self.core_tables:
            table.create()

    def create_views(self) -> None:
        """Register temporary SQL views over the current contents of the core tables."""
        for table in self.core_tables:
            table.read_stored().createOrReplaceTempView(table.spec.name)


def _resolve_slice_minutes(root: Location, requested_minutes: int | None) -> int | None:
    config_file = root / "_slice_minutes"
    stored_minutes = int(config_file.read_text()) if config_file.exists() else None
    if requested_minutes is None or requested_minutes == stored_minutes:
        return stored_minutes
    if requested_minutes < 1:
        raise ValueError(
            f"a slice must last at least a minute, not {requested_minutes}"
        )
    if root.names():
        raise ValueError(f"{root.path} is already in use, so its layout cannot change")
    config_file.write_text(str(requested_minutes))
    return requested_minutes
