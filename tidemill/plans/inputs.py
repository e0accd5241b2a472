"""Input tables and the default as-of time for the predefined queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemill import schemas
from tidemill.operators.selection import repartition_if_small
from tidemill.schemas import TableSpec
from tidemill.scratch import create_scratch_dir
from tidemill.session import configure
from tidemill.sources.tables import Table
from tidemill.sources.warehouse import Warehouse

# Default as-of time for all queries, fixed so that results on a recorded dataset are reproducible.
DEFAULT_AS_OF = datetime(2024, 1, 31, 12, 0, 30, tzinfo=UTC)

# Batch ID used when a query writes the whole feed to its own warehouse as a single batch.
FEED_BATCH = "feed"


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message feed, with one envelope per delivery."""
    return repartition_if_small(
        _read_export(spark, data_dir, "bus_messages", schemas.ENVELOPE_SCHEMA)
    )


def envelope_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of landed envelope files."""
    return _read_export(spark, data_dir, "envelope_lines", schemas.ENVELOPE_LINE_SCHEMA)


def read_scheduler_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rollup job's trigger log."""
    return _read_export(
        spark, data_dir, "scheduler_ticks", schemas.SCHEDULER_TICK_SCHEMA
    )


def read_service_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records collected from service log files."""
    return _read_export(spark, data_dir, "service_logs", schemas.SERVICE_LOG_SCHEMA)


def audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the audit table."""
    return read_core_table(spark, data_dir, schemas.AUDIT)


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table."""
    return read_core_table(spark, data_dir, schemas.FACTS)


def anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the anomaly table."""
    return read_core_table(spark, data_dir, schemas.ANOMALIES)


def rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the per-minute rollup table."""
    return read_core_table(spark, data_dir, schemas.ROLLUPS)


def read_core_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a core table. Warehouse tables include their day column to enable partition pruning."""
    table = Warehouse(spark, data_dir).table(spec)
    if table.location.exists():
        return table.read_stored()
    return _read_export(spark, data_dir, spec.name, spec.schema)


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse for a single run."""
    return Warehouse(spark, create_scratch_dir(spark, "warehouse").location.path)


def copy_into(table: Table, data_dir: str) -> Table:
    """Append the rows of the same-named table in ``data_dir`` to ``table``."""
    table.append(
        read_core_table(table.location.spark, data_dir, table.spec),
        "history",
        rebalance=True,
    )
    return table


def _read_export(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return (
        configure(spark).read.schema(schema).parquet(f"{data_dir}/{table_name}.parquet")
    )
