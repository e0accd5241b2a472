"""Migrate a live fact table by adding columns or rebuilding it from the audit log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidemill.operators.conform import select_accepted_rows, select_rejected_rows
from tidemill.operators.flatten import FactField, flatten_audit
from tidemill.scratch import cached
from tidemill.sources.warehouse import Warehouse

_REBUILDS_DIR = "rebuilds"
_COMPLETION_MARKER = "_complete"


def add_fact_columns(
    warehouse: Warehouse, fields: Sequence[FactField], version: str
) -> None:
    """Add columns to the fact schema for fields sent by newer producers. Idempotent.

    Existing rows are not rewritten and read as null in the new columns. Ingest jobs started
    afterwards populate the columns and tag their facts with ``version``.
    """
    current_schema = warehouse.facts.spec.schema
    new_fields = {field.name: field.column(version) for field in fields}
    existing_fields = [new_fields.pop(field.name, field) for field in current_schema]
    warehouse.facts.evolve(StructType([*existing_fields, *new_fields.values()]))


def rebuild_facts(audit_df: DataFrame, warehouse: Warehouse) -> Warehouse:
    """Rebuild the fact table from the audit log's JSON after data loss or a schema change.

    Writes the facts and quarantined rows to a new directory inside ``warehouse`` and returns it
    as a warehouse. Once complete, it supersedes earlier rebuilds in :func:`get_latest_rebuild`.
    The live table is neither read nor modified until :func:`promote_rebuild` is called.
    """
    rebuilds_dir = warehouse.location / _REBUILDS_DIR
    spec = warehouse.facts.spec
    rebuild_id = 1 + max(map(int, rebuilds_dir.glob("[0-9]*")), default=0)
    rebuild = Warehouse(rebuilds_dir.spark, (rebuilds_dir / f"{rebuild_id:06d}").path)
    rebuild.facts.evolve(spec.schema)
    with cached(flatten_audit(audit_df, spec).drop("event")) as flattened_df:
        rebuild.facts.append(
            select_accepted_rows(flattened_df, spec), "rebuild", rebalance=True
        )
        rebuild.set_aside(select_rejected_rows(flattened_df, spec), spec, "rebuild")
    (rebuild.location / _COMPLETION_MARKER).touch()
    return rebuild


def get_latest_rebuild(warehouse: Warehouse) -> Warehouse:
    """Return the latest completed rebuild."""
    markers = warehouse.location.glob(f"{_REBUILDS_DIR}/*/{_COMPLETION_MARKER}")
    if not markers:
        raise LookupError(f"{warehouse.location.path} has no complete rebuild")
    rebuild_dir = warehouse.location / markers[-1].removesuffix(
        f"/{_COMPLETION_MARKER}"
    )
    return Warehouse(rebuild_dir.spark, rebuild_dir.path)


def promote_rebuild(warehouse: Warehouse) -> str:
    """Promote the latest rebuild to the live fact table and return the old table's backup path.

    No job may write facts concurrently. If interrupted, call it again to finish the promotion.
    """
    rebuild = get_latest_rebuild(warehouse)
    live_dir = warehouse.facts.location
    backup_dir = rebuild.location / f"former_{warehouse.facts.spec.name}"
    if rebuild.facts.location.exists():
        if live_dir.exists():
            live_dir.move_to(backup_dir)
        rebuild.facts.location.move_to(live_dir)
    return backup_dir.path
