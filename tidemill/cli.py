"""Command-line interface with a subcommand for each job and access to the built-in queries."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from tidemill import schemas
from tidemill.functions.times import MINUTE, SECOND, as_utc
from tidemill.jobs import (
    chain,
    dashboard,
    detection,
    ingest,
    maintenance,
    migration,
    rollups,
)
from tidemill.jobs.erasure import erase_users
from tidemill.operators.decode import Clock, IngestClock, decode
from tidemill.operators.detect import detect
from tidemill.operators.flatten import FactField
from tidemill.operators.panels import DEFAULT_FILTERS, Filters
from tidemill.operators.schedule import LOOKBACK
from tidemill.operators.triage import select_fact_rows, triage
from tidemill.plans.catalog import all_queries
from tidemill.rules import (
    SEVERITIES,
    STANDARD_CHECKS,
    STANDARD_RULES,
    checks_from_config,
    rules_from_config,
)
from tidemill.session import build_session
from tidemill.sources.envelopes import FORMATS, read_envelopes, stream_envelopes
from tidemill.sources.warehouse import Warehouse
from tidemill.streaming import anomalies as anomaly_streams
from tidemill.streaming import facts as fact_streams
from tidemill.streaming import feed as feed_streams
from tidemill.streaming.progress import StreamConfig
from tidemill.streaming.rollups import ALLOWED_LATENESS, start_feed_rollups

Command = Callable[[Namespace], None]

_TABLES = {spec.name: spec for spec in schemas.CORE_TABLES}

_FACT_STREAMS = {
    "error-windows": fact_streams.start_error_windows,
    "device-state": fact_streams.start_device_state,
    "declines-after-errors": fact_streams.start_decline_matching,
}
_ANOMALY_STREAMS = {
    "incidents": anomaly_streams.start_incidents,
    "throttled-alerts": anomaly_streams.start_alert_throttle,
}


def _json_file_parser(from_config: Callable[[Any], object]) -> Callable[[str], object]:
    return lambda path: from_config(json.loads(Path(path).read_text(encoding="utf-8")))


def _duration_parser(unit: timedelta) -> Callable[[str], timedelta]:
    return lambda text: float(text) * unit


def _parse_clock(text: str) -> IngestClock:
    return Clock(text) if text in Clock else datetime.fromisoformat(text)


_OPTIONS: dict[str, dict[str, Any]] = {
    "--warehouse": {"required": True, "help": "folder of the stored tables"},
    "--slice-minutes": {
        "type": int,
        "help": "of upserted tables; default: by their volume",
    },
    "--feed": {"required": True, "help": "file or folder of message envelopes"},
    "--format": {
        "choices": FORMATS,
        "default": "json",
        "help": "of the envelope files",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the clock, in ISO-8601; default: now",
    },
    "--batch-id": {
        "help": "a batch is stored once per id; default: each file is taken once"
    },
    "--clock": {
        "type": _parse_clock,
        "default": Clock.PUBLISHED,
        "help": "the source of ingested_at: published, processing, or an instant in ISO-8601",
    },
    "--checks": {
        "type": _json_file_parser(checks_from_config),
        "default": STANDARD_CHECKS,
        "help": "JSON file of validation checks",
    },
    "--rules": {
        "type": _json_file_parser(rules_from_config),
        "default": STANDARD_RULES,
        "help": "JSON file of detection rules",
    },
    "--table": {"required": True, "choices": list(_TABLES)},
    "--tables": {"nargs": "+", "help": "default: all tables of the warehouse"},
    "--adopt": {
        "action": "store_true",
        "help": "make it the live table, and keep the former one",
    },
    "--users": {
        "required": True,
        "help": "text file or folder with one user id per line",
    },
    "--column": {
        "required": True,
        "action": "append",
        "nargs": 4,
        "metavar": ("NAME", "FAMILY", "PATH", "TYPE"),
        "help": "as in: lux iot_reading payload.lux double",
    },
    "--version": {"required": True, "help": "the pipeline_ver of facts from now on"},
    "--input": {"required": True, "help": "Parquet file or folder of rows"},
    "--lookback": {"type": _duration_parser(MINUTE), "metavar": "MINUTES"},
    "--target-mb": {"type": int, "default": maintenance.TARGET_FILE_BYTES // 2**20},
    "--days": {
        "type": int,
        "default": maintenance.RETENTION_DAYS,
        "help": "days to keep",
    },
    "--panels": {"required": True, "help": "folder to publish the panels in"},
    "--hours": {
        "type": int,
        "default": DEFAULT_FILTERS.lookback_hours,
        "help": "1 to 24",
    },
    "--event-types": {
        "nargs": "*",
        "choices": schemas.EVENT_TYPES,
        "default": schemas.EVENT_TYPES,
    },
    "--severities": {
        "nargs": "*",
        "choices": SEVERITIES,
        "default": DEFAULT_FILTERS.severities,
    },
    "job": {
        "choices": [
            "ingest",
            "detect",
            "rollups",
            "dedup",
            *_FACT_STREAMS,
            *_ANOMALY_STREAMS,
        ]
    },
    "--progress": {
        "required": True,
        "help": "folder for this stream's progress, and no other's",
    },
    "--every": {
        "type": _duration_parser(SECOND),
        "metavar": "SECONDS",
        "help": "keep running at this interval; default: stop once caught up",
    },
    "--max-files": {"type": int, "help": "most files per micro-batch"},
    "--lateness": {
        "type": _duration_parser(MINUTE),
        "default": ALLOWED_LATENESS,
        "metavar": "MINUTES",
    },
    "name": {
        "choices": list(all_queries()),
        "metavar": "NAME",
        "help": "see the queries command",
    },
    "--data": {
        "required": True,
        "help": "a warehouse, or a folder of <table>.parquet files",
    },
    "statement": {"help": "Spark SQL over the core tables"},
    "--output": {
        "help": "new folder to write the result to as Parquet; default: print it"
    },
    "--show": {"type": int, "default": 50, "metavar": "ROWS", "help": "rows to print"},
}

_FEED_OPTIONS = ("--feed", "--format", "--warehouse", "--as-of")
_FILTER_OPTIONS = ("--hours", "--event-types", "--severities")
_STREAM_OPTIONS = ("--progress", "--every", "--max-files")
_OUTPUT_OPTIONS = ("--output", "--show")

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = ArgumentParser(prog="tidemill", description="Event analytics on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tidemill").setLevel(logging.INFO)
    args.run(args)


def _command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


@_command("create", "--warehouse", "--slice-minutes")
def _create_tables(args: Namespace) -> None:
    """Create the four core tables, preserving any existing data."""
    Warehouse(build_session(), args.warehouse, args.slice_minutes).create()


@_command("load", "--warehouse", "--table", "--input", "--batch-id")
def _load(args: Namespace) -> None:
    """Append rows from Parquet files to a core table."""
    warehouse = _open_warehouse(args)
    reader = build_session().read.option("basePath", args.input)
    table = warehouse.table(_TABLES[args.table])
    for batch_id, files in _pending(
        warehouse, args.input, f"load-{args.table}", args.batch_id
    ):
        maintenance.load_rows(reader.parquet(*files), warehouse, table, batch_id)


@_command("ingest", *_FEED_OPTIONS, "--batch-id", "--checks", "--clock")
def _ingest(args: Namespace) -> None:
    """Ingest new messages into the audit and fact tables."""
    for batch in _batches(args, "ingest"):
        ingest.ingest(*batch, args.checks, args.clock)


@_command("detect", *_FEED_OPTIONS, "--batch-id", "--rules")
def _detect(args: Namespace) -> None:
    """Detect and store anomalies in new messages, and emit alerts."""
    for batch in _batches(args, "detect"):
        detection.detect_and_alert(*batch, args.rules)


@_command(
    "process", *_FEED_OPTIONS, "--batch-id", "--checks", "--rules", *_OUTPUT_OPTIONS
)
def _process(args: Namespace) -> None:
    """Run ingestion, detection and rollups on new messages, then output an hourly report."""
    for batch in _batches(args, "process"):
        chain.process_feed(*batch, args.checks, args.rules)
    warehouse = _open_warehouse(args)
    warehouse.create()
    _write_or_show(chain.build_hourly_overview(warehouse), args)


@_command("merge-backlog", *_FEED_OPTIONS, "--batch-id", "--checks")
def _merge_backlog(args: Namespace) -> None:
    """Merge a redelivered backlog into the audit table, skipping messages already stored."""
    inserted = (
        ingest.merge_backlog(*batch, args.checks) for batch in _batches(args, "backlog")
    )
    print(f"{sum(df.count() for df in inserted)} audit rows added")


@_command("rebuild-facts", "--warehouse", "--adopt")
def _rebuild_facts(args: Namespace) -> None:
    """Build a new fact table from the audit log, alongside the live table."""
    warehouse = _open_warehouse(args)
    rebuilt = migration.rebuild_facts(warehouse.audit.read(), warehouse)
    if args.adopt:
        print(
            f"the former fact table is kept at {migration.promote_rebuild(warehouse)}"
        )
    else:
        print(f"the rebuilt fact table is at {rebuilt.facts.location.path}")


@_command("add-fact-columns", "--warehouse", "--column", "--version")
def _add_fact_columns(args: Namespace) -> None:
    """Add columns for additional event fields to the fact table."""
    warehouse = _open_warehouse(args)
    fields = [
        FactField(name, event_type, path.split("."), DataType.fromDDL(data_type))
        for name, event_type, path, data_type in args.column
    ]
    migration.add_fact_columns(warehouse, fields, args.version)


@_command("erase-users", "--warehouse", "--users")
def _erase_users(args: Namespace) -> None:
    """Erase users' events and print the orphaned folders that their owner must still delete."""
    warehouse = _open_warehouse(args)
    users = build_session().read.text(args.users).filter("value != ''").toDF("user_id")
    erase_users(warehouse, users)
    for table in (warehouse.audit, warehouse.facts):
        for folder in maintenance.find_orphaned_folders(table):
            print(folder.path)


@_command("refresh-rollups", "--warehouse", "--as-of", "--lookback")
def _refresh_rollups(args: Namespace) -> None:
    """Recompute rollups in the lookback window (default: two minutes). Schedule it every minute."""
    warehouse = _open_warehouse(args)
    as_of = as_utc(args.as_of)
    lookback = LOOKBACK if args.lookback is None else args.lookback
    facts = warehouse.facts.scan(rollups.get_lookback_start(as_of, lookback))
    count = rollups.refresh_rollups(facts, warehouse.rollups, as_of, lookback)
    print(f"{count} rollup rows computed")


@_command("backfill-rollups", "--warehouse", "--as-of", "--lookback")
def _backfill_rollups(args: Namespace) -> None:
    """Backfill rollups from the fact table, over the full history by default."""
    warehouse = _open_warehouse(args)
    as_of = as_utc(args.as_of)
    facts = warehouse.facts.scan(rollups.get_lookback_start(as_of, args.lookback))
    repaired = rollups.backfill_rollups(facts, warehouse.rollups, as_of, args.lookback)
    repaired.groupBy("outcome").count().show()


@_command("compact", "--warehouse", "--tables", "--target-mb")
def _compact(args: Namespace) -> None:
    """Compact small files."""
    tables = _open_warehouse(args).stored_tables()
    target_bytes = args.target_mb * 2**20
    rewritten = [
        maintenance.compact(tables[name], target_bytes)
        for name in args.tables or tables
    ]
    print(f"{sum(map(len, rewritten))} partitions rewritten")


@_command("expired", "--warehouse", "--as-of", "--days")
def _list_expired(args: Namespace) -> None:
    """Print expired or superseded paths, one per line, for their owner to delete."""
    for location in maintenance.find_deletable_locations(
        _open_warehouse(args), as_utc(args.as_of), args.days
    ):
        print(location.path)


@_command("dashboard", "--warehouse", "--panels", "--as-of", *_FILTER_OPTIONS)
def _publish_dashboard(args: Namespace) -> None:
    """Publish the data for every dashboard panel."""
    warehouse = _open_warehouse(args)
    as_of = as_utc(args.as_of)
    filters = Filters(args.hours, args.event_types, args.severities)
    tables = warehouse.audit, warehouse.anomalies, warehouse.rollups
    recent_dfs = [table.scan(filters.bound(as_of)) for table in tables]
    dashboard.refresh_dashboard(*recent_dfs, args.panels, as_of, filters)


@_command(
    "stream",
    "job",
    *_FEED_OPTIONS,
    *_STREAM_OPTIONS,
    "--checks",
    "--rules",
    "--lateness",
    "--clock",
)
def _run_stream(args: Namespace) -> None:
    """Run a streaming job on a folder of incoming envelope files."""
    messages = stream_envelopes(build_session(), args.feed, args.format, args.max_files)
    stream_args = _open_warehouse(args), StreamConfig(args.progress, args.every)
    if args.job == "ingest":
        query = feed_streams.start_ingest(
            messages, *stream_args, args.as_of, args.checks, args.clock
        )
    elif args.job == "detect":
        query = feed_streams.start_detection(
            messages, *stream_args, args.as_of, args.rules
        )
    elif args.job == "rollups":
        query = start_feed_rollups(
            messages, *stream_args, args.as_of, args.lateness, args.checks
        )
    elif args.job == "dedup":
        query = feed_streams.start_deduplication(messages, *stream_args)
    elif args.job in _FACT_STREAMS:
        facts = select_fact_rows(triage(messages, args.as_of, args.checks))
        query = _FACT_STREAMS[args.job](facts, *stream_args)
    else:
        anomalies = detect(decode(messages, args.as_of), args.rules)
        query = _ANOMALY_STREAMS[args.job](anomalies, *stream_args)
    query.awaitTermination()


@_command("queries")
def _list_queries(_args: Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:30} {query.__doc__}")


@_command("query", "name", "--data", "--as-of", *_OUTPUT_OPTIONS)
def _run_query(args: Namespace) -> None:
    """Run a built-in query."""
    query = all_queries()[args.name]
    kwargs = (
        {"as_of": as_utc(args.as_of)}
        if "as_of" in inspect.signature(query).parameters
        else {}
    )
    _write_or_show(query(build_session(), args.data, **kwargs), args)


@_command("sql", "statement", "--warehouse", *_OUTPUT_OPTIONS)
def _sql(args: Namespace) -> None:
    """Run ad hoc SQL against a warehouse."""
    _open_warehouse(args).create_views()
    _write_or_show(build_session().sql(args.statement), args)


def _open_warehouse(args: Namespace) -> Warehouse:
    return Warehouse(build_session(), args.warehouse)


def _pending(
    warehouse: Warehouse, path: str, job: str, batch_id: str | None
) -> Iterable[tuple[str, list[str]]]:
    return [(batch_id, [path])] if batch_id else warehouse.intake.batches(path, job)


def _batches(
    args: Namespace, job: str
) -> Iterator[tuple[DataFrame, Warehouse, str, datetime]]:
    warehouse = _open_warehouse(args)
    for batch_id, files in _pending(warehouse, args.feed, job, args.batch_id):
        messages = read_envelopes(build_session(), files, args.format)
        yield messages, warehouse, batch_id, as_utc(args.as_of)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=80)
