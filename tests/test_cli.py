"""End-to-end CLI tests, from envelope file ingestion to reports."""

import json

import pytest

from tests.support import (
    envelope,
    log_event,
    payment_event,
    sensor_event,
    stopped_at,
    values,
)
from tidemill.cli import main
from tidemill.jobs import ingest
from tidemill.streaming.anomalies import INCIDENTS
from tidemill.streaming.facts import read_device_state
from tidemill.streaming.feed import UNIQUE_MESSAGES

AS_OF_ARG = "--as-of=2024-01-31T12:00:30Z"


@pytest.fixture
def feed_option(tmp_path):
    events = [sensor_event(temperature_c=45), log_event(level="ERROR"), payment_event()]
    (tmp_path / "feed").mkdir()
    for i, message in enumerate(map(envelope, events)):
        record = {"messageId": str(i), "publishTime": message["publish_time"]}
        path = tmp_path / "feed" / f"{i}.jsonl"
        path.write_text(
            json.dumps(record | {"data": message["data"]}) + "\nnot an envelope\n"
        )
    return f"--feed={tmp_path / 'feed'}"


@pytest.fixture
def run(warehouse, capsys):
    def run_command(*args):
        main([*args, f"--warehouse={warehouse.location.path}"])
        return capsys.readouterr().out

    return run_command


def test_batch_workflow_end_to_end(spark, run, feed_option, warehouse, tmp_path):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps({"bands": {"temperature_c": [0, 40]}}))
    run("create", "--slice-minutes=60")
    for _ in range(2):
        run("ingest", feed_option, AS_OF_ARG)
    run("detect", feed_option, AS_OF_ARG, f"--rules={rules_path}")
    assert values(warehouse.anomalies.read(), "entity_id") == ["d1", "web"]
    file_stats_df = warehouse.file_tallies.read()
    assert values(file_stats_df, "line_count", "corrupt", "facts") == [(2, 1, 1)] * 3

    assert (
        run("merge-backlog", feed_option, "--batch-id=backlog")
        == "0 audit rows added\n"
    )
    assert run("refresh-rollups", AS_OF_ARG) == "3 rollup rows computed\n"
    assert "|replaced|    3|" in run("backfill-rollups", AS_OF_ARG)
    assert run("compact", "--tables=processed_events") == "1 partitions rewritten\n"
    assert "|3" in run("sql", "SELECT count(*) FROM processed_events").replace(" ", "")

    assert run("expired", AS_OF_ARG) == ""
    assert len(run("expired", "--as-of=2024-05-01").splitlines()) == 4
    assert warehouse.facts.read().count() == 3

    run(
        "dashboard", AS_OF_ARG, f"--panels={tmp_path / 'panels'}", "--severities", "LOW"
    )
    panel_df = spark.read.parquet(str(tmp_path / "panels" / "anomaly_table"))
    assert values(panel_df, "entity_id") == ["d1"]

    data_dir = warehouse.location.path
    output_dir = str(tmp_path / "report")
    main(
        [
            "query",
            "regional_revenue",
            "--data",
            data_dir,
            "--output",
            output_dir,
            AS_OF_ARG,
        ]
    )
    assert values(spark.read.parquet(output_dir), "region", "revenue_usd") == [
        ("south", 42.5)
    ]


def test_each_file_version_is_ingested_exactly_once(
    run, feed_option, warehouse, tmp_path, caplog
):
    def write_feed_file(file_name, message_id):
        record = {"messageId": message_id, "data": envelope(log_event())["data"]}
        (tmp_path / "feed" / file_name).write_text(json.dumps(record))

    with stopped_at(ingest, "store_facts"):
        run("ingest", feed_option)
    write_feed_file("a [new] file.jsonl", "added")
    run("ingest", feed_option)
    assert values(warehouse.audit.read(), "message_id") == ["0", "1", "2", "added"]
    assert warehouse.facts.read().count() == 4

    write_feed_file("0.jsonl", "replaced")
    for _ in range(2):
        run("ingest", feed_option, "--clock=2024-02-01T00:00:00Z")
    assert values(warehouse.audit.read(), "message_id") == [
        "0",
        "1",
        "2",
        "added",
        "replaced",
    ]
    assert caplog.text.count("1 files changed after they were read") == 1


def test_adds_columns_rebuilds_facts_and_erases_user(
    run, feed_option, warehouse, tmp_path
):
    run("ingest", feed_option, "--batch-id=all")
    column_args = ["--column", "level_again", "app_log", "payload.level", "string"]
    run("add-fact-columns", *column_args, "--version=1.1")
    assert "former_processed_events" in run("rebuild-facts", "--adopt")

    (tmp_path / "users.txt").write_text("u1\n")
    replaced_paths = run(
        "erase-users", f"--users={tmp_path / 'users.txt'}"
    ).splitlines()
    assert len(replaced_paths) == 2 and all(
        "/_replaced/" in path for path in replaced_paths
    )
    remaining_rows = values(warehouse.facts.read(), "user_id", "level_again")
    assert remaining_rows == [(None, None), ("u", "ERROR")]


def test_streams_derive_facts_and_anomalies_from_feed(
    run, feed_option, warehouse, tmp_path
):
    for job in ("rollups", "device-state", "incidents"):
        run("stream", job, feed_option, f"--progress={tmp_path / job}")
    assert values(warehouse.rollups.read(), "entity_id") == ["card", "d1", "web"]
    assert values(read_device_state(warehouse), "temperature_c") == [45.0]
    assert values(warehouse.table(INCIDENTS).read(), "entity_id") == ["web"]


def test_deduplicated_feed_can_be_ingested_downstream(
    run, feed_option, warehouse, tmp_path
):
    (tmp_path / "feed" / "again.jsonl").write_text(
        (tmp_path / "feed" / "0.jsonl").read_text()
    )
    run("stream", "dedup", feed_option, f"--progress={tmp_path / 'progress'}")
    deduplicated_path = warehouse.table(UNIQUE_MESSAGES).location.path
    run("ingest", f"--feed={deduplicated_path}", "--format=parquet")
    assert values(warehouse.audit.read(), "message_id") == ["0", "1", "2"]


def test_every_query_is_listed_with_description(capsys):
    main(["queries"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert len(entries) > 100
    assert all(description.endswith((".", "?")) for _, description in entries)
