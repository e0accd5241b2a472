"""Queries that run the streaming jobs on recorded traffic.

Each query replays its input in several batches into an empty warehouse. The job is stopped before
the last batch and restarted from its checkpoint. The result is read from the job's output.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemill.functions.times import MINUTE, floor_timestamp, instant
from tidemill.jobs.delivery import Destination, Dispatcher, Sink
from tidemill.operators.alerts import compute_alert_coverage, parse_alerts
from tidemill.operators.decode import published_at
from tidemill.operators.throttle import ALERT_PAUSE
from tidemill.plans import inputs
from tidemill.plans.inputs import DEFAULT_AS_OF
from tidemill.schemas import ALERT_MESSAGE_SCHEMA, PAYMENT
from tidemill.scratch import create_scratch_dir
from tidemill.sources.batches import BatchOutputDir
from tidemill.sources.replay import Replay, replay_files, replay_rows
from tidemill.sources.warehouse import Warehouse
from tidemill.streaming import anomalies, facts, feed, rollups
from tidemill.streaming.progress import StreamConfig
from tidemill.streaming.rollups import ALLOWED_LATENESS

Job = Callable[[DataFrame, Warehouse, StreamConfig], StreamingQuery]


def stream_ingest(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Ingest the feed as a stream and count audit and fact rows per event type and minute."""
    warehouse = _run(
        partial(feed.start_ingest, as_of=as_of),
        _replay_messages(spark, data_dir, as_of),
    )
    audit_rows = warehouse.audit.read().selectExpr(
        "'audit' AS table_name", "event_type", "ingested_at AS time", "is_valid"
    )
    fact_rows = warehouse.facts.read().selectExpr(
        "'facts'", "event_type", "event_time", "true"
    )
    return (
        audit_rows.union(fact_rows)
        .groupBy(
            "table_name", "event_type", floor_timestamp("time", MINUTE).alias("minute")
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~F.col("is_valid")).alias("invalid_count"),
        )
    )


def stream_envelope_files(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Ingest envelope files as they arrive and count each file's lines by outcome."""
    replay = replay_files(
        inputs.envelope_lines(spark, data_dir), create_scratch_dir(spark, "replay")
    )
    file_stats = _run(
        partial(feed.start_ingest, as_of=as_of), replay
    ).file_tallies.read()
    sum_exprs = [
        F.sum(column).alias(column)
        for column in file_stats.columns
        if column != "file_name"
    ]
    return file_stats.groupBy("file_name").agg(*sum_exprs)


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run streaming anomaly detection and compare stored anomalies with sent alerts per entity."""
    warehouse = _run(
        partial(feed.start_detection, as_of=as_of),
        _replay_messages(spark, data_dir, as_of),
    )
    return compute_alert_coverage(warehouse.anomalies.read(), warehouse.alerts.read())


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by dropping messages redelivered by the transport."""
    warehouse = _run(
        feed.start_deduplication, _replay_messages(spark, data_dir, DEFAULT_AS_OF)
    )
    return (
        warehouse.table(feed.UNIQUE_MESSAGES)
        .read()
        .select("message_id", "publish_time", "data")
    )


def stream_minute_rollups(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Build the rollup table from a fact stream, dropping rows beyond the allowed lateness."""
    job = partial(rollups.start_rollups, as_of=as_of, lateness=lateness)
    return _run(job, _replay_facts(spark, data_dir)).rollups.read()


def stream_feed_rollups(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Build the rollup table directly from the raw feed in a single streaming query."""
    job = partial(rollups.start_feed_rollups, as_of=as_of, lateness=lateness)
    return _run(job, _replay_messages(spark, data_dir, as_of)).rollups.read()


def stream_error_rate_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each service's 60-second sliding windows that contain errors, with an alert flag."""
    warehouse = _run(facts.start_error_windows, _replay_facts(spark, data_dir))
    return warehouse.table(facts.ERROR_WINDOWS).read().filter(F.col("errors") > 0)


def stream_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading and battery level for each sensor."""
    return facts.read_device_state(
        _run(facts.start_device_state, _replay_facts(spark, data_dir))
    )


def stream_errors_before_declines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return declined payments whose user had application errors in the preceding five minutes."""
    warehouse = _run(facts.start_decline_matching, _replay_facts(spark, data_dir))
    return warehouse.table(facts.DECLINES_AFTER_ERRORS).read()


def stream_alert_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle to one alert per entity and anomaly type per five minutes; count suppressed ones."""
    warehouse = _run(anomalies.start_alert_throttle, _replay_anomalies(spark, data_dir))
    return warehouse.table(anomalies.THROTTLED_ALERTS).read()


def stream_anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each entity's anomalies into incidents using a five-minute inactivity gap."""
    warehouse = _run(anomalies.start_incidents, _replay_anomalies(spark, data_dir))
    return warehouse.table(anomalies.INCIDENTS).read().drop("filed_at")


def stream_alert_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts received by an archive, a throttled pager and a payments sink failing once."""
    warehouse = inputs.create_temp_warehouse(spark)
    output_dirs = {
        name: BatchOutputDir(
            warehouse.location / f"inbox_{name}", ALERT_MESSAGE_SCHEMA, "json"
        )
        for name in ("archive", "payments", "pager")
    }
    destinations = [
        Destination("archive", output_dirs["archive"].write),
        Destination(
            "payments",
            _with_initial_failure(output_dirs["payments"].write),
            {"event_type": PAYMENT},
        ),
        Destination("pager", output_dirs["pager"].write, pause=ALERT_PAUSE),
    ]
    dispatcher = Dispatcher(warehouse, destinations)
    stream_config = _create_stream_config(warehouse)
    _replay_anomalies(spark, data_dir).play(
        lambda stream: anomalies.start_alert_delivery(stream, dispatcher, stream_config)
    )
    dispatcher.flush()
    delivered_alerts = (
        parse_alerts(output_dir.read())
        .select(F.lit(name).alias("destination"), "*")
        .drop("body")
        for name, output_dir in output_dirs.items()
    )
    return reduce(DataFrame.union, delivered_alerts)


def _with_initial_failure(sink: Sink) -> Sink:
    pending_errors = [ConnectionRefusedError("the destination is not up yet")]

    def send(messages: DataFrame, delivery_id: str) -> None:
        if pending_errors:
            raise pending_errors.pop()
        sink(messages, delivery_id)

    return send


def _create_stream_config(warehouse: Warehouse) -> StreamConfig:
    return StreamConfig((warehouse.location / "progress").path, interval=timedelta(0))


def _replay_messages(spark: SparkSession, data_dir: str, as_of: datetime) -> Replay:
    arrival_time = F.coalesce(published_at(), instant(as_of))
    return replay_rows(
        inputs.messages(spark, data_dir),
        arrival_time,
        create_scratch_dir(spark, "replay"),
    )


def _replay_facts(spark: SparkSession, data_dir: str) -> Replay:
    return replay_rows(
        inputs.facts(spark, data_dir),
        "ingested_at",
        create_scratch_dir(spark, "replay"),
    )


def _replay_anomalies(spark: SparkSession, data_dir: str) -> Replay:
    return replay_rows(
        inputs.anomalies(spark, data_dir),
        "timestamp",
        create_scratch_dir(spark, "replay"),
    )


def _run(job: Job, replay: Replay) -> Warehouse:
    warehouse = inputs.create_temp_warehouse(replay.stream.sparkSession)
    replay.play(lambda stream: job(stream, warehouse, _create_stream_config(warehouse)))
    return warehouse
