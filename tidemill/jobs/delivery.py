"""Deliver alert messages to user-defined destinations, with one outbox per destination.

Anomalies are persisted before they are sent. A failed delivery stays in the outbox and is retried,
so one destination's failure blocks neither the job nor the other destinations.
"""

import logging
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.jobs.concurrency import run_together
from tidemill.operators.alerts import (
    ROUTING_ATTRIBUTES,
    build_alert_messages,
    filter_severe_anomalies,
)
from tidemill.operators.throttle import (
    select_alerting_anomalies,
    get_most_severe_per_timestamp,
)
from tidemill.schemas import ANOMALIES, ByValue
from tidemill.scratch import cached, materialize_cache
from tidemill.sources.slices import get_affected_minutes
from tidemill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Called with a DataFrame of messages (``body`` and ``attributes`` columns) and a delivery ID.
Sink = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Destination:
    """A subscriber to alerts whose ``attributes`` each match one of the listed values.

    Delivery is at-least-once: it is retried with the same ID if ``send`` raises, and may be
    repeated if the job stops just after sending. Deduplicate by ID for exactly-once processing.

    ``pause`` throttles alerts to one per entity and anomaly type in that interval, using the most
    severe anomaly at the alert's timestamp. More may still arrive with the same timestamp, so
    ``await_ties`` buffers the latest timestamp until a later anomaly or :meth:`Dispatcher.flush`.
    """

    name: str
    send: Sink
    attributes: Mapping[str, Collection[str] | str] = field(default_factory=dict)
    pause: timedelta | None = None
    await_ties: bool = True

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z0-9_-]+", self.name):
            raise ValueError(
                f"a name takes letters, digits, '_' and '-': {self.name!r}"
            )
        if unknown := set(self.attributes).difference(ROUTING_ATTRIBUTES):
            raise ValueError(f"alerts have no attributes {sorted(unknown)}")


@dataclass(frozen=True)
class DeliveryFailure:
    """A failed attempt to deliver alerts to a destination."""

    destination: str
    delivery_id: str
    error: Exception


def log_refusal(refusal: DeliveryFailure) -> None:
    """Log a failed delivery as a warning. This is the default failure handler."""
    logger.warning(
        "%s refused %s: %s", refusal.destination, refusal.delivery_id, refusal.error
    )


class Dispatcher:
    """Sends the alerts for each batch of anomalies to all destinations concurrently."""

    def __init__(
        self,
        warehouse: Warehouse,
        destinations: Sequence[Destination],
        on_failure: Callable[[DeliveryFailure], None] = log_refusal,
    ) -> None:
        if len({destination.name for destination in destinations}) < len(destinations):
            raise ValueError("every destination needs a name of its own")
        self._spark = warehouse.location.spark
        self._outboxes = [
            _Outbox(warehouse, destination, on_failure) for destination in destinations
        ]

    def dispatch(self, anomalies: DataFrame, batch_id: str) -> None:
        """Deliver a batch once per ``batch_id``, after any earlier pending deliveries."""
        with cached(filter_severe_anomalies(anomalies)) as severe_df:
            materialize_cache(severe_df)
            actions = [
                partial(outbox.dispatch, severe_df, batch_id)
                for outbox in self._outboxes
            ]
            run_together(self._spark, actions)

    def retry(self) -> None:
        """Retry failed deliveries."""
        run_together(self._spark, [outbox.deliver for outbox in self._outboxes])

    def flush(self) -> None:
        """Send all pending and buffered alerts. Call only at end of input, with no stream running."""
        run_together(self._spark, [outbox.flush for outbox in self._outboxes])


class _Outbox:
    def __init__(
        self,
        warehouse: Warehouse,
        destination: Destination,
        on_failure: Callable[[DeliveryFailure], None],
    ) -> None:
        self._destination = destination
        self._report = on_failure
        name = destination.name
        is_throttled = destination.pause is not None
        self._sent = warehouse.table(
            replace(ANOMALIES, name=f"outbox_{name}", revisited=is_throttled)
        )
        self._held = warehouse.table(
            replace(ANOMALIES, name=f"held_{name}", partitioning=ByValue("severity"))
        )
        self._pending = self._sent.location / "_pending"
        self._delivered = self._sent.committer.batches.folder
        self._sent.prepare()
        if is_throttled:
            self._held.prepare()

    def dispatch(self, severe_df: DataFrame, batch_id: str) -> None:
        for name, allowed in self._destination.attributes.items():
            values = [allowed] if isinstance(allowed, str) else list(allowed)
            severe_df = severe_df.filter(F.col(name).isin(values))
        self._announce(batch_id)
        if self._destination.pause is None:
            self._store_and_deliver(severe_df, batch_id)
        else:
            self._throttle(
                severe_df.union(self._held.read()),
                batch_id,
                self._destination.await_ties,
            )

    def flush(self) -> None:
        if self._held.partitions():
            self._announce(batch_id := f"released-{uuid.uuid4().hex}")
            self._throttle(self._held.read(), batch_id, await_ties=False)
        else:
            self.deliver()

    def deliver(self, cached_dfs: Mapping[str, DataFrame] | None = None) -> None:
        """Send pending deliveries in order, stopping at the first failure.

        Anomalies are read from the outbox unless ``cached_dfs`` has an entry for the batch ID.
        """
        batches = self._sent.committer.batches
        cached_dfs = cached_dfs or {}
        for batch_id in filter(batches.is_finished, self._pending.names()):
            if batches.folders_of(batch_id):
                df = (
                    cached_dfs[batch_id]
                    if batch_id in cached_dfs
                    else self._sent.read_batch(batch_id)
                )
                messages = build_alert_messages(df)
                try:
                    self._destination.send(messages, batch_id)
                except Exception as error:
                    self._report(
                        DeliveryFailure(self._destination.name, batch_id, error)
                    )
                    return
            (self._pending / batch_id).move_to(
                self._delivered / f"{batch_id}.delivered"
            )

    def _announce(self, batch_id: str) -> None:
        if not (self._delivered / f"{batch_id}.delivered").exists():
            (self._pending / batch_id).touch()

    def _store_and_deliver(self, alerting: DataFrame, batch_id: str) -> None:
        """Store and send cached anomalies. A replayed batch uses its previously stored rows."""
        self._sent.prepare()
        is_replay = self._sent.committer.batches.is_finished(batch_id)
        self._sent.append(alerting, batch_id, rebalance=True)
        self.deliver(None if is_replay else {batch_id: alerting})

    def _throttle(self, severe_df: DataFrame, batch_id: str, await_ties: bool) -> None:
        cooldown = self._destination.pause
        event_micros = F.unix_micros("timestamp")
        with cached(get_most_severe_per_timestamp(severe_df)) as candidates:
            latest_micros = (
                candidates.agg(F.max(event_micros)).first()[0] if await_ties else None
            )
            is_buffered = event_micros.eqNullSafe(latest_micros)
            ready_df = candidates.filter(~is_buffered)
            sent_df = self._sent.read_around(
                get_affected_minutes(ready_df, "timestamp", cooldown), batch_id
            )
            with cached(
                select_alerting_anomalies(ready_df, sent_df, cooldown)
            ) as alerting:
                # Coalesce to the input partition count to avoid many tiny shuffle partitions.
                num_partitions = max(1, severe_df.rdd.getNumPartitions())
                self._store_and_deliver(alerting.coalesce(num_partitions), batch_id)
            # Update the buffer last so that a retry starts from the same rows.
            self._held.revise(
                self._held.partitions(),
                lambda _: candidates.filter(is_buffered),
                batch_id,
            )
