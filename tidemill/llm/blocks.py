"""Compute corpus-wide n-gram aggregates without shuffling one row per n-gram.

Documents are hash-partitioned into *blocks* of a few megabytes. Each block pre-aggregates its keys
and sends them to the *nodes* that own them, as one row of arrays per node. Each node merges these
partial aggregates and responds to every sender in the same format.

With very many blocks, those rows would hold a single key each, and a hot key's node would receive
a row from every block. The nodes therefore form a butterfly network: each has a bounded fan-out
and merges equal keys before forwarding them. Three levels support a billion blocks.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    mix64,
    lengths_to_offsets,
    find_runs,
)

BLOCK_BYTES = 4 << 20
FAN_OUT = 2_048
_ROW_BYTES = 64

Values = dict[str, np.ndarray]


def estimate_num_blocks(
    docs_df: DataFrame, text: Column, block_bytes: int = BLOCK_BYTES
) -> int:
    """Estimate the block count for a target size of ``block_bytes``, with at least one per core."""
    row_bytes = F.coalesce(F.octet_length(text), F.lit(0)) + _ROW_BYTES
    total_bytes = docs_df.agg(F.sum(row_bytes)).first()[0] or 0
    return max(
        math.ceil(total_bytes / block_bytes),
        docs_df.sparkSession.sparkContext.defaultParallelism,
    )


def assign_block(num_blocks: int, *keys: Column | str) -> Column:
    """Assign each document to a block by hashing ``keys``."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_blocks)).alias("block")


def flatten_column(table: pa.Table, name: str) -> np.ndarray:
    """Flatten an array column into a single NumPy array."""
    return pc.list_flatten(table[name]).to_numpy()


def get_array_lengths(table: pa.Table, name: str) -> np.ndarray:
    """Return the number of elements in each row of an array column."""
    return pc.list_value_length(table[name]).to_numpy()


class _Entries(NamedTuple):
    """Distinct keys with their routes and values. A route's digits encode the remaining hops."""

    keys: np.ndarray
    routes: np.ndarray
    values: Values


@dataclass(frozen=True)
class KeyAggregator:
    """Aggregates 64-bit values by key across ``blocks``, using NumPy ufuncs as reducers.

    With ``short_keys``, only 32 bits of each key are shuffled alongside its route. This cuts the
    shuffle size by a third, at the cost of collisions for about one key in ten thousand.

    With ``byte_planes``, values are split into one stream per byte position before the shuffle.
    This compresses much better when values are mostly small, but not when they are mostly zero.
    """

    blocks: int
    reducers: Mapping[str, np.ufunc]
    short_keys: bool = False
    byte_planes: bool = False
    fan_out: int = FAN_OUT

    def exchange[Prepared](
        self,
        df: DataFrame,
        pre_aggregate: Callable[[Prepared], tuple[np.ndarray, Values]],
        finalize: Callable[[Prepared, np.ndarray, Values], pa.Table],
        schema: StructType | str,
        prepare: Callable[[pa.Table], Prepared] = lambda block: block,
    ) -> DataFrame:
        """Call ``finalize(prepared, keys, totals)`` with global totals for each ``block`` of ``df``.

        ``pre_aggregate`` returns a block's distinct keys and partial aggregates. It is called twice
        and must return the same result regardless of row order. Both callbacks receive the output
        of ``prepare``, so a task performs their shared preprocessing only once.
        """

        def build_entries(block: Prepared) -> tuple[np.ndarray, _Entries]:
            keys, values = pre_aggregate(block)
            routes = (mix64(keys) >> np.uint64(32)).astype(
                np.uint32
            ) % self._radix**self._levels
            encoded_keys = (
                (keys >> 16).astype(np.int32)
                if self.short_keys
                else keys.view(np.int64)
            )
            return keys, _Entries(encoded_keys, routes.astype(np.int32), values)

        def build_requests(block: pa.Table) -> pa.Table:
            return self._questions(
                block["block"][0].as_py(), 0, build_entries(prepare(block))[1]
            )

        def finalize_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            prepared = prepare(block)
            keys, entries = build_entries(prepared)
            return finalize(prepared, keys, self._with_answers(entries, responses))

        by_block = df.groupBy("block")
        responses_df = self._answers(
            by_block.applyInArrow(build_requests, self._question_schema), level=1
        )
        return by_block.cogroup(responses_df.groupBy("sender")).applyInArrow(
            finalize_block, schema
        )

    @property
    def _levels(self) -> int:
        return next(
            levels for levels in count(1) if self.fan_out**levels >= self.blocks
        )

    @property
    def _radix(self) -> int:
        min_radix = int(self.blocks ** (1 / self._levels))
        return next(
            radix for radix in count(min_radix) if radix**self._levels >= self.blocks
        )

    @property
    def _answer_schema(self) -> str:
        value_fields = (f"{name} {self._column_type(8)}" for name in self.reducers)
        return ", ".join(["sender long, node long", *value_fields])

    @property
    def _question_schema(self) -> str:
        key_type = self._column_type(4 if self.short_keys else 8)
        route_type = self._column_type(4)
        return (
            f"{self._answer_schema}, key {key_type}, route {route_type}, entries long"
        )

    def _column_type(self, byte_width: int) -> str:
        if self.byte_planes:
            return (
                f"struct<{', '.join(f'byte_{n}: binary' for n in range(byte_width))}>"
            )
        return "array<long>" if byte_width == 8 else "array<int>"

    def _pack(self, values: np.ndarray, offsets: np.ndarray) -> pa.Array:
        if not self.byte_planes:
            return to_list_array(values, offsets)
        planes = [
            to_binary_array(plane, offsets)
            for plane in values[:, None].view(np.uint8).T
        ]
        return pa.StructArray.from_arrays(
            planes, [f"byte_{n}" for n in range(len(planes))]
        )

    def _unpack(self, table: pa.Table, name: str) -> np.ndarray:
        if not self.byte_planes:
            return flatten_column(table, name)
        planes = [flatten_bytes(plane)[0] for plane in table[name].flatten()]
        value_bytes = np.zeros((len(planes[0]), len(planes)), np.uint8)
        for byte_index, plane in enumerate(planes):
            if plane.any():
                value_bytes[:, byte_index] = plane
        return value_bytes.view(f"i{len(planes)}").ravel()

    def _answers(self, requests_df: DataFrame, level: int) -> DataFrame:
        """Return the deltas between the global totals and each request row's partial aggregates."""

        def forward_requests(requests: pa.Table) -> pa.Table:
            return self._questions(
                requests["node"][0].as_py(), level, self._combine(requests)[0]
            )

        def build_responses(
            requests: pa.Table, next_responses: pa.Table | None
        ) -> pa.Table:
            entries, inverse = self._combine(requests)
            totals = (
                entries.values
                if next_responses is None
                else self._with_answers(entries, next_responses)
            )
            responses = requests.select(["sender", "node"])
            offsets = lengths_to_offsets(requests["entries"].to_numpy())
            for name, total in totals.items():
                deltas = total[inverse] - self._unpack(requests, name)
                responses = responses.append_column(name, self._pack(deltas, offsets))
            return responses

        by_node = requests_df.groupBy("node")
        if level == self._levels:
            return by_node.applyInArrow(
                lambda requests: build_responses(requests, None), self._answer_schema
            )
        responses_df = self._answers(
            by_node.applyInArrow(forward_requests, self._question_schema), level + 1
        )
        return by_node.cogroup(responses_df.groupBy("sender")).applyInArrow(
            build_responses, self._answer_schema
        )

    def _by_next_digit(self, entries: _Entries) -> tuple[np.ndarray, np.ndarray]:
        digits = (entries.routes % self._radix).astype(np.min_scalar_type(self._radix))
        order = digits.argsort(kind="stable")
        return order, digits[order]

    def _questions(self, sender: int, level: int, entries: _Entries) -> pa.Table:
        """Build requests, addressed by replacing one digit of the sender ID with a route digit."""
        order, digits = self._by_next_digit(entries)
        starts, lengths = find_runs(digits)
        stride = self._radix**level
        nodes = (
            sender
            + (digits[starts].astype(np.int64) - sender // stride % self._radix)
            * stride
        )
        columns = entries.values | {
            "key": entries.keys,
            "route": entries.routes // self._radix,
        }
        packed = {
            name: self._pack(x[order], lengths_to_offsets(lengths))
            for name, x in columns.items()
        }
        addresses = {"sender": np.full(len(nodes), sender), "node": nodes}
        return pa.table(addresses | packed | {"entries": lengths})

    def _combine(self, requests: pa.Table) -> tuple[_Entries, np.ndarray]:
        """Reduce a node's requests by key; return the merged entries and the inverse indices."""
        keys = self._unpack(requests, "key")
        routes = self._unpack(requests, "route")
        group_keys = (routes.astype(np.int64) << 32) + keys if self.short_keys else keys
        order = group_keys.argsort()
        starts, lengths = find_runs(group_keys[order])
        inverse = np.empty(len(order), np.intp)
        inverse[order] = np.arange(len(starts)).repeat(lengths)
        values = {
            name: reducer.reduceat(self._unpack(requests, name)[order], starts)
            for name, reducer in self.reducers.items()
        }
        return _Entries(keys[order[starts]], routes[order[starts]], values), inverse

    def _with_answers(self, entries: _Entries, responses: pa.Table) -> Values:
        order, _ = self._by_next_digit(entries)
        responses = responses.sort_by("node")
        totals = {name: partials.copy() for name, partials in entries.values.items()}
        for name, total in totals.items():
            total[order] += self._unpack(responses, name)
        return totals
