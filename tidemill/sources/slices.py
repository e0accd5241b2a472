"""Intraday partitions (slices), so that an upsert rewrites nearby minutes instead of a whole day.

A slice is a directory named after its minute-of-day range, e.g. ``dt=2024-01-31/slice=0720-0780``.
Its length depends on data volume, from one slice for a low-volume day up to one slice per minute.
Lengths are recomputed on every rewrite, so slices of the same day may overlap.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.times import (
    DAY,
    MINUTE,
    floor_to_multiple,
    interval_index,
    to_micros,
    utc_date,
)
from tidemill.schemas import DAY_COLUMN

SLICE_COLUMN = "slice"
MINUTES_PER_DAY = DAY // MINUTE

_SLICE_LENGTHS_MINUTES = (60, 15, 5, 1)
_TARGET_SLICE_BYTES = 32 << 20
_LOW_VOLUME_DAY_BYTES = 96 << 10
_ESTIMATED_ROW_BYTES = 80
_MAX_FILTER_RANGES = 32


@dataclass(frozen=True)
class AffectedMinutes:
    """The sorted epoch minutes affected by a batch and its row counts, keyed by day partition."""

    minutes: Mapping[str, Sequence[int]] = field(default_factory=dict)
    rows: Mapping[str, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.minutes)

    def touches(self, partition: str) -> bool:
        """Return whether a day or slice partition contains an affected minute."""
        day, start, end = span_of(partition)
        minutes = self.minutes.get(day, ())
        index = bisect_left(minutes, start, key=lambda minute: minute % MINUTES_PER_DAY)
        return index < len(minutes) and minutes[index] % MINUTES_PER_DAY < end

    def within(self, partitions: Iterable[str]) -> AffectedMinutes:
        """Return the affected minutes within the given days or slices, without row counts."""
        covered_by_day = defaultdict(set)
        for day, start, end in map(span_of, filter(self.touches, partitions)):
            covered_by_day[day].update(range(start, end))
        minutes = {
            day: [
                minute
                for minute in self.minutes[day]
                if minute % MINUTES_PER_DAY in covered
            ]
            for day, covered in covered_by_day.items()
        }
        return AffectedMinutes(minutes)

    def may_hold(self, time_col: str) -> Column:
        """Build a pushdown filter covering all affected minutes, possibly including short gaps."""
        minutes = sorted(chain.from_iterable(self.minutes.values()))
        largest_gaps = sorted(pairwise(minutes), key=lambda gap: gap[0] - gap[1])[
            : _MAX_FILTER_RANGES - 1
        ]
        bounds = sorted(
            [*minutes[:1], *chain.from_iterable(largest_gaps), *minutes[-1:]]
        )
        range_predicates = (
            f"`{time_col}` >= timestamp_seconds({60 * first})"
            f" AND `{time_col}` < timestamp_seconds({60 * (last + 1)})"
            for first, last in zip(bounds[::2], bounds[1::2])
        )
        return F.expr(" OR ".join(range_predicates) or "false")


def get_affected_minutes(
    df: DataFrame, time_col: Column | str, margin: timedelta = timedelta(0)
) -> AffectedMinutes:
    """Collect the minutes within ``margin`` of any ``time_col`` value in ``df``."""
    minutes_df = df.select(interval_index(time_col, MINUTE).alias("minute"))
    if margin:
        minutes_df = minutes_df.distinct().select(
            explode_minutes_within_margin(F.col("minute"), margin).alias("minute")
        )
    day = _day_partition_name(F.timestamp_seconds(60 * F.col("minute")))
    day_stats = (
        minutes_df.groupBy(day).agg(F.collect_set("minute"), F.count("*")).collect()
    )
    return AffectedMinutes(
        {day: sorted(minutes) for day, minutes, _ in day_stats},
        {day: n for day, _, n in day_stats},
    )


def explode_minutes_within_margin(minute: Column, margin: timedelta) -> Column:
    """Explode ``minute`` into one row per minute within ``margin``, rounding the margin up."""
    margin_minutes = -(-to_micros(margin) // to_micros(MINUTE))
    return F.explode(F.sequence(minute - margin_minutes, minute + margin_minutes))


def span_of(partition: str) -> tuple[str, int, int]:
    """Parse a partition into its day directory and ``[start, end)`` minute-of-day range."""
    day, _, minute_range = partition.partition(f"/{SLICE_COLUMN}=")
    start, end = (
        map(int, minute_range.split("-")) if minute_range else (0, MINUTES_PER_DAY)
    )
    return day, start, end


def choose_slice_lengths(
    rewritten_bytes: Mapping[str, int], incoming: AffectedMinutes
) -> dict[str, int]:
    """Return minutes per slice by day for a pending write, omitting unsliced low-volume days."""
    volumes_by_day = defaultdict(list)
    sliced_days = set()
    for partition, size in rewritten_bytes.items():
        day, start, end = span_of(partition)
        volumes_by_day[day].append((size, end - start))
        if end - start < MINUTES_PER_DAY:
            sliced_days.add(day)
    for day, row_count in incoming.rows.items():
        volumes_by_day[day].append(
            (row_count * _ESTIMATED_ROW_BYTES, len(incoming.minutes[day]))
        )

    lengths = {}
    for day, volumes in volumes_by_day.items():
        if (
            day in sliced_days
            or sum(size for size, _ in volumes) > _LOW_VOLUME_DAY_BYTES
        ):
            bytes_per_minute = max(size / minutes for size, minutes in volumes)
            lengths[day] = next(
                (
                    n
                    for n in _SLICE_LENGTHS_MINUTES
                    if n * bytes_per_minute <= _TARGET_SLICE_BYTES
                ),
                1,
            )
    return lengths


def slice_name(
    time_col: str, lengths: Mapping[str, int], otherwise: int = MINUTES_PER_DAY
) -> Column:
    """Return each row's slice partition value, given the slice length for each day."""
    length = F.lit(otherwise)
    for minutes in set(lengths.values()):
        days = [day for day in lengths if lengths[day] == minutes]
        length = F.when(_day_partition_name(time_col).isin(days), minutes).otherwise(
            length
        )
    start = floor_to_multiple(
        F.pmod(interval_index(time_col, MINUTE), F.lit(MINUTES_PER_DAY)), length
    )
    bounds = (F.lpad(bound.cast("string"), 4, "0") for bound in (start, start + length))
    return F.concat_ws("-", *bounds)


def _day_partition_name(time_col: Column | str) -> Column:
    return F.concat(F.lit(f"{DAY_COLUMN}="), utc_date(time_col).cast("string"))
