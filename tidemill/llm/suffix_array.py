"""Suffix sorting by Lyndon grouping, based on Baier, "Linear-time Suffix Sorting" (CPM 2016).

Every suffix has a *context*, a prefix that starts as its first byte and grows into its longest
Lyndon prefix. Suffixes with equal contexts form a group, which occupies a range of slots in the
suffix array. Phase one visits the groups in descending order and appends each group's context to
the contexts of its members' previous smaller suffixes. Phase two visits them in ascending order and
sorts each group by the suffixes that follow its context. No renaming or recursion is needed.

Both phases process groups sequentially, so they are vectorized across texts instead: each step
handles the next group of every text at once.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tidemill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    runs_from_breaks,
)

_SLOT_BITS = 21
MAX_SLOTS = 1 << _SLOT_BITS


class _Step(NamedTuple):
    """The members of one finalized group per text."""

    members: np.ndarray
    # Per member: the number of consecutive repeats of its context, and the suffix that follows.
    repeats: np.ndarray
    successors: np.ndarray


def suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build the suffix arrays of the texts concatenated in ``data``, as positions in ``data``.

    Suffixes do not cross text boundaries. The number of bytes plus the number of texts must be
    less than ``MAX_SLOTS``.
    """
    if len(data) + len(lengths) >= MAX_SLOTS:
        raise ValueError("too much text to sort at once")
    # Insert a sentinel that sorts below any byte before each text and after the last one.
    text_ids = np.arange(len(lengths) + 1, dtype=np.int32).repeat(
        np.append(lengths, 0) + 1
    )
    is_sentinel = np.zeros(len(text_ids), bool)
    is_sentinel[lengths_to_offsets(lengths + 1)] = True
    symbols = text_ids * 257
    symbols[~is_sentinel] += data.astype(np.int32) + 1

    groups = _Groups(symbols)
    steps = list(_grow_contexts(groups, is_sentinel))
    slots = _order_members(steps, groups.of)[~is_sentinel]
    suffixes = np.empty(len(data), np.int32)
    suffixes[slots - text_ids[~is_sentinel] - 1] = np.arange(len(data))
    return suffixes


class _Groups:
    """Suffixes grouped by context. Each group is identified by its lowest slot."""

    def __init__(self, symbols: np.ndarray) -> None:
        count = len(symbols)
        self.of, self.ending_at, self._size, self._roll_start, self._roll_size = (
            np.zeros(count, np.int32) for _ in range(5)
        )
        # Each group's initial members, sorted by position. A suffix moves at most once per child.
        self._rolls = np.empty(2 * count, np.int32)
        self._enrolled = 0
        suffixes = symbols.argsort(kind="stable")
        starts, sizes = find_runs(symbols[suffixes])
        self._found(starts, suffixes, starts, sizes)

    def founders(self, groups: np.ndarray) -> np.ndarray:
        """Return the initial members of ``groups``, including any that were promoted since."""
        return self._rolls[
            concat_ranges(self._roll_start[groups], self._roll_size[groups])
        ]

    def promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Move suffixes to new groups in their old groups' top slots, by ascending repeat count."""
        keys = self.of[suffixes].astype(np.int64) << _SLOT_BITS | repeats
        keys = np.sort(keys << _SLOT_BITS | suffixes)
        old_starts, num_moved = find_runs(keys >> 2 * _SLOT_BITS)
        old_groups = keys[old_starts] >> 2 * _SLOT_BITS
        num_remaining = self._size[old_groups] - num_moved
        self._size[old_groups] = num_remaining
        self.ending_at[old_groups + np.maximum(num_remaining, 1) - 1] = old_groups
        starts, sizes = find_runs(keys >> _SLOT_BITS)
        new_groups = (old_groups + num_remaining - old_starts).repeat(num_moved)[
            starts
        ] + starts
        self._found(new_groups, keys & (MAX_SLOTS - 1), starts, sizes)

    def _found(
        self,
        groups: np.ndarray,
        suffixes: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.of[suffixes] = groups.repeat(sizes)
        self.ending_at[groups + sizes - 1] = groups
        self._size[groups] = self._roll_size[groups] = sizes
        self._roll_start[groups] = self._enrolled + starts
        self._rolls[self._enrolled : self._enrolled + len(suffixes)] = suffixes
        self._enrolled += len(suffixes)


def _grow_contexts(groups: _Groups, is_sentinel: np.ndarray) -> Iterator[_Step]:
    """Finalize the groups of each text in descending order."""
    # Pending suffixes form a linked list in position order. All finalized suffixes are greater, so
    # the highest group's links point to its previous smaller suffixes and the ends of its contexts.
    previous = np.arange(-1, len(is_sentinel) - 1, dtype=np.int32)
    context_end = previous + 2
    is_pending = np.ones(len(is_sentinel), bool)
    top_slots = is_sentinel.nonzero()[0][1:] - 1
    while len(top_slots := top_slots[~is_sentinel[top_slots]]):
        top_groups = groups.ending_at[top_slots].astype(np.intp)
        initial_members = groups.founders(top_groups).astype(np.intp)
        members = initial_members[is_pending[initial_members]]
        is_pending[members] = False

        # Adjacent members share the same previous smaller suffix.
        ends = context_end[members]
        starts, repeats = runs_from_breaks(ends[:-1] != members[1:], len(members))
        parents = previous[members[starts]].astype(np.intp)
        successors = ends[starts + repeats - 1]
        context_end[parents] = successors
        previous[successors] = parents
        groups.promote(parents, repeats)

        remaining = (
            (starts + repeats).repeat(repeats) - np.arange(len(members))
        ).astype(np.int32)
        yield _Step(members.astype(np.int32), remaining, successors.repeat(repeats))
        top_slots = top_groups - 1


def _order_members(steps: list[_Step], group_ids: np.ndarray) -> np.ndarray:
    """Return each suffix's slot. Successors are in lower groups, so their slots are set first."""
    slots = np.zeros(len(group_ids), np.int32)
    for members, repeats, successors in reversed(steps):
        groups = group_ids[members].astype(np.int64)
        order = (
            (groups << _SLOT_BITS | repeats) << _SLOT_BITS | slots[successors]
        ).argsort()
        starts, sizes = find_runs(groups)
        slots[members[order]] = concat_ranges(groups[starts], sizes)
    return slots
