"""Partition a corpus into small, independent groups of candidate duplicate passages.

A *window* is a substring of the search length. Its *anchor* (minimizer) is the minimum hash of its
n-grams of about two thirds that length (Schleimer et al., "Winnowing", 2003). Equal windows have
equal anchors, and adjacent windows usually share one, so there are far fewer anchors than bytes.

A window cannot be a duplicate if its anchor occurs in no other document. All other windows are
grouped based on their anchor alone, so equal windows are always in the same group. Hash collisions
only add candidates.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.arrays import (
    HASH_MULTIPLIER,
    flatten_bytes,
    mix64,
    concat_ranges,
    find_runs,
    runs_from_breaks,
)
from tidemill.llm.blocks import KeyAggregator, Values

MIN_WIDTH = 8
MAX_PASSAGE_WINDOWS = 2_048

# Group consecutive anchors from the same location so that duplicated text forms long passages.
_ANCHORS_PER_GROUP = 96
# Anchors with more occurrences than this get their own group of short, mostly identical passages.
_COMMON_ANCHOR_THRESHOLD = 48
_CORE_WINDOWS = 5
_CACHE_BYTES = 1 << 15
_POSITION_MASK = np.uint64(2**32 - 1)

_PASSAGES_SCHEMA = "group long, data binary, rank long, starts array<int>, block long"
_PIECES_SCHEMA = f"{_PASSAGES_SCHEMA}, skipped int, windows int, core int"


class Block(NamedTuple):
    """A block's documents in deterministic order, with their bytes concatenated."""

    rows: pa.Table
    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "Block":
        """Build a block from rows in any order, sorting them by ``rank`` and ``data``."""
        rows = rows.sort_by([("rank", "ascending"), ("data", "ascending")])
        return cls(rows, *flatten_bytes(rows["data"]))

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the row containing each byte position."""
        return self.offsets.searchsorted(positions, "right") - 1


class _Segments(NamedTuple):
    """Runs of consecutive windows within a document that share an anchor."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    rows: np.ndarray


class _AnchoredBlock(NamedTuple):
    """A block and its segments, with ``leaders`` and ``holders`` from :func:`_group_by_anchor`."""

    block: Block
    segments: _Segments
    leaders: np.ndarray
    holders: np.ndarray


def find_candidate_passages(
    texts: DataFrame, num_blocks: int, width: int, fan_out: int
) -> DataFrame:
    """Find passages in ``texts`` (``block``, ``rank``, ``data``) whose windows may be duplicates.

    Each row has a passage's ``data`` and ``group``, the ``rank`` of a document containing it, and
    its offsets (``starts``) in that document's ``block``. Each window is in at most one passage.
    """
    reducers = {"holders": np.add, "place": np.minimum}
    return KeyAggregator(
        num_blocks, reducers, short_keys=True, fan_out=fan_out
    ).exchange(
        texts.select("block", "rank", "data"),
        _count_anchors,
        partial(_build_passages, width=width),
        _PASSAGES_SCHEMA,
        partial(_anchor_block, width=width),
    )


def has_common_anchor() -> Column:
    """Return whether a passage's group is dedicated to a single high-frequency anchor."""
    return F.col("group") < 0


def regroup_by_cores(passages: DataFrame, width: int) -> DataFrame:
    """Split passages into pieces of a few windows, keyed by a nearly full-width *core* substring.

    At the boundary of a common string, the text next to the anchor differs between documents, so
    the anchor's group grows with the corpus. A core reduces this skew by covering all but a few
    bytes of that text. Its offset in a window is the anchor's offset modulo ``_CORE_WINDOWS``, so
    it also depends only on the window's content
    (Groot Koerkamp and Pibiri, "The mod-minimizer", 2024).
    """
    pieces = passages.select("group", "data", "rank", "starts", "block").mapInArrow(
        lambda batches: (_locate_cores(batch, width) for batch in batches),
        _PIECES_SCHEMA,
    )
    piece_offset = F.col("skipped")
    core = F.substring("data", F.col("core") + 1, width - _CORE_WINDOWS + 1)
    return pieces.select(
        F.xxhash64(core).alias("group"),
        F.substring("data", piece_offset + 1, F.col("windows") + width - 1).alias(
            "data"
        ),
        "rank",
        F.transform("starts", lambda start: start + piece_offset).alias("starts"),
        "block",
    )


def find_candidate_spans(
    passages: Block, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find spans of windows that may occur in another passage of their group, and subgroup them.

    After passages are deduplicated, many anchors occur in only one, and the rest of a group splits
    into runs of shared anchors. Returns each span's new group, start offset and window count,
    ordered by group. A group is not split if its overlapping spans would take more bytes.
    """
    segments = _segment_block(passages, width)
    groups = passages.rows["group"].to_numpy()[segments.rows]
    leaders, anchor_counts = _group_by_anchor(
        segments.anchors + mix64(groups), segments.rows
    )
    is_shared = anchor_counts[leaders] > 1
    is_break = (anchor_counts < 2) | (np.diff(segments.rows, prepend=-1) > 0)
    labels = np.where(is_shared, is_break.cumsum()[leaders], 0)

    def find_spans() -> tuple[np.ndarray, np.ndarray]:
        is_boundary = (labels[1:] != labels[:-1]) | (
            segments.rows[1:] != segments.rows[:-1]
        )
        run_starts, _ = runs_from_breaks(is_boundary, len(labels))
        is_candidate = labels[run_starts] != 0
        return (
            run_starts[is_candidate],
            np.add.reduceat(segments.windows, run_starts)[is_candidate],
        )

    run_starts, window_counts = find_spans()
    group_starts, sizes = find_runs(groups)
    group_indices = np.arange(len(sizes)).repeat(sizes)
    unsplit_bytes = np.diff(segments.starts[group_starts], append=len(passages.data))
    skip_split = (
        np.bincount(group_indices[run_starts], window_counts + width - 1, len(sizes))
        > unsplit_bytes
    )
    labels = np.where(skip_split[group_indices], ~group_indices, labels)
    run_starts, window_counts = find_spans()
    order = labels[run_starts].argsort(kind="stable")
    return (
        labels[run_starts[order]],
        segments.starts[run_starts[order]],
        window_counts[order],
    )


def _ngram_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every byte n-gram, using the anchor length for windows of ``width`` bytes."""
    ngram_size = 8 * max(1, width // 12)
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * HASH_MULTIPLIER
    words ^= words >> np.uint64(32)
    hashes = words[: len(data) - ngram_size + 1] * HASH_MULTIPLIER
    for shift in range(8, ngram_size, 8):
        hashes += words[shift : shift + len(hashes)]
        hashes *= HASH_MULTIPLIER
    return hashes


def _sliding_window_min(hashes: np.ndarray, num_windows: int) -> np.ndarray:
    window_size = 1
    while step := min(window_size, len(hashes) - num_windows):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        window_size += step
    return hashes


def _locate_cores(passages: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return one row per run of windows in a passage that share a core position."""
    data, offsets = flatten_bytes(passages["data"])
    hashes = _ngram_hashes(data, width)
    indexed_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    anchor_positions = (
        _sliding_window_min(indexed_hashes, len(data) - width + 1) & _POSITION_MASK
    ).view(np.int64)
    window_counts = np.diff(offsets) - width + 1
    starts = concat_ranges(offsets[:-1], window_counts)
    core_starts = starts + (anchor_positions[starts] - starts) % _CORE_WINDOWS
    run_starts, run_lengths = find_runs(core_starts)
    row_indices = np.arange(len(passages)).repeat(window_counts)[run_starts]
    new_columns = {
        "skipped": starts[run_starts] - offsets[row_indices],
        "windows": run_lengths,
    }
    pieces = passages.take(row_indices)
    for name, values in (
        new_columns | {"core": core_starts[run_starts] - offsets[row_indices]}
    ).items():
        pieces = pieces.append_column(name, pa.array(values, pa.int32()))
    return pieces


def _segment_block(block: Block, width: int) -> _Segments:
    num_windows = max(0, len(block.data) - width + 1)
    is_start = np.zeros(len(block.data) + 1, bool)
    is_start[block.offsets] = is_start[np.maximum(block.offsets - width + 1, 0)] = True
    is_start[::_CACHE_BYTES] = True
    anchor_chunks = [np.empty(0, np.uint64)]
    for offset in range(0, num_windows, _CACHE_BYTES):
        data = block.data[offset : offset + _CACHE_BYTES + width - 1]
        anchors = _sliding_window_min(_ngram_hashes(data, width), len(data) - width + 1)
        is_start[offset + 1 : offset + len(anchors)] |= anchors[1:] != anchors[:-1]
        anchor_chunks.append(
            anchors[is_start[offset : offset + len(anchors)].nonzero()[0]]
        )
    starts = is_start[:num_windows].nonzero()[0]
    rows = np.arange(len(block.rows)).repeat(
        np.diff(starts.searchsorted(block.offsets))
    )
    is_in_bounds = starts + width <= block.offsets[rows + 1]
    columns = (
        starts,
        np.diff(starts, append=num_windows),
        np.concatenate(anchor_chunks),
        rows,
    )
    return _Segments(*(column[is_in_bounds] for column in columns))


def _group_by_anchor(
    anchors: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's leader (the first segment with its anchor) and the anchor counts.

    Occurrence counts are stored at the leader's index and are zero elsewhere. An anchor found in
    only one row counts once, even if it repeats within that row.
    """
    order = anchors.argsort()
    run_starts, sizes = find_runs(anchors[order])
    leaders = np.arange(len(order))
    anchor_counts = np.ones(len(order), np.int64)
    run_starts = run_starts[sizes > 1]
    sizes = sizes[sizes > 1]
    repeated = order[concat_ranges(run_starts, sizes)]
    bounds = sizes.cumsum() - sizes
    first = np.minimum.reduceat(repeated, bounds)
    last = np.maximum.reduceat(repeated, bounds)
    leaders[repeated], anchor_counts[repeated] = first.repeat(sizes), 0
    anchor_counts[first] = np.where(rows[first] == rows[last], 1, sizes)
    return leaders, anchor_counts


def _anchor_block(rows: pa.Table, width: int) -> _AnchoredBlock:
    block = Block.of(rows)
    segments = _segment_block(block, width)
    return _AnchoredBlock(
        block, segments, *_group_by_anchor(segments.anchors, segments.rows)
    )


def _count_anchors(anchored: _AnchoredBlock) -> tuple[np.ndarray, Values]:
    """Return a block's distinct anchors with their occurrence counts and first locations."""
    block, segments, _, anchor_counts = anchored
    distinct = anchor_counts.nonzero()[0]
    locations = block.rows["block"][0].as_py() << 32 | distinct // _ANCHORS_PER_GROUP
    return segments.anchors[distinct], {
        "holders": anchor_counts[distinct],
        "place": locations,
    }


def _build_passages(
    anchored: _AnchoredBlock, anchors: np.ndarray, totals: Values, width: int
) -> pa.Table:
    """Merge a block's adjacent segments that belong to the same group into passages."""
    dedicated_groups = ~(anchors >> np.uint64(1)).view(np.int64)
    anchor_groups = np.where(
        totals["holders"] > _COMMON_ANCHOR_THRESHOLD, dedicated_groups, totals["place"]
    )
    is_shared = totals["holders"] > 1

    block, segments, leaders, anchor_counts = anchored
    anchor_indices = (anchor_counts > 0).cumsum()[leaders] - 1
    shared = is_shared[anchor_indices].nonzero()[0]
    starts = segments.starts[shared]
    window_counts = segments.windows[shared]
    groups = anchor_groups[anchor_indices[shared]]
    is_break = (groups[1:] != groups[:-1]) | (
        starts[1:] != (starts + window_counts)[:-1]
    )
    run_starts, _ = runs_from_breaks(is_break, len(starts))
    window_counts = np.add.reduceat(window_counts, run_starts)

    chunk_counts = -(-window_counts // MAX_PASSAGE_WINDOWS)
    chunk_offsets = (
        concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * MAX_PASSAGE_WINDOWS
    )
    starts = starts[run_starts].repeat(chunk_counts) + chunk_offsets
    lengths = (
        (window_counts.repeat(chunk_counts) - chunk_offsets).clip(
            max=MAX_PASSAGE_WINDOWS
        )
        + width
        - 1
    )
    content = block.data.tobytes()
    bounds = zip(starts.tolist(), (starts + lengths).tolist())
    passages = pa.table(
        {
            "group": groups[run_starts].repeat(chunk_counts),
            "data": pa.array(
                [content[start:end] for start, end in bounds], pa.binary()
            ),
            "rank": block.rows["rank"].take(block.row_at(starts)),
            "start": starts.astype(np.int32),
        }
    )
    grouped = passages.group_by(["group", "data", "rank"], use_threads=False)
    aggregated = grouped.aggregate([("start", "list")]).rename_columns(
        {"start_list": "starts"}
    )
    return aggregated.append_column(
        "block", pa.repeat(block.rows["block"][0], len(aggregated))
    )
