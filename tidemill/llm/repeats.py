"""Exact substring deduplication: use suffix arrays to remove text seen in an earlier document.

A suffix array over the whole corpus would not fit in memory. Instead, ``passages`` partitions
candidate text into small groups so that equal substrings are always in the same group. Each group
gets its own suffix array, which identifies the document where each substring first occurs.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.llm import arrays
from tidemill.llm.blocks import BLOCK_BYTES, FAN_OUT, assign_block, estimate_num_blocks
from tidemill.llm.passages import (
    MAX_PASSAGE_WINDOWS,
    MIN_WIDTH,
    Block,
    find_candidate_passages,
    find_candidate_spans,
    has_common_anchor,
    regroup_by_cores,
)
from tidemill.llm.suffix_array import suffix_arrays
from tidemill.llm.words import text_or_empty
from tidemill.operators.selection import flatten_struct
from tidemill.operators.skew import broadcast_if_small
from tidemill.scratch import materialize_to_scratch
from tidemill.workers import distribute_package

MIN_BYTES = 50
GROUP_BYTES = 1 << 16
_SORT_BYTES = 1 << 20
_LONG_GROUP_BYTES = 1 << 12

_ORIGINALS = "block long, starts array<int>, skipped int, windows int"
_ADDED = "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    *,
    whole_characters: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_bytes: int = GROUP_BYTES,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Returns ``docs`` with the text replaced by three columns, overwriting any with the same names:
    ``n_bytes`` (UTF-8 length of the text), ``spans`` (maximal removed byte ranges, end-exclusive)
    and ``kept`` (remaining bytes). Matches are computed on the original input and never cross
    document boundaries. With ``whole_characters``, a character is removed only if all of its bytes
    are, so ``kept`` is valid UTF-8.

    Null text is treated as empty, and null ids sort last. Repeats within a document are preserved.
    Rows sharing an id, including duplicate rows, each produce a result and are not deduplicated
    against each other. Text is never truncated, and other columns pass through. Empty input returns
    an empty DataFrame.

    The last three parameters limit per-task memory and do not affect the result.
    """
    if not MIN_WIDTH <= min_bytes <= MAX_PASSAGE_WINDOWS:
        raise ValueError(
            f"min_bytes must be between {MIN_WIDTH} and {MAX_PASSAGE_WINDOWS}"
        )
    if group_bytes > _SORT_BYTES // 2:
        raise ValueError(f"group_bytes must not exceed {_SORT_BYTES // 2}")
    distribute_package(docs.sparkSession)
    rank = F.coalesce(F.col(id_column).cast("long"), F.lit(2**63 - 1))
    num_blocks = estimate_num_blocks(docs, text_or_empty(text_column), block_bytes)
    texts = docs.select(
        assign_block(num_blocks, rank),
        rank.alias("rank"),
        text_or_empty(text_column).cast("binary").alias("data"),
        F.struct("*").dropFields(f"`{text_column}`").alias("row"),
    )
    passages = materialize_to_scratch(
        find_candidate_passages(texts, num_blocks, min_bytes, fan_out), "passages"
    )

    # Duplicate windows are the candidates (+1) minus the originals (-1).
    candidates = _all_windows(passages, min_bytes).withColumn("sign", F.lit(1))
    originals = _find_original_windows(passages, min_bytes, group_bytes).withColumn(
        "sign", F.lit(-1)
    )
    markers_by_block = candidates.unionByName(originals).groupBy("block")
    schema = StructType([texts.schema["row"], *StructType.fromDDL(_ADDED)])
    deduplicated = (
        texts.groupBy("block")
        .cogroup(markers_by_block)
        .applyInArrow(
            lambda rows, markers: _remove_spans(
                rows, markers, min_bytes, whole_characters
            ),
            schema,
        )
    )
    return flatten_struct(deduplicated, "row")


def deduplicate_text(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace each text in ``docs`` with the characters ``remove_repeated_substrings`` keeps.

    Rows whose text is entirely removed are dropped. Null and empty texts are left unchanged.
    """
    text = F.col(text_column)
    field = f"`{text_column}`"
    # Blank out the text in the row struct to avoid shuffling it twice, but preserve nulls.
    row = F.struct("*").withField(field, F.left(text, F.lit(0)))
    rows = docs.select(id_column, text, row).toDF("doc_id", "text", "original")
    deduplicated = remove_repeated_substrings(rows, min_bytes, whole_characters=True)
    new_text = F.concat(F.col("original")[text_column], F.col("kept").cast("string"))
    retained = deduplicated.filter(
        (F.octet_length("kept") > 0) | (F.col("n_bytes") == 0)
    )
    return retained.select(
        F.col("original").withField(field, new_text).alias("row")
    ).select("row.*")


def _all_windows(passages: DataFrame, width: int) -> DataFrame:
    num_windows = F.octet_length("data") - width + 1
    return passages.select(
        "block", "starts", F.lit(0).alias("skipped"), num_windows.alias("windows")
    )


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Keep the lowest-rank row per group and passage, since later copies contain no originals."""
    first = F.min(F.struct("rank", "block", "starts")).alias("first")
    return (
        passages.groupBy("group", "data").agg(first).select("group", "data", "first.*")
    )


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Merge identical pieces within each document, then apply :func:`_deduplicate_passages`."""
    by_document = pieces.groupBy("group", "data", "rank", "block")
    return _deduplicate_passages(
        by_document.agg(F.flatten(F.collect_list("starts")).alias("starts"))
    )


def _find_original_windows(
    passages: DataFrame, width: int, group_bytes: int
) -> DataFrame:
    """Find runs of original windows, meaning those that occur in no document of lower rank."""
    distinct = materialize_to_scratch(
        _deduplicate_passages(passages), "distinct-passages"
    )
    pieces = _deduplicate_pieces(
        regroup_by_cores(distinct.filter(has_common_anchor()), width)
    )
    distinct = distinct.filter(~has_common_anchor()).unionByName(
        materialize_to_scratch(pieces, "distinct-pieces")
    )
    size = F.sum(F.octet_length("data"))
    group_sizes = distinct.groupBy("group").agg(size.alias("size"))
    is_long = F.col("size") > min(_LONG_GROUP_BYTES, group_bytes)
    long_groups = materialize_to_scratch(group_sizes.filter(is_long), "long-groups")
    sortable_groups = broadcast_if_small(
        long_groups.filter(F.col("size") <= group_bytes)
    )
    oversized_groups = broadcast_if_small(
        long_groups.filter(F.col("size") > group_bytes)
    )

    # A task's longest group sets its iteration count, so process the few long groups together.
    short_df = distinct.join(broadcast_if_small(long_groups), "group", "left_anti")
    short_df = short_df.withColumn("size", size.over(Window.partitionBy("group")))
    long_df = distinct.join(sortable_groups, "group").repartition("group")
    originals = _find_originals_by_group(long_df, width).unionByName(
        _find_originals_by_group(short_df, width)
    )
    overflow = _split_into_windows(
        distinct.join(oversized_groups, "group", "left_semi"), width
    )
    return originals.unionByName(_all_windows(_deduplicate_pieces(overflow), width))


def _find_originals_by_group(passages: DataFrame, width: int) -> DataFrame:
    """Find original windows. Input must be partitioned by group and include the group ``size``."""
    # Suffix sorting handles several groups at once and is most efficient when their sizes match.
    return passages.sortWithinPartitions("size", "group").mapInArrow(
        lambda batches: (
            _find_originals(batch, width) for batch in _rebatch_by_group(batches)
        ),
        _ORIGINALS,
    )


def _split_into_windows(passages: DataFrame, width: int) -> DataFrame:
    """Explode groups still too large for one task into single windows, which need no sorting."""
    offset = F.explode(F.sequence(F.lit(0), F.octet_length("data") - width))
    window = F.substring("data", F.col("skipped") + 1, width).alias("data")
    starts = F.transform("starts", lambda start: start + F.col("skipped")).alias(
        "starts"
    )
    return passages.withColumn("skipped", offset).select(
        "group", window, "rank", "block", starts
    )


def _rebatch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows clustered by group to about ``_SORT_BYTES``, without splitting any group."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        group_starts, lengths = arrays.find_runs(rows["group"].to_numpy())
        slices = arrays.slice_by_size(
            rows["size"].to_numpy()[group_starts], _SORT_BYTES
        )
        rebatched = [
            rows.slice(group_starts[part.start], lengths[part].sum()) for part in slices
        ]
        yield from rebatched[:-1]
        pending = rebatched[-1:]
    yield from pending


def _find_originals(passages: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Find runs of original windows in a batch. Single-passage groups are entirely original."""
    lengths = pc.binary_length(passages["data"]).to_numpy()
    is_singleton = lengths == passages["size"].to_numpy()
    singletons = is_singleton.nonzero()[0]
    shared = (~is_singleton).nonzero()[0]
    runs = [(singletons, np.zeros_like(singletons), lengths[singletons] - width + 1)]
    if len(shared):
        row_indices, run_offsets, window_counts = _find_original_runs(
            passages.take(shared), width
        )
        runs.append((shared[row_indices], run_offsets, window_counts))
    row_indices, run_offsets, window_counts = map(np.concatenate, zip(*runs))
    return (
        passages.select(["block", "starts"])
        .take(row_indices)
        .append_column("skipped", pa.array(run_offsets, pa.int32()))
        .append_column("windows", pa.array(window_counts, pa.int32()))
    )


def _sort_candidate_windows(passages: Block, width: int) -> np.ndarray:
    """Return the start offsets of windows that passages may share, in suffix array order."""
    groups, starts, window_counts = find_candidate_spans(passages, width)
    lengths = window_counts + width - 1
    positions = arrays.concat_ranges(starts, lengths)
    group_starts, _ = arrays.find_runs(groups)
    suffixes = suffix_arrays(
        passages.data[positions], np.add.reduceat(lengths, group_starts)
    )
    is_window = positions < (starts + window_counts).repeat(lengths)
    return positions[suffixes[is_window[suffixes]]]


def _find_original_runs(passages: pa.RecordBatch, width: int) -> tuple[np.ndarray, ...]:
    """Group equal windows using per-group suffix arrays and return runs of the lowest-rank ones."""
    data, offsets = arrays.flatten_bytes(passages["data"])
    lengths = np.diff(offsets)
    suffixes = _sort_candidate_windows(Block(passages, data, offsets), width)

    byte_to_row = np.arange(len(passages), dtype=np.int32).repeat(lengths)
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    is_break = np.zeros_like(suffixes[1:], bool)
    for shift in [*range(0, width - 8, 8), width - 8]:
        window_words = words[shift:][suffixes]
        is_break |= window_words[1:] != window_words[:-1]
    match_starts, sizes = arrays.runs_from_breaks(is_break, len(suffixes))
    ranks = passages["rank"].to_numpy()[byte_to_row[suffixes]]
    is_original = np.arange(width, len(data) + width) <= offsets[1:].repeat(lengths)
    is_original[suffixes] = ranks == np.minimum.reduceat(ranks, match_starts).repeat(
        sizes
    )

    starts, window_counts = arrays.find_runs(is_original)
    starts, window_counts = (
        starts[is_original[starts]],
        window_counts[is_original[starts]],
    )
    row_indices = byte_to_row[starts]
    return row_indices, starts - offsets[row_indices], window_counts


def _find_repeated_spans(
    block: Block, markers: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximal byte ranges in a block that are covered by duplicate windows."""
    passage_starts = markers["starts"].combine_chunks()
    occurrences = pc.list_value_length(passage_starts).to_numpy()
    run_offsets, window_counts, signs = (
        markers[name].to_numpy().repeat(occurrences)
        for name in ("skipped", "windows", "sign")
    )
    starts = passage_starts.flatten().to_numpy() + run_offsets
    deltas = np.zeros(len(block.data) + 1, np.int8)
    np.add.at(deltas, starts, signs.astype(np.int8))
    np.subtract.at(deltas, starts + window_counts, signs.astype(np.int8))
    boundaries = deltas.nonzero()[0]
    starts = boundaries[0::2]
    ends = boundaries[1::2] + width - 1
    rows = block.row_at(starts)
    is_break = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    run_starts, run_lengths = arrays.runs_from_breaks(is_break, len(starts))
    return starts[run_starts], ends[run_starts + run_lengths - 1]


def _remove_spans(
    rows: pa.Table, markers: pa.Table, width: int, whole_characters: bool
) -> pa.Table:
    block = Block.of(rows)
    starts, ends = _find_repeated_spans(block, markers, width)
    if whole_characters:
        is_continuation_byte = np.append(block.data & 0xC0 == 0x80, False)
        for _ in range(3):
            starts += is_continuation_byte[starts]
            ends -= is_continuation_byte[ends]
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.data)
    )
    retained_bytes = block.data[
        (np.arange(len(run_lengths)) % 2 == 0).repeat(run_lengths)
    ]
    span_offsets = starts.searchsorted(block.offsets)
    cumulative_removed = arrays.lengths_to_offsets(ends - starts)[span_offsets]
    doc_starts = block.offsets[block.row_at(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "row": block.rows["row"],
            "n_bytes": np.diff(block.offsets),
            "spans": arrays.to_list_array(spans, span_offsets),
            "kept": arrays.to_binary_array(
                retained_bytes, block.offsets - cumulative_removed
            ),
        }
    )
