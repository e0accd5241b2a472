"""Pack documents into training sequences, splitting only those longer than one sequence.

Best-fit decreasing needs all items on one machine. To distribute it, each group of items is packed
independently, and only underfilled bins are promoted as items to the next level of a merge tree.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemill.llm.arrays import to_binary_array, concat_ranges
from tidemill.llm.tokens import Vocabulary, sanitize_text, split_large_batches
from tidemill.operators.selection import flatten_struct
from tidemill.scratch import materialize_to_scratch
from tidemill.workers import distribute_package

SEQUENCE_TOKENS = 4_096
GROUP_ITEMS = 8_192
FAN_IN = 8
MIN_FILL_RATIO = 0.995

_PIECES_SCHEMA = "piece int, start long, length long, ids binary"
_PLACEMENTS_SCHEMA = "item long, length long, bin long, offset long, is_final boolean"


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append the EOS token, and split into pieces of up to ``capacity`` tokens.

    Returns one row per piece with the document id, the ``piece`` index, its ``start`` offset in the
    document, its ``length`` and its token ``ids``. Null or empty text yields one piece containing
    only the EOS token. Every row is tokenized in full, regardless of id or length. Other columns
    are ignored. Empty input returns an empty DataFrame.
    """

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_large_batches(batches):
            token_ids, offsets = vocabulary.encode(batch["text"])
            piece_counts = -(-np.diff(offsets) // capacity)
            row_indices = np.arange(len(batch)).repeat(piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            bounds = np.append(
                offsets[row_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "id": batch["id"].take(row_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(bounds),
                    "ids": to_binary_array(token_ids, bounds),
                }
            )

    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    schema = StructType([texts.schema["id"], *StructType.fromDDL(_PIECES_SCHEMA)])
    return texts.mapInArrow(tokenize_batches, schema).withColumnRenamed("id", id_column)


def pack(
    items: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    *,
    length_column: str = "length",
    group_items: int = GROUP_ITEMS,
    fan_in: int = FAN_IN,
    nearly_full: float = MIN_FILL_RATIO,
) -> DataFrame:
    """Bin-pack rows into sequences, adding or replacing the ``sequence_id`` and ``offset`` columns.

    Each sequence is filled contiguously from offset 0, up to ``capacity``. Each task packs about
    ``group_items`` items. Bins with a fill ratio of at least ``nearly_full`` are final. The least
    filled of the rest are promoted to the next level, which merges ``fan_in`` groups. Promotions
    are capped so that a merged group also has about ``group_items`` items at most.

    Every row, including duplicates, is placed exactly once. A null length is treated as zero, and
    a negative length or one above ``capacity`` raises an error. Ties on length are broken by input
    order. Empty input returns an empty DataFrame.
    """
    if not 2 <= fan_in <= group_items:
        raise ValueError("fan_in must be between 2 and group_items")
    distribute_package(items.sparkSession)
    length = F.coalesce(F.col(length_column).cast("long"), F.lit(0)).alias("length")
    # Materialize the generated ids so that they are stable across task retries.
    item_id = F.monotonically_increasing_id().alias("item")
    indexed = materialize_to_scratch(
        items.select(item_id, length, F.struct("*").alias("row")), "packing-items"
    )

    levels = []
    pending = indexed.select("item", "length")
    for num_groups in _group_counts_by_level(indexed.count(), group_items, fan_in):
        max_promoted = group_items // fan_in if num_groups > 1 else 0
        grouped = pending.groupBy(
            F.pmod(F.xxhash64("item"), F.lit(num_groups)).alias("group")
        )
        packer = _make_group_packer(
            capacity, math.ceil(nearly_full * capacity), max_promoted
        )
        levels.append(
            materialize_to_scratch(
                grouped.applyInArrow(packer, _PLACEMENTS_SCHEMA), "packing-level"
            )
        )
        underfilled = (
            levels[-1].filter(~F.col("is_final")).groupBy(F.col("bin").alias("item"))
        )
        pending = underfilled.agg(F.sum("length").alias("length"))

    placed = indexed.join(_resolve_placements(levels), "item")
    return flatten_struct(
        placed.select("row", F.col("bin").alias("sequence_id"), "offset"), "row"
    )


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Aggregate packed ``tokenize_and_split`` output into one row per training sequence.

    Returns ``sequence_id``, ``length``, the unpadded token ``ids`` and the ordered ``pieces``. Each
    piece has its document id, ``piece``, ``offset`` and ``length``, for masking cross-document
    attention. Every piece has at least one token, so group size is bounded by the capacity. Pieces
    from duplicate rows and null ids are kept, and other columns are ignored. Empty input returns
    an empty DataFrame.
    """
    placement = F.struct("offset", "length", id_column, "piece")
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
        F.sort_array(F.collect_list(placement)).alias("pieces"),
    )


def best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Assign each item to the fullest bin it fits in, yielding its bin id and offset.

    A bin's id is the index of its first item.
    """
    open_bins: list[tuple[int, int]] = []
    for index, length in enumerate(lengths):
        best = bisect_left(open_bins, (length, 0))
        remaining, bin_id = (
            open_bins.pop(best) if best < len(open_bins) else (capacity, index)
        )
        yield bin_id, capacity - remaining
        insort(open_bins, (remaining - length, bin_id))


def _make_group_packer(
    capacity: int, min_fill: int, max_promoted: int
) -> Callable[[pa.Table], pa.Table]:
    """Return a function that packs one group by best-fit decreasing and flags its final bins."""

    def pack_group(items: pa.Table) -> pa.Table:
        items = items.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = items["length"].to_numpy()
        if lengths[0] > capacity or lengths[-1] < 0:
            raise ValueError(f"lengths must be between 0 and {capacity}")
        bins, offsets = np.array(list(best_fit(lengths.tolist(), capacity))).T
        bin_sizes = np.bincount(bins, lengths)
        underfilled = np.unique(bins[bin_sizes[bins] < min_fill])
        promoted = underfilled[
            bin_sizes[underfilled].argsort(kind="stable")[:max_promoted]
        ]
        return pa.table(
            {
                "item": items["item"],
                "length": lengths,
                "bin": items["item"].take(bins),
                "offset": offsets,
                "is_final": ~np.isin(bins, promoted),
            }
        )

    return pack_group


def _group_counts_by_level(
    num_items: int, group_items: int, fan_in: int
) -> Iterator[int]:
    num_groups = math.ceil(num_items / group_items)
    while num_groups > 1:
        yield num_groups
        num_groups = math.ceil(num_groups / fan_in)
    yield 1


def _resolve_placements(levels: list[DataFrame]) -> DataFrame:
    """Resolve each item's final bin and offset by propagating placements down from the root."""
    placements = levels[-1]
    for level in reversed(levels[:-1]):
        parents = placements.select("item", "bin", "offset").toDF(
            "bin", "new_bin", "shift"
        )
        placements = level.join(parents, "bin", "left").select(
            "item",
            F.coalesce("new_bin", "bin").alias("bin"),
            (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
        )
    return placements.select("item", "bin", "offset")
