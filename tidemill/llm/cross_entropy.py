"""Score documents by how much better a target model predicts them than a background model.

This is the cross-entropy difference of Moore and Lewis, "Intelligent Selection of Language Model
Training Data" (2010). The vocabulary and the n-gram counts cover all documents and stay distributed
across the cluster: one exchange resolves each block's token ids, and a second its n-gram counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tidemill.llm import arrays
from tidemill.llm.blocks import (
    BLOCK_BYTES,
    FAN_OUT,
    KeyAggregator,
    Values,
    assign_block,
    estimate_num_blocks,
    flatten_column,
    get_array_lengths,
)
from tidemill.llm.words import text_or_empty
from tidemill.scratch import materialize_to_scratch
from tidemill.workers import distribute_package

_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
_END, _UNKNOWN, _FIRST_WORD = 1, 2, 3
_MAX_ORDER = 3
_KEY_BITS = 63

_SCORES_SCHEMA = (
    "n_tokens long, target_bits double, background_bits double, score double, "
    "token_differences array<float>"
)


@dataclass(frozen=True)
class NgramSettings:
    """Settings shared by the target and background models.

    The vocabulary holds every token that occurs at least ``min_count`` times in the target, with no
    size limit. All other tokens map to a single unknown token. Each order is interpolated with the
    next lower one, weighted as ``prior`` pseudo-counts, and unigrams use add-one smoothing.
    """

    order: int = 2
    min_count: int = 2
    prior: float = 1_000.0

    def __post_init__(self) -> None:
        if not 1 <= self.order <= _MAX_ORDER:
            raise ValueError(f"order must be between 1 and {_MAX_ORDER}")
        if self.min_count < 1 or self.prior <= 0:
            raise ValueError("min_count must be at least 1, and prior must be positive")


class _BlockTokens(NamedTuple):
    """A block's dictionary-encoded tokens. ``numbers`` holds each token's index in ``distinct``."""

    rows: pa.Table
    distinct: np.ndarray
    numbers: np.ndarray


class _NgramOccurrences(NamedTuple):
    """The distinct n-grams of one order, their counts, and end positions grouped by n-gram."""

    keys: np.ndarray
    counts: np.ndarray
    positions: np.ndarray


class _BlockNgrams(NamedTuple):
    """A block's row offsets, per-token target mask, and n-grams for each order starting at 1."""

    rows: pa.Table
    offsets: np.ndarray
    is_target: np.ndarray
    orders: list[_NgramOccurrences]


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    settings: NgramSettings = NgramSettings(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES // 2,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Score each row with a model of the ``is_target`` rows and a background model of all rows.

    Returns the id, ``n_tokens``, the mean loss per token under each model (``target_bits``,
    ``background_bits``), their difference ``score``, and that difference for each token
    (``token_differences``). The lower the score, the more similar a document is to the target. To
    use an external corpus as the target, add it to ``docs``.

    Scoring is leave-one-out: a row's own n-grams are excluded from both models, since otherwise the
    score would mostly reflect whether it is in the target. Background counts are scaled to the
    target's total, so that both models are smoothed equally.

    Tokens are lower-cased words and runs of punctuation, followed by an end token. A null or empty
    text has only the end token. A null ``is_target`` is treated as false, and with no target rows
    every score is zero. Each row is counted and scored regardless of its id, without truncation or
    deduplication. Other columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    distribute_package(spark)
    rows = docs.select(
        id_column, text_or_empty(text_column), F.coalesce(is_target, F.lit(False))
    )
    rows = rows.toDF("id", "text", "is_target")
    text = F.col("text")
    vocabulary = _build_vocabulary(rows.filter("is_target"), text, settings.min_count)
    outcomes = vocabulary.count() + _FIRST_WORD - 1
    num_blocks = estimate_num_blocks(rows, text, block_bytes)

    reducers = {"target": np.add, "background": np.add}
    scores = KeyAggregator(
        num_blocks, reducers, byte_planes=True, fan_out=fan_out
    ).exchange(
        materialize_to_scratch(
            _encode(rows, vocabulary, outcomes, num_blocks, fan_out), "token-ids"
        ),
        _count_ngrams,
        partial(_score, prior=settings.prior, outcomes=outcomes),
        StructType([rows.schema["id"], *StructType.fromDDL(_SCORES_SCHEMA)]),
        partial(_sort_ngrams, order=settings.order, outcomes=outcomes),
    )
    return scores.withColumnRenamed("id", id_column)


def _token_hashes(text: Column) -> Column:
    tokens = F.regexp_extract_all(F.lower(text), F.lit(_TOKEN_PATTERN), 0)
    return F.transform(tokens, lambda token: F.xxhash64(token))


def _build_vocabulary(
    target_docs: DataFrame, text: Column, min_count: int
) -> DataFrame:
    """Assign each vocabulary ``token`` a consecutive ``token_id`` in descending frequency order."""
    counts = (
        target_docs.select(F.explode(_token_hashes(text)).alias("token"))
        .groupBy("token")
        .count()
    )
    ranked = counts.filter(F.col("count") >= min_count).sort(F.desc("count"), "token")
    index_columns = {
        "split": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    indexed = materialize_to_scratch(
        ranked.select("token").withColumns(index_columns), "vocabulary"
    )

    # "serial" is consecutive within a partition, so the window needs only one row per partition.
    partitions = indexed.groupBy("split").agg(
        F.count("*").alias("size"), F.max("serial").alias("last")
    )
    last_id = F.sum("size").over(Window.orderBy("split")) + _FIRST_WORD - 1
    id_offsets = partitions.select("split", (last_id - F.col("last")).alias("shift"))
    token_id = (F.col("serial") + F.col("shift")).alias("token_id")
    return indexed.join(F.broadcast(id_offsets), "split").select("token", token_id)


def _encode(
    rows: DataFrame, vocabulary: DataFrame, outcomes: int, num_blocks: int, fan_out: int
) -> DataFrame:
    """Assign each row a ``block`` and replace its text with its token ``ids``.

    Vocabulary entries are distributed across the blocks as single-token rows. Document rows emit
    the unknown id, which is lower than any word's, so the maximum per token is that token's id.

    A row's ids are packed into one binary value, which Spark copies in bulk. An array would be
    converted element by element.
    """
    text = F.col("text")
    tokens = _token_hashes(text).alias("tokens")
    doc_rows = rows.select(
        assign_block(num_blocks, "id", text), "id", "is_target", tokens
    )
    vocab_rows = vocabulary.select(
        assign_block(num_blocks, "token"), F.array("token").alias("tokens"), "token_id"
    )
    return KeyAggregator(
        num_blocks, {"token_id": np.maximum}, byte_planes=True, fan_out=fan_out
    ).exchange(
        doc_rows.unionByName(vocab_rows, allowMissingColumns=True),
        _emit_token_ids,
        partial(_resolve_token_ids, dtype=_id_type(outcomes)),
        StructType([*doc_rows.drop("tokens").schema, StructField("ids", BinaryType())]),
        _dictionary_encode_tokens,
    )


def _id_type(outcomes: int) -> type:
    return np.int32 if outcomes < 2**31 else np.int64


def _dictionary_encode_tokens(rows: pa.Table) -> _BlockTokens:
    encoded = pc.dictionary_encode(flatten_column(rows, "tokens"))
    distinct, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return _BlockTokens(
        rows, distinct, ranks.astype(np.int32).take(encoded.indices.to_numpy())
    )


def _emit_token_ids(tokens: _BlockTokens) -> tuple[np.ndarray, Values]:
    """Return a block's sorted distinct tokens and their ids, or ``_UNKNOWN`` if it has no entry."""
    vocab_ids = tokens.rows["token_id"]
    starts = arrays.lengths_to_offsets(get_array_lengths(tokens.rows, "tokens"))[:-1]
    ids = np.full(len(tokens.distinct), _UNKNOWN, np.int64)
    ids[tokens.numbers[starts[vocab_ids.is_valid().to_numpy()]]] = (
        vocab_ids.drop_null().to_numpy()
    )
    return tokens.distinct, {"token_id": ids}


def _resolve_token_ids(
    tokens: _BlockTokens, distinct: np.ndarray, totals: Values, dtype: type
) -> pa.Table:
    rows = tokens.rows
    is_doc = rows["token_id"].is_null().to_numpy()
    lengths = get_array_lengths(rows, "tokens")
    token_indices = tokens.numbers[is_doc.repeat(lengths)]
    offsets = arrays.lengths_to_offsets(lengths[is_doc])
    ids = np.insert(
        totals["token_id"].astype(dtype).take(token_indices), offsets[1:], _END
    )
    ids = arrays.to_binary_array(ids, offsets + np.arange(len(offsets)))
    return (
        rows.select(["block", "id", "is_target"])
        .filter(is_doc)
        .append_column("ids", ids)
    )


def _sort_ngrams(rows: pa.Table, order: int, outcomes: int) -> _BlockNgrams:
    """For each n up to ``order``, sort the keys of the n-grams that end at the block's tokens.

    Each document is treated as left-padded with end tokens.
    """
    data, offsets = arrays.flatten_bytes(rows["ids"])
    ids = data.view(_id_type(outcomes))
    offsets //= ids.itemsize
    keys = np.zeros(len(ids), np.int64)
    padding = np.zeros(1, np.int64)
    orders = []
    for n in range(1, order + 1):
        context_keys = np.roll(keys, 1)
        context_keys[offsets[:-1]] = padding
        keys = _extend_ngram_keys(context_keys, ids, n, outcomes.bit_length())
        padding = _extend_ngram_keys(padding, _END, n, outcomes.bit_length())
        sorted_keys, positions = arrays.sort_with_indices(keys)
        run_starts, counts = arrays.find_runs(sorted_keys)
        orders.append(_NgramOccurrences(sorted_keys[run_starts], counts, positions))
    return _BlockNgrams(
        rows, offsets, rows["is_target"].to_numpy().repeat(np.diff(offsets)), orders
    )


def _extend_ngram_keys(
    context_keys: np.ndarray, ids: np.ndarray | int, n: int, id_bits: int
) -> np.ndarray:
    """Build n-gram keys from the keys of their contexts and the ids of their last tokens.

    Ids are bit-packed into a key, which compresses well. No id is zero, so keys of different orders
    differ. N-grams too wide to pack are hashed to negative keys, which can't equal packed ones.
    """
    if n * id_bits <= _KEY_BITS:
        return context_keys << id_bits | ids
    hashes = arrays.mix64(arrays.mix64(context_keys).view(np.int64) ^ ids)
    return ~(hashes >> np.uint64(1)).view(np.int64)


def _count_ngrams(grams: _BlockNgrams) -> tuple[np.ndarray, Values]:
    """Return a block's distinct n-grams, grouped by order, with target and background counts.

    The empty 0-gram comes first and holds the total token counts.
    """
    parts = [([0], [np.count_nonzero(grams.is_target)], [len(grams.is_target)])]
    for keys, counts, positions in grams.orders:
        target_cumsum = arrays.lengths_to_offsets(grams.is_target[positions])[
            arrays.lengths_to_offsets(counts)
        ]
        parts.append((keys, np.diff(target_cumsum), counts))
    distinct, target_counts, background_counts = map(np.concatenate, zip(*parts))
    return distinct, {"target": target_counts, "background": background_counts}


def _score(
    grams: _BlockNgrams,
    distinct: np.ndarray,
    totals: Values,
    prior: float,
    outcomes: int,
) -> pa.Table:
    rows = grams.rows
    offsets = grams.offsets
    lengths = np.diff(grams.offsets)
    scale = totals["target"][0] / totals["background"][0]
    target_counts, background_counts = [], []
    for indices, in_row_counts in _iter_indexed_ngrams(grams):
        target_counts.append(
            totals["target"].take(indices) - in_row_counts * grams.is_target
        )
        background_counts.append(
            (totals["background"].take(indices) - in_row_counts) * scale
        )
    target_losses = _token_losses(target_counts, offsets, outcomes, prior)
    background_losses = _token_losses(background_counts, offsets, outcomes, prior)
    target_bits = np.add.reduceat(target_losses, offsets[:-1]) / lengths
    background_bits = np.add.reduceat(background_losses, offsets[:-1]) / lengths
    differences = (target_losses - background_losses).astype(np.float32)
    return pa.table(
        {
            "id": rows["id"],
            "n_tokens": lengths,
            "target_bits": target_bits,
            "background_bits": background_bits,
            "score": target_bits - background_bits,
            "token_differences": arrays.to_list_array(differences, offsets),
        }
    )


def _iter_indexed_ngrams(
    grams: _BlockNgrams,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order from 0, yield each token's n-gram index and that n-gram's count in its row."""
    lengths = np.diff(grams.offsets).astype(np.int32)
    yield np.zeros(1, np.int32), lengths.repeat(lengths)
    row_ids = np.arange(len(lengths), dtype=np.int32).repeat(lengths)
    base_index = 1
    for keys, counts, positions in grams.orders:
        sorted_indices = np.arange(
            base_index, base_index + len(keys), dtype=np.int32
        ).repeat(counts)
        sorted_row_ids = row_ids[positions]
        is_break = (sorted_indices[1:] != sorted_indices[:-1]) | (
            sorted_row_ids[1:] != sorted_row_ids[:-1]
        )
        _, run_lengths = arrays.runs_from_breaks(is_break, len(positions))
        indices = np.empty_like(row_ids)
        in_row_counts = np.empty_like(row_ids)
        indices[positions], in_row_counts[positions] = (
            sorted_indices,
            run_lengths.astype(np.int32).repeat(run_lengths),
        )
        yield indices, in_row_counts
        base_index += len(keys)


def _token_losses(
    counts: list[np.ndarray], offsets: np.ndarray, outcomes: int, prior: float
) -> np.ndarray:
    """Return each token's loss in bits, given the count of each order's n-gram that ends there."""
    probability = (counts[1] + 1) / (counts[0] + outcomes)
    for n in range(2, len(counts)):
        context_counts = np.roll(counts[n - 1], 1)
        # Each document has one start and one end, so reuse the end token count for the start.
        context_counts[offsets[:-1]] = counts[1][offsets[1:] - 1]
        probability = (counts[n] + prior * probability) / (context_counts + prior)
    return -np.log2(probability)
