"""Encode texts using a tokenizer file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidemill.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    slice_by_size,
)
from tidemill.llm.words import text_or_empty
from tidemill.workers import distribute_package

# Operators exchange a document's token ids as one binary value of little-endian 32-bit integers.
ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 1

_BYTES_PER_BATCH = 4 << 20
_CACHED_FRAGMENTS = 800_000
_BYTES_PER_CALL = 1 << 13

# The two common configurations, in tokenizer file format, where no token spans a word boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPLIT = {"type": "Split", "behavior": "Removed", "invert": True}
_WORD_SPLITTERS = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        _SPLIT | {"pattern": {"Regex": _WORD_PATTERN}},
        _BYTE_LEVEL | {"use_regex": False},
    ],
)
_WORD_NORMALIZERS = (
    [],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer definition and the end-of-document token id."""

    definition: Broadcast
    end_id: int
    size: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end_id: int = END_ID
    ) -> "Vocabulary":
        """Load a tokenizer file, by default the word tokenizer in ``$TOKENIZER_DIR``.

        Only the driver needs the file. Its content is broadcast to the executors.
        """
        distribute_package(spark)
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        definition = Path(path).read_text(encoding="utf-8")
        size = max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(spark.sparkContext.broadcast(definition), end_id, size)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, with the end id after each text."""
        ids, offsets = _get_encoder(self.definition.value).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def sanitize_text(text_column: str) -> Column:
    """Prepare a column for tokenization: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(text_or_empty(text_column))


def split_large_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches whose ``text`` column is too large to encode at once."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        yield from (batch[chunk] for chunk in slice_by_size(sizes, _BYTES_PER_BATCH))


class Encoder:
    """A caching tokenizer wrapper that returns identical ids but encodes each distinct word once.

    Texts are split into fragments at boundaries where the tokenizer would also split, and a bounded
    cache holds the ids of the most frequently used fragments. Tokenizers that don't support word
    splitting receive whole texts.
    """

    def __init__(self, definition: str, capacity: int = _CACHED_FRAGMENTS) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self.splits_words = _supports_word_splitting(config)
        self._starts_word = _build_word_start_mask(config)
        self._capacity = capacity if self.splits_words else 0
        self._fragments = pa.array([], pa.binary())
        self._ids = np.empty(0, ID_TYPE)
        self._lengths = np.empty(0, np.int32)
        self._uses = np.empty(0, np.float32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = _find_word_boundaries(data, self._starts_word) & self.splits_words
        # Trailing whitespace never precedes a word, regardless of how the next text starts.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        boundaries = is_boundary.nonzero()[0]
        cache_indices = self._look_up(to_binary_array(data, boundaries))
        lengths = self._lengths[cache_indices]
        ids = self._ids[
            concat_ranges(lengths_to_offsets(self._lengths)[cache_indices], lengths)
        ]
        self._uses += np.bincount(cache_indices, minlength=len(self._uses))
        self._evict()
        return ids, lengths_to_offsets(lengths)[boundaries.searchsorted(text_offsets)]

    def _look_up(self, fragments: pa.Array) -> np.ndarray:
        """Return the cache index of each fragment, adding any that are missing."""
        encoded = fragments.dictionary_encode()
        # Build the hash table on the batch and probe it with the cache, which is much larger.
        dict_indices = (
            pc.index_in(self._fragments, encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        hits = (dict_indices >= 0).nonzero()[0]
        cache_indices[dict_indices[hits]] = hits
        misses = (cache_indices < 0).nonzero()[0]
        cache_indices[misses] = len(self._fragments) + np.arange(len(misses))
        self._add(encoded.dictionary.take(misses))
        return cache_indices[encoded.indices.to_numpy()]

    def _add(self, fragments: pa.Array) -> None:
        ids, lengths = [self._ids], [self._lengths]
        for chunk in slice_by_size(
            pc.binary_length(fragments).to_numpy(), _BYTES_PER_CALL
        ):
            texts = fragments[chunk].cast(pa.string()).to_pylist()
            encoding = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, ID_TYPE))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.intp), minlength=len(texts))
            )
        self._fragments = pa.concat_arrays([self._fragments, fragments])
        self._ids, self._lengths = np.concatenate(ids), np.concatenate(
            lengths, dtype=np.int32
        )
        self._uses = np.concatenate([self._uses, np.zeros(len(fragments), np.float32)])

    def _evict(self) -> None:
        """If over the entry or byte limit, evict the least used entries to fit in 75% of both."""
        max_bytes = 32 * self._capacity
        if (
            len(self._fragments) <= self._capacity
            and self._fragments.nbytes <= max_bytes
        ):
            return
        retained = (-self._uses).argsort()[: self._capacity * 3 // 4]
        sizes = pc.binary_length(self._fragments).to_numpy()[retained]
        retained = retained[sizes.cumsum() <= max_bytes * 3 // 4]
        self._ids = self._ids[
            concat_ranges(
                lengths_to_offsets(self._lengths)[retained], self._lengths[retained]
            )
        ]
        self._fragments, self._lengths = (
            self._fragments.take(retained),
            self._lengths[retained],
        )
        self._uses = self._uses[retained] * np.float32(0.9)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return this worker process's encoder, whose cache is reused across tasks."""
    return Encoder(definition)


def _supports_word_splitting(config: dict) -> bool:
    """Return whether splitting text at ``_find_word_boundaries`` is known to preserve token ids."""

    def get_steps(component: dict | None, list_key: str) -> list[dict]:
        return component.get(list_key, [component]) if component else []

    def is_boundary_sensitive(token: dict) -> bool:
        options = token["lstrip"], token["rstrip"], token["single_word"]
        return any(options) or not set(token["content"]).isdisjoint(" \n.,")

    normalizers = get_steps(config["normalizer"], "normalizers")
    pre_tokenizers = get_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        (normalizers, pre_tokenizers) in zip(_WORD_NORMALIZERS, _WORD_SPLITTERS)
        and not any(map(is_boundary_sensitive, config["added_tokens"]))
        and not config["model"].get("dropout")
    )


def _build_word_start_mask(config: dict) -> np.ndarray:
    """Build a mask of the byte values that cannot start whitespace or a special token."""
    mask = np.arange(256) > ord(" ")
    # Non-ASCII whitespace starts with one of these UTF-8 lead bytes.
    mask[[0xC2, 0xE1, 0xE2, 0xE3]] = False
    mask[[token["content"].encode()[0] for token in config["added_tokens"]]] = False
    return mask


def _find_word_boundaries(data: np.ndarray, word_start_mask: np.ndarray) -> np.ndarray:
    """Mark each space or newline just before a word, and each "." or "," after an ASCII letter."""
    left, right = data[:-1], data[1:]
    is_letter = (left | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(left)] = (
        (left == ord(" ")) | (left == ord("\n"))
    ) & word_start_mask[right]
    is_boundary[1 : len(data)] |= is_letter & (
        (right == ord(".")) | (right == ord(","))
    )
    return is_boundary
