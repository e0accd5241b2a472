"""NumPy and Arrow helpers for working with ragged arrays inside a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# An odd 64-bit multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers so that the high output bits depend on every input bit."""
    values = values.view(np.uint64) * HASH_MULTIPLIER
    return (values ^ (values >> np.uint64(32))) * HASH_MULTIPLIER


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return (starts - offsets[:-1]).repeat(lengths) + np.arange(offsets[-1])


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive equal values."""
    return runs_from_breaks(values[1:] != values[:-1], len(values))


def runs_from_breaks(
    is_break: np.ndarray, num_items: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run, given a mask of breaks between adjacent items."""
    is_boundary = np.ones(num_items + 1, bool)
    is_boundary[1:-1] = is_break
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort 64-bit keys in ascending order and return them with their original indices.

    Each index is packed into its key's low bits, which is several times faster than a stable
    argsort. Keys without enough spare bits are replaced by their ranks first.
    """
    index_bits = len(keys).bit_length()
    if keys.view(np.uint64).max(initial=0) >> (63 - index_bits):
        unique_keys, ranks = np.unique(keys, return_inverse=True)
        ranks, indices = sort_with_indices(ranks)
        return unique_keys[ranks], indices
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls count as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the bytes of ``values``, split at ``offsets``."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def slice_by_size(lengths: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into slices that total less than ``target_size``, excluding their last item."""
    starts, _ = find_runs(lengths_to_offsets(lengths)[:-1] // target_size)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(lengths)])
    )
