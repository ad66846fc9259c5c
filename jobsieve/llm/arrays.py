"""Helpers for ragged arrays, where sequence ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd multipliers from SplitMix64 that spread a value across all 64 bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent sequence, given the sequence lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run. A new run starts whenever any key changes."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = find_run_starts(*keys)
    return starts, np.diff(starts, append=len(keys[0]))


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, with their counts."""
    values = np.sort(values)
    starts, counts = runs(values)
    return values[starts], counts


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values into (distinct values, indices), using hashing, not sorting."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default
) -> np.ndarray:
    """Return the value for each query key, or ``default`` if missing. ``keys`` must be sorted."""
    if not len(keys):
        return np.full(len(query_keys), default, values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight up to ``limit``; an oversized item gets its own."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return remixed 64-bit hashes whose high bits depend on every input bit."""
    result = hashes >> np.uint64(32)
    result ^= hashes
    result *= MIX_MULTIPLIER
    return result


def scale_hashes(hashes: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    """Map 64-bit hashes to ``range(num_buckets)`` using their high bits, preserving order."""
    result = hashes >> np.uint64(32)
    result *= np.asarray(num_buckets, np.uint64)
    result >>= np.uint64(32)
    return result.view(np.int64)


def get_byte_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each sequence into one Arrow binary value."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_arrays(column: pa.Array, dtype) -> np.ndarray:
    """Decode a binary column produced by `packed` into one flat array."""
    return np.require(get_byte_buffers(column)[0].view(dtype), requirements="A")


def listed(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
