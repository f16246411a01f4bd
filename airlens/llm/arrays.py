"""Ragged arrays stored as flat NumPy values plus offsets (bounds). List ``i`` spans ``offsets[i]:offsets[i + 1]``."""

import numpy as np
import pyarrow as pa

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values += GOLDEN_RATIO
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` elements. The result is indexed by window start position."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO + hashes[step:])
        current_size += step
    return hashes


def sizes_to_bounds(sizes) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_bounds(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def list_sums(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    sums = np.zeros(len(offsets) - 1, dtype or values.dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first element and for each element that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort int64 keys, compared as unsigned.

    Sorting values is several times faster than ``argsort``, so each index is packed into the low bits of its key. Keys
    too wide to pack are sorted in passes, least significant digits first. Narrow keys use NumPy's radix sort.
    """
    keys, index_bits = keys.view(np.uint64), len(keys).bit_length()
    key_bits = int(keys.max(initial=0)).bit_length()
    if key_bits <= 16:
        return np.argsort(keys.astype(np.uint16), kind="stable")
    indices = np.arange(len(keys), dtype=np.uint64)
    order = None
    for shift in range(0, key_bits, 64 - index_bits):
        packed = (keys if order is None else keys[order] >> shift) << index_bits
        packed |= indices
        packed.sort()
        packed &= (1 << index_bits) - 1
        order = packed.view(np.int64) if order is None else order[packed.view(np.int64)]
    return order


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions inside any half-open span. Spans may overlap."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array. Its elements are structs if ``values`` maps field names to arrays."""
    if isinstance(values, dict):
        values = pa.StructArray.from_arrays(list(values.values()), list(values))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array. Null lists are treated as empty."""
    return column.flatten(), sizes_to_bounds(
        column.value_lengths().fill_null(0).to_numpy()
    )


def to_binary_array(data, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from ``data``, split at ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    )


def from_binary_array(column: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow binary array, which must not contain nulls."""
    _, offsets_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def join_binaries(
    parts: pa.LargeBinaryArray, indices: np.ndarray, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Concatenate the ``parts`` selected by each list of ``indices``."""
    data, part_offsets = from_binary_array(parts.take(indices))
    return to_binary_array(data, part_offsets[offsets])
