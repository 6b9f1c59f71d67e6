"""Helpers for ragged arrays in Arrow's layout: a flat array of values plus segment ``offsets``."""

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros(
        (len(non_empty), *values.shape[1:]), np.result_type(values, np.int64)
    )
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_to_slots(values: np.ndarray, bits: int, seed: int = 0) -> np.ndarray:
    """Map uint64 values to ``2**bits`` hash table slots using multiplicative hashing."""
    slots = values * (mix64(np.array([seed])) | 1)
    slots >>= 64 - bits
    return slots.view(np.int64)


def factorize(values: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values of a uint64 array and each element's index into them.

    Values are inserted into a hash table, and the few displaced by collisions are rehashed into a
    new one. This is several times faster than sorting when most values are duplicates.
    """
    # The first table fits in the CPU cache and resolves the frequent values.
    bits = min(len(values).bit_length() + 1, 21 if seed else 18)
    slots = hash_to_slots(values, bits, seed)
    table = np.empty(2**bits, np.uint64)
    occupied = np.zeros(2**bits, bool)
    table[slots], occupied[slots] = values, True
    uniques = table[occupied]
    codes = (np.cumsum(occupied, dtype=np.int32) - 1).take(slots)
    collisions = np.flatnonzero(table.take(slots) != values)
    if len(collisions):
        rehashed_uniques, rehashed_codes = factorize(values[collisions], seed + 1)
        codes[collisions] = rehashed_codes + len(uniques)
        uniques = np.concatenate([uniques, rehashed_uniques])
    return uniques, codes


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's UTF-8 bytes, along with the offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(offsets, values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array containing the raw bytes of each segment."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
