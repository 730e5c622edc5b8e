"""NumPy helpers for ragged arrays: many short segments stored contiguously in one flat array.

`bounds` always holds the start offset of each segment, followed by the end offset of the last.
"""

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for all segments."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0, and booleans are summed as integers."""
    totals = np.zeros(
        (len(bounds) - 1, *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    non_empty = np.flatnonzero(np.diff(bounds))
    totals[non_empty] = np.add.reduceat(
        values, bounds[non_empty], axis=0, dtype=totals.dtype
    )
    return totals


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_bounds(sorted_values)[:-1]]


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the inverse indices. `values` is sorted in place to save memory."""
    order = np.argsort(values).astype(np.int32)
    values.sort()
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    inverse = np.empty(len(values), np.int32)
    inverse[order] = np.cumsum(is_run_start, dtype=np.int32) - 1
    return values[is_run_start], inverse


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Serialize each segment along the first axis as one Arrow binary value."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    offsets = pa.array(bounds * row_bytes, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values.tobytes())]
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a binary or string column into a flat array and its segment bounds."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data[offsets[0] : offsets[-1]], dtype),
        (offsets - offsets[0]) // np.dtype(dtype).itemsize,
    )


class KeyIndex:
    """A static index of hashed 64-bit keys, optimized for lookups that mostly miss."""

    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys, kind="stable")
        self._keys = keys[self._order]
        prefix_bits = min(len(keys).bit_length() + 6, 25)
        self._shift = np.uint64(64 - prefix_bits)
        self._taken = np.zeros(1 << prefix_bits, bool)
        self._taken[keys >> self._shift] = True

    def __len__(self) -> int:
        return len(self._keys)

    def join(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matching pairs as indices into `keys` (ascending) and into the originally indexed keys."""
        candidates = np.flatnonzero(self._taken[(keys >> self._shift).view(np.int64)])
        match_starts = np.searchsorted(self._keys, keys[candidates])
        match_counts = (
            np.searchsorted(self._keys, keys[candidates], side="right") - match_starts
        )
        return (
            np.repeat(candidates, match_counts),
            self._order[concat_ranges(match_starts, match_counts)],
        )
