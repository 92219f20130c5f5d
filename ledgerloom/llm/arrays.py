"""NumPy helpers for ragged arrays, stored as flat values plus ``offsets`` delimiting segments."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_positions(offsets: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective uint64 mixer with full avalanche."""
    mixed = values ^ (values >> np.uint64(30))
    for multiplier, shift in zip(_MULTIPLIERS, (27, 31)):
        mixed *= multiplier
        mixed ^= mixed >> np.uint64(shift)
    return mixed


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    if not len(starts):
        return np.empty(0, np.uint64)
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(7), strides=(1,))
    lengths = ends - starts
    word_counts = (lengths + 7) >> 3
    offsets = lengths_to_offsets(word_counts)
    positions = np.repeat(starts - 8 * offsets[:-1], word_counts) + np.arange(
        0, 8 * offsets[-1], 8
    )
    remaining = np.repeat(ends, word_counts) - positions
    chunks = mix64(uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
    return np.add.reduceat(
        mix64(chunks + remaining.view(np.uint64) * GOLDEN_GAMMA), offsets[:-1]
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    if not len(values):
        return b"", np.zeros(1, np.int64)
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def interleave(mask: np.ndarray, if_true: pa.Array, if_false: pa.Array) -> pa.Array:
    """Merge two arrays that were split by a boolean mask, restoring the original row order."""
    true_counts = np.cumsum(mask)
    false_idx = len(if_true) + np.arange(len(mask)) - true_counts
    return pa.concat_arrays([if_true, if_false]).take(
        np.where(mask, true_counts - 1, false_idx)
    )


def iter_chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``, or one oversized row."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
