"""BPE merging of pre-token bytes, using a min-heap of adjacent pairs over a linked list.

The lowest-ranked adjacent pair, leftmost on ties, is merged until no pair forms a token. Parts are
identified by their start offset. The heap uses lazy deletion: a pair becomes stale when one of its
parts merges with another neighbour, and is skipped when popped. This takes O(n log n) for n bytes.

Nearly all pre-tokens are short and are merged in a vectorized NumPy loop, each with its own heap.
A single long pre-token would be a straggler in that loop, so long ones are merged with ``heapq``.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    interleave,
    segment_ids,
    get_bytes_and_offsets,
    segment_positions,
)

_OFFSET_BITS = 6
SHORT_PIECE_BYTES = 1 << _OFFSET_BITS

# A heap entry packs a pair's rank above its offset bits, so the minimum entry is the next merge.
_NO_RANK = np.iinfo(np.int32).max
_NO_PAIR = _NO_RANK << _OFFSET_BITS
_ENTRY_BITS = _NO_PAIR.bit_length()


class ByteMerger:
    """Applies BPE merges using lookup tables of byte ids and token pair ranks."""

    def __init__(self, ranks: Mapping[bytes, int]):
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int64
        )
        self._pairs = pd.Index(np.fromiter(merges, np.int64))
        # get_indexer returns -1 for an unknown pair, which selects the trailing _NO_RANK.
        self._pair_ranks = np.array([*merges.values(), _NO_RANK], np.int64)

    def merge(self, pieces: pa.Array) -> pa.ListArray:
        """Apply BPE merges to each non-empty piece and return its token ids."""
        is_short = pc.binary_length(pieces).to_numpy() <= SHORT_PIECE_BYTES
        short_ids = self._merge_side_by_side(pieces.filter(is_short))
        long_ids = [
            merge_bytes(p, self._ranks) for p in pieces.filter(~is_short).to_pylist()
        ]
        return interleave(is_short, short_ids, pa.array(long_ids, short_ids.type))

    def _merge_side_by_side(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = get_bytes_and_offsets(pieces)
        # The sentinel id -1 never forms a pair. It delimits pieces and marks removed parts.
        ids = np.insert(self._byte_ids[np.frombuffer(data, np.uint8)], offsets, -1)
        piece_starts = offsets + np.arange(len(offsets)) + 1
        next_idx = np.arange(1, len(ids) + 1)
        prev_idx = np.arange(-1, len(ids) - 1)
        # The current merge rank of each part paired with its right neighbour.
        ranks = self._rank(ids, np.roll(ids, -1))
        heaps = _BatchedMinHeaps(
            ranks[1:] << _OFFSET_BITS | segment_positions(piece_starts - 1),
            piece_starts - 1,
        )

        def update_pair(start: np.ndarray, piece_idx: np.ndarray) -> np.ndarray:
            ranks[start] = rank = self._rank(ids[start], ids[next_idx[start]])
            return rank << _OFFSET_BITS | (start - piece_starts[piece_idx]).clip(0)

        active = np.arange(len(pieces))
        while len(active := active[heaps.least(active) < _NO_PAIR]):
            min_entries = heaps.least(active)
            start = piece_starts[active] + (min_entries & (SHORT_PIECE_BYTES - 1))
            valid_idx = np.flatnonzero(ranks[start] == min_entries >> _OFFSET_BITS)
            piece_idx, start = active[valid_idx], start[valid_idx]
            middle = next_idx[start]
            end = next_idx[middle]
            ids[start], ids[middle], ranks[middle] = ranks[start], -1, _NO_RANK
            next_idx[start], prev_idx[end] = end, start
            left_entries = np.full(len(active), _NO_PAIR)
            left_entries[valid_idx] = update_pair(prev_idx[start], piece_idx)
            heaps.replace_least(active, left_entries)
            heaps.push(piece_idx, update_pair(start, piece_idx))
        token_idx = np.flatnonzero(ids >= 0)
        return to_list_array(
            ids[token_idx].astype(np.int32), np.searchsorted(token_idx, piece_starts)
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pair_ranks[self._pairs.get_indexer(left << 32 | right)]


class _BatchedMinHeaps:
    """Binary min-heaps packed into one array, each with capacity for twice its initial size.

    Nodes are indexed from 1, and unused nodes hold ``_NO_PAIR``. Each operation is vectorized
    over an array of heap ids, which must be distinct.
    """

    def __init__(self, entries: np.ndarray, offsets: np.ndarray):
        heap_ids = segment_ids(offsets)
        self._sizes = np.diff(offsets)
        self._bases = lengths_to_offsets(2 * self._sizes + 3)
        self._nodes = np.full(self._bases[-1], _NO_PAIR)
        # Entries sorted in ascending order already satisfy the heap invariant.
        sorted_entries = np.sort(heap_ids << _ENTRY_BITS | entries) & (
            (1 << _ENTRY_BITS) - 1
        )
        self._nodes[self._bases[heap_ids] + segment_positions(offsets) + 1] = (
            sorted_entries.clip(max=_NO_PAIR)
        )

    def least(self, heap_ids: np.ndarray) -> np.ndarray:
        return self._nodes[self._bases[heap_ids] + 1]

    def replace_least(self, heap_ids: np.ndarray, entries: np.ndarray) -> None:
        nodes = self._nodes
        base = self._bases[heap_ids]
        entries = entries.clip(max=_NO_PAIR)
        pos = base + 1
        end = base + self._sizes[heap_ids] + 1
        while len(pos):
            child = np.minimum(2 * pos - base, end)
            child += nodes[child + 1] < nodes[child]
            child_entries = nodes[child]
            nodes[pos] = np.minimum(child_entries, entries)
            to_sift = np.flatnonzero(child_entries < entries)
            pos = child[to_sift]
            base = base[to_sift]
            end = end[to_sift]
            entries = entries[to_sift]

    def push(self, heap_ids: np.ndarray, entries: np.ndarray) -> None:
        valid_idx = np.flatnonzero(entries < _NO_PAIR)
        heap_ids = heap_ids[valid_idx]
        entries = entries[valid_idx]
        self._sizes[heap_ids] += 1
        nodes = self._nodes
        base = self._bases[heap_ids]
        node = self._sizes[heap_ids]
        while len(node):
            parent_entries = nodes[base + (node >> 1)]
            to_sift = np.flatnonzero((node > 1) & (parent_entries > entries))
            nodes[base + node] = entries
            base = base[to_sift]
            node = node[to_sift]
            entries = entries[to_sift]
            nodes[base + node] = parent_entries[to_sift]
            node >>= 1


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> tuple[int, ...]:
    """Apply BPE merges to a single piece of any length and return its token ids."""
    size, get_rank = len(piece), ranks.get
    ends = list(range(1, size + 2))
    prev_idx = list(range(-1, size))
    heap = [
        (rank, start, start + 1, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_idx[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_idx[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_idx[start], start, end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return tuple(
        [ranks[piece[start:end]] for start, end in enumerate(ends[:size]) if end]
    )
