"""A minimal perfect hash function that maps n known keys to slots 0 to n - 1 without collisions.

Keys are hashed into small buckets. Starting with the largest, each bucket gets the smallest pilot
(displacement) that maps its keys to free slots, so a lookup costs two hashes and one table read.
(Based on Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress", ESA 2009.)
"""

from dataclasses import dataclass

import numpy as np

from ledgerloom.llm.arrays import GOLDEN_GAMMA, mix64


@dataclass(frozen=True)
class PerfectHash:
    """One pilot per bucket. A negative pilot encodes a single-key bucket's slot as ``~slot``."""

    pilots: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the function from a non-empty array of distinct unsigned 64-bit hashes."""
        size = len(keys)
        if not size or len(np.unique(keys)) < size:
            raise ValueError("A perfect hash needs keys, and they must be distinct")
        buckets = _bucket_indices(keys, size)
        key_bucket_sizes = np.bincount(buckets)[buckets]
        pilots = np.zeros(size, np.int64)
        occupied = np.zeros(size, bool)
        for bucket_size in range(key_bucket_sizes.max(), 1, -1):
            key_indices = np.flatnonzero(key_bucket_sizes == bucket_size)
            pending = key_indices[np.argsort(buckets[key_indices])].reshape(
                -1, bucket_size
            )
            while len(pending):
                slots = _displaced_slots(keys[pending], pilots[buckets[pending]], size)
                is_first_occurrence = np.zeros(slots.size, bool)
                is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
                collision_free = (
                    is_first_occurrence.reshape(slots.shape) & ~occupied[slots]
                ).all(axis=1)
                occupied[slots[collision_free]] = True
                pending = pending[~collision_free]
                pilots[buckets[pending[:, 0]]] += 1
        pilots[buckets[key_bucket_sizes == 1]] = ~np.flatnonzero(~occupied)
        return cls(pilots)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys collide with known ones, so check the stored key."""
        size = len(self.pilots)
        pilots = self.pilots[_bucket_indices(keys, size)]
        return np.where(pilots < 0, ~pilots, _displaced_slots(keys, pilots, size))


def _bucket_indices(keys: np.ndarray, size: int) -> np.ndarray:
    return (keys % np.uint64(size)).astype(np.int64)


def _displaced_slots(keys: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    return _bucket_indices(mix64(keys + pilots.astype(np.uint64) * GOLDEN_GAMMA), size)
