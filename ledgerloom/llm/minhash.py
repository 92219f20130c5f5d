"""Circulant MinHash: compute signatures from just two permutations and split them into LSH bands.

The first permutation removes any structure in the shingle positions. The second is reused for each
signature coordinate, circularly shifted by one more position each time, so a shingle's values for
all coordinates are contiguous in memory and no rehashing is needed.
(Based on Li and Li, "C-MinHash: improving minwise hashing with circulant permutation", ICML 2022.)
"""

import hashlib
import math
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from ledgerloom.llm.arrays import GOLDEN_GAMMA, to_list_array, to_struct_array, mix64
from ledgerloom.llm.shingles import JaccardSimilarity

POSITIONS = 1 << 20
BAND_ROWS = 6
# Probability that two texts exactly at the threshold share no band; it drops sharply above it.
MISS_PROBABILITY = 1e-6
SHINGLE_BATCH_SIZE = 512

SKETCH_TYPE = "struct<size: long, fingerprint: binary, buckets: array<long>>"


def min_bands_for_threshold(threshold: float) -> int:
    """Return the fewest bands that keep the false negative rate within ``MISS_PROBABILITY``."""
    band_miss_prob = 1 - threshold**BAND_ROWS
    return (
        math.ceil(math.log(MISS_PROBABILITY) / math.log(band_miss_prob))
        if band_miss_prob
        else 1
    )


class CirculantMinHash:
    """Computes MinHash sketches. Each task lazily generates both permutations from the seed."""

    def __init__(self, similarity: JaccardSimilarity, seed: int = 0):
        self.similarity, self.seed = similarity, seed
        self.bands = min_bands_for_threshold(similarity.threshold)

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the ``size``, 128-bit ``fingerprint`` and LSH ``buckets`` of each shingle set."""
        shingle_sets = self.similarity.sets(texts)
        signatures = np.array(
            [self.signature(shingles) for shingles in shingle_sets], np.uint64
        )
        buckets = np.arange(self.bands, dtype=np.uint64) * GOLDEN_GAMMA
        for band_row in signatures.reshape(
            len(shingle_sets), self.bands, BAND_ROWS
        ).transpose(2, 0, 1):
            buckets = mix64(buckets + band_row)
        digests = [
            hashlib.blake2b(shingles, digest_size=16).digest()
            for shingles in shingle_sets
        ]
        return to_struct_array(
            size=pa.array([len(shingles) for shingles in shingle_sets], pa.int64()),
            fingerprint=pa.array(digests, pa.binary()),
            buckets=to_list_array(
                buckets.view(np.int64).ravel(),
                np.arange(len(shingle_sets) + 1) * self.bands,
            ),
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum value over the shingles for each shift of the second permutation."""
        first_perm, shifted_perms = self._permutations
        min_hashes = np.full(shifted_perms.shape[1], POSITIONS, np.uint32)
        for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
            positions = first_perm[
                shingles[start : start + SHINGLE_BATCH_SIZE] & (POSITIONS - 1)
            ]
            np.minimum(min_hashes, shifted_perms[positions].min(axis=0), out=min_hashes)
        return min_hashes

    @cached_property
    def _permutations(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        num_hashes = self.bands * BAND_ROWS
        first_perm, second_perm = (
            rng.permutation(POSITIONS).astype(np.uint32) for _ in range(2)
        )
        return first_perm, sliding_window_view(
            np.resize(second_perm, POSITIONS + num_hashes), num_hashes
        )
