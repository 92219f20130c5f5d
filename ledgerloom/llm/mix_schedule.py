"""Deterministically assign source blocks to the slots of a mix, given a seed.

Each shard samples its per-source block counts from a multinomial distribution over the remaining
quotas, so shards vary randomly while the overall mix meets its quotas exactly. The n-th slot that a
source fills maps to a block through a pseudorandom permutation that changes every epoch. No block
lookup table is stored, and any task can compute any shard independently.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa

from ledgerloom.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    mix64,
)

SLOT_COLUMNS = "shard long, position long, number long, block long, length long"
# Counts are first sampled per group of this many shards, so a task replays one group's shard draws.
SHARDS_PER_GROUP = 256
FEISTEL_ROUNDS = 6

_GROUP_DRAWS, _SHARD_DRAWS, _SHARD_ORDER = range(3)


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], scale: float, max_epochs: float
) -> list[Fraction]:
    """Allocate a budget of ``scale`` times the total size across sources by weight.

    Each source is capped at ``max_epochs`` times its size, and any excess is redistributed.
    """
    if len(weights) != len(sizes) or min([*weights, scale, max_epochs]) < 0:
        raise ValueError(
            "Each source needs a weight, and no weight or factor may be negative"
        )
    weights = [Fraction(weight) for weight in weights]
    budget = Fraction(scale) * sum(sizes)
    remaining_weight = sum(weights)
    targets = [Fraction(0)] * len(sizes)
    active_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / weights[source]
    ):
        share = budget * weights[source] / remaining_weight
        targets[source] = min(share, Fraction(max_epochs) * sizes[source])
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def permute(indexes: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of ``[0, size)``.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the result
    is in range.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indexes.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(FEISTEL_ROUNDS):
            key = key + GOLDEN_GAMMA
            left, right = right, left ^ (mix64(right ^ key) & mask)
        values[pending] = (left << bits) | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def draw_counts(
    remaining: np.ndarray, size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield multinomial counts per source, in batches of ``size``, until all quotas are met."""
    remaining = remaining.copy()
    while remaining.any():
        remaining_before = remaining.copy()
        total_after = max(remaining.sum() - size, 0)
        while shortfall := remaining.sum() - total_after:
            remaining -= np.minimum(
                rng.multinomial(shortfall, remaining / remaining.sum()), remaining
            )
        yield remaining_before - remaining


@dataclass(frozen=True)
class Schedule:
    """Slot assignments given token counts (``sizes``) and token ``quotas``, indexed by source.

    All blocks are full, except possibly a source's last block in each epoch and in its quota.
    """

    sizes: np.ndarray
    quotas: np.ndarray
    block_tokens: int
    shard_blocks: int
    seed: int

    @property
    def shards(self) -> int:
        """The number of shards; only the last may have fewer than ``shard_blocks`` slots."""
        return int(-(-self._owed().sum() // self.shard_blocks))

    def slots(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the slots of each shard id in ``batches``, using the ``SLOT_COLUMNS`` schema."""
        shards = (shard for batch in batches for shard in batch[0].to_pylist())
        for group, group_shards in groupby(
            shards, lambda shard: shard // SHARDS_PER_GROUP
        ):
            requested_shards = set(group_shards)
            for shard, prior_counts, counts in self._shards_of(group):
                if shard in requested_shards:
                    yield self._slots_of(shard, prior_counts, counts)

    def _owed(self) -> np.ndarray:
        epochs, remainder = np.divmod(self.quotas, self.sizes.clip(1))
        return epochs * self._blocks(self.sizes) + self._blocks(remainder)

    def _blocks(self, tokens: np.ndarray) -> np.ndarray:
        return -(-tokens // self.block_tokens)

    def _random(self, *stream_key: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, *stream_key])

    def _shards_of(self, group: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shard in a group with the per-source slot counts before and within it."""
        group_blocks = SHARDS_PER_GROUP * self.shard_blocks
        group_counts = draw_counts(
            self._owed(), group_blocks, self._random(_GROUP_DRAWS)
        )
        prior_counts = sum(
            (next(group_counts) for _ in range(group)), np.zeros_like(self.sizes)
        )
        shard_counts = draw_counts(
            next(group_counts), self.shard_blocks, self._random(_SHARD_DRAWS, group)
        )
        for shard, counts in enumerate(shard_counts, group * SHARDS_PER_GROUP):
            yield shard, prior_counts, counts
            prior_counts = prior_counts + counts

    def _slots_of(
        self, shard: int, prior_counts: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        offsets = lengths_to_offsets(counts)
        source = segment_ids(offsets)
        size = self.sizes[source]
        quota = self.quotas[source]
        epoch, block = np.divmod(
            prior_counts[source] + segment_positions(offsets), self._blocks(size)
        )
        remaining_tokens = (
            np.minimum(size, quota - epoch * size) - block * self.block_tokens
        )
        # Keep a source's partial block last, so the token offset of any slot can be computed.
        full_blocks = size // self.block_tokens
        is_full = block < full_blocks
        keys = mix64(np.full(len(source), self.seed, np.uint64)) + source.astype(
            np.uint64
        )
        keys = mix64(mix64(keys) + epoch.astype(np.uint64))
        block[is_full] = permute(block[is_full], full_blocks[is_full], keys[is_full])
        return pa.record_batch(
            {
                "shard": np.full_like(source, shard),
                "position": self._random(_SHARD_ORDER, shard).permutation(len(source)),
                "number": source,
                "block": block,
                "length": np.minimum(remaining_tokens, self.block_tokens),
            }
        )
