"""Skew-aware joins between a large DataFrame and a lookup table with few rows per key."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.storage.keys import semi_join, anti_join
from ledgerloom.storage.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_if_large,
)
from ledgerloom.storage.sizes import estimate_size_bytes, fits_broadcast

MIN_HOT_ROWS = 1_000
MAX_HOT_KEYS = 10_000
MAX_HOT_LOOKUP_BYTES = 32 << 20
# Always broadcast lookups up to this size: splitting the join would transfer about as much data.
TINY_LOOKUP_BYTES = 1 << 20


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates skewed join keys in ``rows``.

    The lookup is broadcast if it is small enough, which avoids shuffling ``rows``. Otherwise the
    join is split: rows with hot keys use a broadcast join against the matching subset of the
    lookup, and the remaining rows use a shuffle join.
    """
    return SkewedJoinInput(rows, keys).join(materialize_if_large(lookup), how)


class SkewedJoinInput:
    """The large side of :func:`join_lookup`. Caches its hot keys for reuse across joins."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self.rows = rows
        self.keys = list(keys)

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join to ``lookup``, which should be materialized or small so it is cheap to reread."""
        rows, keys = self.rows, self.keys
        if fits_broadcast(lookup) or estimate_size_bytes(lookup) <= TINY_LOOKUP_BYTES:
            return rows.join(F.broadcast(lookup), keys, how)
        hot_keys = self._hot_keys
        if hot_keys is None:
            return rows.join(lookup, keys, how)
        hot_lookup = materialize(semi_join(lookup, hot_keys, keys))
        # If this subset is too large to broadcast, AQE skew handling splits the hot partitions.
        if estimate_size_bytes(hot_lookup) <= MAX_HOT_LOOKUP_BYTES:
            hot_lookup = F.broadcast(hot_lookup)
        hot_joined = semi_join(rows, hot_keys, keys).join(hot_lookup, keys, how)
        return (
            anti_join(rows, hot_keys, keys)
            .join(lookup, keys, how)
            .unionByName(hot_joined)
        )

    @cached_property
    def _hot_keys(self) -> DataFrame | None:
        counts = self.rows.groupBy(*self.keys).agg(F.count("*").alias("_rows"))
        frequent_keys = counts.filter(F.col("_rows") >= MIN_HOT_ROWS)
        frequent_keys, metrics = materialize_with_metrics(
            frequent_keys, total=F.sum("_rows")
        )
        if not metrics["total"]:
            return None
        # At most MAX_HOT_KEYS keys can meet this threshold, which bounds the broadcast size.
        return F.broadcast(
            frequent_keys.filter(F.col("_rows") >= metrics["total"] / MAX_HOT_KEYS)
        )
