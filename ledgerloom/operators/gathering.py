"""Skew-aware repartitioning by key, with pre-aggregation of hot keys."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import MAX_HOT_KEYS, MIN_HOT_ROWS
from ledgerloom.storage.keys import semi_join, anti_join
from ledgerloom.storage.scratch import materialize_with_metrics
from ledgerloom.storage.sizes import fits_broadcast


def combine_and_repartition(
    df: DataFrame,
    key: str,
    combine: Callable[[DataFrame], DataFrame],
    partitions: int | None = None,
) -> DataFrame:
    """Return ``combine(df)`` partitioned by ``key``, using one shuffle for both operations.

    ``combine`` must be idempotent, process each key independently, and reduce it to a few rows with
    the same columns. It is also applied to the rows of hot keys before the shuffle.
    """
    hot_keys = _hot_keys(df.select(key), key)
    if hot_keys is not None:
        df = anti_join(df, hot_keys, [key]).unionByName(
            combine(semi_join(df, hot_keys, [key]))
        )
    return combine(
        df.repartition(partitions, key) if partitions else df.repartition(key)
    )


def _hot_keys(keys: DataFrame, key: str) -> DataFrame | None:
    if fits_broadcast(keys):
        return None
    # Exact counts would shuffle every key. The sketch finds all heavy hitters, and its estimates
    # only affect how a key's rows are routed, never the result.
    top_keys = F.expr(f"approx_top_k(`{key}`, {MAX_HOT_KEYS}, {MAX_HOT_KEYS})")
    counts = keys.select(F.inline(top_keys)).toDF(key, "_rows")
    hot_keys, metrics = materialize_with_metrics(
        counts.filter(F.col("_rows") >= MIN_HOT_ROWS), keys=F.count("*")
    )
    return F.broadcast(hot_keys) if metrics["keys"] else None
