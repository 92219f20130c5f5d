"""Approximate active user counts per token, from mergeable daily HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.core.activity import filter_attributable_events
from ledgerloom.functions.periods import explode_periods, period_id
from ledgerloom.storage.tables import TableSpec

USER_SKETCHES = TableSpec("active_user_sketches", ("date", "token_id"))
# 2 ** 13 registers: at most 8 KB per sketch, and a standard error of about 1.2%.
SKETCH_BITS = 13


def build_daily_sketches(events_df: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of active users per UTC date and token."""
    # Hash IDs first because a sketch would skip the empty string, which is a valid ID.
    return (
        filter_attributable_events(events_df)
        .groupBy(F.col("event_date").alias("date"), "token_id")
        .agg(F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS).alias("sketch"))
    )


def estimate_active_users(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate daily, weekly, monthly and all-time distinct users per token."""
    return (
        sketches_df.select(explode_periods(F.col("date")), "token_id", "sketch")
        .groupBy("period_type", "period_start", "token_id")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_users"))
        .select("period_type", period_id(), "token_id", "active_users")
    )
