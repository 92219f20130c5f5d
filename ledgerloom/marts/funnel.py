"""Cross-product funnel: users per cohort who send a transfer or trade within a conversion window.

An N-day window runs from UTC midnight of the cohort date to exactly N days later, inclusive.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.core.activity import (
    filter_attributable_events,
    compact_events_before,
    first_activity,
    is_trade,
    join_user_profiles,
)
from ledgerloom.functions.numbers import sum_if
from ledgerloom.functions.periods import on_or_after
from ledgerloom.functions.times import utc_date, utc_midnight

FUNNEL_KEYS = ("cohort_date", "cohort_type", "region")


def build_funnel_by_first_transfer(
    events: DataFrame,
    users: DataFrame,
    p2p_days: int = 7,
    trade_days: int = 30,
    since: date | None = None,
) -> DataFrame:
    """Build the funnel mart, using each user's first transfer date as their cohort date.

    Only users without a transfer fall back to their first trade date, so days to trade can be
    negative. ``cohort_size`` counts users; the other metrics count a user once per profile row.
    If ``since`` is set, only cohorts on or after that date are computed.
    """
    # Window bounds fall on midnight, so all later times on a date are equivalent. Bucketing them
    # limits the collected set to two timestamps per user and date, regardless of trade count.
    midnight = utc_midnight("event_date")
    bucketed_ts = F.least(
        "event_ts_utc", F.timestamp_micros(F.unix_micros(midnight) + 1)
    )
    trade_times = F.collect_set(F.when(is_trade(), bucketed_ts))
    cohort_users = (
        first_activity(
            compact_events_before(events, since), trade_times.alias("trade_times")
        )
        .withColumn(
            "cohort_date", utc_date(F.coalesce("first_p2p_ts", "first_trade_ts"))
        )
        .filter(on_or_after("cohort_date", since))
        .withColumn("sent", _in_window(F.col("first_p2p_ts"), p2p_days))
        .withColumn(
            "traded", F.exists("trade_times", lambda ts: _in_window(ts, trade_days))
        )
    )
    profile_counts = users.groupBy("user_id", "region").agg(
        F.count("*").alias("listings")
    )
    days_to_trade = _days_to_trade()
    avg_days_to_trade = F.try_divide(
        F.sum(days_to_trade * F.col("listings")),
        sum_if(days_to_trade.isNotNull(), "listings"),
    )
    return (
        cohort_users.join(profile_counts, "user_id")
        .groupBy(*FUNNEL_KEYS)
        .agg(
            F.count("*").alias("cohort_size"),
            sum_if(F.col("sent"), "listings").alias(f"did_p2p_{p2p_days}d"),
            sum_if(F.col("traded"), "listings").alias(f"did_trade_{trade_days}d"),
            avg_days_to_trade.alias("avg_days_to_trade"),
        )
    )


def build_funnel_by_first_activity(
    events: DataFrame, users: DataFrame, p2p_days: int = 7, trade_days: int = 30
) -> DataFrame:
    """Build the funnel with the same first-event cohorts as retention, counting each user once."""
    cohort_users = join_user_profiles(
        first_activity(filter_attributable_events(events)), users, "region"
    )
    did_p2p = _in_window(F.col("first_p2p_ts"), p2p_days)
    did_trade = _in_window(F.col("first_trade_ts"), trade_days)
    return cohort_users.groupBy(*FUNNEL_KEYS).agg(
        F.count("*").alias("cohort_size"),
        F.count_if(did_p2p).alias(f"did_p2p_{p2p_days}d"),
        F.count_if(did_trade).alias(f"did_trade_{trade_days}d"),
        F.avg(_days_to_trade()).alias("avg_days_to_trade"),
    )


def _in_window(ts: Column, days: int) -> Column:
    start = F.col("cohort_date")
    end = F.date_add("cohort_date", days)
    return ts.between(utc_midnight(start), utc_midnight(end))


def _days_to_trade() -> Column:
    return F.date_diff(utc_date("first_trade_ts"), "cohort_date")
