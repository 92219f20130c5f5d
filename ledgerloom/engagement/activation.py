"""User activation counts and time to activation after signing up or receiving a transfer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.core.activity import filter_attributable_events, first_activity
from ledgerloom.core.facts import filter_successful_transfers
from ledgerloom.functions.numbers import sum_if
from ledgerloom.functions.periods import Period, month_id
from ledgerloom.functions.text import trim_whitespace
from ledgerloom.functions.times import (
    MICROS_PER_HOUR,
    micros_between,
    parse_date,
    utc_date,
)


def signup_activation(users_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Compute total and 7-day activations and the median activation delay per signup month.

    A user's signup date is the earliest valid date across their profiles. If there is none, the
    signup month is null.
    """
    signups_df = (
        users_df.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.min(parse_date(trim_whitespace("signup_date_raw"))).alias("signup_day"))
    )
    # Delays are whole days, so their histogram is small and gives the exact median.
    histogram_df = (
        signups_df.join(
            first_activity(filter_attributable_events(events_df)), "user_id", "left"
        )
        .groupBy(
            Period.MONTHLY.start(F.col("signup_day")).alias("month"),
            F.date_diff("cohort_date", "signup_day").alias("delay"),
        )
        .agg(F.count("*").alias("users"), F.count("cohort_date").alias("active"))
    )
    delay = F.col("delay")
    month_window = Window.partitionBy("month")
    activated_users = sum_if(delay >= 0, "users")
    reaches_median = (delay >= 0) & (
        activated_users.over(month_window.orderBy("delay")) * 2
        >= activated_users.over(month_window)
    )
    return (
        histogram_df.withColumn("past_middle", reaches_median)
        .groupBy("month")
        .agg(
            month_id("month").alias("signup_month"),
            F.sum("users").alias("signups"),
            F.sum("active").alias("activated"),
            sum_if(delay.between(0, 7), "users").alias("activated_7d"),
            sum_if(delay < 0, "users").alias("active_before_signup"),
            F.min(F.when(F.col("past_middle"), delay)).alias("median_delay_days"),
        )
        .drop("month")
    )


def recipient_activation(
    transfers_df: DataFrame, events_df: DataFrame, days: int = 30
) -> DataFrame:
    """Count users whose first interaction was receiving a transfer, by month of that transfer.

    Also count how many sent a transfer or traded within ``days`` days, and how many never did
    either.
    """
    first_received_df = (
        filter_successful_transfers(transfers_df)
        .filter("receiver_id IS NOT NULL AND event_ts_utc IS NOT NULL")
        .groupBy(F.col("receiver_id").alias("user_id"))
        .agg(F.min("event_ts_utc").alias("received_ts"))
    )
    first_event_ts = F.least("first_p2p_ts", "first_trade_ts")

    def count_activated(timestamp_col: str) -> Column:
        return F.count_if(
            micros_between("received_ts", timestamp_col) <= days * 24 * MICROS_PER_HOUR
        )

    return (
        first_received_df.join(
            first_activity(filter_attributable_events(events_df)), "user_id", "left"
        )
        .filter(first_event_ts.isNull() | (F.col("received_ts") < first_event_ts))
        .groupBy(Period.MONTHLY.label(utc_date("received_ts")).alias("month_id"))
        .agg(
            F.count("*").alias("recipients"),
            count_activated("first_p2p_ts").alias(f"sent_{days}d"),
            count_activated("first_trade_ts").alias(f"traded_{days}d"),
            F.count_if(first_event_ts.isNull()).alias("never_active"),
        )
    )
