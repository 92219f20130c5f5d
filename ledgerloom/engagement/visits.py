"""Sessionization and reactivation detection, based on the gaps between each user's events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.core.activity import filter_attributable_events, is_trade
from ledgerloom.functions.times import MICROS_PER_HOUR, micros_between

_TOTAL_COLUMNS = ("trades", "transfers", "traded_usd")


def sessionize_events(latest_events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group each user's events into sessions, splitting on gaps longer than ``gap_minutes``.

    Events in the same gap-sized time bucket always share a session. Pre-aggregating by bucket
    leaves the window only a few dozen rows per day to sort, even for the most active user.
    """
    gap_micros = gap_minutes * MICROS_PER_HOUR // 60
    user_window = Window.partitionBy("user_id").orderBy("started_ts")
    idle_micros = micros_between(F.lag("ended_ts").over(user_window), "started_ts")
    return (
        filter_attributable_events(latest_events)
        .groupBy(
            "user_id", F.floor(F.unix_micros("event_ts_utc") / gap_micros).alias("slot")
        )
        .agg(
            F.min("event_ts_utc").alias("started_ts"),
            F.max("event_ts_utc").alias("ended_ts"),
            *_activity_total_aggs(),
        )
        .withColumn("opens", idle_micros > gap_micros)
        .withColumn("session_number", F.count_if("opens").over(user_window) + 1)
        .groupBy("user_id", "session_number")
        .agg(
            F.min("started_ts").alias("started_ts"),
            F.max("ended_ts").alias("ended_ts"),
            *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS],
        )
    )


def find_reactivations(latest_events: DataFrame, min_idle_days: int = 60) -> DataFrame:
    """Return activity totals for each date a user returns after ``min_idle_days`` or more."""
    previous_date = F.lag("date").over(Window.partitionBy("user_id").orderBy("date"))
    return (
        filter_attributable_events(latest_events)
        .groupBy("user_id", F.col("event_date").alias("date"))
        .agg(*_activity_total_aggs())
        .withColumn("idle_days", F.date_diff("date", previous_date) - 1)
        .filter(F.col("idle_days") >= min_idle_days)
        .select("user_id", "date", "idle_days", *_TOTAL_COLUMNS)
    )


def _activity_total_aggs() -> list[Column]:
    return [
        F.count_if(is_trade()).alias("trades"),
        F.count_if(~is_trade()).alias("transfers"),
        F.sum(F.greatest("trade_value_usd", F.lit(0.0))).alias("traded_usd"),
    ]
