"""User activity across trades and transfers, and cohort assignment by first activity.

A user is active when they trade or send a transfer, regardless of its status. Receiving a transfer
does not count as activity.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.core.products import TRADES, TRANSFERS
from ledgerloom.functions.times import utc_date
from ledgerloom.operators.joins import join_lookup

UNKNOWN = "unknown"
P2P_FIRST = "p2p_first"
TRADE_FIRST = "trade_first"


def union_events(trades: DataFrame, transfers: DataFrame) -> DataFrame:
    """Union trades and transfers into one event table; only trades have a ``trade_value_usd``."""
    trade_events = trades.selectExpr(
        f"'{TRADES.name}' AS activity",
        "trade_id AS event_id",
        "user_id",
        "token_id",
        "event_ts_utc",
        "trade_value_usd",
    )
    transfer_events = transfers.selectExpr(
        f"'{TRANSFERS.name}' AS activity",
        "transfer_id AS event_id",
        "sender_id AS user_id",
        "token_id",
        "event_ts_utc",
    )
    events = trade_events.unionByName(transfer_events, allowMissingColumns=True)
    return events.withColumn("event_date", utc_date("event_ts_utc"))


def filter_attributable_events(events: DataFrame) -> DataFrame:
    """Return events with a non-null user id and timestamp."""
    return events.filter("user_id IS NOT NULL AND event_ts_utc IS NOT NULL")


def is_trade() -> Column:
    """Return a predicate that matches trade events."""
    return F.col("activity") == TRADES.name


def with_token_category(events: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add ``token_category``, defaulting to 'unknown'; events fan out per matching token row."""
    categories = tokens.selectExpr("token_id", "category AS token_category")
    return join_lookup(events, categories, ["token_id"], "left").fillna(
        UNKNOWN, ["token_category"]
    )


def compact_events_before(events: DataFrame, cutoff_date: date | None) -> DataFrame:
    """Compact events before ``cutoff_date`` to the first per user and product, with a null token.

    Cohorts on or after the cutoff need no other history. Without a cutoff, all events are kept.
    """
    if cutoff_date is None:
        return events
    is_recent = F.col("event_date") >= cutoff_date
    token, event_ts = (
        F.when(is_recent, F.col(name)) for name in ("token_id", "event_ts_utc")
    )
    return (
        events.groupBy(
            "user_id", "activity", token.alias("token_id"), event_ts.alias("recent_ts")
        )
        .agg(F.min("event_ts_utc").alias("event_ts_utc"))
        .withColumn("event_date", utc_date("event_ts_utc"))
        .drop("recent_ts")
    )


def first_timestamp_aggs() -> list[Column]:
    """Return aggregate expressions for the earliest ``p2p_ts`` and ``trade_ts`` in a group."""
    return [
        F.min(F.when(~is_trade(), F.col("event_ts_utc"))).alias("p2p_ts"),
        F.min(F.when(is_trade(), F.col("event_ts_utc"))).alias("trade_ts"),
    ]


def first_activity(events: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each user's ``first_p2p_ts``, ``first_trade_ts``, extra aggregates and cohort."""
    events_by_user = events.filter("user_id IS NOT NULL").groupBy("user_id")
    first_activity = events_by_user.agg(*first_timestamp_aggs(), *aggregates)
    return _with_cohort(
        first_activity.withColumnsRenamed(
            {"p2p_ts": "first_p2p_ts", "trade_ts": "first_trade_ts"}
        )
    )


def aggregate_cohort_activity(
    events: DataFrame, group_keys: list[Column | str], *aggregates: Column
) -> DataFrame:
    """Aggregate events by user and ``group_keys``, adding each user's first timestamps and cohort.

    A window over the aggregated rows avoids a second scan and a join. ``group_keys`` must have low
    cardinality, like a date, so that window partitions stay small even for the most active users.
    """
    user_window = Window.partitionBy("user_id")
    aggregated = events.groupBy("user_id", *group_keys).agg(
        *first_timestamp_aggs(), *aggregates
    )
    first_ts = {
        f"first_{name}": F.min(name).over(user_window)
        for name in ("p2p_ts", "trade_ts")
    }
    return _with_cohort(aggregated.withColumns(first_ts))


def collect_active_dates(events: DataFrame) -> DataFrame:
    """Collect each user's distinct ``trade_dates``, ``p2p_dates`` and combined ``dates`` as arrays.

    Partial aggregation runs map-side, and the number of calendar days bounds each set, however
    active the user is.
    """
    event_date = F.col("event_date")
    return (
        filter_attributable_events(events)
        .groupBy("user_id")
        .agg(
            F.collect_set(F.when(is_trade(), event_date)).alias("trade_dates"),
            F.collect_set(F.when(~is_trade(), event_date)).alias("p2p_dates"),
        )
        .withColumn("dates", F.array_union("trade_dates", "p2p_dates"))
    )


def join_user_profiles(
    df: DataFrame, users: DataFrame, *profile_columns: str
) -> DataFrame:
    """Join rows to each distinct value of their user's ``profile_columns``; drop unmatched rows.

    Uses an inner join because Spark would push a semi join down to the unaggregated, skewed events.
    """
    return df.join(users.select("user_id", *profile_columns).distinct(), "user_id")


def get_user_regions(users: DataFrame) -> DataFrame:
    """Return one ``region`` per user, taking the minimum if there are several."""
    return users.groupBy("user_id").agg(F.min("region").alias("region"))


def _with_cohort(df: DataFrame) -> DataFrame:
    """Add cohort type and date. Ties are 'trade_first'; users with no timestamps are 'unknown'."""
    earliest_ts = F.least("first_p2p_ts", "first_trade_ts")
    cohort_type = (
        F.when(F.col("first_trade_ts") == earliest_ts, TRADE_FIRST)
        .when(earliest_ts.isNotNull(), P2P_FIRST)
        .otherwise(UNKNOWN)
    )
    return df.withColumns(
        {"cohort_type": cohort_type, "cohort_date": utc_date(earliest_ts)}
    )
